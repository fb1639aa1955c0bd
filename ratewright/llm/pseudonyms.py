"""Format-preserving pseudonymisation of PII, using only built-in Spark SQL functions.

A value that passes its format's validation is encoded as an array of mixed-radix digits. A keyed
Feistel network encrypts that array, and the result is rendered in the original format. Distinct
values therefore stay distinct, equal values stay equal across documents and formatting variants,
and each pseudonym passes the same validation as the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.columns import with_struct_fields

_FEISTEL_ROUNDS = 10
# The 200 years within which dates are permuted, and the 49 leap years among them.
_YEARS = "sequence(1900, 2099)"
_LEAP_YEARS = "sequence(1904, 2096, 4)"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Each character of an email's local part is replaced by one from the same alphabet.
_ALPHABETS_SQL = "array('0123456789', 'abcdefghijklmnopqrstuvwxyz', 'àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ')"

_EXTRACT_DIGITS_SQL = (
    "transform(regexp_extract_all(value, '[0-9]', 0), digit -> int(digit))"
)
_EXTRACT_NUMBERS_SQL = (
    "transform(regexp_extract_all(value, '[0-9]+', 0), number -> int(number))"
)
_DECIMAL_RADICES_SQL = "array_repeat(10, size(plain))"


@dataclass(frozen=True)
class PiiFormat:
    """One text format of a PII type. All attributes except the first two are SQL expressions.

    Attributes:
        kind: The PII type. Each type has its own permutation.
        pattern: The regular expression that matches a candidate ``value``.
        parsed: The parsed value, available to the other expressions as ``parsed``.
        valid: The predicate that validates the value.
        plain: The plaintext digits to encrypt, available as ``plain``.
        radices: The radix of each plaintext digit.
        written: The formatted pseudonym, built from the encrypted digits in ``cipher``.
    """

    kind: str
    pattern: str
    parsed: str
    valid: str
    plain: str
    radices: str
    written: str


def _bind_variable(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _replace_matches(text: str, pattern: str, replacements: str) -> str:
    """Build SQL that replaces matches of ``pattern`` in ``text`` with successive array elements."""
    segments = f"split({text}, r'{pattern}')"
    interleaved = f"zip_with({segments}, {replacements}, (gap, entry) -> concat_ws('', gap, string(entry)))"
    return f"array_join({interleaved}, '')"


def _luhn_check_digit(digits: str) -> str:
    """Build SQL that computes the Luhn check digit to append to an array of digits."""
    weighted_digits = f"transform(reverse({digits}), (d, i) -> if(i % 2 = 0, 2 * d - if(d > 4, 9, 0), d))"
    return f"pmod(-aggregate({weighted_digits}, 0, (total, d) -> total + d), 10)"


def _iban_check_digits(iban: str) -> str:
    """Build SQL that computes an IBAN's two check digits, ignoring the existing ones."""
    chars = f"regexp_extract_all(substr({iban}, 5) || left({iban}, 2) || '00', '[0-9A-Z]', 0)"
    mod97_step = "(rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97"
    return f"lpad(98 - aggregate({chars}, 0, {mod97_step}), 2, '0')"


def _build_phone_format(pattern: str, prefix_length: str) -> PiiFormat:
    """Build a format for phone numbers of 8 to 15 digits that preserves the country prefix."""
    return PiiFormat(
        "phone",
        pattern,
        parsed=_EXTRACT_DIGITS_SQL,
        valid="size(parsed) BETWEEN 8 AND 15",
        plain=f"slice(parsed, {prefix_length} + 1, 15)",
        radices=_DECIMAL_RADICES_SQL,
        written=_replace_matches(
            "value", "[0-9]", f"slice(parsed, 1, {prefix_length}) || cipher"
        ),
    )


def _build_date_format(pattern: str, field_order: str) -> PiiFormat:
    """Build a date format with numeric fields in ``field_order``. Omit ``m`` for a month name."""
    months = f"split('{_MONTHS}', '[|]')"
    field_exprs = {
        field: f"{_EXTRACT_NUMBERS_SQL}[{index}]"
        for index, field in enumerate(field_order)
    }
    month = field_exprs.get(
        "m", f"array_position({months}, regexp_extract(value, '{_MONTHS}', 0))"
    )
    number_format = r"if(value RLIKE r'\b\d\b|[a-z]', '%d', '%02d')"
    date_functions = {"y": "year", "m": "month", "d": "day"}
    fields = ", ".join(
        f"format_string({number_format}, {date_functions[field]}(moved))"
        for field in field_order
    )
    with_new_numbers = _replace_matches("value", "[0-9]+", f"array({fields})")
    date = f"try_cast(format_string('%d-%d-%d', {field_exprs['y']}, {month}, {field_exprs['d']}) AS date)"
    year_index = "int(array_position(parsed.years, year(parsed.date)) - 1)"
    day_index = "array_position(parsed.days, make_date(2000, month(parsed.date), day(parsed.date))) - 1"
    return PiiFormat(
        "date",
        pattern,
        parsed=_bind_variable("stated", date, _with_date_domain("stated")),
        valid="array_contains(parsed.years, year(parsed.date))",
        plain=f"array(int({year_index} DIV parsed.radix), {year_index} % parsed.radix, int({day_index}))",
        radices="array(size(parsed.years) DIV parsed.radix, parsed.radix, size(parsed.days))",
        written=_bind_variable(
            "moved",
            """make_date(parsed.years[cipher[0] * parsed.radix + cipher[1]],
                month(parsed.days[cipher[2]]), day(parsed.days[cipher[2]]))""",
            f"regexp_replace({with_new_numbers}, '{_MONTHS}', {months}[month(moved) - 1])",
        ),
    )


def _with_date_domain(date: str) -> str:
    """Build a SQL struct of a date and the ``years`` and ``days`` of the year it can map to.

    A date such as 25/03/1987 is only recognisable as day-first because its day exceeds 12, so such
    days form a separate permutation domain, as do leap days. The year index is encoded as two
    digits, and ``radix`` is the base of the low-order one.
    """

    def classify_day(day: str) -> str:
        return f"if(month({day}) = 2 AND day({day}) = 29, 2, int(day({day}) > 12))"

    calendar = "sequence(DATE'2000-01-01', DATE'2000-12-31')"
    return f"""named_struct(
        'date', {date},
        'years', if({classify_day(date)} = 2, {_LEAP_YEARS}, {_YEARS}),
        'radix', if({classify_day(date)} = 2, 7, 50),
        'days', filter({calendar}, peer -> {classify_day("peer")} = {classify_day(date)}))"""


_EMAIL = PiiFormat(
    "email",
    r"[\p{L}\d_][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
    parsed=f"""transform(split(substring_index(value, '@', 1), ''), sign -> named_struct(
        'sign', sign,
        'alphabet', coalesce(get(filter({_ALPHABETS_SQL}, a -> contains(a, lower(sign))), 0), sign)
    ))""",
    valid="true",
    plain="transform(parsed, c -> greatest(instr(c.alphabet, lower(c.sign)) - 1, 0))",
    radices="transform(parsed, c -> length(c.alphabet))",
    written="""array_join(zip_with(parsed, cipher, (c, d) ->
        substr(if(c.sign = lower(c.sign), c.alphabet, upper(c.alphabet)), d + 1, 1)), '')
        || '@' || substring_index(value, '@', -1)""",
)
_IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    parsed=_EXTRACT_DIGITS_SQL,
    valid=f"substr(value, 3, 2) = {_iban_check_digits('value')}",
    plain="slice(parsed, 3, 34)",
    radices=_DECIMAL_RADICES_SQL,
    written=_bind_variable(
        "moved",
        _replace_matches("value", "[0-9]", "array(0, 0) || cipher"),
        f"overlay(moved PLACING {_iban_check_digits('moved')} FROM 3)",
    ),
)
_CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    parsed=_EXTRACT_DIGITS_SQL,
    valid=f"element_at(parsed, -1) = {_luhn_check_digit('slice(parsed, 1, size(parsed) - 1)')}",
    plain="slice(parsed, 2, size(parsed) - 2)",
    radices=_DECIMAL_RADICES_SQL,
    written=_bind_variable(
        "moved",
        "array_prepend(cipher, parsed[0])",
        _replace_matches(
            "value", "[0-9]", f"array_append(moved, {_luhn_check_digit('moved')})"
        ),
    ),
)
_SSN = PiiFormat(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    parsed=_EXTRACT_NUMBERS_SQL,
    valid="array_min(parsed) > 0 AND parsed[0] < 900 AND parsed[0] != 666",
    plain="array(parsed[0] - if(parsed[0] > 666, 2, 1), parsed[1] - 1, parsed[2] - 1)",
    radices="array(898, 99, 9999)",
    written="""format_string('%03d-%02d-%04d',
        cipher[0] + if(cipher[0] < 665, 1, 2), cipher[1] + 1, cipher[2] + 1)""",
)
_IPV4 = PiiFormat(
    "ipv4",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    parsed="""transform(split(value, '[.]'), octet -> named_struct(
        'number', int(octet),
        'width', length(octet),
        'least', CASE WHEN int(octet) > 99 THEN 100 WHEN int(octet) > 9 THEN 10 ELSE 0 END))""",
    valid="array_max(parsed.number) < 256",
    plain="transform(parsed, o -> o.number - o.least)",
    radices="transform(parsed, o -> CASE o.least WHEN 100 THEN 156 WHEN 10 THEN 90 ELSE 10 END)",
    written="array_join(zip_with(parsed, cipher, (o, d) -> lpad(o.least + d, o.width, '0')), '.')",
)
# Order matters: a value uses the first format that both matches and validates it.
FORMATS = (
    _EMAIL,
    _IBAN,
    _CARD,
    _SSN,
    _IPV4,
    _build_phone_format(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}", "size(parsed) - 10"
    ),
    _build_phone_format(r"\+1(?: ?\d{3}){2} ?\d{4}", "1"),
    _build_phone_format(r"\+[2-9](?:[ .()-]{0,2}\d){7,14}", "2"),
    _build_date_format(r"\d{4}(?:-\d\d-|/\d\d/)\d\d", "ymd"),
    _build_date_format(r"\d\d?/\d\d?/\d{4}", "mdy"),
    _build_date_format(r"\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)\d{4}", "dmy"),
    _build_date_format(rf"(?:\d\d? (?:{_MONTHS})|(?:{_MONTHS}) \d\d?,?) \d{{4}}", "dy"),
)
KINDS = frozenset(format_.kind for format_ in FORMATS)


def pseudonymise(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms and list each value's type in ``replaced``.

    Matches that fail validation, such as a card number with a wrong check digit, are unchanged.
    A card's first digit, a phone number's country prefix and an email's domain are preserved. A
    null text stays null with no replacements. All rows and other columns are kept, with no shuffle.

    Anyone with ``key``, or its digest from the query plan, can ``restore`` the values.
    """
    return _permute_pii(docs, key, kinds, direction=1)


def restore(docs: DataFrame, key: str, kinds: Collection[str] = KINDS) -> DataFrame:
    """Reverse ``pseudonymise``, given the same ``key`` and ``kinds``. Row handling is identical.

    Values are restored exactly, except that a date's day or month may gain or lose a leading
    zero. A wrong key produces different valid values without raising an error.
    """
    return _permute_pii(docs, key, kinds, direction=-1)


def _permute_pii(
    docs: DataFrame, key: str, kinds: Collection[str], direction: int
) -> DataFrame:
    if not key or not kinds or not KINDS.issuperset(kinds):
        raise ValueError(f"pass a key and some of the kinds {sorted(KINDS)}")
    formats = [format_ for format_ in FORMATS if format_.kind in kinds]
    alternation = "|".join(format_.pattern for format_ in formats)
    pattern = rf"(?<![0-9A-Za-z])(?:{alternation})(?:(?![0-9A-Za-z])|(?=T\d\d:))"

    secret = hashlib.sha256(key.encode()).hexdigest()
    format_exprs = ", ".join(
        _try_permute_value(format_, secret, direction) for format_ in formats
    )
    unchanged_value = "named_struct('kind', string(null), 'written', value)"
    matches = f"regexp_extract_all(text, r'{pattern}', 0)"
    rewritten_text = _bind_variable(
        "outcomes",
        f"transform({matches}, value -> coalesce({format_exprs}, {unchanged_value}))",
        f"""named_struct(
            'text', if(size(outcomes) = 0, text, {_replace_matches("text", pattern, "outcomes.written")}),
            'replaced', array_compact(outcomes.kind))""",
    )
    unchanged_text = (
        "named_struct('text', text, 'replaced', cast(array() AS array<string>))"
    )
    return with_struct_fields(
        docs, F.expr(f"if(text RLIKE '[0-9@]', {rewritten_text}, {unchanged_text})")
    )


def _try_permute_value(format_: PiiFormat, secret: str, direction: int) -> str:
    """Build SQL for the type and replacement of ``value``, or null if invalid for this format."""
    ciphertext = _bind_variable(
        "radices",
        format_.radices,
        _feistel_permute(f"{secret}/{format_.kind}", direction),
    )
    replacement = _bind_variable(
        "plain", format_.plain, _bind_variable("cipher", ciphertext, format_.written)
    )
    result = f"named_struct('kind', '{format_.kind}', 'written', {replacement})"
    result_if_valid = _bind_variable(
        "parsed", format_.parsed, f"if({format_.valid}, {result}, null)"
    )
    return f"if(value RLIKE r'^(?:{format_.pattern})$', {result_if_valid}, null)"


def _feistel_permute(secret: str, direction: int) -> str:
    """Build SQL that applies a keyed Feistel network to ``plain``.

    Rounds alternate between the odd- and even-indexed digits, shifting one half by a hash of the
    other. A ``direction`` of 1 encrypts; -1 decrypts by undoing the rounds in reverse order.
    """
    first_round, last_round = (1, _FEISTEL_ROUNDS)[::direction]
    other_half = "array_join(filter(state, (d, i) -> i % 2 != turn % 2), ',')"
    digest = f"sha2(format_string('{secret}/%d/%d/%d/%s;', size(state), turn, i, others), 256)"
    shift = f"bigint(conv(left({digest}, 14), 16, 10))"
    shifted = f"int(pmod(d + {direction} * {shift}, radices[i]))"
    round_expr = _bind_variable(
        "others",
        other_half,
        f"transform(state, (d, i) -> if(i % 2 = turn % 2, {shifted}, d))",
    )
    return f"aggregate(sequence({first_round}, {last_round}), plain, (state, turn) -> {round_expr})"
