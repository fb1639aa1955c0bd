"""Pseudonyms are valid, format-preserving and one-to-one.

All personal data and keys in this file are synthetic.
"""

import datetime
import ipaddress
import re

import pytest

from ratewright.llm.pseudonyms import pseudonymise, restore
from ratewright.llm.tables import read_table
from tests.helpers import get_physical_plan, collect_sorted
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    chars = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in chars)) % 97 == 1


def layout(text):
    return [
        (char.isdigit(), char.isupper()) if char.isalnum() else char for char in text
    ]


VALUES = [
    ("card", "4111111111111111", passes_luhn),
    ("card", "5500-0000-0000-0004", passes_luhn),
    ("card", "3782 822463 10005", passes_luhn),
    ("iban", "DE89 3704 0044 0532 0130 00", passes_mod_97),
    ("iban", "GB82WEST12345698765432", passes_mod_97),
    ("ssn", "123-45-6789", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    ("ipv4", "192.0.2.45", ipaddress.ip_address),
    ("phone", "+1 (202) 555-0143", re.compile(r"\+1 ").match),
    ("phone", "+44 20 7946 0958", re.compile(r"\+44 ").match),
    ("date", "2020-02-29", datetime.date.fromisoformat),
    (
        "email",
        "Jo.Müller+7@mail.example.org",
        re.compile(r".*@mail\.example\.org").fullmatch,
    ),
]


def pseudonymise_texts(spark, texts, key="first key", **options):
    rows = collect_sorted(pseudonymise(make_documents(spark, texts), key, **options))
    return [(text, kinds) for _, text, kinds in rows]


def test_preserves_format_and_validity_for_each_pii_type(spark):
    texts = [f"É ({value}), and {value}." for _, value, _ in VALUES]
    results = zip(
        VALUES,
        pseudonymise_texts(spark, texts),
        pseudonymise_texts(spark, texts, "second key"),
    )
    for (kind, value, is_valid), (text, kinds), (second_key_text, _) in results:
        pseudonym = text[3 : 3 + len(value)]
        assert (text, kinds) == (f"É ({pseudonym}), and {pseudonym}.", [kind, kind])
        assert pseudonym != value and text != second_key_text
        assert layout(pseudonym) == layout(value) and is_valid(pseudonym)


def test_invalid_pii_and_edge_case_texts_are_unchanged(spark):
    texts = [
        "4111111111111112",
        "DE00 3704 0044 0532 0130 00",
        "666-45-6789",
        "1.2.3.256",
    ]
    texts += [
        "1.2.3.4.5",
        "2021-02-29",
        "1850-01-01",
        "x4111111111111111",
        "version 4.0",
        "a@b",
    ]
    texts += [None, "", "7" * 100_000, "a." * 50_000 + "@", "+2" + " 1" * 3]
    assert pseudonymise_texts(spark, texts) == [(text, []) for text in texts]


def test_pseudonyms_are_consistent_across_formats(spark):
    day = datetime.date(1987, 3, 25)
    formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    formats.append("%Y-%m-%dT00:00")
    phones = ["+1 (202) 555-0143", "202-555-0143", "202.555.0143", "+12025550143"]
    cards = ["4111111111111111", "4111 1111 1111 1111"]
    texts = [
        text
        for text, _ in pseudonymise_texts(
            spark, [*map(day.strftime, formats), *phones, *cards]
        )
    ]
    (mapped_date,) = {
        datetime.datetime.strptime(text, fmt).date()
        for text, fmt in zip(texts, formats)
    }
    digits = [re.sub(r"\D", "", text)[-10:] for text in texts[len(formats) :]]
    assert mapped_date != day and len(set(digits[:4])) == len(set(digits[4:])) == 1


def test_permutes_all_values_of_a_format(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    texts = [" ".join(addresses[start::8]) for start in range(8)]
    pseudonyms = " ".join(
        text for text, _ in pseudonymise_texts(spark, texts, kinds=["ipv4"])
    ).split()
    assert sorted(pseudonyms) == addresses
    assert sum(map(str.__eq__, pseudonyms, " ".join(texts).split())) < 10


def test_runs_in_jvm_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(make_documents(spark, ["192.0.2.45"]))
    result = pseudonymise(
        docs.selectExpr("*", "1 AS value", "2 AS parsed", "3 AS o"), "key"
    )
    assert preserves_conflicting_columns(result) and collect_sorted(
        result, "replaced"
    ) == [(["ipv4"],)]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    with pytest.raises(ValueError, match="kinds"):
        pseudonymise(docs, "key", kinds=["name"])


def test_day_first_dates_remain_unambiguous(spark):
    days = [
        datetime.date(1987, month, day)
        for month in range(1, 13)
        for day in range(13, 29)
    ]
    days += [datetime.date(year, 2, 29) for year in range(1904, 2100, 4)]
    results = pseudonymise_texts(
        spark, [f"{day:%d/%m/%Y} {day}" for day in days], kinds=["date"]
    )
    assert len({text for text, _ in results}) == len(days)
    for text, kinds in results:
        mapped_date = datetime.date.fromisoformat(text.split()[1])
        assert (text, kinds) == (
            f"{mapped_date:%d/%m/%Y} {mapped_date}",
            ["date", "date"],
        ) and mapped_date.day > 12


def test_restore_round_trips_with_same_key(spark, medium_dir):
    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(n) for n in range(0, 73_049, 397)
    ]
    texts = [f"{day} {day:%m/%d/%Y} {day:%d/%m/%Y} {day:%d.%m.%Y}" for day in days]
    texts += [None, "", "4111111111111112", *(value for _, value, _ in VALUES)]
    corpus = read_table(spark, medium_dir, "documents").select("doc_id", "text")
    docs = (
        make_documents(spark, texts)
        .union(corpus)
        .selectExpr("text", "text AS original")
    )
    pseudonymised = pseudonymise(docs, "first key").selectExpr("*", "text AS hidden")
    rows = restore(pseudonymised, "first key").collect()
    assert [row.text for row in rows] == [row.original for row in rows]
    assert sum(row.hidden != row.original for row in rows) > len(texts)
