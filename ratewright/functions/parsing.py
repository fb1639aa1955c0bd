"""Strict parsing of numeric strings. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

# An optional sign and ASCII digits, with no whitespace. Decimals may have a fractional part.
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input.

    Integers must fit the target type and have no decimal point, so ``3.5`` and ``4.0`` both fail.
    A decimal's integer part must fit in 64 bits. Unlike a cast, this rejects surrounding
    whitespace, exponents and ``NaN``.
    """
    if isinstance(data_type, IntegralType):
        is_valid = text.rlike(_INTEGER_PATTERN)
    elif isinstance(data_type, FractionalType):
        integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
        is_valid = text.rlike(_DECIMAL_PATTERN) & integer_part.isNotNull()
    else:
        raise TypeError(f"{data_type.simpleString()} is not a numeric type")
    return F.when(is_valid, text.try_cast(data_type))
