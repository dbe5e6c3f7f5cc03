"""Balance text to a 64-bit integer.

A balance is valid when, after removing surrounding white space, it is an
optional ``+`` or ``-`` and one or more ASCII digits whose value fits a signed
64-bit integer; leading zeros are allowed. Decimals, exponents, separators,
words and out-of-range values are invalid and give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

BALANCE_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"


def parse_balance(text) -> Column:
    """The balance as ``bigint``, or NULL when the text is not a valid integer."""
    t = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(t, BALANCE_PATTERN, 1)
    return F.when(digits != F.lit(""), digits.try_cast("long"))


def required_balance(text) -> Column:
    """The balance as ``bigint``; a text that is not a valid integer fails the query."""
    t = F.col(text) if isinstance(text, str) else text
    bad = F.raise_error(F.concat(F.lit("invalid balance: "), F.coalesce(t, F.lit("NULL"))))
    return F.coalesce(parse_balance(t), bad.cast("long"))


def balance_is_valid(text) -> Column:
    """True when :func:`parse_balance` gives a value; never NULL."""
    return parse_balance(text).isNotNull()
