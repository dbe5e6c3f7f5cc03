"""The structured address grammar ``<number>, <road>, <city>, <country>``.

An address is split at every ``", "`` (comma and exactly one space) and
trailing empty tokens are dropped, the way a JVM ``String.split`` does; no
token is trimmed. It is valid when at least four tokens remain and token 0 is
an optional sign and ASCII digits that fit a signed 32-bit integer. Tokens 1,
2 and 3 are road, city and country; later tokens are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SEPARATOR = ", "
# Token 0 must be an optional sign followed by ASCII digits, nothing else.
HOUSE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"
PARSED_FIELDS = ("number", "road", "city", "country")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def address_tokens(address) -> Column:
    """Split on ``", "`` keeping inner empty tokens and dropping trailing ones.

    Text without a separator gives a one-element array (``""`` gives
    ``[""]``); text made only of separators gives ``[]``. NULL gives NULL.
    """
    a = _col(address)
    return (
        F.when(a.rlike(r"^(, )+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(a, r"(, )+\z", ""), SEPARATOR, -1))
    )


def house_number(token) -> Column:
    """Token 0 read as a 32-bit integer; NULL unless it matches the grammar."""
    t = _col(token)
    return F.when(t.rlike(HOUSE_NUMBER_PATTERN), t.try_cast("int"))


def parsed_address(address) -> Column:
    """A struct ``(number, road, city, country, valid)`` for one address.

    ``valid`` is never NULL. The four parsed fields are all NULL when the
    address is NULL or invalid, so a bad row never yields partial values.

    The tokens and the number are elements of arrays of one, whose functions take them as
    variables: otherwise Spark splits the text anew for every use of a token.
    """

    def numbered(tokens: Column) -> Column:
        number = F.when(F.size(tokens) >= 4, house_number(F.get(tokens, 0)))
        return F.struct(tokens.alias("tokens"), number.alias("number"))

    def record(part: Column) -> Column:
        valid = part["number"].isNotNull()
        places = [F.when(valid, F.get(part["tokens"], i)).alias(name) for i, name in enumerate(PARSED_FIELDS) if i]
        return F.struct(part["number"].alias("number"), *places, valid.alias("valid"))

    return F.transform(F.transform(F.array(address_tokens(address)), numbered), record)[0]
