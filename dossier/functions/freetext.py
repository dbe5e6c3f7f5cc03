"""Lenient parsing of free-form addresses.

Where the strict grammar wants ``<int>, <road>, <city>, <country>`` with
exactly ``", "`` between parts, real addresses come as ``109 Borough High
Street, London, England``, ``12B Elm St,Leeds , UK``, with a ``Flat 2`` part
or a trailing postcode. This parser splits at every comma, trims the parts
and drops empty ones; drops sub-premise parts (flat, apartment, unit, suite,
floor, room) and a trailing part holding a digit (a postcode); reads the
house number from a first part that is a number (``12``, ``12B``) or starts
with one (``109 Borough High Street``); then takes the first remaining part
as road, the last as country and the one before it as city.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SUB_PREMISE = r"(?i)^(flat|apt\.?|apartment|unit|suite|floor|room)\b.*"
NUMBER_ONLY = r"^([0-9]+)\s*[A-Za-z]?\z"
NUMBER_AND_ROAD = r"^([0-9]+)[A-Za-z]?\s+(.+)\z"


def free_text_address(address) -> Column:
    """``struct(number int, road, city, country)`` from free-form text; NULL parts when absent."""
    a = F.col(address) if isinstance(address, str) else address
    parts = F.filter(F.transform(F.split(a, ","), lambda t: F.trim(t)), lambda t: t != "")
    parts = F.filter(parts, lambda t: ~t.rlike(SUB_PREMISE))
    last = F.try_element_at(parts, F.lit(-1))
    parts = F.when(
        (F.size(parts) >= 3) & last.rlike("[0-9]") & ~F.get(parts, 0).eqNullSafe(last),
        F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(1))),
    ).otherwise(parts)
    head = F.get(parts, 0)
    rest = F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1)))
    body = (
        F.when(head.rlike(NUMBER_ONLY), rest)
        .when(head.rlike(NUMBER_AND_ROAD), F.concat(F.array(F.regexp_extract(head, NUMBER_AND_ROAD, 2)), rest))
        .otherwise(parts)
    )
    number = (
        F.when(head.rlike(NUMBER_ONLY), F.regexp_extract(head, NUMBER_ONLY, 1))
        .when(head.rlike(NUMBER_AND_ROAD), F.regexp_extract(head, NUMBER_AND_ROAD, 1))
    ).try_cast("int")
    n = F.size(body)
    return F.struct(
        number.alias("number"),
        F.when(n >= 1, F.get(body, 0)).alias("road"),
        F.when(n >= 3, F.try_element_at(body, F.lit(-2))).alias("city"),
        F.when(n >= 2, F.try_element_at(body, F.lit(-1))).alias("country"),
    )
