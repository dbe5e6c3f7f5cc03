"""Case-insensitive country matching.

Two names match when they have the same length and each pair of characters
is equal, equal after upper-casing, or equal after lower-casing those upper
cases: the JVM's ``equalsIgnoreCase``. Folding a name with :func:`country_key`
and comparing the keys gives the same answer: lower-casing covers the ordinary
letters, and three letters whose case pairs leave ASCII are mapped first.
Nothing is trimmed, so a trailing space makes a different country.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Letters that equal an ASCII letter under the per-character rule but not
# under plain lower-casing: dotted capital I, dotless small i, long s.
FOLD_FROM = "İıſ"
FOLD_TO = "iis"

SCREENED_COUNTRY = "British Virgin Islands"


def country_key(country) -> Column:
    """The folded form of a country name; NULL stays NULL."""
    c = F.col(country) if isinstance(country, str) else country
    return F.lower(F.translate(c, FOLD_FROM, FOLD_TO))


def country_matches(country, target: str) -> Column:
    """True when ``country`` matches ``target``; false (never NULL) for NULL."""
    return F.coalesce(country_key(country) == country_key(F.lit(target)), F.lit(False))
