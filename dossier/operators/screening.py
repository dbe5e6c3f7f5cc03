"""Screening documents against countries.

A document is flagged when any element of its address array has a country
matching a screened name (see :mod:`dossier.functions.countries`). The test
reads only ``address.country`` from the nested array, so a Parquet scan of
stored documents prunes every other nested field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dossier.functions.countries import SCREENED_COUNTRY, country_key

TIER_RANK = {"high": 3, "medium": 2, "low": 1}
# A watchlist larger than this is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 100_000


def _keys(targets) -> list:
    return [country_key(F.lit(t)) for t in ([targets] if isinstance(targets, str) else targets)]


def flag_any(
    docs: DataFrame,
    array: str = "address",
    field: str = "country",
    targets=SCREENED_COUNTRY,
    name: str = "linkToBVI",
) -> DataFrame:
    """Append boolean ``name``: does any ``array`` element's ``field`` match a target?

    Never NULL: false for ``[]``, for a NULL array and for NULL countries.
    """
    keys = _keys(targets)
    hit = F.exists(F.col(f"{array}.{field}"), lambda c: country_key(c).isin(*keys))
    return docs.withColumn(name, F.coalesce(hit, F.lit(False)))


def flagged(df: DataFrame, name: str = "linkToBVI") -> DataFrame:
    """The rows whose flag is true."""
    return df.where(F.col(name))


def count_flagged(df: DataFrame, name: str = "linkToBVI", alias: str = "flagged") -> DataFrame:
    """One row holding the number of flagged rows (0 when none)."""
    return df.where(F.col(name)).agg(F.count(F.lit(1)).alias(alias))


def matching_ids(
    docs: DataFrame, array: str = "address", field: str = "country",
    id_field: str = "addressId", targets=SCREENED_COUNTRY, name: str = "matchingAddressIds",
) -> DataFrame:
    """Append the ids of the array elements that match, in array order."""
    keys = _keys(targets)
    hits = F.filter(F.col(array), lambda a: F.coalesce(country_key(a[field]).isin(*keys), F.lit(False)))
    return docs.withColumn(name, F.transform(hits, lambda a: a[id_field]))


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def watchlist_hits(addresses: DataFrame, watchlist: DataFrame, country: str = "country") -> DataFrame:
    """Pair parsed address rows with the watchlist entries their country matches.

    Adds ``watchCountry`` and the watchlist's other columns. The watchlist is broadcast when its
    size is checked to be small, so the address table is not shuffled.
    """
    wl = watchlist.select(
        country_key(F.col("country")).alias("__wkey"),
        F.col("country").alias("watchCountry"),
        *[c for c in watchlist.columns if c != "country"],
    )
    wl = sized_broadcast(wl)
    return addresses.join(wl, country_key(F.col(country)) == F.col("__wkey"), "inner").drop("__wkey")


def tier_rank(tier) -> "F.Column":
    t = F.col(tier) if isinstance(tier, str) else tier
    expr = F.lit(None).cast("int")
    for name, rank in TIER_RANK.items():
        expr = F.when(F.lower(t) == name, F.lit(rank)).otherwise(expr)
    return expr


def rank_tier(rank) -> "F.Column":
    r = F.col(rank) if isinstance(rank, str) else rank
    expr = F.lit(None).cast("string")
    for name, value in TIER_RANK.items():
        expr = F.when(r == value, F.lit(name)).otherwise(expr)
    return expr
