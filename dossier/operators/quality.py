"""Data-quality views: orphans, childless parents, duplicate keys, repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Child rows whose key is NULL or equals no parent key exactly.

    The anti join takes the parents' keys as they are, repeats included: Spark splits
    the rows of a hot child key only if neither side was aggregated for the join.
    """
    keys = parents.select(key).where(F.col(key).isNotNull())
    return children.join(keys, on=key, how="left_anti").select(*children.columns)


def key_presence(df: DataFrame, other: DataFrame, key: str, name: str) -> DataFrame:
    """Append boolean ``name``: does no ``other`` row carry the row's key? Never NULL."""
    keys = other.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__hit", F.lit(True))
    j = df.join(keys, key, "left")
    return j.withColumn(name, F.col("__hit").isNull()).drop("__hit").select(*df.columns, name)


def duplicate_keys(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Keys carried by two or more rows: ``rows`` and distinct value ``variants``.

    Two aggregation steps (per key and values, then per key) keep each step
    a partial aggregation, so a key with many rows is combined map-side.
    """
    per = df.where(F.col(key).isNotNull()).groupBy(key, *value_cols).agg(F.count(F.lit(1)).alias("__n"))
    out = per.groupBy(key).agg(F.sum("__n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"))
    return out.where(F.col("rows") >= 2)


def repeat_summary(df: DataFrame, name: str) -> DataFrame:
    """One row: the table's rows, distinct rows (NULLs equal) and repeated rows."""
    per = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return per.agg(
        F.lit(name).alias("tableName"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinctRows"),
    ).withColumn("repeatedRows", F.col("rows") - F.col("distinctRows"))


def problem_counts(df: DataFrame, key: str, parents: DataFrame | None, problems: dict[str, Column]) -> DataFrame:
    """``problem`` and ``rows``: missing keys, keys that no parent has, and rows for which each condition holds.

    Rows are counted per key first, so the table is read once and only counts
    meet the parents' keys. Without ``parents``, no key is unknown.
    """
    sums = {name: F.count_if(bad) for name, bad in problems.items()}
    per = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *[n.alias(name) for name, n in sums.items()])
    totals = {f"missing {key}": F.sum(F.when(F.col(key).isNull(), F.col("__n")))}
    if parents is not None:
        per = key_presence(per, parents, key, "__unknown")
        totals[f"unknown {key}"] = F.sum(F.when(F.col(key).isNotNull() & F.col("__unknown"), F.col("__n")))
    totals |= {name: F.sum(f"`{name}`") for name in problems}
    rows = [F.struct(F.lit(name).alias("problem"), F.coalesce(n, F.lit(0)).alias("rows")) for name, n in totals.items()]
    return per.agg(F.array(*rows).alias("found")).select(F.inline("found"))
