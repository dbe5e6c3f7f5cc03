"""Nesting child records under parent records.

A parent record is a whole row of the parent table, not just its key: rows
that are equal in every column (NULLs equal) are one record, and records that
share a key but differ elsewhere stay separate, each holding all of the key's
children. When a record occurs k times, the children it gathers can either be
repeated k times (``per_copy=True``, as a join of every parent row with its
children followed by grouping on the whole record gives) or appear once.

Plan shape. Children are grouped by key first, with partial aggregation on the
map side, so a key that owns a large share of the child rows is reduced to one
partial array per input partition before the shuffle; parents are reduced to
distinct records with a copy count. The two sides then meet in one equi-join
in which each key occurs about once on either side, so no join partition is
skewed. The child rows of one key still end up in one output row: that is the
definition of a nested document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

COPIES = "__copies"
SPREAD = "__spread"


def distinct_records(df: DataFrame, key: str | None = None, copies: str = COPIES) -> DataFrame:
    """One row per distinct record, with the number of copies in ``copies``.

    With ``key``, rows are hash-partitioned by that column first: grouping on
    the whole record then needs no further shuffle, and a join on ``key``
    reuses the partitioning, so the records cross the network once instead of
    twice. (Repeated records are rare, so skipping the map-side combine costs
    little.)
    """
    src = df.repartition(F.col(f"`{key}`")) if key else df
    return src.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(copies))


def with_spread_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with ``SPREAD``: the key, or a hash of the whole record where the key is NULL.

    Records without a key match no child. Partitioned by this column they lie
    in all partitions, and not together in that of NULL.
    """
    if SPREAD in df.columns:
        return df
    instead = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).try_cast(df.schema[key].dataType)
    return df.withColumn(SPREAD, F.coalesce(F.col(key), instead))


def join_by_spread_key(records: DataFrame, grouped: DataFrame, key: str) -> DataFrame:
    """Every record of :func:`with_spread_key` with the row of ``grouped`` that has its key, if any."""
    on = (F.col(SPREAD) == F.col("__child")) & F.col(key).isNotNull()
    return records.join(grouped.withColumnRenamed(key, "__child"), on, "left").drop("__child")


def group_children(
    children: DataFrame,
    key: str,
    name: str,
    fields: list[str] | None = None,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per non-NULL key: the array ``name`` of child structs, plus aggregate ``measures``.

    A NULL key matches no parent, so its rows are dropped before the shuffle.
    """
    fields = fields or children.columns
    aggs = [F.collect_list(F.struct(*[F.col(f) for f in fields])).alias(name)]
    aggs += [m.alias(n) for n, m in (measures or {}).items()]
    return children.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def nest(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    fields: list[str] | None = None,
    per_copy: bool = True,
    distinct_parents: bool = False,
    measures: Mapping[str, Column] | None = None,
    keep_spread: bool = False,
) -> DataFrame:
    """One row per distinct parent record with its children in array ``name``.

    The array holds the child structs (``fields``, default all child columns)
    whose key equals the record's key exactly; NULL keys match nothing. It is
    sorted ascending by the struct fields in order and is ``[]``, never NULL,
    when there are none. With ``per_copy`` a record present k times gets every
    child k times, and additive ``measures`` (counts and sums over the
    children, named by output column) are multiplied by k. With
    ``distinct_parents`` the parent rows are taken as distinct already, which
    skips grouping them (use it when they carry arrays). ``keep_spread`` keeps
    the column ``SPREAD``, by which the result is partitioned, so that a second
    nesting doesn't shuffle it again.
    """
    fields = fields or children.columns
    measures = dict(measures or {})
    grouped = group_children(children, key, name, fields, measures)
    parent_cols = [c for c in parents.columns if c != SPREAD]
    base = with_spread_key(parents, key)
    base = base.withColumn(COPIES, F.lit(1).cast("long")) if distinct_parents else distinct_records(base, SPREAD)
    joined = join_by_spread_key(base, grouped, key)
    elem = grouped.schema[name].dataType
    arr = F.coalesce(F.sort_array(F.col(name)), F.array().cast(elem))
    if per_copy and not distinct_parents:
        copies = F.col(COPIES)
        arr = F.when(copies > 1, F.sort_array(F.flatten(F.array_repeat(arr, copies.cast("int"))))).otherwise(arr)
        scaled = {n: F.coalesce(F.col(n), F.lit(0)) * copies for n in measures}
    else:
        scaled = {n: F.coalesce(F.col(n), F.lit(0)) for n in measures}
    cols = [F.col(f"`{c}`") for c in parent_cols + [SPREAD] * keep_spread]
    return joined.select(*cols, arr.alias(name), *[v.alias(n) for n, v in scaled.items()])


def pair(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    name: str,
    fields: list[str] | None = None,
) -> DataFrame:
    """Left outer pairing: each parent row with each matching child as one struct.

    A parent row without a match gets one row whose ``name`` is a NULL struct
    (not a struct of NULLs): the struct is built before the join. The plan is
    an inner join (which adaptive execution can split when one key owns many
    children) plus an anti join for the unmatched parents, instead of a left
    outer join whose skewed child side could not be split.
    """
    fields = fields or children.columns
    packed = children.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), F.struct(*[F.col(f) for f in fields]).alias(name)
    )
    matched = parents.join(packed, parents[key] == packed["__k"], "inner").drop("__k")
    unmatched = parents.join(packed.select("__k").distinct(), parents[key] == F.col("__k"), "left_anti")
    unmatched = unmatched.withColumn(name, F.lit(None).cast(packed.schema[name].dataType))
    return matched.select(*parents.columns, name).unionByName(unmatched.select(*parents.columns, name))


def child_statistics(
    df: DataFrame, count_col: str, total_col: str,
    number: str = "numberAccounts", total: str = "totalBalance", average: str = "averageBalance",
) -> DataFrame:
    """Count, exact total and average from a child count and an integer total.

    The count is ``decimal(38,0)``, the total a ``bigint`` and the average the
    exact total divided by the count as a double; all three are 0 (0.0) when
    there are no children. Integer overflow raises rather than wrapping.
    """
    n = F.col(count_col)
    t = F.col(total_col)
    keep = [c for c in df.columns if c not in (count_col, total_col)]
    return df.select(
        *keep,
        n.cast("decimal(38,0)").alias(number),
        t.cast("long").alias(total),
        F.when(n > 0, t.cast("double") / n.cast("double")).otherwise(F.lit(0.0)).alias(average),
    )


def embed(df: DataFrame, name: str, fields: Mapping[str, str]) -> DataFrame:
    """Append struct column ``name`` built from flat columns, keeping them.

    ``fields`` maps each struct field to its source column, in order, e.g.
    ``{"firstName": "forename", "surname": "surname"}``. The struct itself is
    never NULL; a field is NULL when its column is.
    """
    return df.withColumn(name, F.struct(*[F.col(f"`{src}`").alias(dst) for dst, src in fields.items()]))
