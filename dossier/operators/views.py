"""Previews of a table for people to read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in ``order_by`` order (ascending, NULLs first) when given.

    With an order the rows are fixed and the plan is a top-n per partition
    (no global sort); without one, any ``n`` rows.
    """
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)


def show_preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> None:
    """Print :func:`preview` with nothing shortened."""
    preview(df, n, order_by).show(n, truncate=False)
