"""Address tables: parsing, validation, widening and token views.

Parsing is one narrow ``select`` with no shuffle. In ``"fail"`` mode the
operator checks eagerly that every row parses and raises with an offending
row; the check reads only the address column. (An error raised inside a
projected column would not do: Catalyst drops columns a query does not use.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from dossier import schemas
from dossier.functions.addresses import PARSED_FIELDS, address_tokens, parsed_address


class InvalidRows(ValueError):
    """A table holds a row that breaks its grammar."""


def with_parsed_fields(df: DataFrame, column: str = "address") -> DataFrame:
    """Append ``number, road, city, country, valid``; invalid rows get four NULLs.

    The record is parsed into an array of one, which is then laid out in columns:
    otherwise Spark copies the whole parser into every use of a field.
    """
    names = [*PARSED_FIELDS, "valid"]
    rows = df.select(*[F.col(f"`{c}`") for c in df.columns], F.inline(F.array(parsed_address(F.col(column)))).alias(*[f"__{n}" for n in names]))
    return rows.select(*[F.col(f"`{c}`") for c in df.columns if c not in names], *[F.col(f"__{n}").alias(n) for n in names])


def first_offending(df: DataFrame, bad) -> dict | None:
    """One row of ``df`` for which ``bad`` holds, or None.

    One aggregation job over the whole table (each task keeps the first
    offending row it meets), rather than a growing series of ``limit`` jobs.
    """
    row = df.where(bad).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in df.columns]), ignorenulls=True).alias("r"))
    found = row.first().r
    return found.asDict() if found is not None else None


def first_invalid(df: DataFrame, column: str = "address") -> dict | None:
    """An address row that does not parse (NULL included), or None."""
    return first_offending(df, ~parsed_address(F.col(column))["valid"])


def require_valid(df: DataFrame, column: str = "address") -> None:
    """Raise :class:`InvalidRows` naming a row whose address does not parse."""
    bad = first_invalid(df, column)
    if bad is not None:
        raise InvalidRows(f"malformed address in row {bad}")


def parse_addresses(
    df: DataFrame, column: str = "address", on_invalid: str = "fail", key: str = "customerId"
) -> DataFrame:
    """Structure free-text addresses into ``number, road, city, country``.

    Keeps every input column and row. On a NULL or malformed address:

    - ``"fail"`` checks every row now (one narrow scan of the address column)
      and raises :class:`InvalidRows` before any output is computed;
    - ``"raise"`` fails the query that consumes the rows, without a separate
      scan: the ``key`` and ``country`` columns, of which every consumer reads
      one, raise on an invalid row, orphans and NULL keys included. A query that
      ends up reading no address at all (Catalyst drops an unused outer
      join) does not parse them and so does not fail;
    - ``"null"`` keeps the row with all four parsed fields NULL.
    """
    if on_invalid not in ("fail", "null", "raise"):
        raise ValueError("on_invalid must be 'fail', 'raise' or 'null'")
    if on_invalid == "fail":
        require_valid(df, column)
    out = with_parsed_fields(df, column)
    if on_invalid == "raise":
        bad = F.raise_error(F.concat(F.lit("malformed address: "), F.coalesce(F.col(column), F.lit("NULL"))))
        out = out.withColumns({c: F.when(F.col("valid"), F.col(c)).otherwise(bad) for c in (key, "country")})
    return out.drop("valid")


def parse_address_records(df: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Bind raw address rows to the parsed-address record and parse them."""
    return parse_addresses(schemas.conform(df, schemas.ADDRESS_TEXT), "address", on_invalid, "customerId")


def widen_addresses(df: DataFrame) -> DataFrame:
    """Bind raw address rows by name, adding the four parsed fields as NULL.

    The raw columns are required; only the parsed fields may be missing.
    """
    return schemas.conform(schemas.conform(df, schemas.ADDRESS_TEXT), schemas.ADDRESS, add_missing=True)


def invalid_addresses(df: DataFrame, column: str = "address") -> DataFrame:
    """The rows whose address is NULL or does not parse, as they are."""
    return df.where(~parsed_address(F.col(column))["valid"])


def tokens(df: DataFrame, column: str = "address", id_column: str = "addressId") -> DataFrame:
    """``id_column`` and the comma-space tokens of each address."""
    return df.select(F.col(id_column), address_tokens(F.col(column)).alias("tokens"))


def shifted_fields(df: DataFrame, column: str = "address") -> DataFrame:
    """Addresses with more than four tokens: the fourth is taken as the country."""
    t = address_tokens(F.col(column))
    return (
        df.select(*df.columns, t.alias("__t"))
        .where(F.size("__t") > 4)
        .select(
            *df.columns,
            F.size("__t").alias("tokenCount"),
            F.get(F.col("__t"), 3).alias("parsedCountry"),
            F.element_at(F.col("__t"), -1).alias("lastToken"),
        )
    )
