"""Record types of the customer-document model and binding of tables to them.

Field names and field order are part of the stored format, so they are fixed
here once and used everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

S = T.StringType()

CUSTOMER = T.StructType(
    [T.StructField("customerId", S), T.StructField("forename", S), T.StructField("surname", S)]
)

# Accounts as they arrive: every value is text.
ACCOUNT_TEXT = T.StructType(
    [T.StructField("customerId", S), T.StructField("accountId", S), T.StructField("balance", S)]
)

ACCOUNT = T.StructType(
    [
        T.StructField("customerId", S),
        T.StructField("accountId", S),
        T.StructField("balance", T.LongType()),
    ]
)

CUSTOMER_ACCOUNTS = T.StructType(
    CUSTOMER.fields
    + [
        T.StructField("accounts", T.ArrayType(ACCOUNT)),
        T.StructField("numberAccounts", T.DecimalType(38, 0)),
        T.StructField("totalBalance", T.LongType()),
        T.StructField("averageBalance", T.DoubleType()),
    ]
)

ADDRESS_TEXT = T.StructType(
    [T.StructField("addressId", S), T.StructField("customerId", S), T.StructField("address", S)]
)

ADDRESS = T.StructType(
    ADDRESS_TEXT.fields
    + [
        T.StructField("number", T.IntegerType()),
        T.StructField("road", S),
        T.StructField("city", S),
        T.StructField("country", S),
    ]
)

CUSTOMER_DOCUMENT = T.StructType(
    CUSTOMER.fields
    + [
        T.StructField("accounts", T.ArrayType(ACCOUNT)),
        T.StructField("address", T.ArrayType(ADDRESS)),
    ]
)

SCORED_DOCUMENT = T.StructType(
    CUSTOMER_DOCUMENT.fields + [T.StructField("linkToBVI", T.BooleanType())]
)

FULL_NAME = T.StructType([T.StructField("firstName", S), T.StructField("surname", S)])

CUSTOMER_MODEL = T.StructType(CUSTOMER.fields + [T.StructField("fullname", FULL_NAME)])

ACCOUNT_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("customerId", S),
        T.StructField("accountId", S),
        T.StructField("balance", S),
        T.StructField("op", S),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

ADDRESS_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("addressId", S),
        T.StructField("customerId", S),
        T.StructField("address", S),
        T.StructField("arrival_time", T.TimestampType()),
    ]
)

# A person as an outside source lists them, without a customer id.
PARTY = T.StructType(
    [T.StructField("partyId", T.LongType()), T.StructField("fullName", S), T.StructField("address", S)]
)

WATCHLIST = T.StructType(
    [
        T.StructField("country", S),
        T.StructField("tier", S),
        T.StructField("listed_on", T.TimestampType()),
    ]
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column, or a column cannot take the declared type."""


def conform(df: DataFrame, schema: T.StructType, add_missing: bool = False) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name.

    Columns are matched by name (never by position), returned in the declared
    order and cast to the declared type; columns not in the schema are dropped.
    A missing declared column raises :class:`SchemaMismatch`, unless
    ``add_missing`` is set, in which case it is added as a typed NULL.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing and not add_missing:
        raise SchemaMismatch(
            f"missing declared column(s) {missing}; table has {df.columns}"
        )
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[src].dataType == f.dataType:
            cols.append(F.col(f"`{src}`").alias(f.name))
        else:
            cols.append(bound(F.col(f"`{src}`"), df.schema[src].dataType, f.dataType, f.name).alias(f.name))
    return df.select(*cols)


def bound(value: Column, have: T.DataType, want: T.DataType, name: str) -> Column:
    """``value`` as ``want``, with the fields of nested records bound by name too."""
    if isinstance(have, T.ArrayType) and isinstance(want, T.ArrayType):
        return F.transform(value, lambda x: bound(x, have.elementType, want.elementType, name))
    if isinstance(have, T.StructType) and isinstance(want, T.StructType):
        present = {f.name.lower(): f for f in have.fields}
        if missing := [f.name for f in want.fields if f.name.lower() not in present]:
            raise SchemaMismatch(f"missing declared field(s) {missing} in {name}")
        fields = [(f, present[f.name.lower()]) for f in want.fields]
        record = F.struct(*[bound(value[h.name], h.dataType, f.dataType, f"{name}.{f.name}").alias(f.name) for f, h in fields])
        return F.when(value.isNotNull(), record)
    return value.cast(want)


def same_shape(a: T.DataType, b: T.DataType) -> bool:
    """Compare two types by names, order and kinds, ignoring nullability."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return len(a.fields) == len(b.fields) and all(
            x.name == y.name and same_shape(x.dataType, y.dataType)
            for x, y in zip(a.fields, b.fields)
        )
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return same_shape(a.elementType, b.elementType)
    return a == b
