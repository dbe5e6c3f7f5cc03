"""Headed CSV files read as all-text columns bound by header name.

Passing a schema to Spark's CSV reader binds columns by position and would
silently mislabel a file whose columns come in another order, so the reader
takes every value as text by header and then selects the declared columns by
name. Quoted values may hold commas, quotes and surrounding spaces; an empty
unquoted field is NULL and ``""`` is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from dossier import schemas

# Options shared by the reader and the writer so that any text survives a
# round trip: RFC 4180 quoting (a quote inside a value is doubled), no
# trimming, NULL as an empty field and the empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    multiline: bool = False,
) -> DataFrame:
    """Read headed CSV as text and bind it to ``schema`` by column name.

    ``multiline`` allows quoted values that span lines (at the price of one
    task per file). Declared non-text fields are cast from the text.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the reader tells them apart only when its NULL marker is not "", so it
    # gets a NUL character, which text fields do not hold.
    reader = reader.option("enforceSchema", "false").option("nullValue", "\u0000").option("emptyValue", "")
    if multiline:
        reader = reader.option("multiLine", "true")
    return schemas.conform(reader.csv(path), schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV that :func:`read_csv` reads back value for value."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


# ------------------------------------------------------------ deliveries that may be damaged

REJECTED = "rejectedLine"


def read_csv_lines(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Headed CSV as text, with every line that has too many or too few fields as it was written.

    A good line has as many fields as the header; its declared columns are
    bound by name, an empty field is NULL, and ``rejectedLine`` is NULL. Any other line
    has its whole text in ``rejectedLine`` and NULL in all other columns. Fields are
    separated by commas outside quotes, spaces stay, and every line is a record of its own. Lines of white
    space only are skipped. All files have a header with the same columns in one order.
    """
    options = {
        "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxColumns": "1000000",
    }
    names = spark.read.options(**options).csv(path).columns
    fields = T.StructType([T.StructField(n, T.StringType()) for n in [*names, REJECTED]])
    # Spark counts a line's fields only if it reads all of them.
    reader = spark.read.options(**options).option("columnPruning", "false").option("columnNameOfCorruptRecord", REJECTED)
    lines = reader.schema(fields).csv(path)
    good = F.col(REJECTED).isNull()
    rows = schemas.conform(lines, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields] + [fields[REJECTED]]))
    return rows.select(*[F.when(good, F.nullif(F.col(f.name), F.lit(""))).cast(f.dataType).alias(f.name) for f in schema.fields], REJECTED)


def take_in_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, out: str) -> None:
    """Store a delivered CSV file under ``out``: good rows in one part, rejected lines with their text in another.

    The delivery is read once. See :func:`good_rows` and :func:`quarantine`.
    """
    lines = read_csv_lines(spark, path, schema)
    lines.withColumn("rejected", F.col(REJECTED).isNotNull()).write.mode("overwrite").partitionBy("rejected").parquet(out)


def _taken_in(spark: SparkSession, schema: T.StructType, out: str, rejected: bool) -> DataFrame:
    fields = [*schema.fields, T.StructField(REJECTED, T.StringType()), T.StructField("rejected", T.BooleanType())]
    return spark.read.schema(T.StructType(fields)).parquet(out).where(F.col("rejected") == rejected)


def good_rows(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    """The rows of a delivery that :func:`take_in_csv` stored."""
    return _taken_in(spark, schema, out, False).select(*schema.fieldNames())


def quarantine(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    """The lines that :func:`take_in_csv` set aside, as ``rejectedLine``."""
    return _taken_in(spark, schema, out, True).select(REJECTED)
