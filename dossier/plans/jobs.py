"""Path-to-path batch jobs and the chain that runs them in order.

1. ``customer_accounts_job``: customer and account records to the stored
   customer-accounts stage.
2. ``customer_documents_job``: address records and that stage to the stored
   customer-documents stage.
3. ``scoring_job``: stored documents to a preview and the flagged count.
4. ``customer_model_job``: customer records to stored rows with a ``fullname``
   struct.

Inputs are CSV files with a header or Parquet datasets; either way columns
bind to the declared records by name and every value is read as text. Stages
are Parquet, replace earlier output and are only read back once committed
(see :mod:`dossier.sources.stages`). Strict jobs validate their input before
writing anything: one bad balance or malformed address fails the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from dossier import schemas
from dossier.functions.balances import parse_balance
from dossier.operators.addresses import InvalidRows, first_offending, parse_address_records
from dossier.operators.nesting import embed
from dossier.operators.screening import flag_any
from dossier.operators.views import preview, show_preview
from dossier.plans.documents import customer_accounts, customer_documents, typed_accounts
from dossier.session import scratch_path
from dossier.sources import stages, tables
from dossier.sources.csv import read_csv


def read_records(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read CSV (by header) or Parquet records and bind them to ``schema`` by name."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "parquet":
        return schemas.conform(spark.read.parquet(path), schema)
    raise ValueError(f"unknown input format {fmt!r}")


def require_valid_balances(accounts_text: DataFrame) -> None:
    """Raise :class:`InvalidRows` naming an account row whose balance is not an integer."""
    bad = first_offending(accounts_text, parse_balance("balance").isNull())
    if bad is not None:
        raise InvalidRows(f"invalid balance in account row {bad}")


def customer_accounts_job(
    spark: SparkSession, customer_path: str, account_path: str, output_path: str,
    fmt: str = "parquet", single_file: bool = False,
) -> str:
    """Nest accounts under customers and store the customer-accounts stage."""
    customers = read_records(spark, customer_path, schemas.CUSTOMER, fmt)
    accounts_text = read_records(spark, account_path, schemas.ACCOUNT_TEXT, fmt)
    require_valid_balances(accounts_text)
    stages.write_stage(customer_accounts(customers, typed_accounts(accounts_text)), output_path, single_file)
    return output_path


def customer_documents_job(
    spark: SparkSession, address_path: str, accounts_stage: str, output_path: str,
    fmt: str = "parquet", single_file: bool = False,
) -> str:
    """Parse addresses, nest them beside the stored accounts and store the documents."""
    stage = stages.read_stage(spark, accounts_stage, schemas.CUSTOMER_ACCOUNTS)
    raw = read_records(spark, address_path, schemas.ADDRESS_TEXT, fmt)
    addresses = parse_address_records(raw, on_invalid="fail")
    stages.write_stage(customer_documents(stage, addresses), output_path, single_file)
    return output_path


@dataclass
class ScoringResult:
    scored: DataFrame
    """Every stored document with ``linkToBVI`` appended (lazy)."""
    preview: DataFrame
    """Up to ``preview_rows`` scored documents, in no set order (lazy)."""
    flagged: DataFrame
    """One row: ``customersLinkedToBVI`` (lazy)."""


def scoring_job(
    spark: SparkSession, documents_path: str, preview_rows: int = 1000, show: bool = True,
) -> ScoringResult:
    """Flag stored documents, show a preview untruncated and report the flagged count.

    Nothing is written. The count reads only ``address.country`` from storage
    and covers every document. The preview shows up to ``preview_rows``
    documents, each whole, those with the fewest accounts and addresses first;
    so the largest documents reach the driver only if there are no others.
    """
    docs = stages.read_stage(spark, documents_path, schemas.CUSTOMER_DOCUMENT)
    scored = flag_any(docs)
    shown = preview(scored.orderBy(F.size("accounts") + F.size("address")), preview_rows)
    if show:
        show_preview(shown, preview_rows)
    flagged = scored.where("linkToBVI").agg(F.count(F.lit(1)).alias("customersLinkedToBVI"))
    return ScoringResult(scored, shown, flagged)


def customer_model(customers: DataFrame) -> DataFrame:
    """Customer records with the ``fullname`` struct appended; rows kept as they are."""
    c = schemas.conform(customers, schemas.CUSTOMER)
    return embed(c, "fullname", {"firstName": "forename", "surname": "surname"})


def customer_model_job(
    spark: SparkSession, customer_path: str, output_path: str, fmt: str = "parquet",
    preview_rows: int = 20, show: bool = True,
) -> str:
    """Add ``fullname`` to customer records, show a preview and store them."""
    model = customer_model(read_records(spark, customer_path, schemas.CUSTOMER, fmt))
    if show:
        show_preview(model, preview_rows)
    stages.write_stage(model, output_path)
    return output_path


@dataclass
class ChainPaths:
    accounts: str
    documents: str


def chain_paths(root: str) -> ChainPaths:
    root = root.rstrip("/")
    return ChainPaths(f"{root}/customer_accounts", f"{root}/customer_documents")


def run_chain(
    spark: SparkSession, customer_path: str, account_path: str, address_path: str, root: str,
    fmt: str = "parquet", single_file: bool = False, show: bool = False,
) -> DataFrame:
    """Run jobs 1 to 3 in order under ``root``; return the flagged-count row.

    Every run rewrites both stages from the inputs, so a rerun after a stop
    (a stage missing, partly written or built from older inputs) leaves them
    exactly as a clean run would; job 2 refuses a stage without its commit
    marker rather than reading it as complete.
    """
    p = chain_paths(root)
    customer_accounts_job(spark, customer_path, account_path, p.accounts, fmt, single_file)
    customer_documents_job(spark, address_path, p.accounts, p.documents, fmt, single_file)
    return scoring_job(spark, p.documents, show=show).flagged


# ---------------------------------------------------------------- queries


def _paths(folder: str):
    return (tables.table_path(folder, "customer_data"), tables.table_path(folder, "account_data"),
            tables.table_path(folder, "address_data"))


def job_customer_accounts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer-accounts job into a fresh stage and read it back."""
    cust, acc, _ = _paths(folder)
    out = customer_accounts_job(spark, cust, acc, scratch_path(spark, "customer-accounts"))
    return stages.read_stage(spark, out, schemas.CUSTOMER_ACCOUNTS)


def job_customer_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Run jobs 1 and 2 into fresh stages and read the documents back."""
    cust, acc, addr = _paths(folder)
    p = chain_paths(scratch_path(spark, "chain"))
    customer_accounts_job(spark, cust, acc, p.accounts)
    customer_documents_job(spark, addr, p.accounts, p.documents)
    return stages.read_stage(spark, p.documents, schemas.CUSTOMER_DOCUMENT)


def job_scoring_at(spark: SparkSession, folder: str) -> DataFrame:
    """Run jobs 1 to 3 and return the flagged count; the preview is shown."""
    cust, acc, addr = _paths(folder)
    return run_chain(spark, cust, acc, addr, scratch_path(spark, "chain"), show=True)


def job_customer_model_at(spark: SparkSession, folder: str) -> DataFrame:
    """Run the customer-model job into a fresh path and read it back."""
    cust, _, _ = _paths(folder)
    out = customer_model_job(spark, cust, scratch_path(spark, "customer-model"))
    return stages.read_stage(spark, out, schemas.CUSTOMER_MODEL)


def chain_rerun_at(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chain twice into the same folder; the second run's count is returned."""
    cust, acc, addr = _paths(folder)
    root = scratch_path(spark, "chain")
    run_chain(spark, cust, acc, addr, root).collect()
    return run_chain(spark, cust, acc, addr, root)


def single_file_write_at(spark: SparkSession, folder: str) -> DataFrame:
    """Store customer accounts as exactly one data file; report files and rows read back."""
    customers = tables.customers(spark, folder)
    accounts = typed_accounts(tables.accounts_text(spark, folder))
    out = scratch_path(spark, "customer-accounts-single")
    stages.write_stage(customer_accounts(customers, accounts), out, single_file=True)
    files = len(stages.data_files(spark, out))
    back = stages.read_stage(spark, out, schemas.CUSTOMER_ACCOUNTS)
    return back.agg(F.lit(files).cast("long").alias("dataFiles"), F.count(F.lit(1)).alias("rows"))


def split_names(df: DataFrame, column: str = "fullName") -> DataFrame:
    """Append ``forename`` and ``surname`` split from one full-name column.

    The inverse of the ``fullname`` struct for text that arrives as one field:
    the first word is the forename, the rest the surname.
    """
    from dossier.functions.names import split_full_name

    p = split_full_name(F.col(column))
    keep = [c for c in df.columns if c not in ("forename", "surname")]
    return df.select(*keep, p["forename"].alias("forename"), p["surname"].alias("surname"))
