"""One malformed address or balance in the tables fails every query that reads it."""

import os
import shutil

import pytest

from dossier.plans import catalog

TABLES = ("customer_data", "account_data", "address_data", "watchlist")
ADDRESS_QUERIES = [
    "country_variants", "city_summary", "document_flat", "flagged_exposure", "flagged_count",
    "flagged_customers", "screen_country",
    
]
BALANCE_QUERIES = ["account_stats", "customer_accounts", "flagged_exposure", "top_customers_by_balance"]


@pytest.fixture(scope="module")
def spoilt(spark, data_dir, tmp_path_factory):
    """A folder for each kind of fault, its table with one invented bad row more."""
    out = {}
    for table, row in {
        "address_data": ("ADR-BAD", "IND0000000001", "no number here"),
        "account_data": ("IND0000000001", "ACC-BAD", "12.50"),
    }.items():
        folder = out[table] = str(tmp_path_factory.mktemp(table))
        for name in TABLES:
            source = os.path.join(data_dir, "sf0.001", f"{name}.parquet")
            if name == table:
                rows = spark.read.parquet(source)
                rows.union(spark.createDataFrame([row], rows.schema)).write.parquet(f"{folder}/{name}.parquet")
            else:
                shutil.copy(source, folder)
    return out


@pytest.mark.parametrize("name", ADDRESS_QUERIES)
def test_malformed_address_fails(spark, spoilt, name):
    with pytest.raises(Exception, match="malformed address"):
        catalog.QUERIES[name](spark, spoilt["address_data"]).collect()


@pytest.mark.parametrize("name", BALANCE_QUERIES)
def test_invalid_balance_fails(spark, spoilt, name):
    with pytest.raises(Exception, match="invalid balance"):
        catalog.QUERIES[name](spark, spoilt["account_data"]).collect()
