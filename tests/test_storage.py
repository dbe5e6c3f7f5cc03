from pyspark.sql import types as T
import os

import pytest
from pyspark.sql import functions as F

from dossier import schemas
from dossier.plans import jobs
from dossier.plans.documents import documents_of
from dossier.sources import stages
from dossier.sources.csv import good_rows, quarantine, read_csv, take_in_csv, write_csv

from tests import compare


def test_parquet_roundtrip_is_lossless_and_replaces(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    docs = documents_of(spark, folder)
    path = os.path.join(tmp_out, "docs")
    stages.write_stage(spark.range(5), path)
    stages.write_stage(docs, path)
    back = stages.read_stage(spark, path, schemas.CUSTOMER_DOCUMENT)
    assert schemas.same_shape(back.schema, schemas.CUSTOMER_DOCUMENT)
    assert compare.same(back.collect(), docs.collect())
    assert back.where(F.col("accounts").isNull() | F.col("address").isNull()).count() == 0


def test_incomplete_stage_is_refused(spark, tmp_out):
    path = os.path.join(tmp_out, "stage")
    spark.range(3).write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    with pytest.raises(stages.IncompleteStage):
        stages.read_stage(spark, path)


def test_single_file_write(spark, tmp_out):
    df = spark.range(1000).repartition(7)
    path = os.path.join(tmp_out, "one")
    stages.write_stage(df, path, single_file=True)
    assert len(stages.data_files(spark, path)) == 1
    assert spark.read.parquet(path).count() == 1000


def test_a_single_file_is_written_from_stored_parts(spark, tmp_out, monkeypatch):
    seen = []
    monkeypatch.setattr(stages.tables, "stored", lambda df, name, store=stages.tables.stored: seen.append(store(df, name)) or seen[-1])
    stages.write_stage(spark.range(1000).repartition(7), os.path.join(tmp_out, "one"), single_file=True)
    assert len(seen[0].inputFiles()) == 7
    assert len(stages.data_files(spark, os.path.join(tmp_out, "one"))) == 1


def test_csv_binds_by_header_and_keeps_text(spark, tmp_out):
    # Made-up address rows with quoting, spacing and NULL edge cases.
    rows = [("D1", "C1", '1, "Quoted" Rd, Leeds, UK'), ("D2", None, "  2, Spaced , X, Y  "),
            ("D3", "C3", ""), ("D4", "C4", None), ("D5", "C5", "5, O'Brien & Sons, Zürich, Schweiz")]
    df = spark.createDataFrame(rows, "addressId string, customerId string, address string")
    path = os.path.join(tmp_out, "csv")
    write_csv(df.select("address", "customerId", "addressId").repartition(3), path)
    back = read_csv(spark, path, schemas.ADDRESS_TEXT)
    assert back.columns == ["addressId", "customerId", "address"]
    assert sorted(back.collect(), key=lambda r: r.addressId) == sorted(df.collect(), key=lambda r: r.addressId)


def test_csv_missing_column_is_an_error(spark, tmp_out):
    path = os.path.join(tmp_out, "csv2")
    write_csv(spark.createDataFrame([("1", "2")], "addressId string, address string"), path)
    with pytest.raises(schemas.SchemaMismatch):
        read_csv(spark, path, schemas.ADDRESS_TEXT)


def _write_inputs(spark, tmp_out, balances):
    c = spark.createDataFrame([("C1", "Ada", "Ng")], "customerId string, forename string, surname string")
    a = spark.createDataFrame([("C1", f"A{i}", b) for i, b in enumerate(balances)],
                              "customerId string, accountId string, balance string")
    d = spark.createDataFrame([("D1", "C1", "1, Quay Rd, Road Town, British Virgin Islands")],
                              "addressId string, customerId string, address string")
    paths = [os.path.join(tmp_out, n) for n in ("c", "a", "d")]
    for df, p in zip((c, a, d), paths):
        df.write.mode("overwrite").parquet(p)
    return paths


def test_invalid_balance_fails_and_writes_nothing(spark, tmp_out):
    c, a, _ = _write_inputs(spark, tmp_out, ["5", "12.50"])
    out = os.path.join(tmp_out, "out")
    with pytest.raises(Exception, match="invalid balance"):
        jobs.customer_accounts_job(spark, c, a, out)
    assert not stages.exists(spark, out)


def test_chain_rerun_after_partial_stage(spark, tmp_out):
    c, a, d = _write_inputs(spark, tmp_out, ["5", "7"])
    root = os.path.join(tmp_out, "chain")
    p = jobs.chain_paths(root)
    # A stage left behind by a stopped run: files without the commit marker.
    spark.range(10).write.parquet(p.accounts)
    os.remove(os.path.join(p.accounts, "_SUCCESS"))
    first = jobs.run_chain(spark, c, a, d, root).first().customersLinkedToBVI
    docs1 = sorted(map(str, spark.read.parquet(p.documents).collect()))
    second = jobs.run_chain(spark, c, a, d, root, single_file=True).first().customersLinkedToBVI
    docs2 = sorted(map(str, spark.read.parquet(p.documents).collect()))
    assert first == second == 1
    assert docs1 == docs2 and len(docs1) == 1
    assert spark.read.parquet(p.accounts).count() == 1


def test_staged_chain_equals_in_memory(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "sf0.001")
    stored = jobs.job_customer_documents_at(spark, folder).collect()
    assert compare.same(stored, documents_of(spark, folder).collect())


def test_customer_model_keeps_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    out = jobs.job_customer_model_at(spark, folder)
    raw = spark.read.parquet(f"{folder}/customer_data.parquet")
    assert out.count() == raw.count()
    assert out.where(F.col("fullname").isNull()).count() == 0
    assert out.where(~F.col("fullname.firstName").eqNullSafe(F.col("forename"))).count() == 0


def test_chain_from_csv_equals_chain_from_parquet(spark, data_dir, tmp_out):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    paths = {}
    for name, cols in [("customer_data", ["surname", "customerId", "forename"]),
                       ("account_data", ["balance", "customerId", "accountId"]),
                       ("address_data", ["address", "customerId", "addressId"])]:
        paths[name] = os.path.join(tmp_out, f"{name}_csv")
        write_csv(spark.read.parquet(f"{folder}/{name}.parquet").select(*cols).repartition(2), paths[name])
    csv_root, pq_root = os.path.join(tmp_out, "csv_chain"), os.path.join(tmp_out, "pq_chain")
    n_csv = jobs.run_chain(spark, paths["customer_data"], paths["account_data"], paths["address_data"],
                           csv_root, fmt="csv").first()[0]
    n_pq = jobs.run_chain(spark, *[f"{folder}/{t}.parquet" for t in ("customer_data", "account_data", "address_data")],
                          pq_root).first()[0]
    assert n_csv == n_pq
    a = spark.read.parquet(jobs.chain_paths(csv_root).documents).collect()
    b = spark.read.parquet(jobs.chain_paths(pq_root).documents).collect()
    assert compare.same(a, b)


def test_nested_fields_are_bound_by_name(spark):
    want = T.StructType([T.StructField("a", T.ArrayType(T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.LongType())])))])
    stored = spark.sql("SELECT array(named_struct('y', 7, 'x', 'seven'), NULL) a")
    assert [tuple(v) if v else v for v in schemas.conform(stored, want).first().a] == [("seven", 7), None]
    with pytest.raises(schemas.SchemaMismatch):
        schemas.conform(spark.sql("SELECT array(named_struct('y', 7)) a"), want)


def test_damaged_csv_lines_are_set_aside_with_their_text(spark, tmp_path):
    # Made-up lines: good ones, and ones with too few or too many fields.
    good = {'D1,C1,"1, Elm St, Leeds, UK"': ("D1", "C1", "1, Elm St, Leeds, UK"), "D2,,  x ": ("D2", None, "  x "), ',,""': (None, None, None),
            '"D3","a ""b"" c",é': ("D3", 'a "b" c', "é")}
    bad = ["D4,C4", "D5,C5,1, Elm St, Leeds", "D6", "D7,C7,", "D8,C8,a,", "," * 30_000]
    good["D7,C7,"] = ("D7", "C7", None)
    bad.remove("D7,C7,")
    lines = [*good, *bad, "D4,C4"]
    for k, files in enumerate([[lines], [lines[::2], [], lines[1::2]]]):
        source, out = tmp_path / f"in{k}", f"{tmp_path}/out{k}"
        source.mkdir()
        for i, part in enumerate(files):
            (source / f"{i}.csv").write_text("\n".join(["addressId,customerId,address", *part]) + "\n", encoding="utf-8")
        take_in_csv(spark, str(source), schemas.ADDRESS_TEXT, out)
        assert compare.same(good_rows(spark, schemas.ADDRESS_TEXT, out).collect(), list(good.values()))
        assert sorted(r.rejectedLine for r in quarantine(spark, schemas.ADDRESS_TEXT, out).collect()) == sorted([*bad, "D4,C4"])


def test_parts_of_different_versions_are_read_as_one(spark, data_dir, tmp_out):
    docs = documents_of(spark, os.path.join(data_dir, "sf0.001"))
    turned = "transform(accounts, a -> named_struct('source', 'x', 'balance', a.balance, 'accountId', a.accountId, 'customerId', a.customerId))"
    first, second = docs.where("customerId < 'IND0000000300'"), docs.where("NOT coalesce(customerId < 'IND0000000300', false)")
    stages.write_stage(first, f"{tmp_out}/a")
    stages.write_stage(second.select("address", F.expr(turned).alias("accounts"), "surname", "forename", "customerId"), f"{tmp_out}/b")
    whole = stages.read_parts(spark, tmp_out, schemas.CUSTOMER_DOCUMENT)
    assert schemas.same_shape(whole.schema, schemas.CUSTOMER_DOCUMENT) and compare.same(whole.collect(), docs.collect())
    stages.write_stage(first.withColumn("accounts", F.expr("transform(accounts, a -> named_struct('balance', a.balance))")), f"{tmp_out}/c")
    with pytest.raises(schemas.SchemaMismatch, match="accountId"):
        stages.read_parts(spark, tmp_out, schemas.CUSTOMER_DOCUMENT)
