import os

from dossier.__main__ import main
from dossier.plans import catalog


def test_list_prints_every_query(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(catalog.QUERIES)


def test_query_writes_its_result(spark, data_dir, tmp_out):
    out = os.path.join(tmp_out, "flagged")
    main(["query", "flagged_count", "--tables", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).first().flagged == catalog.QUERIES["flagged_count"](
        spark, os.path.join(data_dir, "sf0.001")).first().flagged


def test_jobs_from_the_command_line(spark, data_dir, tmp_out, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    stage, docs = os.path.join(tmp_out, "accounts"), os.path.join(tmp_out, "documents")
    main(["accounts", "--customers", f"{folder}/customer_data.parquet", "--accounts", f"{folder}/account_data.parquet",
          "--out", stage])
    main(["documents", "--addresses", f"{folder}/address_data.parquet", "--stage", stage, "--out", docs])
    main(["scoring", "--documents", docs, "--preview", "3"])
    want = catalog.QUERIES["flagged_count"](spark, folder).first().flagged
    assert f"customers linked to the British Virgin Islands: {want}" in capsys.readouterr().out
