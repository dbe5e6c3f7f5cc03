"""Command line: run a query over a folder of tables, or one of the batch jobs.

    python -m dossier list
    python -m dossier query document_flat --tables /data/raw --out /data/out/flat
    python -m dossier accounts --customers c.csv --accounts a.csv --out stage/accounts --format csv
    python -m dossier documents --addresses d.csv --stage stage/accounts --out stage/documents --format csv
    python -m dossier scoring --documents stage/documents
    python -m dossier model --customers c.csv --out stage/model --format csv
"""

from __future__ import annotations

import argparse

from dossier.plans import catalog, jobs
from dossier.session import build_session


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="dossier")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    q.add_argument("--out", help="write the result here as Parquet (replacing it); else show it")
    q.add_argument("--show", type=int, default=20)
    for name in ("accounts", "documents", "scoring", "model"):
        p = sub.add_parser(name)
        p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        if name in ("accounts", "model"):
            p.add_argument("--customers", required=True)
        if name == "accounts":
            p.add_argument("--accounts", required=True)
        if name == "documents":
            p.add_argument("--addresses", required=True)
            p.add_argument("--stage", required=True)
        if name == "scoring":
            p.add_argument("--documents", required=True)
            p.add_argument("--preview", type=int, default=1000)
        if name != "scoring":
            p.add_argument("--out", required=True)
        if name in ("accounts", "documents"):
            p.add_argument("--single-file", action="store_true")
    a = ap.parse_args(argv)
    if a.cmd == "list":
        print("\n".join(sorted(catalog.QUERIES)))
        return
    spark = build_session(a.master)
    if a.cmd == "query":
        df = catalog.QUERIES[a.name](spark, a.tables)
        if a.out:
            df.write.mode("overwrite").parquet(a.out)
        else:
            df.show(a.show, truncate=False)
    elif a.cmd == "accounts":
        jobs.customer_accounts_job(spark, a.customers, a.accounts, a.out, a.format, a.single_file)
    elif a.cmd == "documents":
        jobs.customer_documents_job(spark, a.addresses, a.stage, a.out, a.format, a.single_file)
    elif a.cmd == "scoring":
        res = jobs.scoring_job(spark, a.documents, a.preview)
        print(f"customers linked to the British Virgin Islands: {res.flagged.first()[0]}")
    elif a.cmd == "model":
        jobs.customer_model_job(spark, a.customers, a.out, a.format)


if __name__ == "__main__":
    main()
