"""Command line: load JSON Lines files, define and print outlier weeks, run SQL.

    python -m tallyforge [--range-width W] ingest-data --warehouse DIR PATH [--history PARQUET] [--strict]
    python -m tallyforge fold-loads --warehouse DIR
    python -m tallyforge detect-outliers --warehouse DIR
    python -m tallyforge run-query    --warehouse DIR "SELECT ..."

The warehouse folder is created on first use and may live on any file system
Spark can write to. Errors propagate, so a failed command exits non-zero.
Run it with ``spark-submit`` on a cluster; ``--master`` defaults to the
submit-time setting.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame

from tallyforge.plans.ingest import ingest_jsonl_path
from tallyforge.plans.jobs import define_outlier_view
from tallyforge.plans.warehouse import Warehouse
from tallyforge.schema import TYPED_SCHEMA
from tallyforge.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyforge", description=__doc__.split("\n\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--database", default="blog_analysis",
                   help="catalog namespace for the warehouse's tables and views")
    p.add_argument("--range-width", type=int, default=None,
                   help="Ids per stored key range when the votes table is first created "
                        "(an existing table keeps its own)")
    sub = p.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest-data", help="load JSON Lines vote files into the votes table")
    ingest.add_argument("--warehouse", required=True)
    ingest.add_argument("--history", default=None,
                        help="Parquet table to start the votes table from when it does not exist")
    ingest.add_argument("--strict", action="store_true",
                        help="rank only valid lines, on typed values")
    ingest.add_argument("path", help="file, folder or glob of JSON Lines files")

    fold = sub.add_parser("fold-loads", help="write the loads so far into the stored votes table")
    fold.add_argument("--warehouse", required=True)

    outliers = sub.add_parser("detect-outliers", help="define and print the outlier_weeks view")
    outliers.add_argument("--warehouse", required=True)

    query = sub.add_parser("run-query", help="run Spark SQL over the warehouse and print it")
    query.add_argument("--warehouse", required=True)
    query.add_argument("--limit", type=int, default=None, help="rows to print (default: all)")
    query.add_argument("sql")
    return p


def _print_rows(rows: DataFrame, limit: int | None) -> None:
    """Print the column names and the rows, tab-separated, a partition at a time."""
    print("\t".join(rows.columns))
    for row in (rows if limit is None else rows.limit(limit)).toLocalIterator():
        print("\t".join("NULL" if value is None else str(value) for value in row))


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("tallyforge", master=args.master)
    wh = Warehouse.open(spark, args.warehouse, database=args.database)
    if args.command == "ingest-data":
        start = (spark.read.parquet(args.history) if args.history
                 else spark.createDataFrame([], TYPED_SCHEMA))
        wh.create_votes(start, range_width=args.range_width)
        loaded = ingest_jsonl_path(wh, args.path, strict=args.strict)
        wh.register_tables()
        print(f"loaded {len(loaded)} file(s); votes table has {wh.votes().count()} rows")
    elif args.command == "fold-loads":
        wh.fold_loads()
    elif args.command == "detect-outliers":
        define_outlier_view(wh)
        view = spark.table(wh.table_name("outlier_weeks"))
        view.show(n=max(1, view.count()), truncate=False)
    else:
        wh.register_tables()
        _print_rows(spark.sql(args.sql), args.limit)
    return 0


if __name__ == "__main__":
    sys.exit(main())
