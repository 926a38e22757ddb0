"""Command line for the batch job.

    spark-submit --py-files shopflow.zip shopflow/__main__.py INPUT OUTPUT [--format csv]
    python -m shopflow INPUT OUTPUT [--format parquet|csv]

INPUT holds the four raw exports (Parquet tables ``<name>.parquet`` or headered
CSV folders ``<name>/``); OUTPUT receives every published dataset, replacing
what an earlier run wrote. The session's own settings (master, memory,
adaptive execution, checkpoint directory) come from spark-submit or
spark-defaults; the job sets none of them.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shopflow.plans.publish import run_order_etl


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.split("\n")[0])
    parser.add_argument("input", help="location of the four raw exports")
    parser.add_argument("output", help="location to publish the datasets under")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--csv-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="option for reading CSV exports, such as sep=; (may be repeated)",
    )
    args = parser.parse_args(argv)
    options = dict(o.split("=", 1) for o in args.csv_option)
    spark = SparkSession.builder.appName("shopflow-order-etl").getOrCreate()
    try:
        counts = run_order_etl(spark, args.input, args.output, args.format, **options)
        for row in counts.collect():
            print(f"{row.dataset}\t{row.rows}")
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
