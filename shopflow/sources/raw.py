"""Reading the raw exports exactly as delivered.

Stored exports are read with their declared all-text columns in declared
order. Headered CSV exports bind columns by position (the header line is
skipped, never matched by name), pad short lines with NULL, drop extra fields
and never reject a line at this stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.specs import SOURCES, SourceSpec

# Writer options that keep raw text byte for byte: no trimming of padding.
RAW_TEXT_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(location: str, table: str) -> str:
    """Where a stored table lives under a data location."""
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A stored Parquet table under ``location``."""
    return spark.read.parquet(table_path(location, table))


def read_export(spark: SparkSession, location: str, spec: SourceSpec) -> DataFrame:
    """A stored export with its declared text columns, in declared order.

    Values are returned as stored: no trimming, case change or NULL handling.
    """
    df = read_table(spark, location, spec.table)
    return df.select(*[F.col(c).cast("string").alias(c) for c in spec.names])


def read_exports(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All four raw exports by source name."""
    return {name: read_export(spark, location, spec) for name, spec in SOURCES.items()}


def read_csv_export(
    spark: SparkSession, path: str, spec: SourceSpec, **options: str
) -> DataFrame:
    """A headered CSV export read by position with the declared text schema.

    A quoted field may hold line breaks, so one file is read by one task. Exports
    known to have none split over many tasks with ``multiLine="false"``.
    """
    opts = {
        "header": "true",
        "mode": "PERMISSIVE",
        "enforceSchema": "true",
        "multiLine": "true",
    }
    opts.update(options)
    return spark.read.options(**opts).schema(spec.text_schema()).csv(path)


def write_csv_export(df: DataFrame, path: str, **options: str) -> None:
    """Write raw text rows as a headered CSV folder, replacing what it held."""
    opts = dict(RAW_TEXT_WRITE_OPTIONS)
    opts.update(options)
    df.write.mode("overwrite").options(**opts).csv(path)
