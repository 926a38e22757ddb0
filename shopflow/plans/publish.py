"""Publishing the order analytics: sinks, read-backs and the batch job.

Every sink replaces what its location held (static overwrite, so a rerun on
less data leaves no stale partition behind). The enriched orders go to Parquet
partitioned by order year and month; the six summary reports and the orphan
lines go to headered CSV folders; quarantined rows and enriched returns go to
Parquet, which keeps raw text, padding and empty strings exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.lineage import scratch_space, work_location
from shopflow.plans.model import OrderModel
from shopflow.sources.raw import RAW_TEXT_WRITE_OPTIONS, read_csv_export, read_exports
from shopflow.specs import SOURCES

SUMMARY_REPORTS = (
    "customer_country_rank",
    "rolling_7d_orders",
    "category_revenue_share",
    "return_rate_by_category",
    "return_rate_by_tier",
    "top_refund_customers",
)
REJECTED = {
    "customer_orders": "orders_rejected",
    "order_items": "order_items_rejected",
    "order_returns": "returns_rejected",
}
PARTITION_COLUMNS = ("order_year", "order_month")
# Datasets of the batch job and their sub-folder under the output location.
JOB_DATASETS = {
    "orders_enriched": "orders_enriched",
    "orphan_items": "orphan_items",
    **{name: f"summary/{name}" for name in SUMMARY_REPORTS},
    **{name: f"rejected/{name}" for name in REJECTED.values()},
    "returns_enriched": "returns_enriched",
}
_OVERWRITE = {"partitionOverwriteMode": "static"}


def _join(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


# -- enriched orders -------------------------------------------------------------
def with_partition_columns(orders_enriched: DataFrame) -> DataFrame:
    """Add integer ``order_year`` and ``order_month`` (NULL for a NULL date)."""
    return orders_enriched.withColumns(
        {
            "order_year": F.year("order_date").cast("int"),
            "order_month": F.month("order_date").cast("int"),
        }
    )


def write_enriched_parquet(orders_enriched: DataFrame, path: str) -> None:
    """Enriched orders as Parquet partitioned by order year and month.

    Rows are rebalanced on the partition columns first, so each month is
    written by a few tasks into a few files instead of every task writing a
    small file for every month; adaptive execution splits a large month over
    several tasks.
    """
    out = with_partition_columns(orders_enriched).hint("rebalance", *PARTITION_COLUMNS)
    (
        out.write.mode("overwrite")
        .options(**_OVERWRITE)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def read_enriched_parquet(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Published enriched orders with their two partition columns.

    ``schema`` (data and partition columns) lets an empty output read back.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    data = [c for c in df.columns if c not in PARTITION_COLUMNS]
    return df.select(*data, *[F.col(c).cast("int").alias(c) for c in PARTITION_COLUMNS])


def partition_counts(published: DataFrame) -> DataFrame:
    """Rows per (order_year, order_month) partition, the NULL pair included."""
    return published.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


# -- CSV and Parquet side outputs ------------------------------------------------
def write_csv_report(df: DataFrame, path: str) -> None:
    """A headered CSV folder replacing earlier contents; NULL is an empty field.

    Text is written as it is: padding is kept, so a tier spelled ``gold `` is
    not published as ``gold``.
    """
    df.write.mode("overwrite").options(**RAW_TEXT_WRITE_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType | None = None):
    """A headered CSV folder read back, with ``schema`` or all text, padding kept."""
    reader = spark.read.options(
        header="true",
        multiLine="true",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """A Parquet folder replacing earlier contents."""
    df.write.mode("overwrite").options(**_OVERWRITE).parquet(path)


def padded_values(df: DataFrame) -> F.Column:
    """Aggregate: how many text values of ``df`` start or end with a space."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    flags = [F.count(F.when(F.col(c).rlike("^ | $"), F.lit(1))) for c in text]
    return reduce(lambda a, b: a + b, flags, F.lit(0).cast("bigint"))


# -- the batch job ------------------------------------------------------------------
@contextmanager
def cached(*frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Persist shared intermediates for the body; always release them.

    The cache only saves recomputation: if executors are lost, Spark rebuilds
    the missing blocks from lineage, so results stay whole.
    """
    kept = [f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames]
    try:
        yield kept
    finally:
        for f in kept:
            f.unpersist()


def job_datasets(model: OrderModel) -> dict[str, DataFrame]:
    """The twelve published datasets by name (enriched orders without the
    partition columns, which the Parquet sink adds)."""
    out = {"orders_enriched": model.orders_enriched, "orphan_items": model.orphan_items}
    out.update({name: model.table(name) for name in SUMMARY_REPORTS})
    out.update({name: getattr(model, name) for name in REJECTED.values()})
    out["returns_enriched"] = model.returns_enriched
    return out


def run_writes(writes, concurrent_writes: int = 4) -> None:
    """Run independent ``(writer, frame, path)`` writes from a thread pool;
    the first failure is raised once all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        futures = [pool.submit(w, df, path) for w, df, path in writes]
        for f in futures:
            f.result()


def fill(frames) -> None:
    """Compute cached frames once, before several jobs read them."""
    for df in frames:
        df.write.format("noop").mode("overwrite").save()


def publish(model: OrderModel, output: str, concurrent_writes: int = 4) -> None:
    """Write every dataset of the job under ``output``, replacing earlier runs.

    The enriched orders, the order lines and the enriched returns feed most outputs, so they are
    cached, filled once, and released afterwards even when a write fails. The twelve writes are
    independent Spark jobs and are submitted from
    ``concurrent_writes`` threads, so small outputs do not leave the cluster
    idle while large ones run.
    """
    with cached(*model.shared_tables) as shared:
        fill(shared)
        data = job_datasets(model)
        writes = [
            (write_enriched_parquet, data["orders_enriched"], "orders_enriched"),
            (write_csv_report, data["orphan_items"], "orphan_items"),
            *[(write_csv_report, data[n], JOB_DATASETS[n]) for n in SUMMARY_REPORTS],
            *[(write_parquet, data[n], JOB_DATASETS[n]) for n in REJECTED.values()],
            (write_parquet, data["returns_enriched"], "returns_enriched"),
        ]
        run_writes([(w, df, _join(output, sub)) for w, df, sub in writes], concurrent_writes)


def published_schemas(model: OrderModel) -> dict[str, T.StructType]:
    """The schema of every published dataset, as written."""
    schemas = {name: df.schema for name, df in job_datasets(model).items()}
    enriched = with_partition_columns(model.orders_enriched).schema
    schemas["orders_enriched"] = enriched
    return schemas


def read_published(
    spark: SparkSession, output: str, schemas: dict[str, T.StructType] | None = None
) -> dict[str, DataFrame]:
    """Every published dataset read back from ``output``.

    With ``schemas`` (see :func:`published_schemas`) the files are read with
    their known columns, which also reads back empty outputs.
    """
    schemas = schemas or {}

    def parquet(name: str) -> DataFrame:
        reader = spark.read
        if name in schemas:
            reader = reader.schema(schemas[name])
        return reader.parquet(_join(output, JOB_DATASETS[name]))

    back = {
        "orders_enriched": read_enriched_parquet(
            spark, _join(output, "orders_enriched"), schemas.get("orders_enriched")
        )
    }
    for name in ["orphan_items", *SUMMARY_REPORTS]:
        back[name] = read_csv_report(spark, _join(output, JOB_DATASETS[name]), schemas.get(name))
    for name in list(REJECTED.values()) + ["returns_enriched"]:
        back[name] = parquet(name)
    return back


def dataset_row_counts(
    spark: SparkSession, output: str, schemas: dict[str, T.StructType] | None = None
) -> DataFrame:
    """One row per published dataset with the number of rows read back."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        )
        for name, df in read_published(spark, output, schemas).items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_inputs(
    spark: SparkSession,
    input_location: str,
    input_format: str = "parquet",
    **csv_options: str,
) -> dict[str, DataFrame]:
    """The four raw exports, stored as Parquet tables or as headered CSV folders
    named after the source (read by position with the declared text schema and ``csv_options``, such
    as ``sep`` or ``encoding``)."""
    if input_format == "parquet":
        return read_exports(spark, input_location)
    if input_format == "csv":
        return {
            name: read_csv_export(spark, _join(input_location, name), spec, **csv_options)
            for name, spec in SOURCES.items()
        }
    raise ValueError(f"unknown input format {input_format!r}")


def publish_exports(spark: SparkSession, exports: dict[str, DataFrame], output: str) -> DataFrame:
    """Run the batch job on raw exports; returns the row count of every dataset as read back."""
    with scratch_space(spark):
        model = OrderModel(exports, reuse_enriched=True)
        publish(model, output)
        schemas = published_schemas(model)
    return dataset_row_counts(spark, output, schemas)


def run_order_etl(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    input_format: str = "parquet",
    **csv_options: str,
) -> DataFrame:
    """The end-to-end batch job: type, quarantine, clean, join, report, publish.

    Returns the row count of every dataset as read back from the output.
    Rerunning on the same input publishes the same rows again.
    """
    inputs = read_inputs(spark, input_location, input_format, **csv_options)
    return publish_exports(spark, inputs, output_location)


# -- registered reports ---------------------------------------------------------------
def order_etl_job(spark: SparkSession, location: str) -> DataFrame:
    """Run the batch job on the stored exports into a fresh output folder."""
    return run_order_etl(spark, location, work_location(spark, "order_etl_job"))


def enriched_orders_parquet_at(model: OrderModel, path: str) -> DataFrame:
    """Publish the model's enriched orders to ``path`` and read them back."""
    write_enriched_parquet(model.orders_enriched, path)
    schema = with_partition_columns(model.orders_enriched).schema
    return read_enriched_parquet(model.orders_enriched.sparkSession, path, schema)


def enriched_orders_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Publish enriched orders as partitioned Parquet and read them back."""
    model = OrderModel.from_location(spark, location)
    return enriched_orders_parquet_at(model, work_location(spark, "orders_enriched"))


def enriched_partition_counts(spark: SparkSession, location: str) -> DataFrame:
    """Rows per year and month partition of the published enriched orders."""
    return partition_counts(enriched_orders_parquet(spark, location))


def summary_csv_reports(spark: SparkSession, location: str) -> DataFrame:
    """Publish the six summary reports as CSV folders and read them back."""
    base = work_location(spark, "summary")
    model = OrderModel.from_location(spark, location, reuse_enriched=True)
    with cached(*model.shared_tables) as shared:
        fill(shared)
        run_writes([(write_csv_report, model.table(n), _join(base, n)) for n in SUMMARY_REPORTS])
    frames = []
    for name in SUMMARY_REPORTS:
        back = read_csv_report(spark, _join(base, name))
        frames.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), "rows", F.lit(",".join(back.columns)).alias("header")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_items_csv(spark: SparkSession, location: str) -> DataFrame:
    """Publish orphan order lines as a CSV folder and read them back typed."""
    orphans = OrderModel.from_location(spark, location).orphan_items
    path = work_location(spark, "orphan_items")
    write_csv_report(orphans, path)
    return read_csv_report(spark, path, orphans.schema)


def rejected_rows_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish each source's quarantined rows and count what reads back."""
    base = work_location(spark, "rejected")
    model = OrderModel.from_location(spark, location)
    frames = []
    for source, name in REJECTED.items():
        path = _join(base, name)
        rows = getattr(model, name)
        write_parquet(rows, path)
        back = spark.read.schema(rows.schema).parquet(path)
        frames.append(
            back.agg(
                F.count(F.lit(1)).alias("rows"), padded_values(back).alias("padded_values")
            ).select(F.lit(source).alias("source"), "rows", "padded_values")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def returns_enriched_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish enriched returns with the over-refund flag and read them back."""
    path = work_location(spark, "returns_enriched")
    rows = OrderModel.from_location(spark, location).returns_enriched
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)
