"""Remove the personal data of long inactive customers from published analytics.

Each inactive customer's id is replaced by a random one in every dataset that names
customers, and their email goes. Every other value stays, so no figure changes. The table
that links old and new ids exists only while the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.lineage import durable, scratch_space, work_location
from shopflow.plans.model import OrderModel
from shopflow.plans.publish import (
    JOB_DATASETS,
    SUMMARY_REPORTS,
    publish,
    published_schemas,
    read_published,
    write_csv_report,
    write_enriched_parquet,
    write_parquet,
)

AS_OF = dt.date(2024, 6, 30)
LIMIT_DAYS = 365


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in schema.names])


def _erased(rows: DataFrame, new_ids: DataFrame) -> DataFrame:
    """``rows`` with new ids, and without email where the id is new."""
    found = rows.join(new_ids, "customer_id", "left")
    changed = {"customer_id": F.coalesce("_new_id", "customer_id")}
    if "email" in rows.columns:
        changed["email"] = F.when(F.col("_new_id").isNull(), F.col("email"))
    return found.select(*[changed.get(c, F.col(c)).alias(c) for c in rows.columns])


def erase_inactive_customers(
    spark: SparkSession,
    output: str,
    schemas: dict[str, T.StructType],
    as_of: dt.date = AS_OF,
    limit_days: int = LIMIT_DAYS,
) -> DataFrame:
    """Erase customers without an order in the ``limit_days`` before ``as_of`` from the batch job's ``output``.

    ``schemas`` are those of the published datasets. Customers without any dated order
    stay. All datasets are rewritten outside ``output`` before the first one is replaced.
    If the job stops while replacing them, publish again and repeat the erasure, or one
    customer may have different new ids. Returns rows and erased_rows for every dataset.
    """
    # CSV fields are passed on as text, exactly as published.
    schemas = {n: _as_text(s) if n in SUMMARY_REPORTS else s for n, s in schemas.items()}
    with scratch_space(spark):
        published = read_published(spark, output, schemas)
        latest = published["orders_enriched"].groupBy("customer_id").agg(F.max("order_date").alias("latest"))
        inactive = latest.where(F.date_diff(F.lit(as_of), "latest") > limit_days)
        # Stored, as random ids would differ each time they are computed.
        new_ids = durable(inactive.select("customer_id", F.expr("uuid()").alias("_new_id")), "new-ids")
        named = [n for n, rows in published.items() if "customer_id" in rows.columns]
        staged = {n: durable(_erased(published[n], new_ids), n) for n in named}
        for name, rows in staged.items():
            write = write_csv_report if name in SUMMARY_REPORTS else write_parquet
            write = write_enriched_parquet if name == "orders_enriched" else write
            write(rows, f"{output.rstrip('/')}/{JOB_DATASETS[name]}")

        counts, known = [], new_ids.select(F.col("_new_id").alias("customer_id"), F.lit(1).alias("_erased"))
        for name, rows in read_published(spark, output, schemas).items():
            marked = rows.join(known, "customer_id", "left") if name in named else rows.withColumn("_erased", F.lit(None))
            counts.append((name, *marked.agg(F.count(F.lit(1)), F.count("_erased")).first()))
    return spark.createDataFrame(counts, "dataset string, rows long, erased_rows long")


def inactive_customer_erasure(spark: SparkSession, location: str) -> DataFrame:
    """Run the batch job on the stored exports, then erase inactive customers from what it published."""
    output = work_location(spark, "inactive_customer_erasure")
    with scratch_space(spark):
        model = OrderModel.from_location(spark, location, reuse_enriched=True)
        publish(model, output)
        schemas = published_schemas(model)
    return erase_inactive_customers(spark, output, schemas)
