"""Publishing all datasets of the batch job at once, and only if the data is good enough.

An output location holds one folder per published version and a small file that names the
current one. A run measures the data first. If every check passes, it writes all datasets to
a new version and then replaces the name in one step. So readers see the last good version
whole, whether a check fails, the job stops half-way, or a new version is being written.
Earlier versions stay until the location's retention policy removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.lineage import durable, scratch_space
from shopflow.plans.ingest_reports import model_quality
from shopflow.plans.model import OrderModel
from shopflow.plans.publish import publish
from shopflow.specs import ORDERS

#: The defects that are checked, each as a share of its source's rows.
DEFECTS = ("rejected_rows", "duplicate_rows", "missing_key_rows", "null_date_rows", "orphan_rows")
LIMIT = 0.1
_CURRENT = "CURRENT"


def quality_checks(model: OrderModel, limit: float = LIMIT) -> DataFrame:
    """One row per source and defect: source, defect, defect_rows, share, passed.

    A check passes if at most ``limit`` of the source's raw rows have the defect; a
    source without rows fails.
    """
    summary = durable(model_quality(model), "quality")
    share = F.when(F.col("raw_rows") > 0, F.col("defect_rows") / F.col("raw_rows"))
    checks = [
        summary.select("source", F.lit(d).alias("defect"), F.col(d).alias("defect_rows"), "raw_rows")
        for d in DEFECTS
    ]
    return (
        reduce(DataFrame.union, checks)
        .where(F.col("defect_rows").isNotNull())
        .withColumn("share", share)
        .select("source", "defect", "defect_rows", "share", F.coalesce(F.col("share") <= limit, F.lit(False)).alias("passed"))
    )


def _path(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, output: str) -> str | None:
    """The folder of the last good version under ``output``, None if there is none yet."""
    path, files = _path(spark, f"{output.rstrip('/')}/{_CURRENT}")
    if not files.exists(path):
        return None
    return f"{output.rstrip('/')}/{spark.read.text(path.toString()).first()[0]}"


def _make_current(spark: SparkSession, output: str, version: str) -> None:
    """Name ``version`` as the current one by replacing a single file."""
    base = output.rstrip("/")
    draft, files = _path(spark, f"{base}/{version}/{_CURRENT}")
    stream = files.create(draft)
    stream.write(version.encode())
    stream.close()
    jvm = spark._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
    rename = jvm.java.lang.reflect.Array.newInstance(jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename"), 1)
    rename[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    context.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{base}/{_CURRENT}"), rename)


def publish_if_good(
    exports: dict[str, DataFrame], output: str, limit: float = LIMIT
) -> DataFrame:
    """Publish every dataset of the batch job as a new version if all checks pass.

    ``exports`` holds the four raw sources (see :class:`shopflow.plans.model.OrderModel`).
    Returns the checks with ``published``, equal on all rows. Nothing under ``output``
    changes if a check fails. A failure while writing is raised and leaves the
    current version as it was.
    """
    model = OrderModel(exports, reuse_enriched=True)
    spark = exports[ORDERS.name].sparkSession
    checks = durable(quality_checks(model, limit), "quality-checks")
    good = not checks.where(~F.col("passed")).head(1)
    if good:
        version = f"version-{uuid.uuid4().hex}"
        with scratch_space(spark):
            publish(model, f"{output.rstrip('/')}/{version}")
        _make_current(spark, output, version)
    return checks.withColumn("published", F.lit(good))
