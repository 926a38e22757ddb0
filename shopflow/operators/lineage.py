"""Lineage cuts on the shared storage the cluster names for checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Folders of lineage cuts made inside the innermost open scratch space.
_open_spaces: list[list[str]] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/shopflow/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Remove the lineage cuts made in the body when it ends, also after a failure.

    Only for jobs whose results no longer read them, such as one that has
    written all its outputs.
    """
    made: list[str] = []
    _open_spaces.append(made)
    try:
        yield
    finally:
        _open_spaces.remove(made)
        jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
        for name in made:
            path = jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(conf).delete(path, True)


def durable(
    df: DataFrame, name: str = "durable", compression: str = "snappy"
) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint directory, read back.

    The lineage is cut: every later use reads the very same stored rows, also
    after executors are lost. One job computes and writes the rows (a
    checkpoint of an uncached plan would compute it twice).
    """
    spark = df.sparkSession
    path = work_location(spark, name)
    if _open_spaces:
        _open_spaces[-1].append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
