"""Bring quarantined rows back whose numbers are only written unusually.

The batch job keeps rows apart whose number fields don't read. Many of them hold a dollar
sign or thousands commas. The replay puts such numbers in plain form and runs the batch job
again, so a repaired order gets back its lines and returns, and every report counts it.
Rows that still don't read stay in quarantine with their original text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.lineage import durable, scratch_space, work_location
from shopflow.plans.publish import publish_exports
from shopflow.sources.ingest import repairable, with_plain_numbers
from shopflow.sources.raw import read_exports
from shopflow.specs import SOURCES, SourceSpec


def repaired(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """``raw`` with plain numbers in the rejected rows that then read; all other rows keep their text."""
    if not spec.numeric:
        return raw
    back = durable(with_plain_numbers(raw.where(repairable(spec)), spec), "repaired")
    return raw.where(~repairable(spec)).unionByName(back)


def replay_quarantine(spark: SparkSession, exports: dict[str, DataFrame], output: str) -> DataFrame:
    """Publish the batch job's datasets again under ``output``, with repaired rows.

    Returns the row count of every dataset. The exports themselves don't change, so a
    second replay publishes the same rows.
    """
    with scratch_space(spark):
        mended = {name: repaired(rows, SOURCES[name]) for name, rows in exports.items()}
        return publish_exports(spark, mended, output)


def quarantine_replay(spark: SparkSession, location: str) -> DataFrame:
    """Rows of every published dataset before and after the quarantine is replayed."""
    exports, output = read_exports(spark, location), work_location(spark, "quarantine_replay")
    # Stored, as the replay replaces the files that are counted here.
    before = durable(publish_exports(spark, exports, output), "counts").withColumnRenamed("rows", "rows_before")
    after = replay_quarantine(spark, exports, output).withColumnRenamed("rows", "rows_after")
    return before.join(after, "dataset")
