"""Hot-key handling for look-up joins.

A key holding a large share of a fact table (a marketplace account placing a
sizeable share of all orders) puts all of its rows into one shuffle partition
of a sort-merge join. Hot keys are found in one frequent-items pass and counted, and the
join is salted for those keys only: their fact rows spread over as many partitions as
they fill, and their few dimension rows are repeated once per salt. The result is
exactly that of the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it may hold at least this share of the rows, or more than an
# even partition does; the summary works down to SMALLEST_SHARE.
HOT_SHARE = 0.01
SMALLEST_SHARE = 0.0001
# A key with no more rows than this never needs salts, however small partitions are.
LEAST_ROWS = 1000
# Rows that one task handles after :func:`gathered`.
ROWS_OF_TASK = 250_000
# Name of the salt column added while joining.
SALT = "_salt"


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Candidate values of ``key`` holding at least ``share`` of ``df``'s rows.

    One pass of Spark's frequent-items summary over the key column: every
    value above the share is reported, with at most ``1 / share`` candidates
    in all (a candidate below the share only gets salted needlessly).
    The share falls to one partition's even share where there are many.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(SMALLEST_SHARE, min(share, 1 / partitions))
    found = df.select(key).stat.freqItems([key], support=share).first()
    return sorted(v for v in (found[0] or []) if v is not None)


def key_salts(
    df: DataFrame, key: str, partitions: int | None = None, least_rows: int = LEAST_ROWS
) -> dict:
    """Values of ``key`` whose rows would overfill a partition, with how many they fill.

    The candidates of one frequent-items pass are counted exactly, so only keys with
    more rows than an even partition's share, and than ``least_rows``, are returned.
    Their salts add up to at most twice the partition count, whatever that is.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _overfilling(_candidate_counts(df, key, n), n, least_rows)


def _candidate_counts(df: DataFrame, key: str, partitions: int) -> dict:
    """Rows of each key that may overfill one of ``partitions``, and under None those of all others."""
    candidates = hot_keys(df, key, 1 / partitions)
    if not candidates:
        return {}
    found = F.when(F.col(key).isin(candidates), F.col(key)).alias("key")
    # One row for each candidate and one for all other rows.
    return {r["key"]: r["count"] for r in df.select(found).groupBy("key").count().collect()}


def _overfilling(counts: dict, partitions: int, least_rows: int = LEAST_ROWS) -> dict:
    room = max(sum(counts.values()) / partitions, least_rows)
    return {k: math.ceil(c / room) for k, c in counts.items() if k is not None and c > room}


def gathered(df: DataFrame, key: str, source: DataFrame, rows_of_task: int = ROWS_OF_TASK) -> DataFrame:
    """``df`` with all rows of a ``key`` in one partition, for several steps by that key.

    Grouping, removing duplicates and joining by ``key`` then move the rows no more. The
    number of partitions grows with the rows, so a task's memory doesn't. If one key
    would overfill a partition, the rows stay where they are. ``source`` is what ``df`` is
    made from: its rows are counted and its hot keys found.
    ``key`` must not be NULL in ``df``.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = _candidate_counts(source, key, least)
    rows = sum(counts.values()) or source.count()
    partitions = max(least, math.ceil(rows / rows_of_task))
    if _overfilling(counts, partitions, max(LEAST_ROWS, rows_of_task)):
        return df
    return df.repartition(partitions, key)


def gathered_salted(
    df: DataFrame, key: str, source: DataFrame, hot: dict, rows_of_task: int = ROWS_OF_TASK
) -> DataFrame:
    """``df`` with a salt for each row, and all rows of a (``key``, salt) in one partition.

    Like :func:`gathered`, but rows of ``hot`` keys spread over as many partitions as they
    fill. All others have salt 0. Equal rows have equal salts, so removing duplicates and
    joining with :func:`salted_join` move the rows no more. ``key`` must not be NULL in ``df``.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(least, math.ceil(source.count() / rows_of_task))
    return df.withColumn(SALT, spread(df, salts_of(key, hot))).repartition(partitions, key, SALT)


def salts_of(key: str, hot: dict | None) -> Column:
    """How many salts a row's ``key`` has: those of a hot key, else 1."""
    if not hot:
        return F.lit(1)
    known = F.create_map(*[F.lit(x) for item in sorted(hot.items()) for x in item])
    return F.coalesce(F.try_element_at(known, F.col(key)), F.lit(1))


def spread(df: DataFrame, salts: Column) -> Column:
    """A salt below ``salts`` from a row's own contents, so a recomputed task assigns the same."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), salts).cast("int")


def every_salt(salts: Column) -> Column:
    """Repeats a row once for each salt below ``salts``."""
    return F.explode(F.sequence(F.lit(0), salts - 1))


def salted_join(left: DataFrame, right: DataFrame, key: str, how: str, hot: dict | None) -> DataFrame:
    """``left.join(right, key, how)`` with the rows of ``hot`` keys salted.

    ``hot`` maps keys to their number of salts (see :func:`key_salts`). Each left row
    of a hot key gets one of its salts and the right rows of the key are repeated
    once for each. Joining on (key, salt) then spreads every hot key over as many
    partitions as it fills in a single pass over both sides, and each left row still
    meets every right row of its key exactly once. Valid for inner, left,
    left_semi and left_anti joins. Left rows that have salts already (see
    :func:`gathered_salted`) keep them and stay in place.
    """
    placed = SALT in left.columns
    if not hot and not placed:
        return left.join(right, key, how)
    salts = salts_of(key, hot)
    salted_left = left if placed else left.withColumn(SALT, spread(left, salts))
    salted_right = right.withColumn(SALT, every_salt(salts))
    joined = salted_left.join(salted_right, [key, SALT], how)
    return joined if placed else joined.drop(SALT)
