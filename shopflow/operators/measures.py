"""Measures over the order model: exact sums, ranks, trailing counts, shares,
rates and top-n.

Each measure is written so that no single task ever holds a whole group of the
input. Sums and counts use partial (map-side) aggregation. Ranking sorts by
range over (group, value), so one very large group is spread over many tasks.
Trailing-day counts window over one row per (entity, day), however busy the
entity is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.money import exact_sum, to_double
from shopflow.operators.lineage import durable
from shopflow.operators.skew import SALT, every_salt, salts_of, spread


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def rank_desc_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    rank_col: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """``rank()`` of ``value`` descending, NULLs last, within each ``group``.

    Equal values share a rank and the next rank leaves a gap; NULL values tie
    with each other after every non-NULL value; a NULL group value is one
    group. The rows are range-partitioned on (group, value) into ``slices``
    slices, equal keys always landing in the same slice. The rank of a row is
    the number of its group's rows in earlier slices plus its rank inside its
    own slice, so a group larger than any one task can hold is still ranked
    exactly. Needs the session's checkpoint directory.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order = [F.col(g).asc_nulls_first() for g in group] + [F.col(value).desc_nulls_last()]
    # The slice of a row depends on sampled range bounds, so the tagged rows are
    # stored once: both uses below then see the same slices, also when a lost
    # executor forces a recomputation.
    tagged = durable(
        df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()),
        "rank_slices",
    )

    local = tagged.withColumn(
        "_local",
        F.rank().over(
            Window.partitionBy("_slice", *group).orderBy(F.col(value).desc_nulls_last())
        ),
    )
    sizes = tagged.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))
    ).drop("_rows")

    l, r = local.alias("l"), offsets.alias("r")
    cond = _null_safe_on(l, r, group) & (l["_slice"] == r["_slice"])
    joined = l.join(r, cond, "inner")
    keep = [l[c] for c in df.columns]
    return joined.select(
        *keep, (r["_offset"] + l["_local"]).cast("int").alias(rank_col)
    )


def previous_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """``lag(value)`` within each ``group`` in ``order`` (a total order within
    the group), without holding a whole group in one task.

    Rows are range-partitioned on (group, order) into slices and stored once
    (see :func:`rank_desc_within`). Inside a slice the previous row is a plain
    lag; the first row of a group in a slice takes the last value of the same
    group's nearest earlier slice, from a table with one row per (group,
    slice).
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group, order = list(group), list(order)
    tagged = durable(
        df.repartitionByRange(n, *group, *order).withColumn("_slice", F.spark_partition_id()),
        "lag_slices",
    )
    within = Window.partitionBy("_slice", *group).orderBy(*order)
    local = tagged.withColumns(
        {out: F.lag(value).over(within), "_first": F.row_number().over(within) == 1}
    )
    lasts = tagged.groupBy(*group, "_slice").agg(
        F.max_by(value, F.struct(*order)).alias("_last")
    )
    carried = lasts.withColumn(
        "_carried", F.lag("_last").over(Window.partitionBy(*group).orderBy("_slice"))
    ).drop("_last")
    l, r = local.alias("l"), carried.alias("r")
    cond = _null_safe_on(l, r, group) & (l["_slice"] == r["_slice"])
    joined = l.join(r, cond, "inner")
    return joined.select(
        *[l[c] for c in df.columns],
        F.when(l["_first"], r["_carried"]).otherwise(l[out]).alias(out),
    )


def trailing_day_sum(
    daily: DataFrame,
    entity: str,
    day: str,
    weight: str,
    days: int = 7,
    out: str = "rolling_count",
) -> DataFrame:
    """Per (entity, day) row: the sum of ``weight`` over the ``days`` calendar
    days ending on that day. A NULL day only sums the entity's NULL-day rows.

    ``daily`` holds at most one row per (entity, day), so the window of one
    entity is bounded by the number of calendar days, not by its row count.
    """
    frame = (
        Window.partitionBy(entity)
        .orderBy(F.unix_date(F.col(day)))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        entity, day, F.sum(F.col(weight)).over(frame).cast("bigint").alias(out)
    )


def trailing_day_count(
    df: DataFrame,
    entity: str,
    day: str,
    days: int = 7,
    count_col: str = "rolling_count",
) -> DataFrame:
    """Daily trailing counts: one row per (entity, day) present.

    ``count_col`` is the number of rows of the entity dated within the
    ``days`` calendar days ending on that day, the day itself included. Rows
    with a NULL day form their own (entity, NULL) row counting each other.
    """
    daily = df.groupBy(entity, day).agg(F.count(F.lit(1)).alias("_rows"))
    return trailing_day_sum(daily, entity, day, "_rows", days, count_col)


def with_trailing_day_count(
    df: DataFrame,
    entity: str,
    day: str,
    days: int = 7,
    count_col: str = "rolling_count",
    hot: dict | None = None,
) -> DataFrame:
    """Every row of ``df`` with the number of rows of its entity dated within
    the ``days`` calendar days ending on its day (rows with a NULL day count
    the entity's NULL-day rows).

    ``hot`` maps the entities that would overfill a partition to their number of salts
    (see :func:`shopflow.operators.skew.key_salts`). If it is known that there are none,
    the window runs over the rows themselves, which stay in place if they are gathered by
    entity. Else it runs over daily counts only. They are joined back on (entity, day),
    where rows of the ``hot`` entities, dated or not, are spread over as many
    partitions as they fill and their daily counts repeated for each.
    """
    if hot == {}:
        frame = Window.partitionBy(entity).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
        return df.withColumn(count_col, F.count(F.lit(1)).over(frame))
    salts = salts_of(entity, hot)
    rows = df.withColumn("_salt", spread(df, salts))
    counts = trailing_day_count(df, entity, day, days, count_col).withColumn(
        "_salt", every_salt(salts)
    )
    l, r = rows.alias("l"), counts.alias("r")
    cond = _null_safe_on(l, r, [entity, day]) & (l["_salt"] == r["_salt"])
    return l.join(r, cond, "inner").select(*[l[c] for c in df.columns], r[count_col])


def with_trailing_day_count_in_place(
    df: DataFrame, entity: str, day: str, days: int, count_col: str, hot: dict
) -> DataFrame:
    """:func:`with_trailing_day_count` for rows placed by :func:`shopflow.operators.skew.gathered_salted`.

    The rows are not moved. Those of an entity with one salt are counted where they are. For
    the ``hot`` entities, whose rows are spread, the daily counts are summed and looked up: one
    small row for each entity and salt. ``df`` is read twice if there are any.
    """
    number = F.unix_date(F.col(day))
    frame = Window.partitionBy(entity, SALT).orderBy(number).rangeBetween(-(days - 1), 0)
    counted = df.withColumn(count_col, F.count(F.lit(1)).over(frame))
    if not hot:
        return counted
    # No date has this number, so it stands for a missing one.
    key = F.coalesce(number, F.lit(-(2**31)))
    daily = trailing_day_count(df.where(F.col(entity).isin(sorted(hot))), entity, day, days, "_rows")
    totals = daily.groupBy(entity).agg(F.map_from_entries(F.collect_list(F.struct(key, "_rows"))).alias("_totals"))
    totals = totals.withColumn(SALT, every_salt(salts_of(entity, hot)))
    found = F.coalesce(F.try_element_at("_totals", key), F.col(count_col)).alias(count_col)
    return counted.join(totals, [entity, SALT], "left").select(*df.columns, found)


def share_within(
    df: DataFrame, group: Sequence[str], value: str, share_col: str
) -> DataFrame:
    """``value`` divided by the sum of ``value`` over its ``group``.

    ``value`` is a money value; the share is the quotient of the two
    correctly rounded doubles. It is NULL when the value is NULL or the group
    total is zero or NULL. Meant for already aggregated rows, where a group
    holds one row per sub-key.
    """
    total = exact_sum(value, Window.partitionBy(*group))
    return df.withColumn(
        share_col,
        F.when(to_double(total) != F.lit(0), to_double(value) / to_double(total)),
    )


def rate_by(df: DataFrame, dims: Sequence[str], flag: str) -> DataFrame:
    """Per group: rows, rows with ``flag`` true, and their ratio."""
    return (
        df.groupBy(*dims)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count(F.when(F.col(flag), F.lit(1))).alias("returned_orders"),
        )
        .withColumn(
            "return_rate",
            F.col("returned_orders").cast("double") / F.col("total_orders").cast("double"),
        )
    )


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``: a per-partition top-n then one merge."""
    return df.orderBy(*order).limit(n)


def _sliced(df: DataFrame, order: Sequence[str], slices: int | None) -> DataFrame:
    """Rows range-partitioned by ``order`` and stored with their ``_slice``, so that every
    later use sees the same slices."""
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
    return durable(ranged.withColumn("_slice", F.spark_partition_id()), "range_slices")


def running_sum(
    df: DataFrame, order: str, value: str, out: str, slices: int | None = None
) -> DataFrame:
    """Every row with the sum of ``value`` over all rows up to it by ``order``.

    Rows with equal ``order`` share a sum. The rows are cut into range slices; each
    slice adds the totals of the earlier ones, of which there is one row per slice,
    to its own running sum, so no task holds the whole sequence.
    """
    tagged = _sliced(df, [order], slices)
    totals, before, at = {}, [], 0
    for row in tagged.groupBy("_slice").agg(F.sum(value).alias("total")).collect():
        totals[row["_slice"]] = row["total"] or 0
    for part in sorted(totals):
        before.append((part, at))
        at += totals[part]
    starts = df.sparkSession.createDataFrame(before, "_slice int, _before long")
    local = F.sum(value).over(Window.partitionBy("_slice").orderBy(order))
    joined = tagged.withColumn("_local", local).join(starts, "_slice")
    return joined.select(*df.columns, (F.coalesce("_local", F.lit(0)) + F.col("_before")).alias(out))


def last_known_within(
    df: DataFrame, group: str, order: Sequence[str], value: str, slices: int | None = None
) -> DataFrame:
    """Every row with ``value`` taken from the last row of its group, up to itself, that has one.

    ``order`` is a total order within the group. A group may be larger than any task
    can hold: its rows are cut into range slices, and a slice without a value yet
    takes the last one of the earlier slices, from a table with one row per group and
    slice. The group must not be NULL.
    """
    order = list(order)
    tagged = _sliced(df, [group, *order], slices)
    up_to = Window.partitionBy("_slice", group).orderBy(*order)
    local = tagged.withColumn("_local", F.last(value, ignorenulls=True).over(up_to))
    lasts = tagged.groupBy(group, "_slice").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last")
    )
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(
        group, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")
    )
    others = [c for c in df.columns if c != value]
    return local.join(carried, [group, "_slice"]).select(
        *others, F.coalesce("_local", "_carried").alias(value)
    )
