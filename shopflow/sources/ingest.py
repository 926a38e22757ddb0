"""Schema enforcement and quarantine for any all-text DataFrame.

Each number field of a spec is read by its rule. A row is *typed* when every
present number field reads; otherwise it is *rejected* and kept with its
original text. Both sides are filters over the same scan, so the split adds no
shuffle and the two sides together are exactly the raw rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import (
    amount_fails,
    amount_of_valid,
    count_fails,
    count_of_valid,
    plain_number,
)
from shopflow.specs import AMOUNT, COUNT, SourceSpec

_FAILURES = {AMOUNT: amount_fails, COUNT: count_fails}
# Readings for text that already passed its rule: plain casts, no shape checks.
_VALID_READERS = {AMOUNT: amount_of_valid, COUNT: count_of_valid}
# Column of raw rows that says whether they fail, if that was stored with them.
FAILS = "_fails"


class Ingested(NamedTuple):
    """The two sides of one source after schema enforcement."""

    typed: DataFrame
    rejected: DataFrame


def failure(spec: SourceSpec, text: Callable[[str], Column] = F.col) -> Column:
    """True when any present number field of the row fails its rule; ``text`` gives a field's text."""
    flags = [_FAILURES[k](text(c)) for c, k in spec.numeric]
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def checked(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """``raw`` with the outcome of its number checks, so that stored rows are checked only once."""
    return raw.withColumn(FAILS, failure(spec))


def _fails(raw: DataFrame, spec: SourceSpec) -> Column:
    """The outcome stored with the rows; those without one are checked now."""
    return F.coalesce(F.col(FAILS), failure(spec)) if FAILS in raw.columns else failure(spec)


def typed_rows(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows whose number fields all read, with those fields typed.

    The shape checks run once, in the filter; the kept rows are known to be
    valid, so their fields are typed with plain casts.
    """
    kinds = dict(spec.columns)
    return raw.where(~_fails(raw, spec)).select(
        *[
            (_VALID_READERS[kinds[c]](F.col(c)) if kinds[c] in _VALID_READERS else F.col(c)).alias(c)
            for c in spec.names
        ]
    )


def rejected_rows(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rows with a failing number field, every column as its original text."""
    return raw.where(_fails(raw, spec)).select(*spec.names)


def ingest(raw: DataFrame, spec: SourceSpec) -> Ingested:
    """Split one raw export into typed and rejected rows."""
    return Ingested(typed_rows(raw, spec), rejected_rows(raw, spec))


def repairable(spec: SourceSpec) -> Column:
    """True for a rejected row whose number fields all read in plain form."""
    return failure(spec) & ~failure(spec, plain_number)


def with_plain_numbers(rows: DataFrame, spec: SourceSpec) -> DataFrame:
    """``rows`` with the text of every number field in plain form."""
    return rows.withColumns({c: plain_number(c) for c, _ in spec.numeric})
