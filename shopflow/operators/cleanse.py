"""Spec-driven cleaning of typed rows.

The order of steps is part of the meaning: exact duplicates are removed first
(on the typed values, dates still text), then rows missing a required key are
dropped, then the date is parsed, case-normalised fields are lower-cased and
sign flags are added. Rows that differ only in date format or letter case
therefore both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.parsing import export_date
from shopflow.specs import SourceSpec


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column, NULL equal to NULL.

    Runs as a hash aggregate with map-side combining, so a row repeated many
    times is collapsed before the shuffle.
    """
    return df.distinct()


def drop_missing_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL (an empty string is kept)."""
    if not keys:
        return df
    return df.dropna(how="any", subset=list(keys))


def missing_key_rows(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows :func:`drop_missing_keys` removes."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.where(cond)


def normalise(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Parse the date, lower-case the case-folded fields and add sign flags."""
    changes = {}
    if spec.date_column:
        changes[spec.date_column] = export_date(F.col(spec.date_column))
    for c in spec.lowered:
        changes[c] = F.lower(F.col(c))
    for flag, source in spec.negative_flags:
        changes[flag] = F.col(source) < F.lit(0)
    return df.withColumns(changes) if changes else df


def cleanse(typed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Duplicates out, keyless rows out, then normalisation."""
    deduped = drop_exact_duplicates(typed)
    return normalise(drop_missing_keys(deduped, spec.required_keys), spec)
