"""General DataFrame steps the cleaning is composed of, with their constants as
parameters, usable on any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.functions.dates import year_range_predicate
from sortiekit.functions.names import normalize_header_text


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep exactly ``names`` (in that order), matched by exact name; a missing
    column raises."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def designate_key(df: DataFrame, column: str, name: str) -> DataFrame:
    """Make ``column`` the leading key column, stored as ``name``. Keys are not
    deduplicated."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(F.col(f"`{column}`").alias(name), *rest)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized snake-case name; two columns that
    normalize to the same name raise instead of silently shadowing each other."""
    names = [normalize_header_text(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalized column names collide: {names}")
    return df.toDF(*names)


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the given columns by their defaults; other columns untouched."""
    return df.fillna(dict(defaults))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (written as ``IS NOT NULL`` tests,
    which reach the Parquet scan as pushed filters)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_blocklisted(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` exactly (case-sensitive,
    untrimmed). A null is kept: a bare ``NOT IN`` would drop it too."""
    c = F.col(col)
    return df.where(c.isNull() | ~c.isin(*values))


def drop_all_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where every one of ``cols`` is null (zero counts as present)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def patch_rows(df: DataFrame, patches: Sequence[tuple[Column, Mapping[str, object]]]) -> DataFrame:
    """Conditional multi-column update: each patch is (condition, {column: value}).
    All conditions are evaluated on the unpatched row, in one projection; the
    first matching patch wins for a column."""
    updates: dict[str, Column] = {}
    for col in {c for _, values in patches for c in values}:
        expr = None
        for cond, values in patches:
            if col in values:
                expr = F.when(cond, F.lit(values[col])) if expr is None else expr.when(cond, F.lit(values[col]))
        updates[col] = expr.otherwise(F.col(col))
    return df.withColumns(updates)


def filter_slice(df: DataFrame, equals: Mapping[str, object], date_col: str | None = None,
                 year: int | None = None) -> DataFrame:
    """AND of column equalities, optionally within one calendar year of ``date_col``
    (as a half-open range so the scan can use it)."""
    cond = F.lit(True)
    for col, value in equals.items():
        cond = cond & (F.col(col) == F.lit(value))
    if year is not None:
        cond = cond & year_range_predicate(date_col, year)
    return df.where(cond)


def filter_dated(df: DataFrame, date_col: str = "mission_date") -> DataFrame:
    """Leave undated rows out."""
    return df.where(F.col(date_col).isNotNull())


def sort_chronologically(df: DataFrame, date_col: str, tiebreak: Sequence[str]) -> DataFrame:
    """Date ascending with nulls last, then the tie-break columns; meant just before a sink."""
    return df.orderBy(F.col(date_col).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak])
