"""Sinks: the weight anomaly report file and the serving table.

Sink settings and credentials are validated before any data is read, so a job
never does its work only to fail at the last step.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortiekit.operators.ordering import with_global_position


def report_order(df: DataFrame, date_col: str, key_col: str) -> list[Column]:
    """Report order: date ascending with nulls last, then key, then the remaining
    columns so that the order is repeatable."""
    rest = [c for c in df.columns if c not in (date_col, key_col)]
    return ([F.col(f"`{date_col}`").asc_nulls_last(), F.col(f"`{key_col}`").asc_nulls_last()]
            + [F.col(f"`{c}`").asc_nulls_first() for c in rest])


def write_exception_report(report: DataFrame, path: str, date_col: str = "mission_date",
                           key_col: str = "Mission ID") -> bool:
    """Write the report as CSV under ``path``, only when there are rows: the lines of
    :func:`csv_lines` in part files that, joined in name order, are the file with its one
    header. Returns whether anything was written (an existing older report at ``path``
    is then left as it was)."""
    if report.isEmpty():
        return False
    lines = csv_lines(report, report_order(report, date_col, key_col))
    ordered = lines.repartitionByRange("line_no").sortWithinPartitions("line_no").select("line")
    ordered.write.mode("overwrite").text(path)
    return True


def double_text(value: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value, with
    ``.0`` on whole numbers (``15000.0``, ``0.365``, ``12345678.0``). Plain
    notation is used from 1e-4 up to 1e16; outside that range the scientific form
    of the JVM is kept."""
    plain = F.regexp_replace(value.cast("decimal(38,22)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    magnitude = F.abs(value)
    in_range = (magnitude >= 1e-4) & (magnitude < 1e16)
    return F.when(value.isNull(), F.lit(None)).when(in_range, plain).otherwise(value.cast("string"))


def csv_field(value: Column, data_type: T.DataType) -> Column:
    """One CSV field as text: null as empty, dates ISO, doubles as
    :func:`double_text`, text quoted when it holds a comma, quote or line break."""
    if isinstance(data_type, T.DateType):
        text = F.date_format(value, "yyyy-MM-dd")
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = double_text(value.cast("double"))
    elif isinstance(data_type, T.StringType):
        needs = value.rlike('[,"\r\n]')
        text = F.when(needs, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))) \
            .otherwise(value)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def csv_lines(df: DataFrame, order: list[Column]) -> DataFrame:
    """The CSV file a DataFrame would be written as, one (line_no, line) row per
    line: the header as line 1, then rows in ``order``, numbered in parallel.
    With no rows there are no lines."""
    header = ",".join(df.columns)
    fields = [csv_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    rows = df.withColumn("_line", F.concat_ws(",", *fields))
    numbered = with_global_position(rows, order, "_pos").select(
        (F.col("_pos") + 1).cast("int").alias("line_no"), F.col("_line").alias("line"))
    head = df.limit(1).select(F.lit(1).alias("line_no"), F.lit(header).alias("line"))
    return head.unionByName(numbered)


@dataclass(frozen=True)
class ServingTarget:
    """Where the clean serving table goes.

    ``kind`` is ``parquet`` (``location`` is a path), ``table`` (``location`` is a
    catalog table name) or ``jdbc`` (``location`` is the table name, ``url`` the
    JDBC URL; the password is read from the environment variable named by
    ``password_env`` and passed as a connection property, never in the URL).
    ``partition_by`` lays a Parquet or catalog table out by those columns (for
    example a year column), so readers filtering on them skip whole folders.
    """

    kind: str
    location: str
    url: str | None = None
    user: str | None = None
    password_env: str | None = None
    options: dict = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def validate(self) -> dict:
        """Check the settings; return JDBC connection properties. Raises before any
        data is touched when something required is missing."""
        if self.kind not in ("parquet", "table", "jdbc"):
            raise ValueError(f"unknown serving target kind {self.kind!r}")
        if not self.location:
            raise ValueError("serving target needs a location")
        if self.kind != "jdbc":
            return {}
        if not self.url:
            raise ValueError("JDBC serving target needs a url")
        password = os.environ.get(self.password_env or "", "")
        if not self.password_env or not password:
            raise PermissionError("database password not found: refusing to load the serving table")
        props = {"password": password, **self.options}
        if self.user:
            props["user"] = self.user
        return props


def replace_table(df: DataFrame, target: ServingTarget) -> None:
    """Drop and recreate the serving table with ``df``'s rows (key column first).
    A rerun replaces the table again, so it never appends."""
    props = target.validate()
    writer = df.write.mode("overwrite")
    if target.partition_by and target.kind != "jdbc":
        writer = writer.partitionBy(*target.partition_by)
    if target.kind == "parquet":
        writer.parquet(target.location)
    elif target.kind == "table":
        writer.saveAsTable(target.location)
    else:
        writer.option("truncate", "false").jdbc(target.url, target.location, properties=props)


def scan_table(spark: SparkSession, target: ServingTarget) -> DataFrame:
    """Read the serving table back."""
    props = target.validate()
    if target.kind == "parquet":
        return spark.read.parquet(target.location)
    if target.kind == "table":
        return spark.table(target.location)
    return spark.read.jdbc(target.url, target.location, properties=props)
