"""Version history, line outcomes and the CSV job against plain Python, on small invented rows."""

import csv
import datetime as dt
import io
import random
from collections import Counter

import pytest

from sortiekit.plans import etl
from sortiekit.sources.tables import EXPORT_LINE_SCHEMA, MISSION_RECORD_SCHEMA, NAME_RULE_SCHEMA
T0 = dt.datetime(2024, 1, 1)


def tables(spark, folder, missions, lines):
    spark.createDataFrame(missions, MISSION_RECORD_SCHEMA).repartition(3).write.parquet(f"{folder}/mission_records.parquet")
    spark.createDataFrame(lines, EXPORT_LINE_SCHEMA).repartition(3).write.parquet(f"{folder}/mission_export_lines.parquet")
    spark.createDataFrame([(1, "target", 1, "(?i)SIAM", "THAILAND"), (2, "aircraft", 1, "ZZZZ", "")],
                          NAME_RULE_SCHEMA).write.parquet(f"{folder}/name_rules.parquet")
    return folder


def mission(i, entered, aircraft="LANC", total=5.0, country="USA", theater=None):
    return (i, "3/4/1944", theater, country, None, aircraft, "JAPAN", None, None, None, None, None, total, None, None, total, entered)


def clean(aircraft, total, country):
    """What cleaning makes of such a row, or None if it drops it."""
    if aircraft is None or aircraft == "HVY" or total is None:
        return None
    return dt.date(1944, 3, 4), country or "UNKNOWN", "JAPAN", aircraft, total, None, None, total, "BOMBING"


def invented(seed):
    """Few ids and values, so that ties, repeats and drops are frequent."""
    rng = random.Random(seed)
    pick = lambda: (rng.choice(["LANC", "LANC", "WELL", "HVY", None]), rng.choice([5.0, 5.0, 7.0, None]), rng.choice(["USA", "USA", None]))
    missions = [(rng.randrange(25), T0 + dt.timedelta(days=rng.randrange(6)), *pick()) for _ in range(160)]
    missions += missions[:20]
    exports = [(f"e/{rng.choice('abc')}.csv", rng.choice([*range(15), 90, 91, None]), *pick()) for _ in range(70)]
    return missions, exports


def csv_text(rows, headers):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerows([headers, *rows])
    return out.getvalue()


# Quoted fields made up to hold line breaks, empty lines, commas and quotes.
CSV_HEADERS = ["Notes", *[h for h in etl.SOURCE_HEADERS]]
CSV_ROWS = [["first\n\nline, with \"quotes\"", k % 50 if k % 7 else "", "3/4/1944", "USA", "LANC" if k % 3 else "HVY",
             "SIAM\nMINING" if k % 5 == 0 else "SIAM", 2.5, "", "n/a", 4.0 if k % 11 == 0 else ""] for k in range(400)]
CSV_CLEAN = Counter(
    (k % 50 if k % 7 else None, dt.date(1944, 3, 4), "USA", "THAILAND\nMINING" if k % 5 == 0 else "THAILAND", "LANC", 2.5, None, None,
     4.0 if k % 11 == 0 else 2.5, "MINING" if k % 5 == 0 else "BOMBING") for k in range(400) if k % 3)


def test_csv_job_from_lines(spark, scratch):
    text = csv_text(CSV_ROWS, CSV_HEADERS).splitlines()
    lines = [("e/a.csv", n, line) for n, line in enumerate(text, 1)] + [
        ("e/b.csv", 1, ",".join(etl.SOURCE_HEADERS)), ("e/b.csv", 2, ""), ("e/b.csv", 3, "1,2,3,4,5,6,7,8,9,10")]
    folder = tables(spark, f"{scratch}/tables", [], lines)
    assert Counter(tuple(r) for r in etl.mission_csv_etl(spark, folder).collect()) == CSV_CLEAN
