"""Dashboard subtotals, gaps in the records, and turning points of payloads, targets and tonnage, over
clean dated missions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortiekit.functions.dates import year_of
from sortiekit.functions.numeric import HE, INC, TOTAL, round_ratio_half_up
from sortiekit.operators.frames import filter_dated
from sortiekit.operators.tonnage import exact_sum, grouped_tonnage, round_columns
from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, enriched_missions

DIMENSIONS = ("mission_year", "country", "target_country", "aircraft_series")


def month_number(date: Column | str) -> Column:
    """Calendar months counted on without a break, so that neighbours differ by one."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("int")


def month_text(number: Column) -> Column:
    """A :func:`month_number` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(number / 12).cast("int"), number % 12 + 1)


def tonnage_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missions, distinct mission ids and tons for every combination of year, country, target
    and aircraft, and for all subtotals down to the grand total.

    Mission rows are summed per full combination first; only those sums are repeated for the
    sixteen subsets. An id that stands in one combination counts once in each of its subtotals.
    The few ids in several combinations are counted apart, so that no subtotal has one twice.
    """
    missions = filter_dated(enriched_missions(spark, data_dir)).withColumn(
        "mission_year", year_of("mission_date"))
    tons = {"he_tons": HE, "incendiary_tons": INC, "total_tons": TOTAL}
    per_id = grouped_tonnage(missions, [*DIMENSIONS, "mission_id"], tons).withColumn(
        "_alone", F.count(F.lit(1)).over(Window.partitionBy("mission_id")) == 1)
    sums = ["missions", "mission_ids", *tons]
    full = per_id.groupBy(*DIMENSIONS).agg(
        F.sum("missions").alias("missions"), F.count(F.when(F.col("_alone"), F.col("mission_id"))).alias("mission_ids"), *(F.sum(t).alias(t) for t in tons))
    shared = _with_subtotals(per_id.where(~F.col("_alone") & F.col("mission_id").isNotNull()), ["mission_id"]).distinct().drop("mission_id").withColumns(
        {"missions": F.lit(0).cast("bigint"), "mission_ids": F.lit(1).cast("bigint")})
    rows = _with_subtotals(full, sums).unionByName(shared, allowMissingColumns=True)
    found = rows.groupBy("grouped_by", *DIMENSIONS).agg(*(F.sum(c).alias(c) for c in sums))
    return round_columns(found, list(tons))


def _with_subtotals(df: DataFrame, values: list[str]) -> DataFrame:
    """Each row once per subset of the dimensions, the others null; ``grouped_by`` names the subset."""
    subsets = [s for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
    types = dict(df.dtypes)
    copies = F.array(*(F.struct(F.lit(",".join(s)).alias("grouped_by"), *(
        (F.col(d) if d in s else F.lit(None).cast(types[d])).alias(d) for d in DIMENSIONS)) for s in subsets))
    return df.select(F.explode(copies).alias("_copy"), *values).select("_copy.*", *values)


def record_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar months without records between two months with some, for every country
    and theater, and the tonnage just before and after each."""
    missions = filter_dated(enriched_missions(spark, data_dir, names=False))
    months = grouped_tonnage(missions, ["country", "theater", month_number("mission_date").alias("month")],
                             {"tons_before": TOTAL}, count_as=None)
    order = Window.partitionBy("country", "theater").orderBy("month")
    gaps = months.withColumns({"_next": F.lead("month").over(order), "tons_after": F.lead("tons_before").over(order)})
    gaps = gaps.where(F.col("_next") > F.col("month") + 1)
    return round_columns(gaps.select(
        "country", "theater", month_text(F.col("month") + 1).alias("first_missing"),
        month_text(F.col("_next") - 1).alias("last_missing"), (F.col("_next") - F.col("month") - 1).alias("months_missing"),
        "tons_before", "tons_after"), ["tons_before", "tons_after"])


def incendiary_pivot_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every country and target the month at which the incendiary share of the tonnage rose
    most, from the three months before it to the three months that begin with it.

    Months count only where all six have records. Rows with weights that disagree are left out,
    since weights keyed in pounds would swamp the shares."""
    missions = enriched_missions(spark, data_dir).where(F.col("mission_date").isNotNull() & ~F.col("is_anomaly"))
    keys = ["country", "target_country"]
    months = missions.groupBy(*keys, month_number("mission_date").alias("month")).agg(
        exact_sum(F.coalesce(INC, F.lit(0.0))).alias("inc"), exact_sum(TOTAL).alias("total"))
    order = Window.partitionBy(*keys).orderBy("month")
    before, after = order.rangeBetween(-3, -1), order.rangeBetween(0, 2)

    def share(frame) -> Column:
        # Shares have two decimals, so as decimals their difference is exact.
        return round_ratio_half_up(F.sum("inc").over(frame), F.sum("total").over(frame), 2, 100).cast("decimal(30,2)")
    complete = (F.count("month").over(before) == 3) & (F.count("month").over(after) == 3)
    found = months.select(*keys, "month", complete.alias("complete"), F.sum("total").over(before).alias("total_before"),
                          F.sum("total").over(after).alias("total_after"), share(before).alias("before_percentage"),
                          share(after).alias("after_percentage"))
    found = found.where("complete AND total_before > 0 AND total_after > 0").withColumn(
        "shift", F.col("after_percentage") - F.col("before_percentage")).where("shift > 0")
    best = found.groupBy(*keys).agg(F.max_by(
        F.struct("month", "before_percentage", "after_percentage", "shift"), F.struct("shift", -F.col("month"))).alias("b"))
    return best.select(*keys, month_text(F.col("b.month")).alias("pivot_month"), *(
        F.col(f"b.{c}").cast("double").alias(c) for c in ("before_percentage", "after_percentage", "shift")))


def primary_target_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every attacking country, the runs of successive months in which the same target
    received most of its tonnage. Months without records do not end a run."""
    missions = filter_dated(enriched_missions(spark, data_dir))
    sums = grouped_tonnage(missions, ["country", month_number("mission_date").alias("month"), "target_country"],
                           {"tons": TOTAL}, count_as=None)
    # Equal tonnage goes to the smaller name, a missing name last.
    place = F.struct(F.col("tons").isNull(), -F.col("tons"), F.col("target_country").isNull(), F.col("target_country"))
    months = sums.groupBy("country", "month").agg(
        F.min_by(F.struct("target_country", "tons"), place).alias("first"), F.sum("tons").alias("country_tons")).select(
        "country", "month", F.col("first.target_country").alias("primary_target"), F.col("first.tons").alias("target_tons"), "country_tons")
    order = Window.partitionBy("country").orderBy("month")
    begins = F.lag("month").over(order).isNull() | ~F.lag("primary_target").over(order).eqNullSafe(F.col("primary_target"))
    runs = months.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(order))
    periods = runs.groupBy("country", "_run", "primary_target").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.count(F.lit(1)).cast("int").alias("active_months"),
        F.sum("target_tons").alias("target_tons"), F.sum("country_tons").alias("country_tons"))
    return round_columns(periods.select(
        "country", month_text(F.col("first")).alias("first_month"), month_text(F.col("last")).alias("last_month"),
        "primary_target", "active_months", "target_tons", "country_tons"), ["target_tons", "country_tons"])


# Months that the growth before and from a turning point is fitted to, at least.
MIN_TREND_MONTHS = 6


def tonnage_escalation_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every attacking country, the month from which its monthly tonnage grew faster than
    before, with the monthly growth before and from then on.

    Two lines are fitted to the logarithm of the tonnage, one on each side of a month; the month
    with the least squared error is the onset. A country's first and last month may be incomplete
    and are left out, as are months without tonnage.
    """
    missions = filter_dated(enriched_missions(spark, data_dir, names=False))
    months = grouped_tonnage(missions, ["country", month_number("mission_date").alias("month")], {"tons": TOTAL}, count_as=None)
    whole = Window.partitionBy("country")
    inner = months.withColumns({"_first": F.min("month").over(whole), "_last": F.max("month").over(whole)}).where(
        (F.col("month") > F.col("_first")) & (F.col("month") < F.col("_last")) & (F.col("tons") > 0))
    points = inner.select("country", "month", (F.col("month") - F.col("_first")).cast("double").alias("x"),
                          F.log(F.col("tons").cast("double")).alias("y"))
    order = Window.partitionBy("country").orderBy("month")
    sides = {"before": order.rowsBetween(Window.unboundedPreceding, -1), "after": order.rowsBetween(0, Window.unboundedFollowing)}
    fits = points.select("country", "month", *(measure.over(frame).alias(f"{name}_{side}") for side, frame in sides.items() for name, measure in (
        ("n", F.count(F.lit(1))), ("sxx", F.regr_sxx("y", "x")), ("sxy", F.regr_sxy("y", "x")), ("syy", F.regr_syy("y", "x")))))
    fits = fits.where((F.col("n_before") >= MIN_TREND_MONTHS) & (F.col("n_after") >= MIN_TREND_MONTHS))
    slope = {side: F.col(f"sxy_{side}") / F.col(f"sxx_{side}") for side in sides}
    error = sum(F.col(f"syy_{side}") - F.col(f"sxy_{side}") * slope[side] for side in sides)
    fits = fits.select("country", "month", error.alias("error"), *(s.alias(side) for side, s in slope.items())).where("after > before")
    best = fits.groupBy("country").agg(F.min_by(F.struct("month", "before", "after"), F.struct("error", "month")).alias("b"))
    return best.select("country", month_text(F.col("b.month")).alias("onset_month"), *(
        (F.expm1(f"b.{side}") * 100).alias(f"growth_{side}_percentage") for side in sides))


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL.
# ---------------------------------------------------------------------------


def _tons_sql(column: str) -> str:
    return f"CAST(round(sum(CAST({column} AS DECIMAL(28,6))), 2) AS DOUBLE)"


TONNAGE_DRILLDOWN_SQL = CLEAN_MISSIONS_SQL + f""",
dated AS (SELECT *, CAST(year(mission_date) AS BIGINT) AS mission_year FROM clean WHERE mission_date IS NOT NULL)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)}) AS grouped_by,
       {", ".join(DIMENSIONS)}, count(*) AS missions, count(DISTINCT mission_id) AS mission_ids,
       {_tons_sql(HE)} AS he_tons, {_tons_sql(INC)} AS incendiary_tons, {_tons_sql(TOTAL)} AS total_tons
FROM dated GROUP BY CUBE ({", ".join(DIMENSIONS)})
HAVING count(*) > 0
"""

RECORD_COVERAGE_GAPS_SQL = CLEAN_MISSIONS_SQL + f""",
months AS (
    SELECT country, theater, date_trunc('month', mission_date) AS month, {_tons_sql(TOTAL)} AS tons
    FROM clean WHERE mission_date IS NOT NULL GROUP BY ALL),
pairs AS (
    SELECT *, lead(month) OVER w AS next_month, lead(tons) OVER w AS next_tons
    FROM months WINDOW w AS (PARTITION BY country, theater ORDER BY month))
SELECT country, theater, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
       strftime(next_month - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
       CAST(date_diff('month', month, next_month) - 1 AS INTEGER) AS months_missing, tons AS tons_before,
       next_tons AS tons_after
FROM pairs WHERE date_diff('month', month, next_month) > 1
"""

# Sums are whole millionths of a ton here, so shares round exactly in integers.
INCENDIARY_PIVOT_MONTHS_SQL = CLEAN_MISSIONS_SQL + f""",
months AS (
    SELECT country, target_country, 12 * year(mission_date) + month(mission_date) - 1 AS m,
           CAST(sum(coalesce(CAST({INC} AS DECIMAL(28,6)), 0)) * 1000000 AS HUGEINT) AS inc,
           CAST(coalesce(sum(CAST({TOTAL} AS DECIMAL(28,6))), 0) * 1000000 AS HUGEINT) AS total
    FROM clean WHERE mission_date IS NOT NULL AND NOT is_anomaly GROUP BY ALL),
frames AS (
    SELECT a.country, a.target_country, a.m, count(*) AS n,
           sum(b.inc) FILTER (b.m < a.m) AS inc1, sum(b.total) FILTER (b.m < a.m) AS total1,
           sum(b.inc) FILTER (b.m >= a.m) AS inc2, sum(b.total) FILTER (b.m >= a.m) AS total2
    FROM months a JOIN months b ON a.country = b.country AND a.target_country IS NOT DISTINCT FROM b.target_country
         AND b.m BETWEEN a.m - 3 AND a.m + 2
    GROUP BY ALL),
shares AS (
    SELECT *, CAST((20000 * inc1 + total1) // (2 * total1) AS BIGINT) AS p1,
           CAST((20000 * inc2 + total2) // (2 * total2) AS BIGINT) AS p2
    FROM frames WHERE n = 6 AND total1 > 0 AND total2 > 0)
SELECT country, target_country, printf('%04d-%02d', m // 12, m % 12 + 1) AS pivot_month, p1 / 100.0 AS before_percentage,
       p2 / 100.0 AS after_percentage, (p2 - p1) / 100.0 AS shift
FROM shares WHERE p2 > p1
QUALIFY row_number() OVER (PARTITION BY country, target_country ORDER BY p2 - p1 DESC, m) = 1
"""

PRIMARY_TARGET_PERIODS_SQL = CLEAN_MISSIONS_SQL + f""",
sums AS (
    SELECT country, date_trunc('month', mission_date) AS month, target_country,
           sum(CAST({TOTAL} AS DECIMAL(28,6))) AS tons
    FROM clean WHERE mission_date IS NOT NULL GROUP BY ALL),
months AS (
    SELECT *, sum(tons) OVER (PARTITION BY country, month) AS all_tons
    FROM sums
    QUALIFY row_number() OVER (PARTITION BY country, month ORDER BY tons DESC NULLS LAST, target_country NULLS LAST) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY month)
              - row_number() OVER (PARTITION BY country, target_country ORDER BY month) AS run
    FROM months)
SELECT country, strftime(min(month), '%Y-%m') AS first_month, strftime(max(month), '%Y-%m') AS last_month,
       target_country AS primary_target, CAST(count(*) AS INTEGER) AS active_months,
       CAST(round(sum(tons), 2) AS DOUBLE) AS target_tons, CAST(round(sum(all_tons), 2) AS DOUBLE) AS country_tons
FROM runs GROUP BY country, target_country, run
"""

TONNAGE_ESCALATION_ONSET_SQL = CLEAN_MISSIONS_SQL + f""",
months AS (
    SELECT country, 12 * year(mission_date) + month(mission_date) - 1 AS m, sum(CAST({TOTAL} AS DECIMAL(28,6))) AS tons
    FROM clean WHERE mission_date IS NOT NULL GROUP BY ALL),
points AS (
    SELECT country, m, ln(CAST(tons AS DOUBLE)) AS y
    FROM (SELECT *, min(m) OVER w AS a, max(m) OVER w AS b FROM months WINDOW w AS (PARTITION BY country))
    WHERE m > a AND m < b AND tons > 0),
sides AS (
    SELECT c.country, c.m, p.m >= c.m AS later, count(*) AS n, regr_slope(p.y, p.m - c.m) AS slope,
           regr_syy(p.y, p.m - c.m) * (1 - regr_r2(p.y, p.m - c.m)) AS error
    FROM points c JOIN points p ON p.country = c.country GROUP BY ALL)
SELECT a.country, printf('%04d-%02d', a.m // 12, a.m % 12 + 1) AS onset_month,
       100 * (exp(a.slope) - 1) AS growth_before_percentage, 100 * (exp(b.slope) - 1) AS growth_after_percentage
FROM sides a JOIN sides b ON a.country = b.country AND a.m = b.m AND NOT a.later AND b.later
WHERE a.n >= {MIN_TREND_MONTHS} AND b.n >= {MIN_TREND_MONTHS} AND b.slope > a.slope
QUALIFY row_number() OVER (PARTITION BY a.country ORDER BY a.error + b.error, a.m) = 1
"""
