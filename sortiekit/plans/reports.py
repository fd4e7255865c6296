"""Tonnage reports over the clean mission table.

All reports share one shape: a filter that reaches the scan where it can, one
grouping with exact decimal sums (partial aggregation absorbs hot keys), then at
most a window over the already grouped rows, and rounding at the very end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sortiekit.functions.dates import month_bucket, year_of
from sortiekit.functions.numeric import FRAG, HE, INC, TOTAL, round_half_up, round_ratio_half_up
from sortiekit.operators.frames import filter_dated, filter_slice
from sortiekit.operators.tonnage import (
    exact_sum,
    grouped_tonnage,
    rank_within,
    round_columns,
    running_total,
    top_overall,
    top_per_group,
)
from sortiekit.plans.missions import CLEAN_MISSIONS_SQL, enriched_missions
from sortiekit.session import cut_lineage


def _dated(spark: SparkSession, data_dir: str, names: bool = True) -> DataFrame:
    return filter_dated(enriched_missions(spark, data_dir, names))


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("mission_month", month_bucket("mission_date"))


def _year(df: DataFrame) -> DataFrame:
    return df.withColumn("mission_year", year_of("mission_date"))


# --- Reports over any clean table ------------------------------------------------
# These take a DataFrame with the clean serving-table columns, e.g. one read back
# with ``sources.sinks.scan_table``, so reports can run off the loaded table
# without cleaning the raw rows again.

def monthly_component_share(clean: DataFrame, country: str = "USA", target: str = "JAPAN",
                            year: int = 1945) -> DataFrame:
    """Monthly HE and incendiary tonnage of one country's missions against one target
    in one year, with the incendiary share of the recorded total (can exceed 100;
    null when a sum is null or the total sum is 0). Mission type is ignored."""
    df = filter_slice(clean, {"country": country, "target_country": target}, "mission_date", year)
    g = grouped_tonnage(_month(df), ["mission_month"], {"he": HE, "inc": INC, "total": TOTAL},
                        count_as=None)
    return g.select(
        "mission_month",
        round_half_up("he").alias("he_tons"),
        round_half_up("inc").alias("incendiary_tons"),
        round_ratio_half_up("inc", "total", 2, multiplier=100).alias("incendiary_percentage"),
    ).orderBy("mission_month")


def cumulative_monthly_total(clean: DataFrame, country: str = "USA") -> DataFrame:
    """Monthly tonnage of one attacking country's dated missions and the running
    total of the unrounded monthly sums; months without missions are absent."""
    df = filter_slice(filter_dated(clean), {"country": country})
    g = grouped_tonnage(_month(df), ["mission_month"], {"tons": TOTAL}, count_as=None)
    g = running_total(g, [], "mission_month", "tons", "cumulative")
    return g.select(
        "mission_month",
        round_half_up("tons").alias("tons_this_month"),
        round_half_up("cumulative").alias("cumulative_tons_dropped"),
    ).orderBy("mission_month")


def yearly_target_sums(clean: DataFrame) -> DataFrame:
    """Missions and exact tonnage per calendar year and target over dated rows
    (a null target is its own group)."""
    return grouped_tonnage(_year(filter_dated(clean)), ["mission_year", "target_country"], {"tons": TOTAL})


def primary_target_per_year(clean: DataFrame) -> DataFrame:
    """For each year, the target that received the most tonnage over all attacking
    countries (ties to the smaller name, null target last)."""
    g = top_per_group(yearly_target_sums(clean), ["mission_year"], "tons", "target_country", "rank", 1)
    return g.select(
        "mission_year",
        F.col("target_country").alias("primary_target"),
        round_half_up("tons").alias("tons_dropped"),
    ).orderBy("mission_year")


def ranked_top_targets(clean: DataFrame, n: int = 10) -> DataFrame:
    """Yearly tonnage and within-year rank of the ``n`` targets with the largest
    overall tonnage (the table behind a ranking chart).

    The yearly sums (one row per year and target) are materialized once, so the
    input is scanned once for both the overall ranking and the yearly rows. The
    chosen targets are a top-``n`` list, so joining them back is a broadcast of at
    most ``n`` rows; the join is null-safe because a null target is a value.
    """
    yearly = cut_lineage(yearly_target_sums(clean))
    overall = yearly.groupBy("target_country").agg(F.sum("tons").alias("overall"))
    chosen = top_overall(overall, "overall", "target_country", n).select(
        F.col("target_country").alias("chosen_target"))
    picked = yearly.join(F.broadcast(chosen),
                         yearly["target_country"].eqNullSafe(chosen["chosen_target"]), "left_semi")
    ranked = rank_within(picked, ["mission_year"], "tons", "target_country", "year_rank")
    return ranked.select(
        "mission_year", "target_country", round_half_up("tons").alias("tons_dropped"),
        F.col("year_rank").cast("int"),
    ).orderBy("mission_year", "year_rank")


# --- Reports over a data folder ---------------------------------------------------

def japan_incendiary_share_1945(spark: SparkSession, data_dir: str, country: str = "USA",
                                target: str = "JAPAN", year: int = 1945) -> DataFrame:
    """Monthly HE and incendiary tonnage of one country's missions against one target
    in one year, with the incendiary share of the recorded total (can exceed 100)."""
    return monthly_component_share(enriched_missions(spark, data_dir), country, target, year)


def usa_cumulative_tonnage(spark: SparkSession, data_dir: str, country: str = "USA") -> DataFrame:
    """Monthly tonnage of one attacking country and its running total over months."""
    return cumulative_monthly_total(enriched_missions(spark, data_dir, names=False), country)


def _yearly_target_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_target_sums(enriched_missions(spark, data_dir))


def primary_target_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, the target that received the most tonnage over all attacking
    countries (ties to the smaller name, null target last)."""
    return primary_target_per_year(enriched_missions(spark, data_dir))


def top10_targets_each_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most heavily bombed targets of each year, ranked."""
    g = top_per_group(_yearly_target_sums(spark, data_dir), ["mission_year"], "tons",
                      "target_country", "year_rank", n)
    return g.select(
        "mission_year", F.col("year_rank").cast("int"), "target_country",
        round_half_up("tons").alias("tons_dropped"),
    ).orderBy("mission_year", "year_rank")


def target_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target's yearly missions and tonnage with its position within the year."""
    g = rank_within(_yearly_target_sums(spark, data_dir), ["mission_year"], "tons",
                    "target_country", "year_position")
    return g.select(
        "mission_year", "target_country", "missions", round_half_up("tons").alias("tons"),
        F.col("year_position").cast("int"),
    ).orderBy("mission_year", "year_position")


def top_targets_by_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Yearly tonnage and within-year rank of the ``n`` targets with the largest
    overall tonnage (the table behind a ranking chart)."""
    return ranked_top_targets(enriched_missions(spark, data_dir), n)


def monthly_component_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly missions and tonnage by ordnance component over all dated missions."""
    g = grouped_tonnage(_month(_dated(spark, data_dir, names=False)), ["mission_month"],
                        {"he_tons": HE, "incendiary_tons": INC, "fragmentation_tons": FRAG,
                         "total_tons": TOTAL})
    return round_columns(g, ["he_tons", "incendiary_tons", "fragmentation_tons", "total_tons"]) \
        .orderBy("mission_month")


def cumulative_tonnage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tonnage and its running total for every attacking country."""
    g = grouped_tonnage(_month(_dated(spark, data_dir, names=False)), ["country", "mission_month"],
                        {"tons": TOTAL}, count_as=None)
    g = running_total(g, ["country"], "mission_month", "tons", "cumulative")
    return g.select(
        "country", "mission_month", round_half_up("tons").alias("tons_this_month"),
        round_half_up("cumulative").alias("cumulative_tons"),
    ).orderBy("country", "mission_month")


def yearly_target_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly missions, tonnage and HE per attacking country and target."""
    g = grouped_tonnage(_year(_dated(spark, data_dir)), ["mission_year", "country", "target_country"],
                        {"tons": TOTAL, "he_tons": HE})
    return round_columns(g, ["tons", "he_tons"]).orderBy("mission_year", "country", "target_country")


def incendiary_share_by_target_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incendiary share of tonnage per attacking country, target and year."""
    g = grouped_tonnage(_year(_dated(spark, data_dir)), ["mission_year", "country", "target_country"],
                        {"he": HE, "inc": INC, "total": TOTAL}, count_as=None)
    return g.select(
        "mission_year", "country", "target_country",
        round_half_up("he").alias("he_tons"),
        round_half_up("inc").alias("incendiary_tons"),
        round_half_up("total").alias("total_tons"),
        round_ratio_half_up("inc", "total", 2, multiplier=100).alias("incendiary_percentage"),
    ).orderBy("mission_year", "country", "target_country")


def anomaly_rate_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean missions flagged as weight anomalies, per country and year
    (year null for undated rows)."""
    df = _year(enriched_missions(spark, data_dir, names=False))
    g = df.groupBy("country", "mission_year").agg(
        F.count(F.lit(1)).alias("missions"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )
    return g.withColumn("anomaly_rate", F.col("anomalies") / F.col("missions")) \
        .orderBy("country", "mission_year")


def aircraft_yearly_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly missions, tonnage and mean tonnage per canonical aircraft series."""
    g = grouped_tonnage(_year(_dated(spark, data_dir)), ["mission_year", "aircraft_series"],
                        {"tons": TOTAL})
    return g.select(
        "mission_year", "aircraft_series", "missions", round_half_up("tons").alias("tons"),
        round_ratio_half_up("tons", "missions").alias("mean_tons"),
    ).orderBy("mission_year", "aircraft_series")


def theater_monthly_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly missions, tonnage and incendiary tonnage per theater of operations."""
    g = grouped_tonnage(_month(_dated(spark, data_dir, names=False)), ["theater", "mission_month"],
                        {"tons": TOTAL, "incendiary_tons": INC})
    return round_columns(g, ["tons", "incendiary_tons"]).orderBy("theater", "mission_month")


def yearly_tonnage_change_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change in tonnage for each attacking country. The previous
    year must be the calendar year just before, not merely the last active one."""
    g = grouped_tonnage(_year(_dated(spark, data_dir, names=False)), ["country", "mission_year"], {"tons": TOTAL},
                        count_as=None)
    w = Window.partitionBy("country").orderBy("mission_year")
    prev_year = F.lag("mission_year").over(w)
    prev_tons = F.lag("tons").over(w)
    g = g.withColumn("prev", F.when(prev_year == F.col("mission_year") - 1, prev_tons))
    return g.select(
        "country", "mission_year", round_half_up("tons").alias("tons"),
        round_half_up("prev").alias("previous_tons"),
        round_ratio_half_up(F.col("tons") - F.col("prev"), F.col("prev"), 2, multiplier=100)
        .alias("change_pct"),
    ).orderBy("country", "mission_year")


def monthly_tonnage_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month trailing average of monthly tonnage per attacking country; months
    without rows are left out of the window, not counted as zero."""
    df = _dated(spark, data_dir, names=False)
    df = df.withColumns({
        "mission_month": month_bucket("mission_date"),
        "month_index": F.year("mission_date") * 12 + F.month("mission_date"),
    })
    g = grouped_tonnage(df, ["country", "mission_month", "month_index"], {"tons": TOTAL},
                        count_as=None)
    w = Window.partitionBy("country").orderBy("month_index").rangeBetween(-2, 0)
    g = g.withColumns({"window_sum": F.sum("tons").over(w), "window_n": F.count("tons").over(w)})
    return g.select(
        "country", "mission_month", round_half_up("tons").alias("tons"),
        round_ratio_half_up("window_sum", "window_n").alias("avg_3m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    ).orderBy("country", "mission_month")


def unit_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly missions, aircraft and tonnage per unit (raw unit designation, null
    as its own group). Partial aggregation keeps the few very busy units cheap."""
    g = grouped_tonnage(_month(_dated(spark, data_dir, names=False)), ["unit_id", "mission_month"],
                        {"tons": TOTAL},
                        extra={"aircraft": F.sum(F.col("attacking_aircraft").cast("bigint"))})
    return g.select("unit_id", "mission_month", "missions", "aircraft",
                    round_half_up("tons").alias("tons")).orderBy("unit_id", "mission_month")


def top_target_cities(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` target cities that received the most tonnage overall."""
    df = _dated(spark, data_dir, names=False).where(F.col("target_city").isNotNull())
    g = grouped_tonnage(df, ["target_city"], {"tons": TOTAL})
    top = top_overall(g, "tons", "target_city", n)
    w = Window.orderBy(F.col("tons").desc_nulls_last(), F.col("target_city").asc_nulls_last())
    return top.select(
        F.row_number().over(w).cast("int").alias("city_rank"), "target_city", "missions",
        round_half_up("tons").alias("tons"),
    ).orderBy("city_rank")


def mission_type_monthly_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly missions, tonnage and distinct targets, split into bombing and mine-laying."""
    g = grouped_tonnage(_month(_dated(spark, data_dir)), ["mission_month", "mission_type"],
                        {"tons": TOTAL}, extra={"targets": F.count_distinct("target_country")})
    return g.select("mission_month", "mission_type", "missions", round_half_up("tons").alias("tons"),
                    "targets").orderBy("mission_month", "mission_type")


def target_first_last_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last strike, active months, missions and tonnage per target country."""
    df = _month(_dated(spark, data_dir))
    g = grouped_tonnage(df, ["target_country"], {"tons": TOTAL}, extra={
        "first_date": F.min("mission_date"),
        "last_date": F.max("mission_date"),
        "active_months": F.count_distinct("mission_month"),
    })
    return g.select("target_country", "first_date", "last_date", "active_months", "missions",
                    round_half_up("tons").alias("tons")).orderBy("target_country")


def undated_tonnage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnage of clean missions with no valid date, per country, and its share of the
    country's whole tonnage. One pass: dated and undated sums side by side."""
    df = enriched_missions(spark, data_dir, names=False)
    undated = F.col("mission_date").isNull()
    g = df.groupBy("country").agg(
        F.count_if(undated).alias("missions"),
        exact_sum(F.when(undated, F.col(TOTAL))).alias("tons"),
        exact_sum(TOTAL).alias("all_tons"),
    ).where(F.col("missions") > 0)
    return g.select(
        "country", "missions", round_half_up("tons").alias("tons"),
        round_ratio_half_up("tons", "all_tons", 2, multiplier=100).alias("share_of_country_tons"),
    ).orderBy("country")


# ---------------------------------------------------------------------------
# Equivalent statements in DuckDB SQL (tables registered as views under their
# names). Each states what its report returns, independently of the Spark plan.
# ---------------------------------------------------------------------------


def _ratio_sql(num: str, den: str, multiplier: int = 1) -> str:
    """Exact ``num * multiplier / den`` rounded half away from zero to 2 places, in
    DuckDB integer arithmetic over micro-units (null when den is 0 or null)."""
    a = f"(abs(CAST(round(({num}) * 1000000) AS HUGEINT)) * {100 * multiplier})"
    b = f"abs(CAST(round(({den}) * 1000000) AS HUGEINT))"
    sign = f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END)"
    q = f"({a} // {b} + CASE WHEN 2 * ({a} % {b}) >= {b} THEN 1 ELSE 0 END)"
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({q} * {sign} AS DOUBLE) / 100 END)"


def _r(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


def _s(col: str) -> str:
    return f"sum(CAST({col} AS DECIMAL(28,6)))"


_DATED = "dated AS (SELECT *, strftime(mission_date, '%Y-%m') AS mission_month, " \
         "CAST(year(mission_date) AS BIGINT) AS mission_year FROM clean WHERE mission_date IS NOT NULL)"

JAPAN_INCENDIARY_SHARE_1945_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT mission_month, {_s('high_explosives_weight_tons')} AS he,
             {_s('incendiary_devices_weight_tons')} AS inc, {_s('total_weight_tons')} AS total
      FROM dated WHERE country = 'USA' AND target_country = 'JAPAN' AND mission_year = 1945
      GROUP BY mission_month)
SELECT mission_month, {_r('he')} AS he_tons, {_r('inc')} AS incendiary_tons,
       {_ratio_sql('inc', 'total', 100)} AS incendiary_percentage
FROM g ORDER BY mission_month
"""

USA_CUMULATIVE_TONNAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT mission_month, {_s('total_weight_tons')} AS tons FROM dated WHERE country = 'USA'
      GROUP BY mission_month)
SELECT mission_month, {_r('tons')} AS tons_this_month,
       {_r('sum(tons) OVER (ORDER BY mission_month)')} AS cumulative_tons_dropped
FROM g ORDER BY mission_month
"""

_YEARLY_TARGET = f"""yt AS (SELECT mission_year, target_country, count(*) AS missions,
      {_s('total_weight_tons')} AS tons FROM dated GROUP BY mission_year, target_country),
ranked AS (SELECT *, row_number() OVER (PARTITION BY mission_year
      ORDER BY tons DESC NULLS LAST, target_country ASC NULLS LAST) AS rk FROM yt)"""

PRIMARY_TARGET_BY_YEAR_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}, {_YEARLY_TARGET}
SELECT mission_year, target_country AS primary_target, {_r('tons')} AS tons_dropped
FROM ranked WHERE rk = 1 ORDER BY mission_year
"""

TOP10_TARGETS_EACH_YEAR_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}, {_YEARLY_TARGET}
SELECT mission_year, CAST(rk AS INTEGER) AS year_rank, target_country, {_r('tons')} AS tons_dropped
FROM ranked WHERE rk <= 10 ORDER BY mission_year, year_rank
"""

TARGET_RANK_BY_YEAR_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}, {_YEARLY_TARGET}
SELECT mission_year, target_country, missions, {_r('tons')} AS tons, CAST(rk AS INTEGER) AS year_position
FROM ranked ORDER BY mission_year, year_position
"""

TOP_TARGETS_BY_YEAR_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}, {_YEARLY_TARGET},
overall AS (SELECT target_country, sum(tons) AS tons FROM yt GROUP BY target_country
            ORDER BY tons DESC NULLS LAST, target_country ASC NULLS LAST LIMIT 10),
picked AS (SELECT yt.* FROM yt WHERE EXISTS (SELECT 1 FROM overall o
           WHERE o.target_country IS NOT DISTINCT FROM yt.target_country))
SELECT mission_year, target_country, {_r('tons')} AS tons_dropped,
       CAST(row_number() OVER (PARTITION BY mission_year ORDER BY tons DESC NULLS LAST,
            target_country ASC NULLS LAST) AS INTEGER) AS year_rank
FROM picked ORDER BY mission_year, year_rank
"""

MONTHLY_COMPONENT_TONNAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}
SELECT mission_month, count(*) AS missions,
       {_r(_s('high_explosives_weight_tons'))} AS he_tons,
       {_r(_s('incendiary_devices_weight_tons'))} AS incendiary_tons,
       {_r(_s('fragmentation_devices_weight_tons'))} AS fragmentation_tons,
       {_r(_s('total_weight_tons'))} AS total_tons
FROM dated GROUP BY mission_month ORDER BY mission_month
"""

CUMULATIVE_TONNAGE_BY_COUNTRY_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT country, mission_month, {_s('total_weight_tons')} AS tons FROM dated
      GROUP BY country, mission_month)
SELECT country, mission_month, {_r('tons')} AS tons_this_month,
       {_r('sum(tons) OVER (PARTITION BY country ORDER BY mission_month)')} AS cumulative_tons
FROM g ORDER BY country, mission_month
"""

YEARLY_TARGET_TONNAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}
SELECT mission_year, country, target_country, count(*) AS missions,
       {_r(_s('total_weight_tons'))} AS tons, {_r(_s('high_explosives_weight_tons'))} AS he_tons
FROM dated GROUP BY mission_year, country, target_country
ORDER BY mission_year, country, target_country
"""

INCENDIARY_SHARE_BY_TARGET_YEAR_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT mission_year, country, target_country, {_s('high_explosives_weight_tons')} AS he,
             {_s('incendiary_devices_weight_tons')} AS inc, {_s('total_weight_tons')} AS total
      FROM dated GROUP BY mission_year, country, target_country)
SELECT mission_year, country, target_country, {_r('he')} AS he_tons, {_r('inc')} AS incendiary_tons,
       {_r('total')} AS total_tons, {_ratio_sql('inc', 'total', 100)} AS incendiary_percentage
FROM g ORDER BY mission_year, country, target_country
"""

ANOMALY_RATE_BY_COUNTRY_YEAR_SQL = CLEAN_MISSIONS_SQL + """
SELECT country, CAST(year(mission_date) AS BIGINT) AS mission_year, count(*) AS missions,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       CAST(count(*) FILTER (WHERE is_anomaly) AS DOUBLE) / count(*) AS anomaly_rate
FROM clean GROUP BY country, mission_year ORDER BY country, mission_year
"""

AIRCRAFT_YEARLY_TONNAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT mission_year, aircraft_series, count(*) AS missions, {_s('total_weight_tons')} AS tons
      FROM dated GROUP BY mission_year, aircraft_series)
SELECT mission_year, aircraft_series, missions, {_r('tons')} AS tons,
       {_ratio_sql('tons', 'missions')} AS mean_tons
FROM g ORDER BY mission_year, aircraft_series
"""

THEATER_MONTHLY_TONNAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}
SELECT theater, mission_month, count(*) AS missions, {_r(_s('total_weight_tons'))} AS tons,
       {_r(_s('incendiary_devices_weight_tons'))} AS incendiary_tons
FROM dated GROUP BY theater, mission_month ORDER BY theater, mission_month
"""

YEARLY_TONNAGE_CHANGE_BY_COUNTRY_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT country, mission_year, {_s('total_weight_tons')} AS tons FROM dated
      GROUP BY country, mission_year),
j AS (SELECT g.country, g.mission_year, g.tons, p.tons AS prev FROM g
      LEFT JOIN g p ON p.country = g.country AND p.mission_year = g.mission_year - 1)
SELECT country, mission_year, {_r('tons')} AS tons, {_r('prev')} AS previous_tons,
       {_ratio_sql('tons - prev', 'prev', 100)} AS change_pct
FROM j ORDER BY country, mission_year
"""

MONTHLY_TONNAGE_MOVING_AVERAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT country, mission_month, year(mission_date) * 12 + month(mission_date) AS mi,
             {_s('total_weight_tons')} AS tons
      FROM dated GROUP BY country, mission_month, mi),
w AS (SELECT a.country, a.mission_month, a.tons, sum(b.tons) AS wsum, count(b.tons) AS wn,
             count(*) AS months
      FROM g a JOIN g b ON b.country = a.country AND b.mi BETWEEN a.mi - 2 AND a.mi
      GROUP BY a.country, a.mission_month, a.tons)
SELECT country, mission_month, {_r('tons')} AS tons, {_ratio_sql('wsum', 'wn')} AS avg_3m,
       CAST(months AS INTEGER) AS months_in_window
FROM w ORDER BY country, mission_month
"""

UNIT_MONTHLY_ACTIVITY_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}
SELECT unit_id, mission_month, count(*) AS missions, CAST(sum(attacking_aircraft) AS BIGINT) AS aircraft,
       {_r(_s('total_weight_tons'))} AS tons
FROM dated GROUP BY unit_id, mission_month ORDER BY unit_id, mission_month
"""

TOP_TARGET_CITIES_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED},
g AS (SELECT target_city, count(*) AS missions, {_s('total_weight_tons')} AS tons FROM dated
      WHERE target_city IS NOT NULL GROUP BY target_city)
SELECT CAST(row_number() OVER (ORDER BY tons DESC NULLS LAST, target_city) AS INTEGER) AS city_rank,
       target_city, missions, {_r('tons')} AS tons
FROM g ORDER BY city_rank LIMIT 20
"""

MISSION_TYPE_MONTHLY_TONNAGE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}
SELECT mission_month, mission_type, count(*) AS missions, {_r(_s('total_weight_tons'))} AS tons,
       count(DISTINCT target_country) AS targets
FROM dated GROUP BY mission_month, mission_type ORDER BY mission_month, mission_type
"""

TARGET_FIRST_LAST_STRIKE_SQL = CLEAN_MISSIONS_SQL + f""", {_DATED}
SELECT target_country, min(mission_date) AS first_date, max(mission_date) AS last_date,
       count(DISTINCT mission_month) AS active_months, count(*) AS missions,
       {_r(_s('total_weight_tons'))} AS tons
FROM dated GROUP BY target_country ORDER BY target_country
"""

UNDATED_TONNAGE_BY_COUNTRY_SQL = CLEAN_MISSIONS_SQL + f""",
g AS (SELECT country, count(*) FILTER (WHERE mission_date IS NULL) AS missions,
             sum(CASE WHEN mission_date IS NULL THEN CAST(total_weight_tons AS DECIMAL(28,6)) END) AS tons,
             {_s('total_weight_tons')} AS all_tons
      FROM clean GROUP BY country)
SELECT country, missions, {_r('tons')} AS tons, {_ratio_sql('tons', 'all_tons', 100)} AS share_of_country_tons
FROM g WHERE missions > 0 ORDER BY country
"""
