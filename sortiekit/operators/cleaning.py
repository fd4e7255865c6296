"""The mission cleaning chain as composable DataFrame steps.

Order matters and is fixed by :func:`clean_missions`:

1. classify the mission type from the *raw* target (the target rules erase the
   word "mining"), parse the date, fill a missing country;
2. drop rows with no aircraft, a non-aircraft entry, or no weight at all;
3. patch the two known 1945 single-aircraft payloads (tested on the raw target);
4. backfill a missing or zero total from the component sum;
5. flag rows whose components disagree with the total (the anomaly report is a
   snapshot taken here, with raw names);
6. rewrite target and aircraft names to canonical forms.

Nothing is deduplicated and anomalies stay in the table. Every step is a narrow
projection or filter: the whole chain runs without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.functions.dates import parse_mission_date
from sortiekit.operators.frames import drop_all_missing, drop_blocklisted, drop_missing
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.session import checkpoint_root
from sortiekit.functions.names import (
    RewriteRule,
    canonical_aircraft,
    canonical_target,
    classify_mission_type,
    load_rules,
)
from sortiekit.functions.numeric import (
    COMPONENTS,
    FRAG,
    HE,
    INC,
    TOTAL,
    WEIGHTS,
    component_sum,
    round_binary,
)

# Aircraft-series entries that name a unit, a size class or nothing at all rather
# than an aircraft; rows carrying them are removed (exact, case-sensitive match).
BLOCKED_AIRCRAFT = ("100 SQ", "35 FG", "43 BG", "HVY", "MED", "LGT", "BOM", "BATT", "UNKNOWN")

# The nine source columns the cleaning keeps, key first, under their clean names.
SOURCE_COLUMNS = (
    "mission_id", "mission_date", "country", "target_country", "aircraft_series",
    HE, INC, FRAG, TOTAL,
)

# Columns of the clean serving table, in order.
CLEAN_COLUMNS = SOURCE_COLUMNS + ("mission_type",)

# Why a raw row is dropped, in the order the rules are tested.
MISSING_AIRCRAFT = "missing_aircraft"
BLOCKLISTED = "blocklisted"
MISSING_WEIGHTS = "missing_weights"


@dataclass(frozen=True)
class PayloadPatch:
    """A known mis-keyed single-aircraft payload: on ``day``, a row of the given
    country and raw target with high-explosive weight ``he`` gets HE and total
    ``corrected``."""

    day: dt.date
    he: float
    corrected: float
    country: str = "USA"
    target: str = "JAPAN"


# The two 1945 single-aircraft payloads recorded as 15000 and 20000 tons of HE.
HEAVY_PAYLOAD_PATCHES = (
    PayloadPatch(dt.date(1945, 8, 6), 15000.0, 5.0),
    PayloadPatch(dt.date(1945, 8, 9), 20000.0, 5.0),
)


@dataclass(frozen=True)
class CleaningRules:
    """Everything the cleaning needs besides the data."""

    target_rules: tuple[RewriteRule, ...]
    aircraft_rules: tuple[RewriteRule, ...]
    blocked_aircraft: tuple[str, ...] = BLOCKED_AIRCRAFT
    missing_country: str = "UNKNOWN"
    patches: tuple[PayloadPatch, ...] = field(default=HEAVY_PAYLOAD_PATCHES)

    @classmethod
    def from_table(cls, name_rules: DataFrame, **overrides) -> CleaningRules:
        """Rules from a name-rules table (sets ``target`` and ``aircraft``)."""
        return cls(
            target_rules=tuple(load_rules(name_rules, "target")),
            aircraft_rules=tuple(load_rules(name_rules, "aircraft")),
            **overrides,
        )


def _any_weight() -> Column:
    return (F.col(HE).isNotNull() | F.col(INC).isNotNull() | F.col(FRAG).isNotNull()
            | F.col(TOTAL).isNotNull())


def drop_reason(rules: CleaningRules) -> Column:
    """The first drop rule a raw row fails, or null for a row that is kept."""
    aircraft = F.col("aircraft_series")
    return (
        F.when(aircraft.isNull(), F.lit(MISSING_AIRCRAFT))
        .when(aircraft.isin(*rules.blocked_aircraft), F.lit(BLOCKLISTED))
        .when(~_any_weight(), F.lit(MISSING_WEIGHTS))
    )


def drop_unusable(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """The three drops in order: no aircraft, a blocked aircraft entry, no weight at all."""
    df = drop_missing(df, ["aircraft_series"])
    df = drop_blocklisted(df, "aircraft_series", rules.blocked_aircraft)
    return drop_all_missing(df, list(WEIGHTS))


def keep_predicate(rules: CleaningRules) -> Column:
    """True for rows the cleaning keeps (aircraft present and not blocked, some weight)."""
    aircraft = F.col("aircraft_series")
    return aircraft.isNotNull() & ~aircraft.isin(*rules.blocked_aircraft) & _any_weight()


def prepare(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Mission type from the raw target, parsed date, filled country.

    Keeps the raw date text as ``raw_mission_date`` and raw names as
    ``raw_target_country`` / ``raw_aircraft_series`` for later steps and reports.
    """
    return raw.withColumns({
        "raw_mission_date": F.col("mission_date"),
        "raw_target_country": F.col("target_country"),
        "raw_aircraft_series": F.col("aircraft_series"),
        "mission_type": classify_mission_type("target_country"),
        "mission_date": parse_mission_date("mission_date"),
        "country": F.coalesce(F.col("country"), F.lit(rules.missing_country)),
    })


def patch_condition(patch: PayloadPatch) -> Column:
    return (
        (F.col("country") == patch.country)
        & (F.col("raw_target_country") == patch.target)
        & (F.col("mission_date") == F.lit(patch.day))
        & (F.col(HE) == F.lit(patch.he))
    )


def patch_heavy_payloads(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply the payload patches in one projection, so every condition sees the
    unpatched HE. Adds ``patched`` (boolean), ``he_before`` and ``total_before``."""
    if not rules.patches:
        return df.withColumns({"patched": F.lit(False), "he_before": F.col(HE), "total_before": F.col(TOTAL)})
    hit = None
    value = None
    for patch in rules.patches:
        cond = patch_condition(patch)
        hit = cond if hit is None else hit | cond
        value = F.when(cond, F.lit(patch.corrected)) if value is None else value.when(cond, F.lit(patch.corrected))
    return df.withColumns({
        "patched": F.coalesce(hit, F.lit(False)),
        "he_before": F.col(HE),
        "total_before": F.col(TOTAL),
        HE: value.otherwise(F.col(HE)),
        TOTAL: value.otherwise(F.col(TOTAL)),
    })


def backfill_total(df: DataFrame) -> DataFrame:
    """A missing or zero total becomes the component sum; any other total stays,
    even a wrong one. Adds ``component_sum``, ``backfilled`` and
    ``total_before_backfill``."""
    s = component_sum(*COMPONENTS)
    df = df.withColumn("component_sum", s)
    needs = F.coalesce(F.col(TOTAL), F.lit(0.0)) == 0
    return df.withColumns({
        "backfilled": needs,
        "total_before_backfill": F.col(TOTAL),
        TOTAL: F.when(needs, F.col("component_sum")).otherwise(F.col(TOTAL)),
    })


def mismatch_predicate(scale: int = 2) -> Column:
    """Component sum above 0 and different from the total once both are rounded to
    cents the binary way (null total as 0)."""
    s = F.col("component_sum")
    return (s > 0) & (
        round_binary(s, scale) != round_binary(F.coalesce(F.col(TOTAL), F.lit(0.0)), scale)
    )


def _inline_names(df: DataFrame, rules: CleaningRules) -> DataFrame:
    return df.withColumns({
        "target_country": canonical_target("raw_target_country", list(rules.target_rules)),
        "aircraft_series": canonical_aircraft("raw_aircraft_series", list(rules.aircraft_rules)),
    })


def name_lookup(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Distinct raw target and aircraft names with their canonical forms, as
    (name_set, raw, canonical); the rules run once per distinct name.

    Both names are taken in one scan. The table is materialized in the shared
    checkpoint folder: that bounds the work to one small job and keeps the optimizer
    from moving the rewrite back onto every mission row.
    """
    checkpoint_root(df.sparkSession)
    names = df.select(F.explode(F.array(
        F.struct(F.lit("target").alias("name_set"), F.col("raw_target_country").alias("raw")),
        F.struct(F.lit("aircraft").alias("name_set"), F.col("raw_aircraft_series").alias("raw")))).alias("n"))
    names = names.select("n.name_set", "n.raw").where(F.col("raw").isNotNull()).distinct()
    canonical = (F.when(F.col("name_set") == "target",
                        canonical_target("raw", list(rules.target_rules)))
                 .otherwise(canonical_aircraft("raw", list(rules.aircraft_rules))))
    return names.withColumn("canonical", canonical).checkpoint(eager=True)


def canonicalize_names(df: DataFrame, rules: CleaningRules, lookup: bool = True) -> DataFrame:
    """Rewrite target and aircraft names to canonical forms (from the raw text).

    Raw names repeat heavily (a few dozen values cover the table), so each distinct
    name is rewritten once (:func:`name_lookup`) and joined back: through a broadcast
    where the counted table is small, else through a shuffle. Streams, which cannot be
    scanned beforehand, rewrite names row by row with ``lookup=False``.
    """
    if not lookup:
        return _inline_names(df, rules)
    table = name_lookup(df, rules)
    out = df.drop("target_country", "aircraft_series")
    for name_set, raw_col, out_col in (("target", "raw_target_country", "target_country"),
                                       ("aircraft", "raw_aircraft_series", "aircraft_series")):
        side = broadcast_if_small(table.where(F.col("name_set") == name_set).select(
            F.col("raw").alias("_raw"), F.col("canonical").alias(out_col)))
        out = out.join(side, out[raw_col] == side["_raw"], "left").drop("_raw")
    return out


def clean_missions(raw: DataFrame, rules: CleaningRules, names: bool = True) -> DataFrame:
    """The whole cleaning chain over raw mission rows.

    Returns the kept rows with the clean columns plus working columns every
    downstream report may use: ``raw_*`` names and date text, ``is_anomaly``,
    ``component_sum``, ``patched``, ``backfilled`` and the pre-patch / pre-backfill
    values. All other input columns (theater, unit_id, ...) pass through unchanged.
    Use :func:`clean_table` for the serving-table shape.

    With ``names=False`` the canonical ``target_country`` and ``aircraft_series``
    columns are left out (and their lookup is never built), for work that only
    needs countries, dates, weights or the raw names.
    """
    df = drop_unusable(prepare(raw, rules), rules)
    df = patch_heavy_payloads(df, rules)
    df = backfill_total(df)
    df = df.withColumn("is_anomaly", mismatch_predicate())
    if not names:
        return df.drop("target_country", "aircraft_series")
    return canonicalize_names(df, rules)


def clean_table(enriched: DataFrame) -> DataFrame:
    """Serving-table columns of :func:`clean_missions`' output."""
    return enriched.select(*CLEAN_COLUMNS)


def anomaly_report(enriched: DataFrame) -> DataFrame:
    """Weight anomaly report rows: the flagged rows as they stood before the name
    rewrites, key headed ``Mission ID``."""
    return enriched.where(F.col("is_anomaly")).select(
        F.col("mission_id").alias("Mission ID"),
        "mission_date",
        "country",
        F.col("raw_target_country").alias("target_country"),
        F.col("raw_aircraft_series").alias("aircraft_series"),
        HE, INC, FRAG, TOTAL,
        "mission_type",
    )


REPORT_COLUMNS = ("Mission ID",) + CLEAN_COLUMNS[1:]
