"""Profiles of configuration and input: what the name rules do to the data, and what the columns
of the export files hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortiekit.functions.csvtext import null_if_na, split_fields, unquote_all
from sortiekit.functions.dates import parse_mission_date
from sortiekit.functions.names import hyphenate_designation, strip_whitespace
from sortiekit.operators.joins import broadcast_if_small
from sortiekit.sources.exports import MAX_BROADCAST_FILES, classify_lines, export_headers
from sortiekit.sources.tables import read_export_lines, read_mission_records, read_name_rules

# The raw column that each rule set rewrites.
RULE_SET_COLUMNS = {"target": "target_country", "aircraft": "aircraft_series"}
# A code point that Unicode keeps out of texts, to mark where matches begin and end.
_MARK = "\uffff"

# Texts that are numbers as a whole, without spaces or line breaks around them.
_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def name_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every name rule does to the raw names: how many it matches, how many canonical names
    would differ without it, and how many it cuts inside a word."""
    return audit_rules(read_name_rules(spark, data_dir), read_mission_records(spark, data_dir))


def audit_rules(rules: DataFrame, missions: DataFrame) -> DataFrame:
    """The audit over any rules and mission rows.

    Mission rows are first counted per distinct raw name. A rule has no effect on names that it
    does not match, so names are rewritten without a rule only where it matches.
    """
    names = missions.select(F.explode(F.array(*(
        F.struct(F.lit(s).alias("rule_set"), F.col(c).alias("raw")) for s, c in RULE_SET_COLUMNS.items()))).alias("name"))
    names = names.select("name.*").where(F.col("raw").isNotNull()).groupBy("rule_set", "raw").agg(F.count(F.lit(1)).alias("rows"))
    literal = F.regexp_replace("replacement", r"([\\$])", r"\\$1")
    steps = rules.groupBy("rule_set").agg(F.array_sort(F.collect_list(F.struct(
        "seq", "rule_id", "pattern", literal.alias("literal")))).alias("steps"))
    matched = names.join(broadcast_if_small(rules.join(steps, "rule_set")), "rule_set").where(F.expr("raw RLIKE pattern"))
    without = F.filter("steps", lambda s: s["rule_id"] != F.col("rule_id"))
    changed = ~_canonical("steps").eqNullSafe(_canonical(without))
    marked = F.regexp_replace("raw", F.col("pattern"), F.lit(f"{_MARK}$0{_MARK}"))
    split = marked.rlike(f"[A-Za-z0-9]{_MARK}+[A-Za-z0-9]")
    found = matched.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("values_matched"), F.sum("rows").alias("rows_matched"),
        F.sum(F.when(changed, F.col("rows"))).alias("rows_changed"), F.sum(F.when(split, F.col("rows"))).alias("rows_split"))
    counts = ["values_matched", "rows_matched", "rows_changed", "rows_split"]
    return rules.select("rule_id", "rule_set", "seq").join(found, "rule_id", "left").na.fill(0, counts)


def _canonical(steps: Column | str) -> Column:
    """The canonical form of ``raw`` by the rules in ``steps``, as the cleaning makes it."""
    def step(current: Column, rule: Column) -> Column:
        return F.when(F.call_function("rlike", F.col("raw"), rule["pattern"]),
                      F.regexp_replace(current, rule["pattern"], rule["literal"])).otherwise(current)
    stripped = strip_whitespace(F.aggregate(steps, F.col("raw"), step))
    return F.when(F.col("rule_set") == "aircraft", hyphenate_designation(stripped)).otherwise(stripped)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the export files with its counts of values, nulls and readable types, and
    the narrowest type that fits all of its values."""
    return profile_columns(read_export_lines(spark, data_dir))


def profile_columns(lines: DataFrame) -> DataFrame:
    """The profile of any export lines.

    Blank lines and lines with too many fields are skipped, short ones padded with nulls. Equal
    texts of a column are counted before they are shuffled, and each is tested for its types once.
    """
    headers = export_headers(lines)
    data = classify_lines(lines, headers).where(~F.col("status").isin("blank", "long"))
    data = data.join(broadcast_if_small(headers.select("file_name", "raw_headers"), MAX_BROADCAST_FILES), "file_name")
    values = F.transform(unquote_all(split_fields("line")), null_if_na)
    # Zipping pads the shorter array with nulls.
    cells = data.select(F.explode(F.arrays_zip(F.col("raw_headers").alias("header"), values.alias("value"))).alias("cell"))
    distinct = cells.select("cell.*").groupBy("header", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    kinds = {"integers": value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull(),
             "numbers": value.rlike(_NUMBER), "dates": parse_mission_date(value).isNotNull()}
    found = distinct.groupBy("header").agg(
        F.sum(F.when(value.isNotNull(), F.col("n"))).alias("value_count"), F.sum(F.when(value.isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_values"), *(F.sum(F.when(test, F.col("n"))).alias(k) for k, test in kinds.items()))
    files = headers.select("file_name", F.explode("raw_headers").alias("header")).groupBy("header").agg(
        F.countDistinct("file_name").alias("files"))
    counts = ["value_count", "null_count", "distinct_values", *kinds]
    profile = files.join(found, "header", "left").na.fill(0, counts)
    suggested = F.when(F.col("value_count") == 0, "string")
    for name, kind in (("bigint", "integers"), ("double", "numbers"), ("date", "dates")):
        suggested = suggested.when(F.col(kind) == F.col("value_count"), name)
    return profile.select("header", "files", *counts, suggested.otherwise("string").alias("suggested_type"))
