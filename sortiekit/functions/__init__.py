"""Column-level building blocks. Every function returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from sortiekit.functions.dates import month_bucket, parse_mission_date, year_of
from sortiekit.functions.names import (
    RewriteRule,
    apply_rewrite_rules,
    canonical_aircraft,
    canonical_target,
    classify_mission_type,
    hyphenate_designation,
    matches_any_rule,
    normalize_header_name,
    strip_whitespace,
)
from sortiekit.functions.numeric import (
    component_sum,
    exact_tons,
    round_binary,
    round_half_up,
    round_ratio_half_up,
)

__all__ = [
    "RewriteRule",
    "apply_rewrite_rules",
    "canonical_aircraft",
    "canonical_target",
    "classify_mission_type",
    "component_sum",
    "exact_tons",
    "hyphenate_designation",
    "matches_any_rule",
    "month_bucket",
    "normalize_header_name",
    "parse_mission_date",
    "round_binary",
    "round_half_up",
    "round_ratio_half_up",
    "strip_whitespace",
    "year_of",
]
