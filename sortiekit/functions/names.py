"""Name rules: ordered regex rewrites for raw target and aircraft names.

A rule set is an ordered list of (pattern, literal replacement). Each rule fires
only when its pattern matches the *original* text, and then replaces every match
in the *current* text. So the output of one rule can never trigger a later rule
(``OLIB`` becomes ``OB24``: the ``LIB`` rule fires, the ``OB24`` rule does not,
because ``OB24`` is not in the original text). The rules are not idempotent and
are applied exactly once.

Everything compiles to built-in ``regexp_replace`` / ``rlike`` expressions with
literal patterns, so each pattern is compiled once per task and the whole chain
runs inside generated code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bound on the rows of a rule set collected to the driver. Rule sets are
# small configuration tables; refusing larger ones keeps the plan size bounded.
MAX_RULES_PER_SET = 500


@dataclass(frozen=True)
class RewriteRule:
    """One rewrite: a Java regular expression and the literal text replacing each match."""

    pattern: str
    replacement: str


def load_rules(rules: DataFrame, rule_set: str) -> list[RewriteRule]:
    """Ordered rules of one set from a rules table (rule_set, seq, pattern, replacement).

    The table is configuration, checked to hold at most ``MAX_RULES_PER_SET`` rows
    for the set before it is brought to the driver.
    """
    picked = (
        rules.where(F.col("rule_set") == rule_set)
        .select("seq", "rule_id", "pattern", "replacement")
        .limit(MAX_RULES_PER_SET + 1)
        .collect()
    )
    if len(picked) > MAX_RULES_PER_SET:
        raise ValueError(f"rule set {rule_set!r} has more than {MAX_RULES_PER_SET} rules")
    picked.sort(key=lambda r: (r["seq"], r["rule_id"]))
    return [RewriteRule(r["pattern"], r["replacement"]) for r in picked]


def _literal_replacement(text: str) -> str:
    """Escape a literal so Java's replaceAll inserts it unchanged."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def apply_rewrite_rules(value: Column | str, rules: list[RewriteRule]) -> Column:
    """Apply an ordered rule set to a text column (null stays null).

    Each rule is a ``regexp_replace`` whose replacement is the rule's literal when
    the rule's pattern matches the original text, and ``$0`` (the match itself,
    a no-op) otherwise. That keeps the expression linear in the number of rules.
    A single combined test first skips the chain for the common values no rule
    touches.
    """
    orig = F.col(value) if isinstance(value, str) else value
    if not rules:
        return orig
    current = orig
    for rule in rules:
        replacement = F.when(orig.rlike(rule.pattern), F.lit(_literal_replacement(rule.replacement)))
        current = F.regexp_replace(
            current, F.lit(rule.pattern), F.coalesce(replacement, F.lit("$0"))
        )
    any_rule = "|".join(f"(?:{rule.pattern})" for rule in rules)
    return F.when(orig.rlike(any_rule), current).otherwise(orig)


def matches_any_rule(value: Column | str, rules: list[RewriteRule]) -> Column:
    """True when at least one rule's pattern matches the text (false for null)."""
    c = F.col(value) if isinstance(value, str) else value
    if not rules:
        return F.lit(False)
    return F.coalesce(c.rlike("|".join(f"(?:{rule.pattern})" for rule in rules)), F.lit(False))


def strip_whitespace(value: Column | str) -> Column:
    """Remove leading and trailing white space: tabs, line breaks and non-breaking and other
    Unicode spaces included."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def hyphenate_designation(value: Column | str) -> Column:
    """Insert ``-`` between an upper-case letter A-Z and a digit right after it
    (``B17`` -> ``B-17``, ``F4U`` -> ``F-4U``; ``b25`` is unchanged)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, "([A-Z])([0-9])", "$1-$2")


def canonical_target(raw: Column | str, rules: list[RewriteRule]) -> Column:
    """Canonical target country: the target rule set, then outer white space removed."""
    return strip_whitespace(apply_rewrite_rules(raw, rules))


def canonical_aircraft(raw: Column | str, rules: list[RewriteRule]) -> Column:
    """Canonical aircraft series: the aircraft rule set, outer white space removed,
    then a hyphen between a capital letter and a following digit."""
    return hyphenate_designation(strip_whitespace(apply_rewrite_rules(raw, rules)))


def classify_mission_type(raw_target: Column | str, keyword: str = "mining",
                          hit: str = "MINING", miss: str = "BOMBING") -> Column:
    """``MINING`` when the raw target mentions mine-laying in any case, else
    ``BOMBING`` (a null target too). Must run on the raw text: the target rules
    erase the keyword."""
    c = F.col(raw_target) if isinstance(raw_target, str) else raw_target
    return F.when(F.lower(c).contains(keyword), F.lit(hit)).otherwise(F.lit(miss))


def normalize_header_name(raw: Column | str) -> Column:
    """Raw CSV header to a snake-case column name: strip outer white space,
    lower-case, each space to ``_``, then drop every character that is neither a
    word character nor white space. Runs of ``_`` are kept."""
    c = F.col(raw) if isinstance(raw, str) else raw
    stripped = F.lower(strip_whitespace(c))
    return F.regexp_replace(F.regexp_replace(stripped, " ", "_"), r"(?U)[^\w\s]", "")


def normalize_header_text(raw: str) -> str:
    """Driver-side twin of :func:`normalize_header_name` for a schema's column names."""
    return re.sub(r"[^\w\s]", "", raw.strip().lower().replace(" ", "_"))
