"""Audit of name rules and profile of export columns against plain Python, on small invented rows."""

import csv
import re

import pytest
from sortiekit.plans.profiles import audit_rules
from sortiekit.sources.tables import NAME_RULE_SCHEMA

RULES = [(1, "target", 1, "(?i)SIAM", "THAILAND"), (2, "target", 2, "JAPAN", "JAPAN"), (3, "target", 3, "LAND$", "LAND (EAST)"),
         (4, "target", 4, "A|IA", "$1\\"), (5, "aircraft", 1, "WELL", "WELLINGTON"), (6, "aircraft", 2, "B ?17", "B17"),
         (7, "aircraft", 3, "B17|17B", "B17"), (8, "aircraft", 4, "NEVER", ""), (9, "ship", 1, "A", "B")]
TARGETS = ["SIAM", "siam", "JAPAN", "JAPAN ", "FINLAND", "ITALIA", "", None, "SIAM/JAPAN"]
AIRCRAFT = ["WELL", "WELLINGTON", "B17", "B 17", "B17B17", "17B", "LANC", None, "\tWELL-2"]


def canonical(kind, raw, rules):
    text = raw
    for _, _, _, pattern, new in rules:
        if re.search(pattern, raw):
            text = re.sub(pattern, lambda m: new, text)
    text = text.strip()
    return re.sub("([A-Z])([0-9])", r"\1-\2", text) if kind == "aircraft" else text


def cuts_word(pattern, raw):
    ends = {at for m in re.finditer(pattern, raw) for at in m.span()}
    return any(re.fullmatch("[A-Za-z0-9]{2}", raw[max(at - 1, 0):at + 1]) for at in ends)


def test_rule_audit(spark):
    rows = [(TARGETS[k % len(TARGETS)], AIRCRAFT[k * k % len(AIRCRAFT)]) for k in range(60)]
    rows += [(None, a) for a in AIRCRAFT]
    expected = set()
    for rule in RULES:
        i, kind, seq, pattern, _ = rule
        own = [r for r in RULES if r[1] == kind]
        names = [r[kind == "aircraft"] for r in rows] if kind != "ship" else []
        hit = [n for n in names if n is not None and re.search(pattern, n)]
        changed = [n for n in hit if canonical(kind, n, own) != canonical(kind, n, [r for r in own if r != rule])]
        expected.add((i, kind, seq, len(set(hit)), len(hit), len(changed), sum(cuts_word(pattern, n) for n in hit)))
    got = audit_rules(spark.createDataFrame(RULES, NAME_RULE_SCHEMA),
                      spark.createDataFrame(rows, "target_country string, aircraft_series string").repartition(3))
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == len(RULES)


FILES = {
    "a.csv": ["Id,Day,Note,Note,Size", '1,3/4/1944,"a, b",x,1.5', "2,1944-03-05,NA,,2", "", "+3,2/30/1944", "4,5,6,7,8,9", "9223372036854775807,,,,.5e3"],
    "b.csv": ["Size,Id,Only Here", "7,-5,3/4/1944", " 8,6,12/31/1945", '"9",9223372036854775808,', "1.2.3,7"],
    "c.csv": ["Empty,Day"],
    "d.csv": ["Crew", "5", "", "-07"],
}


def kind_counts(value):
    integer = bool(re.fullmatch("[+-]?[0-9]+", value)) and -2**63 <= int(value) < 2**63
    number = bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value))
    # All real days among the values made up here.
    return integer, number, value in ("3/4/1944", "1944-03-05", "12/31/1945")
