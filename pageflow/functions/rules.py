"""Validation rules loaded from a versioned configuration file.

A rule is ``(reason, predicate, params)``; rules are checked in order and the
first that holds gives the row its reason. The predicates are column
expressions, so a rule list compiles to one ``CASE WHEN`` chain that runs
inside generated code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

from pageflow.functions.validation import is_blank

DEFAULT_RULES = "validation-v1.json"


@dataclass(frozen=True)
class Rule:
    reason: str
    predicate: str
    params: dict


def load_rules(name: str = DEFAULT_RULES, path: str | None = None) -> tuple[int, list[Rule]]:
    """Reads a rule file: a packaged version by name, or any file by path."""
    if path is not None:
        with open(path, encoding="utf-8") as fh:
            doc = json.load(fh)
    else:
        doc = json.loads(resources.files("pageflow.rules").joinpath(name).read_text(encoding="utf-8"))
    return int(doc["version"]), [Rule(r["reason"], r["predicate"], dict(r.get("params", {}))) for r in doc["rules"]]


def _predicate(rule: Rule, as_of_s: int) -> Column:
    p = rule.params
    col = F.col(p["column"])
    if rule.predicate == "blank":
        return is_blank(col)
    if rule.predicate == "is_null":
        return col.isNull()
    if rule.predicate == "below":
        return col < F.lit(int(p["bound"]))
    if rule.predicate == "above":
        return col > F.lit(int(p["bound"]))
    if rule.predicate == "above_clock":
        return col > F.lit(int(as_of_s) + int(p["drift_s"]))
    if rule.predicate == "matches":
        return col.rlike(p["pattern"])
    raise ValueError(f"unknown predicate {rule.predicate!r}")


def reason_from_rules(rules: list[Rule], as_of_s: int) -> Column:
    """The first matching rule's reason, or null."""
    expr = None
    for rule in rules:
        cond = _predicate(rule, as_of_s)
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")
