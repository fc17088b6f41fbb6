"""The filter audit against a direct run of the filters in every order, on made-up rows."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pageflow.llm import filter_audit


def _direct(rows, names):
    """rows: (part, names of the filters it fails, lost)."""
    out, totals = [], Counter()
    for part in {row[0] for row in rows}:
        here = [row for row in rows if row[0] == part]
        for order in permutations(names):
            left = here
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                failing = sum(name in row[1] for row in here)
                alone = sum(row[1] == {name} for row in here)
                totals[part, name] += len(gone)
                out.append((part, order, step, name, len(left), len(gone), failing - len(gone), sum(row[2] for row in gone), alone))
    return {(*row, totals[row[0], row[3]]) for row in out}


def test_every_order_of_the_filters(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xxxyz"), {f for f in "PQR" if rng.random() < 0.4}, rng.random() < 0.5) for _ in range(300)] + [("clean", set(), True)]
    table = spark.createDataFrame([(i, part, "".join(sorted(fails)), lost) for i, (part, fails, lost) in enumerate(rows)], "row bigint, part string, fails string, lost boolean")
    found = filter_audit.interactions(table, {f: F.col("fails").contains(f) for f in "RPQ"}, {"bad": F.col("lost")})
    got = {(r.part, tuple(r.filter_order), r.step, r.filter, r.kept, r.removed, r.redundant, r.bad, r.unique_fails, r.shapley) for r in found.collect()}
    assert got == _direct(rows, "PQR")


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, True), (3, None, None)], "row bigint, part string, fails boolean")
    found = filter_audit.interactions(table, {"P": F.col("fails")}, {})
    assert {(r.part, r.kept, r.removed) for r in found.where("part is not null").collect()} == {("a", 1, 0)}
    assert filter_audit.interactions(table.where("false"), {"P": F.col("fails")}, {}).count() == 0
    with pytest.raises(ValueError):
        filter_audit.interactions(table, {}, {})


def test_figures_and_later_copies(spark):
    texts = {1: None, 2: "", 3: "Ab  ab\u00a0AB\n$", 4: "x" * 200_000, 5: "Ab  ab\u00a0AB\n$", 6: "é É"}
    rows = [(i, t, "extra") for i, t in texts.items()] + [(None, "é É", "extra"), (6, "é É", "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string")
    stored = filter_audit.store_rows(docs, "$%", F.lit("all"))
    figures = {r.doc_id: (r.n_words, r.n_distinct, r.n_capitals, r.n_points, r.marked) for r in stored.collect()}
    assert figures[3] == (3, 3, 3, 11, True) and figures[1] == figures[2] == (0, 0, 0, 0, False)
    assert figures[4] == (1, 1, 0, 200_000, False) and figures[6] == (2, 2, 0, 3, False)
    later = stored.join(filter_audit.later_copies(stored), "row").select("doc_id").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in later) == [(False, 2), (False, 5), (True, 0)]
