import random

import pandas as pd

from pageflow.operators.scan import next_in_order, prefix_scan, previous_in_order, rank_in_order


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, t long, v long").repartition(3)


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holds about half of the rows
        g = "hot" if rnd.random() < 0.5 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((g, i, v))
    rnd.shuffle(rows)
    return rows


def test_prefix_scan_matches_brute_force(spark):
    rows = _rows()
    df = _frame(spark, rows)
    got = prefix_scan(df, ["t"], {"m": ("max", "v"), "s": ("sum", "v")}, group_cols=["g"], slices=16).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values("t")
    for _, r in got.iterrows():
        same = pdf[(pdf.g.isna() if r.g is None else pdf.g == r.g) & (pdf.t < r.t)]
        vals = same.v.dropna()
        exp_m = None if vals.empty else vals.max()
        assert (pd.isna(r.m) and exp_m is None) or r.m == exp_m
        assert r.s == vals.sum()


def test_prefix_scan_global_inclusive(spark):
    rows = _rows(seed=3, n=300)
    df = _frame(spark, rows)
    got = prefix_scan(df, ["t"], {"m": ("max", "v")}, inclusive=True, slices=7).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values("t")
    exp = pdf.v.cummax().ffill()
    exp.index = pdf.t
    for _, r in got.iterrows():
        e = exp.loc[r.t]
        assert (pd.isna(r.m) and pd.isna(e)) or r.m == e


def test_rank_and_neighbours(spark):
    rows = _rows(seed=11, n=250)
    df = _frame(spark, rows)
    ranked = rank_in_order(df, ["t"], ["g"], slices=9).toPandas()
    prev = previous_in_order(df, ["t"], ["v", "t"], ["g"], slices=9).toPandas()
    nxt = next_in_order(df, ["t"], ["t"], ["g"], slices=9).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values("t")
    pdf["gk"] = pdf.g.fillna("<null>")
    pdf["rank"] = pdf.groupby("gk").cumcount() + 1
    pdf["prev_t"] = pdf.groupby("gk").t.shift(1)
    pdf["next_t"] = pdf.groupby("gk").t.shift(-1)
    exp = pdf.set_index("t")
    for _, r in ranked.iterrows():
        assert r["rank"] == exp.loc[r.t, "rank"]
    for _, r in prev.iterrows():
        e = exp.loc[r.t, "prev_t"]
        assert (pd.isna(e) and pd.isna(r.prev_t)) or e == r.prev_t
    for _, r in nxt.iterrows():
        e = exp.loc[r.t, "next_t"]
        assert (pd.isna(e) and pd.isna(r.next_t)) or e == r.next_t
