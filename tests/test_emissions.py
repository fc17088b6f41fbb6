"""Correction lines generated from window counts, across chunks."""

from pageflow.operators.emissions import expand_corrections


def test_chunks_cover_every_correction_once(spark):
    windows = spark.createDataFrame([("A", 0, 3, 25), ("B", 60, 0, 7), ("C", 120, 5, 0)], "postcode string, w long, start long, n long")
    got = sorted((r["postcode"], r["k"], r["count"]) for r in expand_corrections(windows, ["postcode", "w"], "start", "n", chunk=4).collect())
    expected = sorted([("A", k, 3 + k) for k in range(1, 26)] + [("B", k, k) for k in range(1, 8)])
    assert got == expected
