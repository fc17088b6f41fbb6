"""The pipeline on a few rows made up for the test, odd ones among them."""

import corpus_pipeline


def test_stages_keep_clean_rows_and_columns(spark, tmp_path):
    words = [f"w{i * 7919 % 1000}x{i}" for i in range(400)]
    clean = [" ".join(words[i * 40 : i * 40 + 40]) for i in range(5)]
    leak = " ".join(f"question{i}" for i in range(20))
    insult = " ".join(["fool", "dunce"] * 20)
    texts = {1: clean[0], 2: clean[0].replace(" ", "\n"), 3: clean[1], 4: clean[2], 5: f"{clean[3]} {leak}", 7: None}
    texts |= {10 + i: f"{insult} {words[300 + i]}" for i in range(40)} | {60 + i: " ".join(words[i : i + 30]) for i in range(40)}
    # An id shared by a copy and two other texts, and a row that stands there twice.
    odd = [(200, clean[0], "a", 1), (200, "quite another text", "a", 1), (201, clean[1], "a", 1), (201, " ".join(words[:39]), "a", 1)]
    odd += [(202, " ".join(words[200:260]), "a", 1)] * 2
    # Columns named like those that the operators add.
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in texts.items()] + [(None, clean[4], None, None)] * 2 + odd, "doc_id bigint, text string, score string, n_hit int")
    spark.createDataFrame([(i, int(i < 60)) for i in texts if i >= 10], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    rows = kept.collect()
    ids = {r["doc_id"] for r in rows}
    assert sorted((r["doc_id"], r["text"]) for r in rows if r["doc_id"] and r["doc_id"] >= 200) == sorted((i, t) for i, t, _, _ in odd[1:-1] if t != clean[1])
    assert {1, 3, 4, 7, None} <= ids and not ids & {2, 5, *range(10, 50)}
    assert sum(r["doc_id"] is None for r in rows) == 1
    packed = corpus_pipeline.pack_sequences(spark, kept, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == ids
