"""Spelling variants against a comparison of all pairs, on made-up words."""

import random
from collections import Counter

from pageflow.llm import spelling


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def _direct(counts):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * n:
            form[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return out


def _edited(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("abcdeéÿ")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def test_variants(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéÿ", k=rng.randint(5, 14))) for _ in range(150)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "abababab", "babababa"]
    for _ in range(3):
        words += [_edited(rng, rng.choice(words)) for _ in range(250)]
    counts = {w: rng.choice([3, 4, 9, 30, 100]) for w in words if len(w) >= 5}
    table = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {tuple(row) for row in spelling.variants(table).collect()}
    assert found == _direct(counts)
    assert any(root not in (word, form) for word, form, root, *_ in found)
    assert spelling.variants(table.where("false")).count() == 0


def test_no_table_of_words_is_broadcast(spark):
    words = spark.createDataFrame([("street", 9), ("stret", 3), ("market", 5)], "word string, n bigint")
    for table in (spelling.near_words(words), spelling.variants(words)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Broadcast" not in plan


def test_words_of_texts(spark):
    texts = [None, "", "Straße STRASSE straße naïve", "naïve\nnaÏve naïve", "abcd abcd abcd", "×÷×÷× " * 3, "y" * 100_000 + " naïve", "Ωabcde abcde1abcde"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {row.word: row.n for row in spelling.frequent_words(docs, least=1).collect()}
    assert found == Counter({"straße": 2, "strasse": 1, "naïve": 4, "naÏve": 1, "×÷×÷×": 3, "y" * 100_000: 1, "abcde": 3})
