"""The language model against sums over all segmentations, written out, on made-up texts."""

import math
import os
from collections import Counter

import numpy as np
import pytest

from pageflow.llm import lattice

TEXTS = [None, "", "The cat  sat", "the CAT\tsat.", "a cat", "zzz \u4e9c\U0001f600 unseen", "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, 0.5) for i, text in enumerate(TEXTS)] + [(None, "cat", 0.5), (4, "a cat", 0.5)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score double")


def _all_cuts(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        for rest in _all_cuts(text[end:]):
            yield [text[:end], *rest]


def test_lattice_sums_all_segmentations(tokenizer):
    source = lattice._tokenizer(tokenizer)
    size = source.vocab_size()
    weights = {source.id_to_piece(i): -2 - i / size for i in range(size) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))}
    table = lattice.Lattice(tokenizer, np.array([-2 - i / size for i in range(size)] + [-1.5]))
    for word in ("cat", "sitting", "ment.", "a"):
        ways = [sum(weights[p] for p in cut) for cut in _all_cuts("\u2581" + word) if all(p in weights for p in cut)]
        assert table.log_probability(word) == pytest.approx(math.log(sum(map(math.exp, ways))) - 1.5)
    assert math.isfinite(table.log_probability("\U0001f600" * 1000))


def test_scores(docs, tokenizer):
    learned = docs.where("doc_id < 5")
    model = lattice.fit(learned, tokenizer)
    tokens = [t.lower().split() + [None] for t in [*(t or "" for t in TEXTS[:5]), "a cat"]]
    counts = Counter(t for text in tokens for t in text)
    total, distinct = counts.total(), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    table = lattice.Lattice(tokenizer, model.pieces)
    rows = lattice.score(docs, model).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    for row in rows:
        words = ((TEXTS[row.doc_id] or "") if row.doc_id is not None else "cat").lower().split()
        assert (row.n_tokens, row.n_known) == (len(words) + 1, sum(w in counts for w in words) + 1)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in [*words, None]))
        if "x" * 3000 not in words:
            each = [counts[w] + distinct * math.exp(table.log_probability(w)) for w in words] + [counts[None] + 1]
            assert row.score == pytest.approx(sum(math.log10(p / (total + distinct + 1)) for p in each))
        assert math.isfinite(row.score) and row.score < 0


def test_empty_tables(docs, tokenizer):
    none = docs.where("false")
    assert lattice.score(none, lattice.fit(docs, tokenizer)).count() == 0
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in lattice.score(docs, lattice.fit(none, tokenizer)).collect())
