"""The block-max search for the nearest labelled examples against all cosines, on made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pageflow.llm import toxicity


def _brute(text, examples, weight, shares):
    """Score and voters from the cosine with every example, one by one."""

    def vector(words):
        return {w: (1 + math.log(n)) * weight[w] for w, n in Counter(words).items() if w in weight}

    own, found = vector(text), []
    for doc_id, label, words in examples:
        other = vector(words)
        length = math.sqrt(sum(v * v for v in other.values()))
        found.append((sum(v * other.get(w, 0) for w, v in own.items()) / length if length else 0.0, doc_id, label))
    found.sort(reverse=True)
    least = found[min(toxicity.NEIGHBOURS, len(found)) - 1][0] * (1 - 1e-5)
    near = [f for f in found if f[0] >= least and f[0] > 0]
    votes = [(c * shares[label], label) for c, _, label in near]
    return sum(v for v, label in votes if label) / max(sum(v for v, _ in votes), 1e-9), {i for _, i, _ in near}


@pytest.mark.parametrize("size", [1, 5, 16, 700])
def test_skipped_blocks_hold_no_voter(size):
    rng = random.Random(size)
    names = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    often = [1 / (1 + i) for i in range(len(names))]
    examples = [(1000 - i, i % 2, rng.choices(names, often, k=rng.randint(1, 30))) for i in range(size)]
    examples += [(2000 + i, 1, ["bal", "zzz"]) for i in range(size // 20)]  # all equally near
    shares = (3.0, 1.5)
    used = sorted({w for *_, words in examples for w in words})
    _, hashes = toxicity.words(pa.array(used, pa.string()))
    order = np.argsort(hashes)
    weights = np.array([rng.uniform(1, 9) for _ in used])
    place = {used[at]: i for i, at in enumerate(order)}
    entries = [(doc, place[w], n) for doc, (*_, words) in enumerate(examples) for w, n in Counter(words).items()]
    index = toxicity.ExampleIndex(
        hashes[order], weights, tuple(np.array(e) for e in zip(*entries, strict=True)),
        np.array([e[1] for e in examples]), np.array([e[0] for e in examples]), shares,
    )
    texts = [[], ["unseen"], ["bal", "zzz"], *(rng.choices(names, often, k=rng.randint(1, 60)) for _ in range(80))]
    scores, evidence = index.score(pa.array([None, *(" ".join(t) for t in texts)], pa.string()))
    weight = {w: weights[i] for w, i in place.items()}
    for text, score, ids in zip([[], *texts], scores, evidence, strict=True):
        expected, voters = _brute(text, examples, weight, shares)
        assert score == pytest.approx(expected, abs=1e-6)
        assert set(ids.tolist()) == voters
