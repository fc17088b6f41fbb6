"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over the words of the examples. Word
frequencies come from all documents, and words weigh more the further they tell the classes apart. For
each document the nearest examples are found exactly, from posting lists that hold, for each
word, the examples with it. Maxima over blocks of these lists tell which blocks can't hold
one of the nearest, and these are skipped. The nearest examples vote with their
similarity as weight. Each vote also counts for the labelled documents that were not
drawn as examples, so that scores follow the true class shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import RollingHash, map_texts, small_batches, text_bytes, word_bounds

#: At most so many labelled documents of each class serve as examples.
EXAMPLES_PER_CLASS = 1024
#: So many examples vote, and all that are as near as the last of them.
NEIGHBOURS = 9
_ROUNDING = 1e-5
#: Words in a larger share of the examples have a dense row in place of a posting list.
_COMMON = 1 / 16
_SLICE = 256
#: Examples in a block, and blocks of a text that are opened before any is skipped.
_BLOCK = 16
_PROMISING = 4

_BETWEEN_WORDS = r"[^\pL\pM]+"
#: Scripts without spaces between words: each character counts as a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_NOT_SPACE = np.arange(256) != 0x20
_NOT_SPACE[0x0A] = False


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document number and 64-bit hash of each word, in lower case."""
    try:
        texts = pc.utf8_lower(texts)
    except pa.ArrowInvalid:  # not all of it is UTF-8
        texts = pc.utf8_lower(pa.array([t and t.decode(errors="replace") for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string()))
    texts = pc.replace_substring_regex(pc.replace_substring_regex(texts, _BETWEEN_WORDS, " "), _UNSPACED, r" \1 ")
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, _NOT_SPACE)
    return np.searchsorted(bounds, starts, side="right") - 1, RollingHash(data).of(starts, ends).view(np.int64)


def known_words(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, place in the ascending ``vocabulary``, and count of each word that it has."""
    doc, word = words(texts)
    at = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    known = vocabulary[at] == word
    keys, counts = np.unique(doc[known] << 32 | at[known], return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def dependence(doc: np.ndarray, word: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """The chi-squared statistic of each of ``size`` words: how far its presence depends on the label."""
    positive, negative = labels.sum(), len(labels) - labels.sum()
    present = np.bincount(word, minlength=size)
    among = np.bincount(word, weights=labels[doc], minlength=size)
    share = present / len(labels)
    gap = among / positive - (present - among) / negative
    return gap**2 / np.maximum(share * (1 - share) * (1 / positive + 1 / negative), 1e-12)


def _expanded(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges ``start`` to ``start + length``, after the number of the range each is in."""
    which = np.repeat(np.arange(len(length)), length)
    return which, np.arange(len(which)) + (start - np.cumsum(length) + length)[which]


def _least(cosine: np.ndarray) -> np.ndarray:
    """How near an example must be to each text to vote."""
    last = max(0, cosine.shape[1] - NEIGHBOURS)
    return np.partition(cosine, last, axis=1)[:, last, None] * (1 - _ROUNDING)


class ExampleIndex:
    """Posting lists of the examples with block maxima, under the words of an ascending vocabulary.

    ``doc``, ``word`` and ``count`` give the words of each example by their places in the
    vocabulary, ``weights`` what each word weighs, and ``shares`` what a vote of either class does.

    Examples lie in blocks, and each posting list knows its largest value in every block. These
    maxima bound the cosines of a text with a whole block, so blocks that can't hold one of the
    nearest examples are never opened.
    """

    def __init__(
        self,
        vocabulary: np.ndarray,
        weights: np.ndarray,
        entries: tuple[np.ndarray, np.ndarray, np.ndarray],
        labels: np.ndarray,
        ids: np.ndarray,
        shares: tuple[float, float],
    ):
        doc, word, count = entries
        value = (1 + np.log(count)) * weights[word]
        value /= np.sqrt(np.bincount(doc, weights=value**2, minlength=len(ids)))[doc]
        # Examples with the same heaviest word share blocks, which keeps the bounds low elsewhere.
        heaviest = np.full(len(ids), -1)
        by_value = np.argsort(value, kind="stable")
        heaviest[doc[by_value]] = word[by_value]
        order = np.lexsort((ids, heaviest, labels))
        doc = np.argsort(order)[doc]
        self.vocabulary, self.weights, self.labels, self.ids = vocabulary, weights, labels[order], ids[order]
        self.share = np.where(self.labels == 1, shares[1], shares[0])
        self.blocks = max(1, -(-len(ids) // _BLOCK))

        common = np.bincount(word, minlength=len(vocabulary)) > _COMMON * len(ids)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.dense = np.zeros((common.sum(), self.blocks * _BLOCK), np.float32)
        dense = common[word]
        self.dense[self.row[word[dense]], doc[dense]] = value[dense]
        self.dense_peak = self.dense.reshape(-1, self.blocks, _BLOCK).max(axis=2, initial=0)

        postings = np.flatnonzero(~dense)
        postings = postings[np.lexsort((doc[postings], word[postings]))]
        self.example, self.value = doc[postings], value[postings]
        _, self.first, self.size = np.unique(word[postings] * self.blocks + self.example // _BLOCK, return_index=True, return_counts=True)
        self.block = self.example[self.first] // _BLOCK
        self.peak = np.maximum.reduceat(self.value, self.first) if len(self.first) else self.value
        self.length = np.bincount(word[postings][self.first], minlength=len(vocabulary))
        self.start = np.cumsum(self.length) - self.length

    def cosines(self, texts: pa.Array) -> np.ndarray:
        """Each text's cosine with every example that may be among its nearest, and 0 with the others.

        All are multiplied by the length of the text's own vector.
        """
        doc, word, count = known_words(texts, self.vocabulary)
        value = (1 + np.log(count)) * self.weights[word]
        common = self.row[word] >= 0
        dense = np.zeros((len(texts), len(self.dense)), np.float32)
        dense[doc[common], self.row[word[common]]] = value[common]
        entry, part = _expanded(self.start[word], self.length[word])
        text, block, value = doc[entry], self.block[part], value[entry]
        bound = np.bincount(text * self.blocks + block, weights=value * self.peak[part], minlength=len(texts) * self.blocks)
        bound = bound.reshape(len(texts), -1) + dense @ self.dense_peak
        cosine = np.zeros((len(texts), self.blocks * _BLOCK))

        def open_blocks(chosen: np.ndarray) -> None:
            opened = np.flatnonzero(chosen[text, block])
            which, at = _expanded(self.first[part[opened]], self.size[part[opened]])
            which = opened[which]
            cells = text[which] * cosine.shape[1] + self.example[at]
            cosine.ravel()[:] += np.bincount(cells, weights=value[which] * self.value[at], minlength=cosine.size)
            for number in np.flatnonzero(chosen.any(axis=0)):
                rows, columns = np.flatnonzero(chosen[:, number]), slice(number * _BLOCK, (number + 1) * _BLOCK)
                cosine[rows, columns] += dense[rows] @ self.dense[:, columns]

        # The most promising blocks show how near an example must be to vote.
        promising = np.zeros(bound.shape, bool)
        np.put_along_axis(promising, np.argsort(-bound, axis=1)[:, :_PROMISING], True, axis=1)
        open_blocks(promising)
        open_blocks(~promising & (bound > 0) & (bound * (1 + _ROUNDING) >= _least(cosine)))
        return cosine[:, : len(self.ids)]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """The weighted share of toxic examples among the nearest, and the ids of these."""
        if not len(self.ids):
            return np.zeros(len(texts)), [self.ids] * len(texts)
        cosine = self.cosines(texts)
        near = (cosine >= _least(cosine)) & (cosine > 0)
        vote = np.where(near, cosine * self.share, 0)
        score = vote @ self.labels / np.maximum(vote.sum(axis=1), 1e-9)
        text, example = np.nonzero(near)
        order = np.lexsort((-cosine[text, example], text))
        return score, np.split(self.ids[example[order]], np.cumsum(near.sum(axis=1))[:-1])


def _frequencies(docs: DataFrame, text_column: str, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and of those with each word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        total = np.zeros(size + 1, np.int64)
        for batch in small_batches(batches, "text", 2_000_000):
            total[:-1] += np.bincount(known_words(batch.column("text"), shared.value)[1], minlength=size)
            total[-1] += batch.num_rows
        present = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(total[present])], names=["word", "docs"])

    rows = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(count, "word bigint, docs bigint").groupBy("word").agg(F.sum("docs").alias("docs")).toArrow()
    total = np.zeros(len(vocabulary) + 1, np.int64)
    total[rows["word"].to_numpy()] = rows["docs"].to_numpy()
    return int(total[-1]), total[:-1]


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", text_column: str = "text") -> ExampleIndex:
    """Draws the examples and indexes them.

    ``labels`` gives ids with 1 or 0. Rows without id or label are ignored, as are
    labels whose document is missing; of a repeated id one row counts. Without
    examples of both classes every score is 0.
    """
    known = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    shares = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    # Hashes order the ids, so the draw is even and the same each time.
    drawn = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_CLASS) for value in (0, 1)]
    examples = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")

    def words_of(texts: pa.Array) -> list[pa.Array]:
        doc, word = words(texts)
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
        found = [np.unique(word[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return [pa.array([pair[i].tobytes() for pair in found], pa.binary()) for i in (0, 1)]

    rows = map_texts(examples, "text", ["doc_id", "label"], "words binary, counts binary", lambda: words_of).collect()
    rows = sorted({row["doc_id"]: row for row in rows}.values(), key=lambda row: row["doc_id"])
    y = np.array([row["label"] for row in rows], np.int64)
    ids = np.array([row["doc_id"] for row in rows], np.int64)
    word, count = (np.frombuffer(b"".join(row[name] for row in rows), np.int64) for name in ("words", "counts"))
    doc = np.repeat(np.arange(len(rows)), [len(row["words"]) // 8 for row in rows])
    vocabulary, word = np.unique(word, return_inverse=True)
    if not 0 < y.sum() < len(y) or not len(vocabulary):
        return ExampleIndex(np.zeros(0, np.int64), np.zeros(0), (np.zeros(0, np.int64),) * 3, y[:0], ids[:0], (1.0, 1.0))
    total, present = _frequencies(docs, text_column, vocabulary)
    weights = (np.log((1 + total) / (1 + present)) + 1) * (1 + dependence(doc, word, y, len(vocabulary)))
    shares = tuple(shares[value] / int((y == value).sum()) for value in (0, 1))
    return ExampleIndex(vocabulary, weights, (doc, word, count), y, ids, shares)


def score(docs: DataFrame, model: ExampleIndex, carried: list[str], text_column: str = "text") -> DataFrame:
    """The ``carried`` columns with ``score`` from 0 to 1 and ``evidence``.

    Evidence lists the ids of the examples that voted, nearest first. A text that
    shares no word with any example, such as an empty or null one, has score 0 and no evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        parts = [shared.value.score(texts.slice(i, _SLICE)) for i in range(0, len(texts), _SLICE)]
        evidence = [ids for _, part in parts for ids in part]
        return [pa.array(np.concatenate([scores for scores, _ in parts]), pa.float64()), pa.array(evidence, pa.list_(pa.int64()))]

    return map_texts(docs, text_column, carried, "score double, evidence array<bigint>", lambda: run, max_bytes=500_000)
