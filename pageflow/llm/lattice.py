"""Language-model scores that sum over every way to cut a word into known pieces.

The pieces come from an existing tokenizer; how likely each is, and how often each word
occurs, is learned from texts. The probability of a word mixes both: its share of all
words, and the sum over all its segmentations, found by a forward recursion over the
word. New words thus get a probability too. A text's probability is the product over
its words and its end.

Distinct words are scored once, not once per place. Texts are stored in blocks as
numbers into the block's own word list, so only those lists meet the word table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, inf, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import small_batches
from pageflow.llm.word_counts import lowered, word_counts
from pageflow.session import saved

BLOCK_BYTES = 8_000_000
_START = "▁"  # how the tokenizer marks the begin of a word


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@dataclass(frozen=True)
class LanguageModel:
    """``words`` holds each ``word`` with its number ``n``; the rest is small."""

    words: DataFrame
    texts: int
    tokens: int  # words and one end per text
    distinct: int  # words, and the end if there is a text
    pieces: np.ndarray  # natural logarithm of each piece's probability; the last ends a word
    tokenizer: str


def _words(text: str | None) -> list[bytes]:
    return lowered(text).split()


def fit(docs: DataFrame, tokenizer: str, text_column: str = "text") -> LanguageModel:
    """Counts all words of ``docs``, and the pieces that the tokenizer cuts them into.

    For the pieces each distinct word counts once, as new words resemble rare ones.

    Words are what stands between ASCII white space, with A to Z in lower case. A null is an
    empty text, whose only token is its end. ``tokenizer`` is the path of a sentencepiece
    file. Without texts every piece is equally likely.
    """
    words = saved(word_counts(docs, _words, text_column))
    size = _tokenizer(tokenizer).vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer).encode
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            cut = encode(batch.column(0).to_pylist(), num_threads=1)
            counts += np.bincount(np.fromiter((i for ids in cut for i in ids), np.int64), minlength=size + 1)
            counts[size] += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["piece", "n"])

    counts = np.ones(size + 1)  # pieces never seen stay possible
    for row in words.select("word").mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row["piece"]] += row["n"]
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = docs.count()
    return LanguageModel(words, texts, total + texts, distinct + (texts > 0), np.log(counts / counts.sum()), tokenizer)


class Lattice:
    """The pieces as a table from text to log-probability, prefixes of pieces included."""

    def __init__(self, tokenizer: str, pieces: np.ndarray):
        source = _tokenizer(tokenizer)
        self._end = float(pieces[-1])
        self._bytes = [0.0] * 256
        self._table: dict[str, float] = {}
        for i, weight in enumerate(pieces[:-1].tolist()):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = weight
            elif not (source.is_control(i) or source.is_unknown(i)):
                self._table[piece] = weight
        for piece in list(self._table):
            for end in range(1, len(piece)):
                self._table.setdefault(piece[:end], -inf)

    def log_probability(self, word: str) -> float:
        """The logarithm of the summed probability of all segmentations of ``word``."""
        text, table = _START + word, self._table
        # Log-probabilities of the ways that lead to each place further on.
        ways: defaultdict[int, list[float]] = defaultdict(list)
        ways[0].append(0.0)
        for at in range(len(text)):
            here = _log_sum(ways.pop(at))
            end, weight = at + 1, table.get(text[at])
            if weight is None or weight == -inf:  # no such piece: spelled in bytes
                ways[end].append(here + sum(self._bytes[b] for b in text[at].encode()))
            while weight is not None:
                if weight > -inf:
                    ways[end].append(here + weight)
                end += 1
                weight = table.get(text[at:end]) if end <= len(text) else None
        return _log_sum(ways[len(text)]) + self._end


def _log_sum(terms: list[float]) -> float:
    if len(terms) == 1:
        return terms[0]
    most = max(terms)
    return most + log(sum([exp(term - most) for term in terms]))


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks: their ids, their numbers of words, the words as places in ``words``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(small_batches(batches, 1, BLOCK_BYTES)):
            place: defaultdict[bytes, int] = defaultdict(lambda: len(place))
            lengths, tokens = [], []
            for text in batch.column(1):
                words = _words(text.as_py())
                lengths.append(len(words))
                tokens.append(np.fromiter(map(place.__getitem__, words), "<u4", len(words)))
            block = (TaskContext.get().partitionId() << 32) + number
            columns = [
                pa.array([block]),
                pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())),
                pa.array([np.concatenate(tokens).tobytes()], pa.binary()),
                pa.array([list(place)], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "ids", "lengths", "tokens", "words"])

    return saved(docs.mapInArrow(pack, "block bigint, ids array<bigint>, lengths array<bigint>, tokens binary, words array<string>"))


def _priced(listed: DataFrame, model: LanguageModel) -> DataFrame:
    """``listed`` rows with their word's count ``n`` in the model and the log of its lattice sum.

    The rows meet the model's words in the only shuffle by word. As they leave it in order,
    a word of many blocks is looked up once.
    """
    shared = listed.sparkSession.sparkContext.broadcast((model.tokenizer, model.pieces))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            found = pa.array([lattice.log_probability(word) for word in words.dictionary.to_pylist()], pa.float64())
            columns = [batch.column("block"), batch.column("place"), batch.column("n"), found.take(words.indices)]
            yield pa.RecordBatch.from_arrays(columns, names=["of_block", "place", "n", "spelled"])

    ordered = listed.repartition("word").sortWithinPartitions("word")
    known = ordered.join(model.words, "word", "left").select("word", "block", "place", F.coalesce("n", F.lit(0)).alias("n"))
    return known.mapInArrow(price, "of_block bigint, place int, n bigint, spelled double")


def token_log10(model: LanguageModel, n: Column, spelled: Column) -> Column:
    """The base-10 logarithm of a word's probability.

    New words get as much weight as the model has distinct ones, shared by how they are spelled.
    """
    new = max(model.distinct, 1)
    # A long word's lattice sum may be too small for a double, but its logarithm is not.
    mixed = F.when(n > 0, F.log10(n + new * F.exp(spelled))).otherwise(F.log10(F.lit(new)) + spelled / F.log(F.lit(10.0)))
    return mixed - F.log10(F.lit(model.tokens + new + 1))


def score(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``doc_id`` and the probability of its text.

    ``n_tokens`` counts its words and its end, ``n_known`` those that the model has seen.
    ``score`` is the base-10 logarithm of the text's probability under the model, and
    ``base_score`` that under word counts alone, each raised by one. Null and empty texts
    consist of their end. Rows may share an id or have none; an empty table gives no rows.
    """
    blocks = _blocks(docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text")))
    listed = blocks.select("block", F.posexplode("words").alias("place", "word"))
    words = _priced(listed, model).select("of_block", "place", "n", token_log10(model, F.col("n"), F.col("spelled")).alias("score"))
    end_known = int(model.texts > 0)
    model_texts = model.texts  # the model itself holds a table, which tasks can't take
    base_total = np.log10(model.tokens + model.distinct + 1)
    end_score = float(np.log10((model.texts + 1) / (model.tokens + max(model.distinct, 1) + 1)))

    def add_up(stored: pa.Table, words: pa.Table) -> pa.Table:
        if not stored.num_rows:
            return schema.empty_table()
        place = np.argsort(words["place"].to_numpy())
        block = stored.to_pylist()[0]
        tokens, lengths = np.frombuffer(block["tokens"], "<u4"), np.array(block["lengths"], np.int64)
        text = np.repeat(np.arange(len(lengths)), lengths)

        def total(each: np.ndarray) -> np.ndarray:
            return np.bincount(text, each[tokens], len(lengths))

        n, score = words["n"].to_numpy()[place], words["score"].to_numpy()[place]
        known = np.rint(total(n > 0)).astype(np.int64) + end_known
        base = total(np.log10(n + 1)) + np.log10(model_texts + 1) - (lengths + 1) * base_total
        columns = [block["ids"], lengths + 1, known, base, total(score) + end_score]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    names, kinds = ["doc_id", "n_tokens", "n_known", "base_score", "score"], [pa.int64()] * 3 + [pa.float64()] * 2
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    stored = blocks.select("block", "ids", "lengths", "tokens").groupBy("block")
    return stored.cogroup(words.groupBy("of_block")).applyInArrow(add_up, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
