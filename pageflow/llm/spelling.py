"""Groups spelling variants: words one edit apart, joined to the common one.

Each word is cut into grams of two to six characters, one from each position. A gram
grows as long as it is frequent among all words, so that the list of words behind it
stays short; the dictionary of frequent grams is pruned by frequency and thus small.

One edit touches at most one of two grams that don't overlap. So it is enough to merge
the lists of two such grams of each word, those expected to be shortest: every word one
edit away stands in at least one. What the lists hold is then compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.word_counts import lowered, word_counts
from pageflow.session import saved

SHORTEST_GRAM = 2
LONGEST_GRAM = 6
LEAST_LENGTH = 5
#: A gram is frequent if it is at least this share of all grams of two characters.
#: The dictionary thus never has more than 50,000 grams of each length.
FREQUENT = 1 / 50_000
_LETTERS = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LENGTH},}}")


def frequent_words(docs: DataFrame, least: int = 3, text_column: str = "text") -> DataFrame:
    """``word`` and ``n`` for words of at least five letters that occur ``least`` times.

    Words are unbroken runs of A to Z and U+00C0 to U+00FF; A to Z become lower case.
    Null and empty texts have none.
    """
    return word_counts(docs, lambda text: _LETTERS.findall(lowered(text).decode()), text_column).where(F.col("n") >= least)


def _framed(word: str) -> str:
    return f"^{word}$"


def gram_dictionary(words: DataFrame) -> dict[str, int]:
    """The frequent grams of all words, each with its number of places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: Counter = Counter()
            for word in map(_framed, batch.column(0).to_pylist()):
                for size in range(SHORTEST_GRAM, LONGEST_GRAM + 1):
                    held.update([word[i : i + size] for i in range(len(word) - size + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["gram", "places"])

    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = words.select("word").mapInArrow(count, "gram string, places bigint").groupBy("gram").agg(F.sum("places").alias("places"))
    return {row["gram"]: row["places"] for row in grams.where(F.col("places") >= max(2.0, total * FREQUENT)).collect()}


def grams_of(word: str, dictionary: dict[str, int], length: int) -> list[str]:
    """The gram at each place of the framed word; each depends on its own characters only.

    To compare two words, both are cut for the ``length`` of the shorter one: no gram takes
    more than half of it, so that there are always two without overlap.
    """
    framed = _framed(word)
    longest = min(LONGEST_GRAM, length // 2 + 1)
    grams = []
    for at in range(len(framed) - 1):
        end = at + SHORTEST_GRAM
        while end - at < longest and end < len(framed) and framed[at:end] in dictionary:
            end += 1
        grams.append(framed[at:end])
    return grams


def lists_to_merge(grams: list[str], dictionary: dict[str, int]) -> tuple[int, int]:
    """The places of the two grams without overlap whose lists should be shortest."""
    size = [dictionary.get(gram, 0) for gram in grams]
    best = len(grams) - 1
    least_from = [best] * len(grams)  # the place of the rarest gram from here on
    for at in range(len(grams) - 1, -1, -1):
        if size[at] < size[best]:
            best = at
        least_from[at] = best
    pairs = ((at, least_from[at + len(gram)]) for at, gram in enumerate(grams) if at + len(gram) < len(grams))
    return min(pairs, key=lambda pair: size[pair[0]] + size[pair[1]])


def _letters(word: str) -> int:
    """A bit for each letter that occurs an odd number of times; one edit turns two at most."""
    bits = 0
    for c in word.encode("latin-1"):
        bits ^= 1 << (c & 31) + 32 * (c > 127)
    return bits - 2**64 if bits >> 63 else bits


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words that differ by one inserted, deleted or replaced character.

    ``words`` has distinct ``word``, as ``frequent_words`` gives them, and ``n``. The pair is
    in ``a``, ``n_a``, ``b`` and ``n_b``, once, with the shorter or else smaller word first.
    """
    shared = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = shared.value
        for batch in batches:
            letters, lists, probes = [], [], []
            for word in batch.column(0).to_pylist():
                length = len(word)
                grams, as_longer = grams_of(word, dictionary, length), grams_of(word, dictionary, length - 1)
                letters.append(_letters(word))
                lists.append([f"{length} 0 {i} {gram}" for i, gram in enumerate(grams)] + [f"{length - 1} 1 {i} {gram}" for i, gram in enumerate(as_longer)])
                merged = lists_to_merge(grams, dictionary)
                # An edit before the gram moves it by one place in a longer word.
                probes.append([f"{length} {longer} {i + moved} {grams[i]}" for i in merged for longer, moved in ((0, 0), (1, 0), (1, 1))])
            kind = pa.list_(pa.string())
            columns = [*batch.columns, pa.array(letters, pa.int64()), pa.array(lists, kind), pa.array(probes, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "letters", "lists", "probes"])

    grams = words.select("word", "n").mapInArrow(index, "word string, n bigint, letters bigint, lists array<string>, probes array<string>")

    def side(name: str, keys: str) -> DataFrame:
        rows = grams.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"), F.col("letters").alias(f"letters_{name}"), F.explode(keys).alias("key"))
        # Keys are compared as hashes: a chance match only adds a pair to compare.
        return rows.withColumn("key", F.xxhash64("key"))

    alike = "bit_count(letters_a ^ letters_b) <= 2 and (length(b) > length(a) or a < b) and levenshtein(a, b, 1) = 1"
    # A word has many keys, which Spark's estimate leaves out: it would broadcast all of them.
    met = side("a", "probes").join(side("b", "lists").hint("merge"), "key").where(alike)
    return met.groupBy("a", "b").agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that ``form`` links lead to, for words with a form.

    Each round doubles the links followed at once. A form is at least twice as frequent
    as its word, so chains are short and have no loops.
    """
    now = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = saved(now.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")))
        if now.where("moved").isEmpty():
            return now.select("word", "root")
        now = now.select("word", "root")


def variants(words: DataFrame) -> DataFrame:
    """One row per word: what it is probably a variant of.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them
    (``form_n`` times; ties go to the smallest) if it is at least twice as frequent as the
    word, else null. ``root`` is where the links from form to form end: the word itself if
    it has no form. An empty table gives no rows.
    """
    words = saved(words.select("word", "n"))
    pairs = saved(near_words(words))
    both = pairs.selectExpr("a as word", "n_a as n", "b as near", "n_b as near_n").union(pairs.selectExpr("b", "n_b", "a", "n_a"))
    first = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("first")
    links = saved(both.groupBy("word", "n").agg(F.count("*").alias("n_near"), first).select("word", "n", "n_near", "first.form", "first.form_n"))
    forms = links.where("form_n >= 2 * n").select("word", "form", "form_n")
    # Each of these tables grows with the vocabulary, and is far larger in memory than on disk.
    found = words
    for table in (links.select("word", "n_near"), forms, _roots(forms)):
        found = found.join(table.hint("merge"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
