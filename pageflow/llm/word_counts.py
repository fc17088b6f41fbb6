"""Counts of all words of a table of texts, summed inside tasks before the shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageflow.llm.arrow_text import LOWER

# Distinct words that a task holds before it passes their counts on.
_MOST_HELD = 400_000
_LOWER = LOWER.tobytes()


def lowered(text: str | None) -> bytes:
    """``text`` in UTF-8 with A to Z in lower case; a null is empty."""
    return (text or "").encode().translate(_LOWER)


def word_counts(docs: DataFrame, words: Callable[[str | None], list], text_column: str = "text") -> DataFrame:
    """``word`` and its number ``n`` in all texts, where ``words`` lists those of one text."""

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(words(text.as_py()))
                if len(held) > _MOST_HELD:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    return docs.select(text_column).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
