"""Fast whole-text encoding with a byte-level BPE tokenizer.

The tokenizer's split pattern never joins characters across a single space that
is followed by a word, so a text can be cut before such spaces and each piece be
encoded alone. Pieces repeat, and a worker remembers those it has encoded. Texts
with runs of white space, where a cut could change the result, are encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain, filterfalse, islice

import numpy as np

# A space with white space on both sides.
_UNSAFE_CUT = re.compile(r"\s \s")
#: Pieces a worker remembers, about 220 MB; later new ones are encoded each time.
REMEMBERED = 900_000
_LONGEST_KEPT = 40


class Encoder:
    """Encodes texts to token ids, held as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self.width = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 65_536 else "<u4")
        self._pieces: dict[str, bytes] = {}
        self._remembered = remembered

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Encodes without cutting; slower, and the measure of what is right."""
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null counts as empty."""
        known = self._pieces
        whole = [i for i, text in enumerate(texts) if text and _UNSAFE_CUT.search(text)]
        cut = {i: text.split(" ") for i, text in enumerate(texts) if text}
        for i in whole:
            del cut[i]
        heads = self.encode_whole([pieces[0] for pieces in cut.values()])
        for pieces in cut.values():
            pieces[0] = ""  # the head has no space before it
        new = list(set(filterfalse(known.__contains__, chain.from_iterable(cut.values()))))
        known.update(zip(new, self.encode_whole([" " + piece for piece in new]), strict=True))
        out = [b""] * len(texts)
        for (i, pieces), head in zip(cut.items(), heads, strict=True):
            out[i] = head + b"".join(map(known.__getitem__, islice(pieces, 1, None)))
        for i, ids in zip(whole, self.encode_whole([texts[i] for i in whole]), strict=True):
            out[i] = ids
        full = len(known) > self._remembered
        for piece in new:
            if full or len(piece) > _LONGEST_KEPT:
                del known[piece]
        return out


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path, remembered)
