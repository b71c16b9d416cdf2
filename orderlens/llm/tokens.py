"""Token ids of texts, encoded once per distinct piece of text.

The supported tokenizers never join text over the start of white space, so
a text can be cut there and its pieces encoded on their own. Most pieces are
words that come again and again; their ids are kept in a bounded cache.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np

#: Unicode's White_Space characters.
_SPACE = "\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_BEFORE_BLANK = re.compile(f"[{_SPACE}] ")

ID_TYPE = np.dtype("<u4")


def pieces(text: str) -> list[str]:
    """Parts that are encoded alike alone and in ``text``: cut before each blank that follows no white space."""
    if _SPACE_BEFORE_BLANK.search(text):
        return re.split(f"(?<=[^{_SPACE}])(?= )", text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


class TextEncoder:
    """Encodes texts to little-endian 32-bit token ids.

    Strings of special tokens that occur in a text are encoded as ordinary
    text. When the cache holds ``cache_pieces`` pieces, the half that came
    first stays: frequent words come early.
    """

    def __init__(self, tokenizer_path: str, cache_pieces: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.encode_special_tokens = True
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._limit = cache_pieces
        self._ids: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty. Pass a few hundred texts at a time."""
        parts = [pieces(text or "") for text in texts]
        if len(self._ids) > self._limit:
            self._ids = dict(islice(self._ids.items(), self._limit // 2))
        new = list(set(chain.from_iterable(parts)).difference(self._ids))
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._ids.update((p, np.array(e.ids, ID_TYPE).tobytes()) for p, e in zip(new, found))
        return [b"".join(map(self._ids.__getitem__, p)) for p in parts]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_path: str) -> TextEncoder:
    """The Python worker's encoder, which keeps its cache from task to task."""
    return TextEncoder(tokenizer_path)
