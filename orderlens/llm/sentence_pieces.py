"""Token ids of texts under a byte-pair model of sentence pieces, and texts of token ids.

Such a model joins the characters of a text pair by pair, best-scored piece
first. The same ids are found here without joining: the longest piece at each
position comes from an Aho-Corasick automaton, and a piece may follow another
only if joining the characters of both gives back exactly these two. Where no
piece fits, the search steps back, and a bit field keeps the positions from
which it failed, so none is tried twice.

No piece goes on after a blank that follows other characters, and none holds a
line end. Texts are cut there, and the ids of frequent parts are kept.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"  # stands for a blank inside pieces
CACHED_PARTS = 500_000
#: Longer parts are rarely seen again.
CACHED_LENGTH = 64
_PARTS = re.compile(" ( *[^ ]*)")


def _each_bad_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("each_bad_byte", _each_bad_byte)


class _Parts(dict):
    """The ids of parts of text, found when first asked for. Frequent parts come early: when it is full, the first half stays."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self._encode(part)
        if len(part) <= CACHED_LENGTH:
            if len(self) >= CACHED_PARTS:
                for late in list(islice(self, CACHED_PARTS // 2, None)):
                    del self[late]
            self[part] = ids
        return ids


class PieceModel:
    """A byte-pair model with byte fallback that keeps all white space, as read from its file."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in ids]
        self._bytes = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self._text = {i: p for i, p in enumerate(pieces) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if len(self._bytes) < 256 or any("\n" in p or re.search(f"[^{BLANK}]{BLANK}", p) for p in self._text.values()):
            raise ValueError("the model needs byte fallback and pieces that end with a word or line")
        self._id = {p: i for i, p in self._text.items()}
        self._length = {i: len(p) for i, p in self._text.items()}
        self._score = {p: model.get_score(i) for p, i in self._id.items()}
        self._longest = ahocorasick.Automaton()
        for p, i in self._id.items():
            self._longest.add_word(p, i)
        self._longest.make_automaton()

        surface = {i: p.replace(BLANK, " ").encode() for i, p in self._text.items()}
        surface |= {i: bytes([b]) for b, i in self._bytes.items()}
        unknown = " ⁇ ".encode()
        self._surface = [surface.get(i, unknown if model.is_unknown(i) else b"") for i in ids]
        self._control = {i for i in ids if model.is_control(i)}

        self._shorter: dict[int, int | None] = {}
        self._fits: dict[tuple[int | None, int], bool] = {}
        self._parts = _Parts(self._encode_part)

    def joined(self, text: str) -> list[str]:
        """The pieces that joining the characters of a short ``text`` pair by pair ends with."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [self._score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(pairs)
            if best == -np.inf:
                break
            k = pairs.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _may_follow(self, last: int | None, piece: int) -> bool:
        """Whether joining the characters of ``last`` and ``piece`` gives these two pieces."""
        parts = [self._text[i] for i in (last, piece) if i is not None]
        fits = self._fits[last, piece] = self.joined("".join(parts)) == parts
        return fits

    def _prefix(self, piece: int) -> int | None:
        """The longest piece that ``piece`` starts with, other than itself."""
        if piece not in self._shorter:
            text = self._text[piece]
            self._shorter[piece] = next((self._id[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self._id), None)
        return self._shorter[piece]

    def _search(self, text: str) -> list[int]:
        """The ids of ``text``, whose characters all have pieces."""
        length, fits = self._length, self._fits
        longest = [0] * len(text)
        for end, piece in self._longest.iter(text):
            longest[end + 1 - length[piece]] = piece  # matches come by their ends: the longest is last
        failed = bytearray(len(text) // 8 + 1)
        found: list[int] = []
        at, last, piece = 0, None, longest[0]
        while True:
            while piece is not None:
                end = at + length[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fit = fits.get((last, piece))
                    if fit or fit is None and self._may_follow(last, piece):
                        break
                piece = self._prefix(piece)
            if piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= length[piece]
                last = found[-1] if found else None
            else:
                found.append(piece)
                if end == len(text):
                    return found
                at, last, piece = end, piece, longest[end]

    def _encode_part(self, part: str) -> bytes:
        """Little-endian 32-bit ids of a part; blanks count as ``BLANK``, and one stands before it unless a line starts."""
        text = ("" if part.lstrip(" ").startswith("\n") else BLANK) + part.replace(" ", BLANK)
        ids, start = array("i"), 0
        for k, c in enumerate(text):
            if c not in self._id:
                if start < k:
                    ids.extend(self._search(text[start:k]))
                ids.extend(self._bytes[b] for b in c.encode())
                start = k + 1
        if start < len(text):
            ids.extend(self._search(text[start:]))
        return ids.tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of ``text``; null counts as empty."""
        if not text:
            return b""
        text = text.replace(BLANK, " ").replace("\n", " \n")
        parts = _PARTS.findall(" " + text) if text[0] == " " or "  " in text else text.split(" ")
        return b"".join(map(self._parts.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding puts before it; a bad byte gives U+FFFD."""
        # Control pieces have no text, and part the bytes around them.
        runs = [ids] if self._control.isdisjoint(ids) else [list(run) for control, run in groupby(ids, self._control.__contains__) if not control]
        text = "".join(b"".join(map(self._surface.__getitem__, run)).decode("utf-8", "each_bad_byte") for run in runs)
        first = runs[0][0] if runs and runs[0] else None
        return text[self._text.get(first, "").startswith(BLANK) :]


@lru_cache(maxsize=1)
def piece_model(model_path: str) -> PieceModel:
    """The Python worker's model, which keeps the ids of frequent parts from task to task."""
    return PieceModel(model_path)


def piece_ids(text: Column, model_path: str) -> Column:
    """The token ids (array of int) of each text; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        ids = [model.encode(t.as_py()) for t in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    # Else Spark would encode a text again for each use of its ids.
    return encode.asNondeterministic()(text)


def piece_text(ids: Column, model_path: str) -> Column:
    """The text that token ``ids`` stand for; null gives an empty text. An id outside the vocabulary is an error."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        return pa.array([model.decode(r.as_py() or []) for r in rows], pa.string())

    return decode(ids)
