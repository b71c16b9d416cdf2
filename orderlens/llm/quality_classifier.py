"""Document quality learned from document labels, by attention over passages.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Each passage is
encoded from its characters and repetitions; gated attention learns which
passages tell most about a document's label, and the weighted passage
representation is scored. Only whole documents need labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import row_schema, whole_row
from orderlens.llm.words import WHITE_SPACE, alphabet, find_words, mix, text_groups, word_runs

PASSAGE_WORDS = 128
#: Labelled documents that the model is fitted on, at most.
SAMPLE_DOCUMENTS = 10_000
HIDDEN, ATTENTION = 24, 12
STEPS, BATCH, RATE = 1500, 256, 0.01

_WORDS = alphabet(WHITE_SPACE, fold_case=False)


def _byte_classes() -> np.ndarray:
    """Lower case, upper case, digits, other alphabets, white space, and each ASCII sign for itself."""
    kinds = [
        0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit() else 4 if chr(c).isspace() or c < 32 else c for c in range(128)
    ]
    return np.unique(kinds + [3] * 128, return_inverse=True)[1]


_CLASS = _byte_classes()
N_CLASSES = int(_CLASS.max()) + 1
N_FEATURES = N_CLASSES + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and how many passages each text has (one at least)."""
    features, sizes = [np.zeros((0, N_FEATURES), np.float32)], [np.zeros(0, np.int64)]
    for group in text_groups(texts):
        words = find_words(group, _WORDS)
        n_words = np.diff(words.at)
        size = np.maximum(1, -(-n_words // PASSAGE_WORDS))
        first = np.cumsum(size) - size
        text = words.text_of_word()
        passage = first[text] + (np.arange(len(text)) - words.at[text]) // PASSAGE_WORDS
        total = int(size.sum())

        # A byte belongs to the passage of the last word that has begun.
        begun = np.zeros(len(group.data), np.int64)
        new = np.ones(len(passage), bool)
        new[1:] = passage[1:] != passage[:-1]
        text_start = group.bounds[:-1][np.diff(group.bounds) > 0]
        owner = first[np.diff(group.bounds) > 0]
        marks = np.r_[text_start, words.start[new]]
        values = np.r_[owner, passage[new]]
        order = np.argsort(marks, kind="stable")
        marks, values = marks[order], values[order]
        if len(marks):
            begun = np.repeat(values, np.diff(np.r_[marks, len(group.data)]))
        chars = np.bincount(begun * N_CLASSES + _CLASS[group.data], minlength=total * N_CLASSES).reshape(total, N_CLASSES)

        count = np.bincount(passage, minlength=total)
        salt = mix(np.arange(1, len(group) + 1, dtype=np.uint64))[text]
        again = _repeats(words.hash ^ salt, passage, total)
        runs = word_runs(words.hash, 3)
        runs_again = _repeats(runs ^ salt[: len(runs)], passage[: len(runs)], total)
        some = np.maximum(count, 1)
        features.append(
            np.c_[
                np.sqrt(chars / np.maximum(chars.sum(axis=1, keepdims=True), 1)), again / some, runs_again / some,
                np.bincount(passage, words.end - words.start, total) / some / 10, np.log1p(count) / 5,
            ].astype(np.float32)
        )
        sizes.append(size)
    return np.concatenate(features), np.concatenate(sizes)


def _repeats(keys: np.ndarray, passage: np.ndarray, total: int) -> np.ndarray:
    """For each passage, how many keys occurred before in the same text."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(passage[later], minlength=total)


@dataclass(frozen=True)
class QualityClassifier:
    """Encoder ``e``, attention value ``v``, gate ``u``, attention weight ``w`` and output ``o``; inputs are centred and scaled."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale, sizes)["p"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    start = np.cumsum(sizes) - sizes
    h = np.tanh(x @ w["e"] + w["eb"])
    value, gate = np.tanh(h @ w["v"]), 1 / (1 + np.exp(-(h @ w["u"])))
    a = (value * gate) @ w["w"]
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, start), sizes)) if len(a) else a
    a = a / np.repeat(np.add.reduceat(a, start), sizes) if len(a) else a
    z = np.add.reduceat(a[:, None] * h, start) if len(a) else np.zeros((0, HIDDEN))
    return {"h": h, "value": value, "gate": gate, "a": a, "z": z, "p": 1 / (1 + np.exp(-np.clip(z @ w["o"] + w["ob"], -30, 30)))}


def _gradient(w: dict[str, np.ndarray], x: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean log loss."""
    f = _forward(w, x, sizes)
    start = np.cumsum(sizes) - sizes
    d = (f["p"] - label) / len(label)
    dz = np.repeat(d, sizes)[:, None] * w["o"]
    da = (dz * f["h"]).sum(axis=1)
    ds = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, start), sizes))
    dvalue = ds[:, None] * w["w"] * f["gate"] * (1 - f["value"] ** 2)
    dgate = ds[:, None] * w["w"] * f["value"] * f["gate"] * (1 - f["gate"])
    dh = (f["a"][:, None] * dz + dvalue @ w["v"].T + dgate @ w["u"].T) * (1 - f["h"] ** 2)
    return {
        "e": x.T @ dh, "eb": dh.sum(axis=0), "v": f["h"].T @ dvalue, "u": f["h"].T @ dgate,
        "w": (ds[:, None] * f["value"] * f["gate"]).sum(axis=0), "o": f["z"].T @ d, "ob": d.sum(),
    }


def fit_classifier(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityClassifier | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``documents`` (doc_id, text); none without labels.

    At most ``sample`` labelled documents are used, chosen by a hash of their
    number; each is read whole.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, sizes = passages(batch.column("text"))
            parts = np.split(features, np.cumsum(sizes)[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.float64()), pa.array([p.tobytes() for p in parts], pa.binary())], ["doc_id", "quality", "bag"]
            )

    # The sample's size is bounded, so it may be sent to every task and its features to the driver.
    bags = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(encode, "doc_id long, quality double, bag binary")
    bags = bags.toPandas().sort_values("doc_id", kind="stable")
    if not len(bags):
        return None
    label = bags["quality"].to_numpy()
    bag = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in bags["bag"]]
    every = np.concatenate(bag)
    centre, scale = every.mean(axis=0), every.std(axis=0) + 0.01
    bag = [(b - centre) / scale for b in bag]

    random = np.random.default_rng(0)
    w = {name: random.normal(0, shape[0] ** -0.5, shape) for name, shape in
         {"e": (N_FEATURES, HIDDEN), "v": (HIDDEN, ATTENTION), "u": (HIDDEN, ATTENTION), "w": (ATTENTION,), "o": (HIDDEN,)}.items()}
    w |= {"eb": np.zeros(HIDDEN), "ob": np.zeros(())}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        some = random.integers(0, len(bag), BATCH)
        gradient = _gradient(w, np.concatenate([bag[i] for i in some]), np.array([len(bag[i]) for i in some]), label[some])
        rate = RATE * (1 - step / (STEPS + 1))
        for k, g in gradient.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g**2
            w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8) + 1e-3 * w[k])
    return QualityClassifier(centre, scale, w)


def score_quality(documents: DataFrame, model: QualityClassifier | None) -> DataFrame:
    """``documents`` as a struct ``row`` with ``score``, the probability of good quality; 0.5 without a model.

    A null text is scored as an empty one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.score(*passages(batch.column("text"))) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(p)], ["row", "score"])

    return documents.select(whole_row(documents), "text").mapInArrow(score, row_schema(documents, "score double"))
