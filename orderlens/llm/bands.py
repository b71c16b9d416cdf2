"""Normal ranges of a text's cross-entropy, for each language."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A text is normal within this many median deviations.
WIDTH = 6.0

#: For each label: the median, and what spreads texts of any size and texts of size 1 around it, as squares.
Bands = dict[str, tuple[float, float, float]]


def fit_bands(scored: DataFrame) -> Bands:
    """Median and spread for each label of ``scored`` (label, text_key, size, entropy).

    Texts differ by chance, which evens out the longer they are, and by what
    they are about, which doesn't. Both parts are found from the median
    deviations of short and of long texts. Copies of a text count once, else a
    text with many copies would set the range. Texts without characters don't
    count, and a label whose texts show no spread has no range.
    """
    scored = scored.where("size > 0 and label is not null").groupBy("label", "text_key", "size").agg(F.first("entropy").alias("entropy"))
    middle = scored.groupBy("label").agg(F.percentile_approx("entropy", 0.5, 10_000).alias("middle"))
    off = F.abs(F.col("entropy") - F.col("middle"))
    # Sizes are grouped by powers of two: a few dozen rows for each label.
    by_size = scored.join(F.broadcast(middle), "label").groupBy("label", F.floor(F.log2("size")).alias("scale")).agg(
        F.first("middle").alias("middle"), F.percentile_approx(off, 0.5, 10_000).alias("off"), F.avg("size").alias("size"), F.count("*").alias("texts")
    )
    found = defaultdict(list)
    for r in by_size.where("off > 0").collect():
        found[r.label, r.middle].append((r.off**2, 1 / r.size, r.texts))
    return {label: (middle, *_spread(np.array(rows))) for (label, middle), rows in found.items()}


def _spread(rows: np.ndarray) -> tuple[float, float]:
    """The parts a and b for which a + b / size comes closest to the squared deviations, by their ratio and for most texts."""
    square, inverse, texts = rows.T
    share = np.linspace(0, 1, 201)[:, None] ** 3  # of what never evens out, finer where there is little
    shape = share + (1 - share) * inverse / inverse.max()
    ratio = np.log(square) - np.log(shape)
    level = ratio @ texts / texts.sum()
    best = int(np.argmin((ratio - level[:, None]) ** 2 @ texts))
    always, by_chance = share[best, 0], (1 - share[best, 0]) / inverse.max()
    return float(np.exp(level[best]) * always), float(np.exp(level[best]) * by_chance)


def deviation(label: np.ndarray, size: np.ndarray, entropy: np.ndarray, bands: Bands) -> np.ndarray:
    """Signed number of spreads that each text is off its label's median; 0 where nothing is known."""
    middle, always, by_chance = np.array([bands.get(x, (0.0, np.inf, 0.0)) for x in label]).reshape(-1, 3).T
    return (entropy - middle) / np.maximum(np.sqrt(always + by_chance / np.maximum(size, 1)), 1e-9) * (size > 0)
