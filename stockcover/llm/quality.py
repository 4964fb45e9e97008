"""Text quality by a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature after the other, in cycles, and each
tree only adds to the lookup table of its feature; then pairs of features get
tables in the same way.  A text's score is the sum of the entries for its bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcover.llm.words import runs, word_hashes

FEATURES = ("log_bytes", "letters", "capitals", "digits", "spaces", "marks", "rare_marks", "top_mark", "word_length",
            "distinct_words", "repeats", "worst_repeats", "worst_capitals", "worst_marks")
_WINDOW = 2048


def _kinds() -> np.ndarray:
    """For each byte, whether it is a small letter (or part of a non-ASCII one), capital, digit, white space, common or rare mark."""
    table = np.zeros((256, 6), dtype=np.float64)
    for b in range(256):
        c = chr(b)
        table[b, 0 if b > 127 or c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 if c.isspace() else 4 if c in ".,;:'\"()-?" else 5] = 1
    return table


_KINDS = _kinds()


def features(texts: list[bytes | None]) -> np.ndarray:
    """One row of :data:`FEATURES` for each text, all of it; those named ``worst`` are the highest over its windows."""
    out = np.zeros((len(texts), len(FEATURES)))
    words, bounds = word_hashes(texts)
    again = np.append(False, words[1:] == words[:-1])
    for i, text in enumerate(texts):
        if not text:
            continue
        data = np.frombuffer(text, dtype=np.uint8)
        counts = np.stack([np.bincount(data[at : at + _WINDOW], minlength=256) for at in range(0, len(data), _WINDOW)])
        kinds = counts @ _KINDS
        total = kinds.sum(axis=0)
        wide = kinds.sum(axis=1)
        whole = wide >= min(_WINDOW, len(data)) / 4
        own, same = words[bounds[i] : bounds[i + 1]], again[bounds[i] : bounds[i + 1]].copy()
        same[:1] = False
        n = max(1, len(own))
        stretches = np.add.reduceat(same, np.arange(0, n, 100)) / np.minimum(100, n - np.arange(0, n, 100)) if len(own) else np.zeros(1)
        marks = counts.sum(axis=0) * (_KINDS[:, 4] + _KINDS[:, 5])
        out[i] = (np.log(len(data)), *total[:4] / len(data), total[4] / len(data), total[5] / len(data), marks.max() / n,
                  (len(data) - total[3]) / n, len(np.unique(own)) / n ** 0.9, same.mean() if len(own) else 0, stretches.max(),
                  (kinds[whole, 1] / wide[whole]).max(), (kinds[whole, 5] / wide[whole]).max())
    return out


@dataclass
class AdditiveModel:
    """Bin edges of each feature, its lookup table, and the tables of feature pairs over coarser bins."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row of features."""
        total = np.full(len(rows), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, rows[:, j])]
        coarse = [np.searchsorted(edges, rows[:, j]) for j, edges in enumerate(self.pair_edges)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _split(gain: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """The steps of a tree of depth two over ordered bins: the best cut, then the best cut on each side."""
    def cut(lo: int, hi: int) -> int:
        g, w = np.cumsum(gain[lo:hi]), np.cumsum(weight[lo:hi])
        value = g**2 / (w + smooth) + (g[-1] - g) ** 2 / (w[-1] - w + smooth)
        return lo + 1 + int(np.argmax(value[:-1])) if hi - lo > 1 else hi

    middle = cut(0, len(gain))
    bounds = sorted({0, cut(0, middle), middle, cut(middle, len(gain)) if middle < len(gain) else middle, len(gain)})
    step = np.empty(len(gain))
    for lo, hi in zip(bounds, bounds[1:]):
        step[lo:hi] = gain[lo:hi].sum() / (weight[lo:hi].sum() + smooth)
    return step


def fit(rows: np.ndarray, labels: np.ndarray, cycles: int = 150, rate: float = 0.2, bins: int = 64, pair_bins: int = 8,
        smooth: float = 5.0) -> AdditiveModel:
    """The model for these rows of features; without both labels it gives every row the share of ones, smoothed."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))), [], [], [], {})
    if len(np.unique(labels)) < 2:
        return AdditiveModel(model.base, [], [], [], {})
    quantiles = lambda n: [np.unique(np.quantile(x, np.arange(1, n) / n)) for x in rows.T]
    model.edges, model.pair_edges = quantiles(bins), quantiles(pair_bins)
    places = [np.searchsorted(e, x) for e, x in zip(model.edges, rows.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(rows), model.base)

    def slopes(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(place, labels - p, size), np.bincount(place, p * (1 - p), size)

    for _ in range(cycles):
        for place, table in zip(places, model.tables):
            step = rate * _split(*slopes(place, len(table)), smooth)
            table += step
            total += step[place]
    coarse = [np.searchsorted(e, x) for e, x in zip(model.pair_edges, rows.T)]
    sizes = [len(e) + 1 for e in model.pair_edges]
    cells = {(a, b): coarse[a] * sizes[b] + coarse[b] for a, b in combinations(range(rows.shape[1]), 2)}
    worth = {}
    for (a, b), place in cells.items():
        g, w = slopes(place, sizes[a] * sizes[b])
        worth[a, b] = (g**2 / (w + smooth)).sum()
    chosen = sorted(worth, key=worth.get, reverse=True)[: rows.shape[1]]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in chosen}
    for _ in range(cycles // 5):
        for (a, b), table in model.pairs.items():
            g, w = (x.reshape(table.shape) for x in slopes(cells[a, b], table.size))
            # A tree of two levels: one feature is cut, then the other on each side.
            cut = 1 + int(np.argmax(np.cumsum(g.sum(axis=1))[:-1] ** 2)) if len(table) > 1 else 1
            step = np.zeros_like(table)
            for side in (slice(0, cut), slice(cut, None)):
                if len(table[side]):
                    step[side] = rate * _split(g[side].sum(axis=0), w[side].sum(axis=0), smooth)
            table += step
            total += step.ravel()[cells[a, b]]
    return model


def train(df: DataFrame, labels: DataFrame | None = None, sample: int = 20_000, text: str = "text", label: str = "quality",
          key: str = "doc_id") -> AdditiveModel:
    """Fit the model on labelled rows of ``df``; rows without a label are left out.

    The labels are a column of ``df``, or of the table ``labels``, which has one for each ``key``.
    At most about ``sample`` rows, drawn at random, are used, so that fitting costs the same for any corpus.
    Each row is drawn on its own, so that missing texts and copies have their share in the sample and no more.
    """

    def labelled(rows: DataFrame) -> DataFrame:
        return (rows if labels is None else rows.join(labels.select(key, label), key)).where(F.col(label).isNotNull())

    share = min(1.0, sample / max(1, labelled(df.select(label if labels is None else key)).count()))
    # Rows are drawn before they meet their labels, so that only the sample's texts are moved.
    drawn = df.where(F.rand(seed=1) < share) if share < 1 else df
    rows = labelled(drawn.select(text, label if labels is None else key)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))

    def run(batches):
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).to_pylist()
            values = np.concatenate([features(texts[part]) for part in runs(texts)]) if texts else np.zeros((0, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([pa.array(list(values), pa.list_(pa.float64())), batch.column(1)], names=["x", "y"])

    found = rows.mapInArrow(run, "x array<double>, y int").toArrow()
    order = sorted(zip(found.column("x").to_pylist(), found.column("y").to_pylist()))
    x = np.array([r for r, _ in order], dtype=np.float64).reshape(-1, len(FEATURES))
    return fit(x, np.array([y for _, y in order], dtype=np.float64))


def score(df: DataFrame, model: AdditiveModel, text: str = "text", column: str = "score") -> DataFrame:
    """``df`` with the model's score of each whole text as one more column; a missing text is scored as an empty one.

    Rows keep all their columns, repeated ones too; a column of the new one's name is replaced.
    """
    df = df.drop(column)
    shared = df.sparkSession.sparkContext.broadcast(model)
    at = df.columns.index(text)

    def run(batches):
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            for part in runs(texts):
                values = shared.value.score(features(texts[part]))
                own = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(values)], names=[*own.schema.names, column])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(column, T.DoubleType())]))
