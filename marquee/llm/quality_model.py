"""A quality classifier learnt from preferences between pairs of texts.

Bradley-Terry model: a text has a score, linear in its features, and the chance that
text a is better than b is the logistic function of the difference of their scores. The
weights are learnt from pairs of a good and a bad labelled text, by logistic loss on
the differences of their features. The threshold lies halfway between the score that all
but one percent of the good texts exceed and the one that all but one percent of the bad
texts stay under; the result is the chance that a text is better than one on the threshold.

The features know nothing about kinds of bad text. They are the words (A-Z lower-cased)
and the triples of bytes of the whole text, hashed to PLACES numbers each: the square
roots of their shares. Two more tell how many words the text has, and how many different
ones. Only the features of about SAMPLE labelled texts come to the
driver to fit the weights.

Defined results: a null text is read as empty, which has no features and scores 0 before
the threshold; rows without a label, or with as many good as bad labels, teach nothing;
without both labels every text scores 0.5. A doc_id is taken to name one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from marquee.llm.words import byte_offsets, mixed, slices, word_hashes

PLACES = 1024
FEATURES = 2 + 2 * PLACES
FEW = 100  # signs; the shares of a text with fewer count for less
SAMPLE = 12_000
PAIRS = 200_000
STEPS = 400
RIDGE = 1e-5
SLICE_ROWS = 512
TAIL = 0.01  # share of either label's texts that may lie beyond the threshold's two marks


def _shares(rows: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """One row per text: the square root of each place's share of the text's signs."""
    counts = np.bincount(rows * PLACES + places, minlength=n * PLACES).reshape(n, PLACES)
    return np.sqrt(counts / (counts.sum(axis=1, keepdims=True) + FEW)).astype(np.float32)


def _variety(rows: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
    """One row per text: the logarithms of its words and of its different words, over 10."""
    _, first = np.unique(mixed(words + rows.astype(np.uint64)), return_index=True)
    return np.log1p([np.bincount(rows, minlength=n), np.bincount(rows[first], minlength=n)]).T.astype(np.float32) / 10


def vectors(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features of all texts in order, in matrices of a bounded number of rows."""
    for _, slice_ in slices(texts):
        for start in range(0, len(slice_), SLICE_ROWS):
            part = slice_.slice(start, SLICE_ROWS)
            n = len(part)
            words, bounds = word_hashes(part)
            spoken = np.repeat(np.arange(n), np.diff(bounds))
            of_words = _shares(spoken, (words >> np.uint64(54)).astype(np.int64), n)
            offsets = byte_offsets(part)
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].astype(np.uint32)
            rows = np.repeat(np.arange(n), np.diff(offsets))
            triples = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
            whole = rows[:-2] == rows[2:]  # no triple spans two texts
            places = (triples * np.uint32(2654435761)) >> np.uint32(22)
            yield np.hstack([_variety(spoken, words, n), of_words, _shares(rows[:-2][whole], places[whole].astype(np.int64), n)])


@F.arrow_udf(ArrayType(FloatType()))
def features(texts: pa.Array) -> pa.Array:
    found = [v for v in vectors(texts)] or [np.empty((0, FEATURES), np.float32)]
    return pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(found).ravel()), FEATURES).cast(pa.list_(pa.float32()))


@dataclass
class Ranking:
    weights: np.ndarray
    threshold: float

    def score(self, text: Column) -> Column:
        """The chance that a text is better than one on the threshold."""
        weights, threshold = self.weights, self.threshold

        @F.arrow_udf(DoubleType())
        def chance(texts: pa.Array) -> pa.Array:
            totals = [v.astype(float) @ weights for v in vectors(texts)]
            return pa.array(1 / (1 + np.exp(threshold - np.concatenate([np.empty(0), *totals]))))

        return chance(text)


def fit(x: np.ndarray, y: np.ndarray, seed: int = 5) -> Ranking:
    """x: one row of features per text; y: 1 for a good text, 0 for a bad one."""
    good, bad = np.flatnonzero(y == 1), np.flatnonzero(y == 0)
    if not len(good) or not len(bad):
        return Ranking(np.zeros(FEATURES), 0.0)
    rng = np.random.default_rng(seed)
    better, worse = rng.choice(good, PAIRS), rng.choice(bad, PAIRS)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(STEPS):  # accelerated gradient ascent; no curvature exceeds 1
        scores = x @ ahead
        wrong = 1 / (1 + np.exp(scores[better] - scores[worse]))
        pull = np.bincount(better, wrong, len(x)) - np.bincount(worse, wrong, len(x))
        moved = ahead + (pull.astype(np.float32) @ x) / PAIRS - RIDGE * ahead
        ahead = moved + step / (step + 3) * (moved - w)
        w = moved
    scores = x @ w
    marks = np.quantile(scores[good], TAIL), np.quantile(scores[bad], 1 - TAIL)
    return Ranking(w.astype(float), float(np.mean(marks)))


def _picked(labels: DataFrame) -> DataFrame:
    """(doc_id, quality) of about SAMPLE labelled documents, picked by a hash of their ids.

    Documents whose labels contradict each other evenly are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    share = SAMPLE / max(known.count(), 1)
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    means = known.where(place < share).groupBy("doc_id").agg(F.avg("quality").alias("mean")).where("mean != 0.5")
    return means.select("doc_id", F.round("mean").cast("int").alias("quality"))


def _placed(parts: list[pa.Array], order: np.ndarray) -> np.ndarray:
    """The matrix whose row i is row order[i] of the parts.

    Parts are given up once copied, so the driver never holds the features twice.
    """
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    x = np.empty((len(order), FEATURES), np.float32)
    done = 0
    parts.reverse()
    while parts:
        part = parts.pop().flatten().to_numpy().reshape(-1, FEATURES)
        x[place[done:done + len(part)]] = part
        done += len(part)
    return x


def learnt(docs: DataFrame, labels: DataFrame) -> Ranking:
    """The ranking learnt from docs (doc_id, text) with labels (doc_id, quality).

    The picked labels are few and broadcast, so no text is shuffled.
    """
    examples = docs.select("doc_id", "text").join(F.broadcast(_picked(labels)), "doc_id")
    rows = examples.select("doc_id", "quality", features("text").alias("features")).toArrow()
    order = pc.sort_indices(rows["doc_id"]).to_numpy()
    y, parts = rows["quality"].to_numpy()[order], rows["features"].chunks
    del rows
    return fit(_placed(parts, order), y)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that are likelier good than bad."""
    return docs.where(learnt(docs, labels).score(F.col("text")) >= 0.5)
