"""Quality classifier: n-gram indicators scaled by class log-count ratios, and a
linear hinge-loss model on them fitted by dual coordinate descent.

Words are described twice: by what they are, and by their form (which kinds of
letters and signs they hold, and whether they repeat the word before). N-grams
of forms recognise tables, shouting, noise and repetition in words never seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import SPACES, mix, text_buffer, text_slices, window_hashes, word_hashes

FEATURE_BITS = 18
#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 8_000
PASSES = 15
COST = 1.0

#: The kind of each byte as one bit. Only white space has none; control characters share one.
_FORM = np.zeros(256, np.uint64)
for _byte in set(range(256)) - set(SPACES):
    _kind = (0 if 97 <= _byte <= 122 or _byte >= 128 else 1 if 65 <= _byte <= 90 else
             2 if 48 <= _byte <= 57 else 40 if _byte < 32 else _byte - 30)
    _FORM[_byte] = 1 << (_kind & 63)


def _word_forms(texts: pa.Array, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each word's form."""
    data, _ = text_buffer(texts)
    kinds = _FORM[data]
    # Words are separated by kindless bytes or by the start of a text.
    first = (kinds != 0) & np.concatenate([[True], kinds[:-1] == 0])
    _, offsets = text_buffer(texts)
    inside = offsets[:-1][offsets[:-1] < len(data)]
    first[inside] = kinds[inside] != 0
    places = np.flatnonzero(first)
    forms = np.bitwise_or.reduceat(kinds, places)
    forms[1:] ^= (words[1:] == words[:-1]).astype(np.uint64) << np.uint64(1)
    return mix(forms)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of all texts in a row, and where each text's start."""
    words, starts = word_hashes(texts)
    if not len(words):
        return np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    forms = _word_forms(texts, words, starts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    keys = [(owner << FEATURE_BITS) | (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)]
    for size in (1, 2, 3):
        grams = window_hashes(forms, size)
        own = owner[:len(grams)]
        grams, own = (x[own == owner[size - 1:]] for x in (grams, own))
        keys.append((own << FEATURE_BITS) | (grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    found = np.unique(np.concatenate(keys))
    bounds = np.searchsorted(found, np.arange(len(texts) + 1) << FEATURE_BITS)
    return found & ((1 << FEATURE_BITS) - 1), bounds


@dataclass
class QualityModel:
    """Weight of each feature, the constant, and the curve from margin to score."""

    weights: np.ndarray
    constant: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distance of each text from the boundary; texts without words get the constant."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found], dtype=np.float64)])
        sizes = np.diff(bounds)
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(sizes, 1)) + self.constant

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of label 1 for each text."""
        z = self.slope * self.margins(*features(texts)) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit(found: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit on documents given by their features; every fifth only sets the curve."""
    size = 1 << FEATURE_BITS
    if len(labels) < 5 or len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(size, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    owner = np.repeat(np.arange(len(labels), dtype=np.int32), np.diff(bounds))
    training = np.arange(len(labels)) % 5 != 4
    if len(set(labels[training].tolist())) < 2:
        training[:] = True
    counts = [np.bincount(found[(training & (labels == side))[owner]], minlength=size) + 1.0 for side in (1, 0)]
    ratios = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    ratios[(counts[0] == 1) & (counts[1] == 1)] = 0
    ratios = ratios.astype(np.float32)

    # Dual coordinate descent on min |w|^2 / 2 + C sum max(0, 1 - y w.x); the
    # rarer class weighs as much as the other.
    sides = np.where(labels == 1, 1.0, -1.0)
    share = {s: (sides[training] == s).mean() for s in (1.0, -1.0)}
    rows = []
    for i in np.flatnonzero(training):
        index = found[bounds[i]:bounds[i + 1]]
        value = ratios[index] / np.sqrt(max(len(index), 1))
        rows.append((i, index, value, float(value @ value) + 1.0, COST / (2 * share[sides[i]])))
    weights, constant, dual = np.zeros(size), 0.0, np.zeros(len(labels))
    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for k in order.permutation(len(rows)):
            i, index, value, norm, limit = rows[k]
            slack = sides[i] * (weights[index] @ value + constant) - 1
            new = min(max(dual[i] - slack / norm, 0.0), limit)
            if new != dual[i]:
                change = (new - dual[i]) * sides[i]
                dual[i] = new
                weights[index] += change * value
                constant += change
    model = QualityModel((weights * ratios).astype(np.float32), constant)
    held = ~training if (~training).any() else training
    model.slope, model.shift = _curve(model.margins(found, bounds)[held], labels[held])
    return model


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic curve through margins and labels, by Newton steps on smoothed targets."""
    good, bad = (labels == 1).sum(), (labels != 1).sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (target - p) - 1e-3 * line)
        line += np.clip(step, -2, 2)
    return float(line[0]), float(line[1])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found, bounds = features(batch.column("text"))
        packed = [found[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(packed, pa.binary()), batch.column("label")],
            names=["doc_id", "features", "label"])


def held_out(id_column: Column) -> Column:
    """The quarter of ids that no model is fitted on."""
    return F.pmod(F.crc32(id_column.cast("string")), F.lit(4)) == 2


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents, picked by a hash of their ids.

    Held-out ids and null labels are never used. Only the chosen ids are
    broadcast, and only the chosen documents' feature numbers reach the driver.
    """
    key = F.col(id_col).cast("long").alias("doc_id")
    chosen = labels.select(key, F.col(label_col).cast("int").alias("label")) \
        .where(~held_out(F.col("doc_id")) & F.col("label").isNotNull()) \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled)
    rows = docs.select(key, F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", "text", "label") \
        .mapInArrow(_feature_rows, "doc_id long, features binary, label int").toPandas() \
        .sort_values("doc_id", kind="stable")
    parts = [np.frombuffer(x, np.int32) for x in rows["features"]]
    bounds = np.cumsum([0, *map(len, parts)])
    found = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return fit(found, bounds, rows["label"].to_numpy(np.int64))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; higher means label 1 is likelier."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        parts = [model.scores(b.column("text")) for b in text_slices(iter([batch]), "text")]
        return pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(text)
