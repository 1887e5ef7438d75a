"""Score document quality by co-training two classifiers.

One classifier sees only the text (how characters of different kinds follow each
other), the other only the metadata (source, language, length).  Over a few rounds
each labels the unlabelled documents it is surest of, and the other learns from
them.  Both are calibrated on labelled documents kept apart, and the calibrated
views are combined into one score.

Labelled documents are sampled and weighted up to their number.  All unlabelled ones
take part in every round: tasks score them, count scores and sum gradients, and only
such sums leave the tasks.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logmetrics.llm import linear
from logmetrics.llm.components import cut
from logmetrics.llm.hashing import SPACED_WORDS, blocks, words_of

ROUNDS = 3
#: Share of the unlabelled documents that a classifier labels for the other in a round.
CONFIDENT_SHARE = 0.05
#: A classifier is sure of a label from this probability.
SURE = 0.95
#: Scores are counted in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 100
RIDGE = 0.1
META_SLOTS = 64
META_FEATURES = 2 * META_SLOTS + 32
ENTRY = np.dtype([("at", np.uint16), ("value", np.float32)])
#: Taught documents that one task sums gradients over.
TASK_DOCUMENTS = 50_000


class QualityModel(NamedTuple):
    """Weights of the text view, the metadata view and their combination."""

    text: np.ndarray
    meta: np.ndarray
    both: np.ndarray


def _character_kinds() -> np.ndarray:
    """Kinds of bytes: lower-case letter (all beyond ASCII, too), capital, digit, white
    space, and each other ASCII character by itself."""
    kinds = np.zeros(256, np.int64)
    others = [b for b in range(33, 127) if not chr(b).isalnum()]
    kinds[65:91], kinds[48:58], kinds[:33] = 1, 2, 3
    kinds[others] = np.arange(4, 4 + len(others))
    return kinds


KINDS = _character_kinds()
KIND_PAIRS = int(KINDS.max() + 1) ** 2
TEXT_FEATURES = KIND_PAIRS + 1


def text_features(texts: pd.Series) -> np.ndarray:
    """Root shares of each pair of neighbouring character kinds, and of words that repeat
    the word before; zeros for null and empty texts."""
    raw = [(t or "").encode() for t in texts]
    offsets = np.r_[0, np.cumsum([len(r) for r in raw])].astype(np.int64)
    out = np.zeros((len(raw), TEXT_FEATURES), np.float32)
    for lo, hi in blocks(offsets):
        data = np.frombuffer(b"".join(raw[lo:hi]), np.uint8)
        kind = KINDS[data]
        text = np.repeat(np.arange(hi - lo), np.diff(offsets[lo : hi + 1]))
        pair = (text * KIND_PAIRS + np.r_[kind[:1], kind[:-1]] * (KINDS.max() + 1) + kind) if len(kind) else kind
        counts = np.bincount(pair, minlength=(hi - lo) * KIND_PAIRS).reshape(hi - lo, KIND_PAIRS)
        out[lo:hi, :KIND_PAIRS] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
        words = words_of(data, offsets[lo : hi + 1] - offsets[lo], SPACED_WORDS)
        again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
        repeats = np.bincount(np.searchsorted(words.first, again, "right") - 1, minlength=hi - lo)[: hi - lo]
        out[lo:hi, KIND_PAIRS] = np.sqrt(repeats / np.maximum(np.diff(words.first), 1))
    return out


def meta_features(f: pd.DataFrame) -> np.ndarray:
    """Hashed source and language, and the length class; missing values are a value of their own."""
    out = np.zeros((len(f), META_FEATURES), np.float32)
    row = np.arange(len(f))
    for k, name in enumerate(("source", "lang")):
        out[row, k * META_SLOTS + np.array([zlib.crc32(str(v).encode()) % META_SLOTS for v in f[name]], int)] = 1
    length = np.nan_to_num(f["n_chars"].to_numpy(float), nan=-1)
    out[row, 2 * META_SLOTS + np.where(length < 0, 31, np.log2(np.maximum(length, 0) + 1).astype(int).clip(0, 30))] = 1
    return out


COLUMNS = ["doc_id", "text", "source", "lang", "n_chars"]


def document_views(docs: DataFrame) -> DataFrame:
    """(doc_id, view): the features of both views that are not zero, text first."""

    def run(frames):
        for f in frames:
            for lo in range(0, len(f), 1000):
                part = f.iloc[lo : lo + 1000]
                x = np.hstack([text_features(part["text"]), meta_features(part)])
                row, at = np.nonzero(x)
                entries = np.empty(len(at), ENTRY)
                entries["at"], entries["value"] = at, x[row, at]
                bounds = np.searchsorted(row, np.arange(len(part) + 1))
                yield pd.DataFrame({"doc_id": part["doc_id"], "view": [entries[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]})

    return docs.select(*COLUMNS).mapInPandas(run, "doc_id long, view binary")


class Views:
    """Both views of some documents, without the zeros."""

    def __init__(self, column: list[bytes]):
        entries = np.frombuffer(b"".join(column), ENTRY)
        row = np.repeat(np.arange(len(column)), [len(v) // ENTRY.itemsize for v in column])
        text = entries["at"] < TEXT_FEATURES
        self.count = len(column)
        self.parts = [
            (row[own], entries["at"][own].astype(np.int64) - first, entries["value"][own].astype(float))
            for own, first in ((text, 0), (~text, TEXT_FEATURES))
        ]

    def dense(self) -> list[np.ndarray]:
        out = [np.zeros((self.count, n), np.float32) for n in (TEXT_FEATURES, META_FEATURES)]
        for x, (row, at, value) in zip(out, self.parts):
            x[row, at] = value
        return out

    def logits(self, weights: list[np.ndarray]) -> list[np.ndarray]:
        """A document's scores do not depend on the documents beside it."""
        return [np.bincount(row, value * w[at], self.count) + w[-1] for (row, at, value), w in zip(self.parts, weights)]

    def slopes(self, errors: list[np.ndarray]) -> list[np.ndarray]:
        return [np.r_[np.bincount(at, value * e[row], n), e.sum()] for (row, at, value), e, n in zip(self.parts, errors, (TEXT_FEATURES, META_FEATURES))]


class Turn(NamedTuple):
    """What decides the labels of a round: the weights of both views, and for each view
    and label the last step of scores that is sure enough, with the share taken of it."""

    weights: list[np.ndarray]
    limits: list[dict[int, tuple[int, float]]]


def _steps(score: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(score, -30, 30) * SCORE_STEPS).astype(np.int64)


def labels_given(ids: np.ndarray, views: Views, turns: list[Turn]) -> list[np.ndarray]:
    """The labels that each view has got from the other in ``turns``; NaN for none."""
    taught = [np.full(views.count, np.nan) for _ in range(2)]
    place = pd.util.hash_array(ids) / 2.0**64  # decides among documents of equal score
    for weights, limits in turns:
        for k, score in enumerate(views.logits(weights)):
            free = np.isnan(taught[1 - k])
            for side, (last, share) in limits[k].items():
                sure = side * _steps(score)
                taught[1 - k][free & ((sure > last) | ((sure == last) & (place < share)))] = (side + 1) / 2
    return taught


def _next_turn(pool: DataFrame, turns: list[Turn], weights: list[np.ndarray], good: float) -> Turn:
    """Where the surest documents begin, from counts of the scores of all that are free."""

    def count(batches):
        for batch in batches:
            views = Views(batch.column(1).to_pylist())
            taught = labels_given(np.array(batch.column(0), np.int64), views, turns)
            for k, score in enumerate(views.logits(weights)):
                step, n = np.unique(_steps(score[np.isnan(taught[1 - k])]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(step), k)), pa.array(step), pa.array(n)], ["k", "step", "n"])

    counts = pool.select("doc_id", "view").mapInArrow(count, "k long, step long, n long").groupBy("k", "step").agg(F.sum("n").alias("n")).toPandas()
    least, limits = np.log(SURE / (1 - SURE)) * SCORE_STEPS, []
    for k in range(2):
        own, found = counts[counts["k"] == k], {}
        for side, part in ((-1, 1 - good), (1, good)):
            sure = own.assign(step=own["step"] * side).query("step >= @least").sort_values("step", ascending=False)
            room = own["n"].sum() * CONFIDENT_SHARE * part - (sure["n"].cumsum() - sure["n"])
            if (room > 0).any():
                last = int((room > 0).sum()) - 1
                found[side] = int(sure["step"].iloc[last]), float(room.iloc[last] / sure["n"].iloc[last])
        limits.append(found)
    return Turn(weights, limits)


def _refit(pool: DataFrame, tasks: int, turns: list[Turn], labelled: list[tuple[np.ndarray, np.ndarray]], weight: float) -> list[np.ndarray]:
    """Weights of both views from the labelled documents, ``weight`` times each, and all
    documents that got a label in ``turns``."""

    def teach(batches):
        for batch in batches:
            text, meta = labels_given(np.array(batch.column(0), np.int64), Views(batch.column(1).to_pylist()), turns)
            out = pa.RecordBatch.from_arrays([batch.column(1), pa.array(text), pa.array(meta)], ["view", "text", "meta"])
            yield out.filter(pa.array(~np.isnan(text) | ~np.isnan(meta)))

    taught = cut(pool.select("doc_id", "view").coalesce(tasks).mapInArrow(teach, "view binary, text double, meta double"))
    split = lambda w: [w[: TEXT_FEATURES + 1], w[TEXT_FEATURES + 1 :]]

    def loss(both: np.ndarray) -> tuple[float, np.ndarray]:
        def run(batches):
            value, slope = 0.0, np.zeros(len(both))
            for batch in batches:
                views = Views(batch.column(0).to_pylist())
                errors = []
                for k, score in enumerate(views.logits(split(both))):
                    y = np.array(batch.column(k + 1), float)
                    known = ~np.isnan(y)
                    value += linear.log_loss(score[known], y[known])
                    errors.append(np.where(known, linear.sigmoid(score) - y, 0))
                slope += np.concatenate(views.slopes(errors))
            yield pa.RecordBatch.from_arrays([pa.array([value]), pa.array([slope.tobytes()])], ["value", "slope"])

        sums = taught.mapInArrow(run, "value double, slope binary").collect()
        value, slopes = sum(r[0] for r in sums), split(sum((np.frombuffer(r[1]) for r in sums), np.zeros(len(both))))
        for k, ((x, y), w) in enumerate(zip(labelled, split(both))):
            score = linear.logit(x, w)
            error = weight * (linear.sigmoid(score) - y)
            value += weight * linear.log_loss(score, y) + RIDGE / 2 * (w[:-1] @ w[:-1])
            slopes[k] = slopes[k] + np.r_[error @ x + RIDGE * w[:-1], error.sum()]
        return value, np.concatenate(slopes)

    curves = [linear.curvature(x, w, RIDGE, weight) for (x, _), w in zip(labelled, turns[-1].weights)]
    scale = lambda v: np.concatenate([np.linalg.solve(c, part) for c, part in zip(curves, split(v))])
    return split(linear.minimise(loss, np.concatenate(turns[-1].weights), scale))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from a bounded sample of the labelled documents and from all unlabelled ones;
    ``labels`` has doc_id and quality, 1 for good.  None when the labels do not hold both
    values."""
    labels = labels.select("doc_id", F.col("quality").cast("double")).dropna().groupBy("doc_id").agg(F.min("quality").alias("quality"))
    views = cut(document_views(docs).join(labels, "doc_id", "left"))
    known, pool = views.where("quality is not null"), views.where("quality is null")
    rows = linear.with_texts(known, linear.pick(labels).select("doc_id")).toPandas().sort_values("doc_id", ignore_index=True)
    if rows["quality"].nunique() < 2:
        return None
    x, y = Views(rows["view"].tolist()).dense(), rows["quality"].to_numpy()
    apart = linear.folds(rows["doc_id"], 3) == 0
    if len(np.unique(y[apart])) < 2:
        apart = np.ones(len(y), bool)
    own = apart if apart.all() else ~apart
    labelled = [(view[own], y[own]) for view in x]
    weights = [linear.fit(*part, ridge=RIDGE).astype(float) for part in labelled]
    unlabelled, weight = pool.count(), known.count() / len(rows)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, unlabelled // TASK_DOCUMENTS)
    turns: list[Turn] = []
    for _ in range(ROUNDS if unlabelled else 0):
        turns.append(_next_turn(pool, turns, weights, y.mean()))
        weights = _refit(pool, tasks, turns, labelled, weight)
    scores = np.column_stack([linear.logit(view[apart], w) for view, w in zip(x, weights)])
    calibrated, scales = [], []
    for s in scores.T:
        scales.append(linear.fit(s[:, None], y[apart], ridge=0.01))
        calibrated.append(linear.logit(s[:, None], scales[-1]))
    both = linear.fit(np.column_stack(calibrated), y[apart], ridge=1.0)
    scaled = [np.r_[w[:-1] * s[0], w[-1] * s[0] + s[1]] for w, s in zip(weights, scales)]
    return QualityModel(*scaled, both)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score): the probability that a document is good, from its whole text and
    its metadata; null without a model.  Null texts are judged like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames):
        model = shared.value
        for f in frames:
            if model is None:
                yield pd.DataFrame({"doc_id": f["doc_id"], "score": np.nan})
                continue
            for lo in range(0, len(f), 1000):
                part = f.iloc[lo : lo + 1000]
                views = np.column_stack([linear.logit(text_features(part["text"]), model.text), linear.logit(meta_features(part), model.meta)])
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": linear.sigmoid(linear.logit(views, model.both))})

    return docs.select(*COLUMNS).mapInPandas(run, "doc_id long, score double")
