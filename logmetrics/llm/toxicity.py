"""Score documents for toxicity categories with a chain of linear classifiers.

The first category is predicted from the words of a text, each later one from the
words and the probabilities of the categories before it.  While the chain learns,
those probabilities come from models that have not seen the document, as they will
when it is used.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logmetrics.llm import linear
from logmetrics.llm.hashing import PLAIN_WORDS, word_blocks

FOLDS = 4
#: Words kept as features: those whose presence tells most about a category.
FEATURE_WORDS = 1_000
LEAST_DOCUMENTS = 5
#: Small, since few documents of a category may show a telling word.
RIDGE = 0.1


class Chain(NamedTuple):
    """Feature words (sorted hashes) and the weights of each category in order."""

    words: np.ndarray
    weights: list[np.ndarray]


def _present(column: pa.Array, words: np.ndarray):
    """(first text, number of texts, text, feature) of the feature words in each block of texts."""
    for lo, hi, found in word_blocks(column, PLAIN_WORDS):
        text = np.repeat(np.arange(hi - lo), np.diff(found.first))
        at = np.minimum(np.searchsorted(words, found.hashes), max(len(words) - 1, 0))
        hit = words[at] == found.hashes if len(words) else np.zeros(len(at), bool)
        both = np.unique(text[hit] * max(len(words), 1) + at[hit])
        yield lo, hi - lo, both // max(len(words), 1), both % max(len(words), 1)


def _telling(words: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between documents in and out of a category."""
    flat, text = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    keys, of, count = np.unique(flat, return_inverse=True, return_counts=True)
    best = np.zeros(len(keys))
    for y in labels.T:
        inside = np.bincount(of, y[text], len(keys))
        expected = count * y.mean()
        best = np.maximum(best, (inside - expected) ** 2 / np.maximum(expected * (1 - y.mean()), 1e-9))
    best[count < LEAST_DOCUMENTS] = 0
    return np.sort(keys[np.argsort(-best, kind="stable")[:FEATURE_WORDS]])


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain | None:
    """Learn from a bounded sample of ``labels(doc_id, <category> 0/1, ...)``; rows with
    a null label or without a document teach nothing.  None if no row is left."""

    def read(batches):
        for batch in batches:
            found = [w.hashes[a:b] for _, _, w in word_blocks(batch.column(1), PLAIN_WORDS) for a, b in zip(w.first[:-1], w.first[1:])]
            columns = [batch.column(0), pa.array([np.unique(f).tobytes() for f in found], pa.binary()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", *categories])

    sample = linear.pick(labels.select("doc_id", *(labels[c].cast("double") for c in categories)).dropna())
    rows = linear.with_texts(docs.select("doc_id", "text"), sample).select("doc_id", "text", *categories)
    f = rows.mapInArrow(read, "doc_id long, words binary, " + ", ".join(f"{c} double" for c in categories)).toPandas()
    if not len(f):
        return None
    f = f.sort_values("doc_id", ignore_index=True)
    found, y, fold = [np.frombuffer(w, np.uint64) for w in f["words"]], f[categories].to_numpy(), linear.folds(f["doc_id"], FOLDS)
    words = _telling(found, y)
    x = np.stack([np.isin(words, w) for w in found]).astype(np.float64)
    weights = []
    for label in y.T:
        weights.append(linear.fit(x, label, RIDGE))
        unseen = np.zeros(len(x))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = linear.sigmoid(linear.logit(x[fold == k], linear.fit(x[fold != k], label[fold != k], RIDGE)))
        x = np.column_stack([x, unseen])
    return Chain(words, weights)


def score_toxicity(docs: DataFrame, chain: Chain | None, categories: list[str]) -> DataFrame:
    """(doc_id, <category> ...): the probability of each category for every whole text.

    Null and empty texts have no words and get what documents without any telling
    word get.  Without a chain all probabilities are null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches):
        chain = shared.value
        for batch in batches:
            if chain is None:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.nulls(len(batch), pa.float64()) for _ in categories)], ["doc_id", *categories])
                continue
            out = np.zeros((len(batch), len(categories)))
            for lo, n, text, word in _present(batch.column(1), chain.words):
                for k, weights in enumerate(chain.weights):
                    at = np.bincount(text, weights[word], n) + weights[-1]
                    for before in range(k):
                        at += out[lo : lo + n, before] * weights[len(chain.words) + before]
                    out[lo : lo + n, k] = linear.sigmoid(at)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(p) for p in out.T)], ["doc_id", *categories])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{c} double" for c in categories))
