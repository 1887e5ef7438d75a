"""Identify languages with naive Bayes over hashed character n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logmetrics.llm.hashing import blocks, mix, text_bytes

NGRAM_CHARS = 3
HASH_BITS = 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages, and for each a row of log probabilities by n-gram hash; its last
    entry is the language's own log share."""

    languages: list[str]
    log_probability: np.ndarray


def _ngrams(column: pa.Array):
    """(first text, bounds of each text's n-grams, hashed n-grams) by block of texts.

    Letters beyond ASCII count as they are, A-Z as a-z, and every other ASCII
    character as a space; a text has a space in front and behind.
    """
    fold = np.arange(256, dtype=np.uint8)
    fold[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]
    data, offsets = text_bytes(column)
    for lo, hi in blocks(offsets):
        part = data[offsets[lo] : offsets[hi]]
        chars = np.frombuffer(fold[part].tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.r_[0, np.cumsum((part & 0xC0) != 0x80)][offsets[lo : hi + 1] - offsets[lo]]
        n = np.diff(at)
        # each text moves right by its own two spaces
        wide = np.full(len(chars) + 2 * len(n) + NGRAM_CHARS, 32, np.uint64)
        wide[np.arange(len(chars)) + np.repeat(2 * np.arange(len(n)) + 1, n)] = chars
        key = np.zeros(len(chars) + 2 * len(n), np.uint64)
        for k in range(NGRAM_CHARS):
            key = key * np.uint64(0x110000) + wide[k : k + len(key)]
        yield lo, at + 2 * np.arange(len(n) + 1), (mix(key) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every text of ``docs(text, lang)`` by language.

    Rows without text or language teach nothing.  What reaches the driver is a
    number per language and n-gram hash, whatever the number of documents.
    """
    size = 1 << HASH_BITS

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for lo, bounds, grams in _ngrams(batch.column(0)):
                own = names[lo : lo + len(bounds) - 1]
                for name in set(own):
                    mine = np.repeat([x == name for x in own], np.diff(bounds))
                    total = totals.setdefault(name, np.zeros(size + 1, np.int64))
                    total[:size] += np.bincount(grams[mine], minlength=size)
                    total[size] += own.count(name)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "gram": at, "n": total[at]})

    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sums = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((len(languages), size + 1))
    table[np.searchsorted(languages, sums["lang"]) if len(sums) else [], sums["gram"].to_numpy(int)] = sums["n"]
    grams = table[:, :size] + 0.5
    log = np.log(grams / grams.sum(1, keepdims=True)) if len(languages) else grams
    share = np.log(table[:, size:] / max(table[:, size].sum(), 1)) if len(languages) else table[:, size:]
    return LanguageModel(languages, np.hstack([log, share]).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score): the most probable language of each whole text and
    its posterior probability.  ``und`` with score 0 stands for texts that are null
    or have no letter, and for all texts when the model knows no language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        languages, log = shared.value
        for batch in batches:
            texts, names, scores = batch.column(1), [], []
            for lo, bounds, grams in _ngrams(texts):
                sums = np.stack([np.add.reduceat(row[grams].astype(np.float64), bounds[:-1]) + row[-1] for row in log], 1) if languages else np.zeros((len(bounds) - 1, 1))
                best = sums.argmax(1)
                sure = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
                for i, (k, p) in enumerate(zip(best.tolist(), sure.tolist())):
                    known = languages and any(map(str.isalpha, texts[lo + i].as_py() or ""))
                    names.append(languages[k] if known else UNKNOWN)
                    scores.append(p if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")
