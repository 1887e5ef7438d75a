"""Repeated strings against a count of every string.  All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from logmetrics.llm import suffixes

SCHEMA = "doc_id long, text string, key string, start int"  # the last two clash


def plain(texts, length):
    """(n_bytes, n_removed, n_spans, kept) of each text."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        out.append((len(d), len(d) - len(kept), int((np.diff(gone.astype(int)) == 1).sum()), kept))
    return out


def corpus():
    rng = random.Random(8)
    new = lambda n: "".join(rng.choice("abcdé f") for _ in range(n))
    base, passage = new(400), new(61)
    texts = [base, base, new(300), new(90) + passage + new(80), passage + new(5), new(7) + passage, passage[:60] + "Z", passage[1:]]
    for _ in range(50):  # near copies
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice("XYZ")
        texts.append("".join(copy))
    odd = [None, "", "a", "a" * 59, "a" * 60, "a" * 61, "b" * 300, "xy" * 200, "a\0b" * 50, "\0" * 70, "é" * 40, "é" * 29 + "x"]
    return texts + odd + [passage + passage]


@pytest.mark.parametrize("length, anchor, hot", [(60, 20, 8 << 20), (60, 60, 8 << 20), (60, 20, 500)])
def test_repeats_equal_plain_counts(spark, monkeypatch, length, anchor, hot):
    monkeypatch.setattr(suffixes, "HOT_BYTES", hot)
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 5_000)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in suffixes.remove_repeats(docs, length, anchor).collect()}
    assert got == dict(enumerate(plain(texts, length)))


def test_suffixes_are_sorted():
    rng = random.Random(1)
    texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(1, 40))) for _ in range(40)]
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1) - 1
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    left = np.repeat(ends, sizes + 1) - np.arange(len(data))
    order = suffixes.suffix_array(data, left)
    whole = lambda p: ([b + 1 for b in data[p : p + left[p]].tolist()] + [0], p)
    assert order.tolist() == sorted(range(len(data)), key=whole)


def test_no_documents(spark):
    assert suffixes.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
