"""Remove passages that an earlier document already has.

The windows of ``size`` consecutive words of all documents are joined by their hash,
which tells each document which of its windows an earlier one has.  A run of such
windows is a factor, whichever documents they come from.  Factors therefore have
``size`` words or more, and none is missed at the border of another.  Their words
are removed.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logmetrics.llm.exchange import KEYS_PER_PACK, bucket_count, pack, packed_schema, unpack
from logmetrics.llm.hashing import SPACED_WORDS, sequence_hash, prefix_sums, windows, word_blocks

WINDOW_WORDS = 50


def _runs(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, owner) pairs, split into each key's smallest owner and the others."""
    order = np.lexsort((owners, keys))
    keys, owners = keys[order], owners[order]
    new_key = np.r_[True, keys[1:] != keys[:-1]]
    later = ~new_key & np.r_[True, owners[1:] != owners[:-1]]
    return keys[new_key], owners[new_key], keys[later], owners[later]


def known_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Hashes of the windows that also start in a document with a smaller doc_id, packed
    with the documents they are in; the bucket is doc_id modulo ``buckets``."""

    def labelled(batch, known):
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array([known] * len(batch))], [*batch.schema.names, "known"])

    def flush(keys, owners):
        # the task's first holder of a window asks the window's block; for later holders the task knows the answer
        keys, owners, found, finders = _runs(np.concatenate(keys), np.concatenate(owners))
        order = np.argsort(owners, kind="stable")  # runs of one owner compress well
        keys, owners = keys[order], owners[order]
        for batch in pack(keys % np.uint64(buckets), owners=owners, keys=keys):
            yield labelled(batch, False)
        for batch in pack(finders % buckets, owners=finders, keys=found):
            yield labelled(batch, True)

    def emit(batches):
        keys, owners, held = [], [], 0
        for batch in batches:
            ids = np.array(batch.column(0), np.int64)
            for lo, _, words in word_blocks(batch.column(1), SPACED_WORDS):
                key, _, text = windows(words, size)
                keys.append(key)
                owners.append(ids[lo + text])
                held += len(key)
                if held >= KEYS_PER_PACK:
                    yield from flush(keys, owners)
                    keys, owners, held = [], [], 0
        if held:
            yield from flush(keys, owners)

    def answer(table: pa.Table) -> pa.Table:
        known = np.array(table.column("known"))
        owners, keys = unpack(table.filter(pa.array(~known)), owners=np.int64, keys=np.uint64)
        _, _, found, finders = _runs(keys, owners)
        done = unpack(table.filter(pa.array(known)), owners=np.int64, keys=np.uint64)
        finders, found = np.r_[finders, done[0]], np.r_[found, done[1]]
        order = np.argsort(finders, kind="stable")
        return pa.Table.from_batches(pack(finders[order] % buckets, owners=finders[order], keys=found[order]), home)

    home = pa.schema([("bucket", pa.int32()), ("owners", pa.binary()), ("keys", pa.binary())])
    packed = docs.select("doc_id", "text").mapInArrow(emit, packed_schema("owners", "keys") + ", known boolean")
    return packed.groupBy("bucket").applyInArrow(answer, packed_schema("owners", "keys"))


def factors(known: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Word spans of the factors of one document; ``known[i]`` says whether the window at word i is."""
    edges = np.flatnonzero(np.diff(np.r_[False, known, False]))
    spans: list[tuple[int, int]] = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        end = b + size - 1
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((a, end))
    return spans


def remove_known_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each document without the words of its factors.

    ``kept`` is the remaining words joined by single spaces.  A null or empty text
    has no words; a document shorter than a window keeps all; of equal documents
    the one with the smallest doc_id keeps its text, and rows that repeat a doc_id
    do not count as earlier.  An empty table gives no rows.
    """
    buckets = bucket_count(docs, 0.17)

    def parse(texts: pa.Table, found: pa.Table) -> pa.Table:
        owners, keys = unpack(found, owners=np.int64, keys=np.uint64)
        order = np.argsort(owners, kind="stable")
        owners, keys = owners[order], keys[order]
        ids, counts, removed, kept = np.array(texts.column("doc_id"), np.int64), [], [], []
        known = np.stack([np.searchsorted(owners, ids, side) for side in ("left", "right")], 1).tolist()
        for chunk in texts.column("text").chunks:
            for _, _, words in word_blocks(chunk, SPACED_WORDS):
                sums, data = prefix_sums(words.hashes), words.data.tobytes()
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                    rest = data[words.starts[a] : words.ends[b - 1]].split() if b > a else []
                    lo, hi = known[len(counts)]
                    gone = 0
                    if hi > lo:
                        at = np.arange(a, b - size + 1)
                        keep = np.ones(b - a, bool)
                        for s, e in factors(np.isin(sequence_hash(sums, at, at + size), keys[lo:hi]), size):
                            keep[s:e] = False
                        gone = int((~keep).sum())
                        rest = compress(rest, keep.tolist())
                    counts.append(b - a)
                    removed.append(gone)
                    kept.append(b" ".join(rest).decode())
        return pa.table({"doc_id": ids, "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    texts = docs.select("doc_id", "text", F.pmod("doc_id", F.lit(buckets)).cast("int").alias("bucket")).groupBy("bucket")
    found = known_windows(docs, size, buckets).groupBy("bucket")
    return texts.cogroup(found).applyInArrow(parse, "doc_id long, n_words long, n_removed long, kept string")
