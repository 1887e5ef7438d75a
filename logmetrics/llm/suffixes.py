"""Remove text that occurs twice anywhere, found in suffix arrays.

Strings of ``length`` bytes that are equal have the same smallest hash of shorter strings
inside them.  Each text is cut into segments whose strings share this anchor, and segments of one
anchor meet in one piece of work, so no equal strings are kept apart.  There the
segments' suffixes are sorted.  The Burrows-Wheeler transform then gives the common prefixes of
neighbours by increasing value: a prefix ends one byte further where the preceding
bytes agree.  The search stops at ``length``, and neighbours not told apart by then are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logmetrics.llm.components import cut
from logmetrics.llm.hashing import U64, blocks, byte_sums, bytes_hash, ranges

LENGTH = 400
ANCHOR_BYTES = 100
#: Segments that are sorted together, in bytes.  An anchor with more gets longer anchors.
BUCKET_BYTES = 2 << 20
HOT_BYTES = 8 << 20
_SEGMENT = "key binary, start int, stop int, anchor long, body long, times int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    if n < 1:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, U64)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _occurrences(anchors: np.ndarray, first: np.ndarray, last: np.ndarray, hashes: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """How often each segment has its anchor, whose places lie in ``first:last + 1``."""
    beyond = np.full(width - 1, np.iinfo(np.uint64).max, U64)
    most = ~_smallest(np.r_[beyond, ~least, beyond], width)  # of all strings around a place
    places = np.flatnonzero(most == hashes)
    known, number = np.unique(hashes[places], return_inverse=True)
    sorted_ = np.sort(number * len(hashes) + places)
    own = np.searchsorted(known, anchors) * len(hashes)
    return np.searchsorted(sorted_, own + last, "right") - np.searchsorted(sorted_, own + first)


def segments(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(key, start, stop, anchor, body, times) of the segments of ``texts(key, text)``; each string of
    ``length`` bytes lies in one.  ``body`` is the segment's hash, ``times`` how often it has its anchor."""
    width = length - anchor + 1

    def emit(batches):
        for batch in batches:
            _, at, data = batch.column(1).buffers()
            offsets = np.frombuffer(at, np.int32)[batch.column(1).offset :][: len(batch) + 1].astype(np.int64)
            data = np.frombuffer(data or b"", np.uint8)
            for lo, hi in blocks(offsets):
                at = offsets[lo : hi + 1] - offsets[lo]
                sums = byte_sums(data[offsets[lo] : offsets[hi]])
                firsts = np.arange(max(0, at[-1] - anchor + 1))
                hashes = bytes_hash(sums, firsts, firsts + anchor)
                least = _smallest(hashes, width)
                counts = np.maximum(np.diff(at) - length + 1, 0)
                starts, text = ranges(at[:-1], counts), np.repeat(np.arange(hi - lo), counts)
                key = least[starts]
                if not len(key):
                    continue
                new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])])
                last = np.r_[new[1:], len(key)] - 1
                first, stop = starts[new], starts[last] + length
                times = _occurrences(key[new], first, stop - anchor, hashes, least, width)
                body = bytes_hash(sums, first, stop)
                owner = text[new]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(lo + owner)), pa.array((first - at[owner]).astype(np.int32)), pa.array((stop - at[owner]).astype(np.int32)),
                        pa.array(key[new].view(np.int64)), pa.array(body.view(np.int64)), pa.array(times.astype(np.int32)),
                    ],
                    ["key", "start", "stop", "anchor", "body", "times"],
                )

    return texts.select("key", "text").mapInArrow(emit, _SEGMENT)


def suffix_array(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Sorted suffixes of joined segments.  ``left`` is how many bytes each place has before its
    segment's end mark; end marks differ from each other and come before all bytes."""
    n, step = len(data), 7
    key = np.zeros(n, np.int64)
    for k in range(step):
        there = left > k
        key <<= 9
        key[there] += data[np.flatnonzero(there) + k].astype(np.int64) + 1
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    places = np.arange(n)
    values, ended = key[order], left[order] < step
    while True:
        new = np.r_[True, (values[1:] != values[:-1]) | ended[1:] | ended[:-1]]
        group = np.maximum.accumulate(np.where(new, places, 0))
        own = order if len(places) == n else order[places]
        rank[own] = group
        open_ = ~(new & np.r_[new[1:], True])
        places = places[open_]
        if not len(places):
            return order
        own = own[open_]
        values = rank[own] * n + rank[own + step]
        by = np.argsort(values, kind="stable")
        order[places], values = own[by], values[by]
        step *= 2
        ended = np.zeros(len(places), bool)


def long_common_prefixes(data: np.ndarray, left: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each sorted suffix, whether it shares ``length`` bytes with the one before it.

    Breadth first over the common prefix's size: where two neighbours are known to agree in
    ``size`` bytes only, the neighbours that have one more equal byte in front agree in
    ``size + 1``, unless a shorter prefix already set them apart."""
    n = len(order)
    row = np.empty(n, np.int64)
    row[order] = np.arange(n)
    apart = np.r_[True, (data[order[1:]] != data[order[:-1]]) | (left[order[1:]] == 0) | (left[order[:-1]] == 0)]
    pairs = np.flatnonzero(~apart)  # neighbours with an equal first byte; behind it they lie at rows low and high
    low, high = row[order[pairs - 1] + 1], row[order[pairs] + 1]
    close = high == low + 1
    ahead = np.zeros(n, np.int64)  # the pair one byte in front, where it is alone in its range
    ahead[high[close]] = pairs[close]
    pairs, low, high = pairs[~close], low[~close], high[~close]
    found = np.flatnonzero(apart)
    for _ in range(1, length):
        if not len(found):
            break
        cut_off = np.searchsorted(found, low, "right") < np.searchsorted(found, high, "right")
        next_ = ahead[found]
        found = np.sort(np.r_[next_[next_ > 0], pairs[cut_off]])
        apart[found] = True
        pairs, low, high = pairs[~cut_off], low[~cut_off], high[~cut_off]
    return ~apart


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of each string of ``length`` bytes that starts more than once in ``texts``."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    ends = np.cumsum(sizes + 1) - 1
    left = ends[text] - np.arange(len(data))
    order = suffix_array(data, left)
    same = long_common_prefixes(data, left, order, length)
    again = np.zeros(len(data), bool)
    again[order[same]] = True
    again[order[np.flatnonzero(same) - 1]] = True
    again |= (copies[text] > 1) & (left >= length)
    places = np.flatnonzero(again)
    return text[places], places - (ends - sizes)[text[places]]


def _spans(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """(key, start, stop) of the repeated strings in ``texts(key, text)``, joined where they overlap
    within a segment; rows with one key have one text."""
    every = segments(texts, length, anchor)
    shared = every.groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor")
    own = ["key", "start", "stop", "anchor", "body"]
    found = cut(every.join(shared, "anchor", "left_semi").groupBy(*own).count())
    holder = F.min(F.struct("key", "start", "stop")).alias("at")
    bodies = cut(found.groupBy("anchor", "body").agg(F.sum("count").alias("copies"), holder).select("anchor", "body", "copies", "at.*"))
    sizes = bodies.groupBy("anchor").agg(F.sum(F.col("stop") - F.col("start")).alias("bytes"))
    hot = cut(sizes.where((F.col("bytes") > HOT_BYTES) & F.lit(anchor < length)).select("anchor"))
    buckets = (bodies.agg(F.sum(F.col("stop") - F.col("start"))).first()[0] or 0) // BUCKET_BYTES + 1

    def texts_of(wanted):
        """The bytes of ``wanted`` segments, each from one text that has it."""
        by_key = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "body", "copies", "start", "stop")).alias("parts"))
        whole = texts.groupBy("key").agg(F.any_value("text").alias("text"))

        def slices(batches):
            for batch in batches:
                for one in range(len(batch)):
                    text, parts = batch.column(0)[one].as_buffer(), batch.column(1).slice(one, 1).flatten()
                    anchors, bodies, copies, starts, stops = parts.flatten()
                    cuts = [text[a:b].to_pybytes() for a, b in zip(starts.to_pylist(), stops.to_pylist())]
                    yield pa.RecordBatch.from_arrays([anchors, bodies, copies, pa.array(cuts, pa.binary())], ["anchor", "body", "copies", "text"])

        return whole.join(by_key, "key").select("text", "parts").mapInArrow(slices, "anchor long, body long, copies long, text binary")

    def search(table: pa.Table) -> pa.Table:
        texts, copies = table["text"].to_pylist(), np.array(table["copies"])
        text, place = repeated_starts(texts, copies, length)
        new = np.r_[True, (np.diff(text) != 0) | (np.diff(place) > length)] if len(text) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(text)][: len(first)] - 1
        owner = pa.array(text[first])
        return pa.table(
            [table["anchor"].take(owner), table["body"].take(owner), pa.array(place[first].astype(np.int32)), pa.array((place[last] + length).astype(np.int32))],
            ["anchor", "body", "a", "b"],
        )

    cold = bodies.join(hot, "anchor", "left_anti")
    dealt = texts_of(cold).withColumn("bucket", F.pmod("anchor", F.lit(buckets)))
    spans = dealt.groupBy("bucket").applyInArrow(search, "anchor long, body long, a int, b int")
    if not hot.isEmpty():
        # the texts of a very common anchor are told apart by longer anchors
        name = F.unhex(F.md5(F.concat_ws(":", "anchor", "body").cast("binary")))
        common = cut(texts_of(bodies.join(hot, "anchor", "left_semi")).withColumn("key", name))
        twice = common.withColumn("n", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(2)))))
        inner = _spans(twice.select("key", "text"), length, (anchor + length + 1) // 2)
        named = inner.join(common.select("key", "anchor", "body"), "key")
        spans = spans.union(named.select("anchor", "body", F.col("start").alias("a"), F.col("stop").alias("b")))
    placed = found.join(spans, ["anchor", "body"])
    return placed.select("key", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("stop"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of each row of ``docs(doc_id, text)``.

    A string of ``length`` UTF-8 bytes that starts at two places or more, of one document or
    several, is removed everywhere.  ``kept`` holds the other bytes, which need not be valid UTF-8.
    ``n_spans`` counts the gaps.  Null and empty texts have no bytes; texts shorter than ``length`` stay as
    they are.  Each row counts as a document, also one that repeats another or its id.  An empty table gives
    no rows.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    named = docs.select("doc_id", text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    texts = named.select("key", "text")
    spans = _spans(texts, length, anchor).groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                text, kept, end, gaps, last = text.as_buffer(), [], 0, 0, -1
                for a, b in sorted((s["start"], s["stop"]) for s in spans or []):
                    if a > end or last < 0:
                        kept.append(text[end:a].to_pybytes())
                        gaps += 1
                    end = last = max(end, b)
                kept.append(text[end:].to_pybytes())
                rest = b"".join(kept)
                rows.append((text.size, text.size - len(rest), gaps, rest))
            sizes, removed, gaps, rest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, removed, gaps)), pa.array(rest, pa.binary())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    whole = texts.groupBy("key").agg(F.any_value("text").alias("text"))
    done = whole.join(spans, "key", "left").select("key", "text", "spans").mapInArrow(remove, "key binary, n_bytes long, n_removed long, n_spans long, kept binary")
    return named.select("doc_id", "key").join(done, "key").drop("key")
