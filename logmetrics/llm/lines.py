"""Remove lines that repeat an earlier line, exactly or up to one edited word.

Near repeats are found by a deletion-neighbourhood join: a line gives the hash of
every variant with one word left out, and two lines within one inserted, deleted
or replaced word share a variant.  Lines that share neither their first nor their
last half with another line cannot have such a partner and give no variants.
Where the variant was cut tells a replaced word from two separate edits, which
verifies the distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logmetrics.llm.exchange import KEYS_PER_PACK, bucket_count, pack, packed_schema, unpack
from logmetrics.llm.hashing import (
    FOLDED_WORDS,
    Words,
    joined_hash,
    mix,
    prefix_sums,
    ranges,
    sequence_hash,
    text_bytes,
    word_blocks,
)

#: Shorter lines must repeat exactly: one word of few changes what a line says.
NEAR_WORDS = 8


def _line_words(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that have words: (text, line number in it, first word), and a last bound for the words."""
    breaks = np.flatnonzero(words.data == 10)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    line = np.searchsorted(breaks, words.starts)  # line breaks in front of each word
    new = np.flatnonzero(np.r_[True, (np.diff(line) > 0) | (np.diff(text) > 0)]) if len(line) else np.zeros(0, np.int64)
    return text[new], line[new] - np.searchsorted(breaks, offsets)[text[new]], np.r_[new, len(line)]


def document_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line_hash, halves) for each line with words.

    ``halves`` hashes the line's first and last halves, in both lengths that a
    line with one word less or more would use; short lines have none.
    """

    def run(batches):
        for batch in batches:
            ids = np.array(batch.column(0), np.int64)
            starts = text_bytes(batch.column(1))[1]
            for lo, hi, words in word_blocks(batch.column(1), FOLDED_WORDS):
                text, number, first = _line_words(words, starts[lo : hi + 1] - starts[lo])
                a, b = first[:-1], first[1:]
                sums, n = prefix_sums(words.hashes), b - a
                keys = np.stack(
                    [
                        mix(sequence_hash(sums, *bounds) + np.uint64(side))
                        for m in (n // 2, (n - 1) // 2)
                        for side, bounds in ((1, (a, a + m)), (2, (b - m, b)))
                    ],
                    1,
                ).astype(np.int64) if len(a) else np.zeros((0, 4), np.int64)
                used = np.where(n < NEAR_WORDS, 0, np.where(n % 2 == 1, 2, 4))
                flat = keys[np.arange(4) < used[:, None]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[lo + text]),
                        pa.array(number.astype(np.int32)),
                        pa.array(sequence_hash(sums, a, b).astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(used)].astype(np.int32)), pa.array(flat)),
                    ],
                    ["doc_id", "line_no", "line_hash", "halves"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, line_no int, line_hash long, halves array<long>")


def _variants(words: Words, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, word left out, line) of all variants of lines ``a:b``; -1 leaves out none."""
    sums, n = prefix_sums(words.hashes), b - a
    line = np.repeat(np.arange(len(a)), n + 1)
    out = ranges(np.full(len(a), -1), n + 1)
    cut = a[line] + np.maximum(out, 0)
    rest = np.where(out < 0, cut, cut + 1)
    return joined_hash(sums, a[line], cut, rest, b[line]), out, line


def _first_of(group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by group: the row that starts each row's group, and all those rows."""
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    return np.repeat(start, np.diff(np.r_[start, len(group)])), start


def near_repeats(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """(doc_id, line_no) of the candidate lines that are one word edit away from an
    earlier candidate; ``candidates(doc_id, lines)`` lists line numbers."""
    buckets = bucket_count(docs, 0.05)
    kinds = {"keys": np.uint64, "doc": np.int64, "line": np.int32, "out": np.int32}

    def earlier(keys, doc, line, out):
        """Rows whose line has an earlier partner, and the first row of each (key, place)."""
        order = np.lexsort((line, doc, out, keys))
        keys, doc, line, out = (x[order] for x in (keys, doc, line, out))
        place = mix(keys + (out + 2).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        first, starts = _first_of(place)
        before = lambda i, j: (doc[i] < doc[j]) | ((doc[i] == doc[j]) & (line[i] < line[j]))
        rows = np.arange(len(keys))
        near = (out >= 0) & before(first, rows)  # the same word replaced
        # one word more or less: a whole line (place -1) equals a variant of another
        head, _ = _first_of(keys)
        whole = out[head] == -1
        near |= whole & (out >= 0) & before(head, rows)
        is_variant = np.flatnonzero(out >= 0)
        if len(is_variant):
            by_age = is_variant[np.lexsort((line[is_variant], doc[is_variant], keys[is_variant]))]
            one = by_age[np.r_[True, keys[by_age][1:] != keys[by_age][:-1]]]
            at = np.minimum(np.searchsorted(keys[one], keys), len(one) - 1)
            near |= (out == -1) & (keys[one][at] == keys) & before(one[at], rows)
        return (keys, doc, line, out), near, starts

    def emit(batches):
        held, size = [], 0

        def flush():
            rows, near, starts = earlier(*(np.concatenate(x) for x in zip(*held)))
            ask = [x[starts] for x in rows]
            yield from pack(ask[0] % np.uint64(buckets), **dict(zip(kinds, ask)))
            _, doc, line, _ = (x[near] for x in rows)
            known = np.unique(np.stack([doc, line.astype(np.int64)], 1), axis=0)
            # answered here; place -2 passes the line through
            yield from pack(known[:, 0] % buckets, keys=np.zeros(len(known), np.uint64), doc=known[:, 0], line=known[:, 1].astype(np.int32), out=np.full(len(known), -2, np.int32))

        for batch in batches:
            ids, wanted = np.array(batch.column(0), np.int64), batch.column(2)
            of_text = np.repeat(np.arange(len(ids)), np.array(wanted.value_lengths(), np.int64))
            wanted = of_text << 32 | np.array(wanted.flatten(), np.int64)
            starts = text_bytes(batch.column(1))[1]
            for lo, hi, words in word_blocks(batch.column(1), FOLDED_WORDS):
                text, number, first = _line_words(words, starts[lo : hi + 1] - starts[lo])
                pick = np.isin((lo + text) << 32 | number, wanted)
                if not pick.any():
                    continue
                text, number = text[pick], number[pick]
                keys, out, line = _variants(words, first[:-1][pick], first[1:][pick])
                held.append((keys, ids[lo + text[line]], number[line].astype(np.int32), out.astype(np.int32)))
                size += len(keys)
                if size >= KEYS_PER_PACK:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def answer(table: pa.Table) -> pa.Table:
        rows = unpack(table, **kinds)
        done = rows[3] == -2
        (_, doc, line, _), near, _ = earlier(*(x[~done] for x in rows))
        found = pd.DataFrame({"doc_id": np.r_[doc[near], rows[1][done]], "line_no": np.r_[line[near], rows[2][done]]}).drop_duplicates()
        return pa.Table.from_pandas(found, preserve_index=False)

    packed = docs.select("doc_id", "text").join(candidates, "doc_id").mapInArrow(emit, packed_schema(*kinds))
    return packed.groupBy("bucket").applyInArrow(answer, "doc_id long, line_no int").distinct()


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, removed): numbers of the lines, from 0, that repeat an earlier
    line of any document; earlier means a smaller (doc_id, line number).

    Letter case and the amount of white space do not count.  Lines of
    ``NEAR_WORDS`` words or more also repeat a line that differs by one inserted,
    deleted or replaced word.  Blank lines are never repeats; a null or empty text
    has no lines.  Every document has a row, an empty table none.
    """
    lines = document_lines(docs)
    first = lines.groupBy("line_hash").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("halves").alias("halves"))
    halves = first.select("line_hash", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a <> b")
    partnered = halves.join(shared, "half", "left_semi").select("line_hash").distinct()
    candidates = first.join(partnered, "line_hash", "left_semi").groupBy("first.doc_id").agg(F.collect_list("first.line_no").alias("lines"))
    copies = lines.select("doc_id", "line_no", "line_hash").join(first.select("line_hash", "first"), "line_hash")
    exact = copies.where(F.struct("doc_id", "line_no") > F.col("first")).select("doc_id", "line_no")
    removed = exact.union(near_repeats(docs, candidates)).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    sizes = docs.select("doc_id", F.when(F.length("text") > 0, F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).otherwise(0).cast("long").alias("n_lines"))
    return sizes.join(removed, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def drop_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with the ``removed`` lines taken out of their texts; documents left
    without any word by this are dropped, others keep their row and columns."""

    def without_removed(lines):
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("hit.removed"))
        return F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")

    # through a list of one, so that a text is split once and not for each line
    kept = F.transform(F.array(F.split("docs.text", "\n", -1)), without_removed)[0]
    is_hit = F.col("hit.removed").isNotNull()
    hit = repeats.where(F.size("removed") > 0).select("doc_id", "removed").alias("hit")
    own = {c: F.col(f"docs.`{c}`") for c in docs.columns}
    own["text"] = F.when(is_hit, kept).otherwise(own["text"])
    # the mark keeps rows apart that had no word to begin with
    both = docs.alias("docs").join(hit, F.col("docs.doc_id") == F.col("hit.doc_id"), "left")
    left = both.select(F.struct(*[v.alias(c) for c, v in own.items()]).alias("row"), is_hit.alias("is_hit"))
    return left.where(~F.col("is_hit") | F.col("row.text").rlike(r"[^\x20\x09-\x0D]")).select("row.*")
