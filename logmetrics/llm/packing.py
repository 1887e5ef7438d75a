"""Pack tokenised documents into as few training sequences as possible.

The lengths of all pieces form a histogram with at most ``capacity`` classes.
Its configuration linear program (how often to use each combination of lengths
that fits a sequence) is solved with multiplicative weights: a knapsack dynamic
program finds the most valuable combination for each length, and lengths that
are covered ahead of others lose value.  Rounding down leaves few pieces over;
these are packed largest first.  Only the histogram reaches the driver: the
plan says which ranks of each length go where, and tasks look their pieces up.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from logmetrics.llm.components import cut
from logmetrics.llm.hashing import SPACED_WORDS, ranges, word_blocks

CAPACITY = 4096
END_ID = 1
PRICING_ROUNDS = 40
#: Sequences over the number that the tokens alone need, up to which a plan is good enough.
CLOSE = 1.001
RANK_GROUP = 100_000
WORDS_KEPT = 1_000_000
#: Longer calls cost more for each word.
WORDS_A_CALL = 32
_known: dict[int, bytes] = {}
_loaded: dict[str, object] = {}


def _tokenizer(path: str):
    if path not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        _loaded.clear()
        _known.clear()
        _loaded[path] = Tokenizer.from_file(path)
    return _loaded[path]


def _encode_words(tokenizer, words: list[str]) -> list[bytes]:
    """Token ids (little-endian 32 bits) of each word, some words to a call.

    The vocabulary drops white space and never joins across it, so a text's ids
    are those of its words; the place of each token tells which word it is from.
    """
    out = []
    groups = [words[lo : lo + WORDS_A_CALL] for lo in range(0, len(words), WORDS_A_CALL)]
    for some, one in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
        ids = np.array(one.ids, "<u4")
        places = np.array(one.offsets, np.int64).reshape(-1, 2)[:, 0]
        cuts = np.searchsorted(places, np.cumsum([0] + [len(w) + 1 for w in some]))
        out += [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def token_ids(column: pa.Array, tokenizer_path: str) -> Iterator[np.ndarray]:
    """Token ids of each text of a column.  Each distinct word is encoded once per
    worker while it stays among the last ``WORDS_KEPT``."""
    tokenizer = _tokenizer(tokenizer_path)
    for lo, hi, words in word_blocks(column, SPACED_WORDS):
        keys, at, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = keys.tolist()
        new = [i for i, k in enumerate(keys) if k not in _known]
        if len(_known) + len(new) > WORDS_KEPT:
            _known.clear()
            new = range(len(keys))
        data = words.data.tobytes()
        texts = [data[words.starts[at[i]] : words.ends[at[i]]].decode() for i in new]
        _known.update(zip([keys[i] for i in new], _encode_words(tokenizer, texts)))
        ids = [_known[k] for k in keys]
        sizes = np.array([len(x) // 4 for x in ids], np.int64)
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes_of = sizes[of]
        all_ids = flat[ranges((np.cumsum(sizes) - sizes)[of], sizes_of)]
        ends = np.r_[0, np.cumsum(sizes_of)][words.first]
        for a, b in zip(ends[:-1], ends[1:]):
            yield all_ids[a:b]


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token runs that fit a sequence.

    A document is its token ids and one end id; only longer ones are cut, at
    multiples of ``capacity``.  A null or empty text is the end id alone.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), tokenizer_path)):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for k, a in enumerate(range(0, len(ids), capacity)):
                    part = ids[a : a + capacity]
                    rows.append((doc, k, a, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"piece": "int32"}),
                preserve_index=False,
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _best_fills(lengths: np.ndarray, value: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack with repeats: for each room, the class to add first (-1: nothing fits)."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    upto = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        gain = best[room - lengths[: upto[room]]] + value[: upto[room]]
        k = int(gain.argmax())
        best[room], choice[room] = gain[k], k
    return choice


def configuration_program(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, rounds: int, value: np.ndarray | None = None
) -> tuple[Counter, np.ndarray]:
    """Fractional use of each combination (classes in it, ascending) that covers all counts,
    and the lengths' values in the end, with which another run may begin."""
    use: Counter = Counter()
    covered = np.zeros(len(lengths))
    value = lengths / capacity if value is None else value
    for _ in range(rounds):
        choice = _best_fills(lengths, value, capacity)
        # one combination per length: a piece of it and the most valuable fill of the room left
        parts, room = [np.arange(len(lengths))], capacity - lengths
        while (k := choice[room]).max() >= 0:
            parts.append(k)
            room = room - np.where(k >= 0, lengths[k], 0)
        parts = np.sort(np.stack(parts, 1), 1)
        need = np.maximum(counts * (_ + 1) / rounds - covered, 0)  # heads: what this round still lacks
        for combination, x in zip(parts, need / np.maximum((parts == np.arange(len(lengths))[:, None]).sum(1), 1)):
            if x > 0 and np.all(covered[c := combination[combination >= 0]] < counts[c]):
                use[tuple(c.tolist())] += x
                np.add.at(covered, c, x)
        value = value * np.exp(-0.5 * (covered / counts - (_ + 1) / rounds).clip(-1, 1))
        value *= (lengths / capacity).sum() / value.sum()
    return use, value


def _rounded(use: Counter, lengths: np.ndarray, counts: np.ndarray, capacity: int, most_waste: int) -> list[tuple[tuple[int, ...], int]]:
    """The program's combinations that leave up to ``most_waste`` tokens free, rounded down, then the pieces left over."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(combination: tuple[int, ...], most: float) -> None:
        need = Counter(combination)
        n = int(min(most, *(left[k] // a for k, a in need.items())))
        if n > 0:
            for k, a in need.items():
                left[k] -= n * a
            plan.append((combination, n))

    waste = {c: capacity - int(lengths[list(c)].sum()) for c in use}
    for combination in sorted(use, key=lambda c: (waste[c], -use[c])):
        if waste[combination] <= most_waste:
            take(combination, use[combination])
    while left.any():  # what rounding left over: largest first, each time the largest that still fits
        there = np.flatnonzero(left)
        room, picked, spare = capacity, [], left.copy()
        while len(there) and (k := int(np.searchsorted(lengths[there], room, "right")) - 1) >= 0:
            c = int(there[k])
            picked.append(c)
            room -= int(lengths[c])
            spare[c] -= 1
            there = there[: k + 1] if spare[c] else there[:k]
        take(tuple(sorted(picked)), np.inf)
    return plan


def packing_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int = CAPACITY, rounds: int = PRICING_ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences take each; every piece is placed once.

    Many different lengths fill sequences to the last token, few may not.  So the program is
    rounded with full sequences only, with nearly full ones and with all, and the plan
    of fewest sequences counts."""
    plans, value = [], None
    for _ in range(2):
        use, value = configuration_program(lengths, counts, capacity, rounds, value)
        plans += [_rounded(use, lengths, counts, capacity, waste) for waste in (0, capacity // 64, capacity)]
        best = min(plans, key=lambda plan: sum(n for _, n in plan))
        if sum(n for _, n in best) * capacity <= CLOSE * (lengths * counts).sum() + capacity:
            break  # else the values learned may lead to better combinations from the start
    return best


def _places(plan: list[tuple[tuple[int, ...], int]], lengths: np.ndarray) -> dict[str, np.ndarray]:
    """Ranks ``start ..`` of a length go to sequences from ``sequence`` on, ``each`` to a
    sequence, from ``offset``; sorted by length and rank."""
    rows, used, sequence = [], np.zeros(len(lengths), np.int64), 0
    for combination, n in plan:
        offset = 0
        for k, each in sorted(Counter(combination).items()):
            rows.append((int(lengths[k]), int(used[k]), sequence, each, offset))
            used[k] += n * each
            offset += each * int(lengths[k])
        sequence += n
    rows.sort()
    return {name: np.array(x, np.int64) for name, x in zip(("length", "start", "sequence", "each", "offset"), zip(*rows))}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Sequences are filled from offset 0 without gaps and hold ``capacity`` tokens
    at most.  Repeated documents are packed as often as they occur; an empty table
    gives no rows.  ``docs`` needs doc_id and text; other columns are ignored.
    """
    pieces = cut(document_pieces(docs, tokenizer_path, capacity))
    groups = pieces.count() // RANK_GROUP + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = cut(salted.groupBy("length", "part").count())
    histogram = counts.groupBy("length").agg(F.sum("count").alias("n")).orderBy("length").toPandas()  # a row per length
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("nth", F.row_number().over(order) - 1).join(bases, ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("base")).alias("rank"))
    lengths = histogram["length"].to_numpy(np.int64)
    places = _places(packing_plan(lengths, histogram["n"].to_numpy(np.int64), capacity), lengths) if len(lengths) else {}

    def place(frames):
        shift = np.int64(1) << 48
        keys = places["length"] * shift + places["start"] if places else None
        for f in frames:
            length, rank = f["length"].to_numpy(np.int64), f.pop("rank").to_numpy(np.int64)
            if not len(length):
                continue
            at = np.searchsorted(keys, length * shift + rank, "right") - 1
            nth = rank - places["start"][at]
            f["sequence_id"] = places["sequence"][at] + nth // places["each"][at]
            f["offset"] = places["offset"][at] + nth % places["each"][at] * length
            yield f

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInPandas(place, schema)
