"""Find benchmark passages in training documents with an FM-index per shard.

A shard is a run of documents that one task reads.  Its index holds the stretches
of benchmark vocabulary that are long enough to contain a test phrase; words
outside the vocabulary can be in no phrase and only separate the stretches.
Phrases are searched backwards, all at once, with ranks from a wavelet matrix.
Occurrences are located by walking to the next sampled suffix position and merged
into spans to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from logmetrics.llm.hashing import PLAIN_WORDS, Words, ranges, word_blocks

PHRASE_WORDS = 10
SAMPLE_STEP = 8
PHRASES_PER_BLOCK = 200_000


class FMIndex:
    """Full-text index of an array of small integers that ends with its only 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        self.n = n = len(text)
        suffixes = self._sorted_suffixes(text)
        last = text[suffixes - 1]  # the symbol in front of each suffix
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (last >> bit) & 1
            count = np.r_[0, np.cumsum(ones)]
            self.levels.append((bit, count, n - int(count[-1])))
            last = np.r_[last[ones == 0], last[ones == 1]]
        self.sampled = suffixes % SAMPLE_STEP == 0
        self.sample = np.where(self.sampled, suffixes, -1)[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix order by prefix doubling; the one end mark closes the text to a ring."""
        n, step = len(text), 1
        rank = text.astype(np.int64)
        while True:
            key = rank * (rank.max() + 1) + np.roll(rank, -step)
            order = np.argsort(key, kind="stable")
            new = np.r_[0, np.cumsum(np.diff(key[order]) != 0)]
            rank[order] = new
            if new[-1] == n - 1:
                return order
            step *= 2

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol is in front of the suffixes above each row."""
        start = np.zeros_like(row)
        for bit, count, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + count[start], start - count[start])
            row = np.where(one, zeros + count[row], row - count[row])
        return row - start

    def symbol(self, row: np.ndarray) -> np.ndarray:
        """The symbol in front of the suffix at each row."""
        out = np.zeros_like(row)
        for bit, count, zeros in self.levels:
            one = count[row + 1] - count[row]
            out |= one << bit
            row = np.where(one == 1, zeros + count[row], row - count[row])
        return out

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low:high`` of the suffixes that start with each phrase (rows of ``phrases``, right-aligned)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.n)
        live = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            live = live[(sizes[live] >= back) & (high[live] > low[live])]
            c = phrases[live, -back]
            low[live], high[live] = (self.before[c] + self.rank(c, x[live]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk towards the front until a sampled one."""
        steps, out, live = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
        rows = rows.copy()
        while len(live):
            there = self.sampled[rows[live]]
            done = live[there]
            out[done] = self.sample[self.sample_rank[rows[done]]] + steps[done]
            live = live[~there]
            c = self.symbol(rows[live])
            rows[live] = self.before[c] + self.rank(c, rows[live])
            steps[live] += 1
        return out


def _phrases(items: list[tuple], size: int) -> dict:
    """Test phrases over a vocabulary numbered from 2, and the items of each phrase."""
    phrases: dict[tuple, set] = {}
    for lo, hi, words in word_blocks(pa.array([t for _, t in items], pa.string()), PLAIN_WORDS):
        for i in range(lo, hi):
            own = words.hashes[words.first[i - lo] : words.first[i - lo + 1]].tolist()
            for a in range(max(1, len(own) - size + 1) if own else 0):
                phrases.setdefault(tuple(own[a : a + size]), set()).add(items[i][0])
    vocabulary = np.unique(np.array([w for p in phrases for w in p], np.uint64))
    table = np.zeros((len(phrases), size), np.int64)
    for row, p in zip(table, phrases):
        row[size - len(p) :] = np.searchsorted(vocabulary, np.array(p, np.uint64)) + 2
    return {"vocabulary": vocabulary, "phrases": table, "sizes": np.array([len(p) for p in phrases]), "items": [sorted(str(x) for x in s if x is not None) for s in phrases.values()]}


def _hits(words: Words, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, behind the last, phrase) of every occurrence in a block of texts."""
    none = np.zeros(0, np.int64)
    vocabulary, sizes = block["vocabulary"], block["sizes"]
    if not len(words.hashes) or not len(vocabulary):
        return none, none, none
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    symbol = np.where(vocabulary[at] == words.hashes, at + 2, 1)
    inside = symbol > 1
    new = np.zeros(len(symbol) + 1, bool)
    new[words.first] = True
    starts = np.flatnonzero(inside & (new[:-1] | ~np.r_[False, inside[:-1]]))
    ends = np.flatnonzero(inside & (new[1:] | ~np.r_[inside[1:], False])) + 1
    long = ends - starts >= sizes.min()
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return none, none, none
    where = ranges(starts, ends - starts + 1)  # a separator behind each stretch
    text = np.where(where == np.repeat(ends, ends - starts + 1), 1, symbol[np.minimum(where, len(symbol) - 1)])
    index = FMIndex(np.r_[text, 0], len(vocabulary) + 2)
    low, high = index.search(block["phrases"], sizes)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    first = where[index.locate(ranges(low, count))]
    return first, first + sizes[phrase], phrase


def _blocks(benchmark: DataFrame, size: int) -> list[Broadcast]:
    """The phrases of all items, in broadcasts of bounded size."""
    context, blocks, items, n = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        items.append((row[0], row[1]))
        n += len(row[1] or "") // 2 + 1
        if n >= PHRASES_PER_BLOCK:
            blocks.append(context.broadcast(_phrases(items, size)))
            items, n = [], 0
    return [*blocks, context.broadcast(_phrases(items, size))] if items else blocks


def _search(words: Words, blocks: list[Broadcast]) -> tuple[np.ndarray, list[set]]:
    """Which words phrases cover, and the items found in each text."""
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    names: list[set] = [set() for _ in words.first[1:]]
    for block in blocks:
        first, end, phrase = _hits(words, block.value)
        np.add.at(cover, first, 1)
        np.add.at(cover, end, -1)
        text = np.searchsorted(words.first, first, "right") - 1
        for t, p in set(zip(text.tolist(), phrase.tolist())):
            names[t].update(block.value["items"][p])
    return np.cumsum(cover)[:-1] > 0, names


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).tolist()
    return list(zip(edges[::2], edges[1::2]))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, spans, items) per document.

    A phrase is ``size`` consecutive words of an item, or the whole of a shorter
    one.  ``spans`` are the merged word ranges that phrases cover, ``items`` the
    ids, as sorted strings, of the items they come from.  Null texts have no words,
    items without words or text are never found, and an item without an id marks
    words but is not listed.  Phrases are sent to the tasks in blocks of bounded
    size, which a task uses one after the other.
    """
    blocks = _blocks(benchmark, size)

    def run(batches):
        for batch in batches:
            counts, spans, found = [], [], []
            for _, _, words in word_blocks(batch.column(1), PLAIN_WORDS):
                hit, names = _search(words, blocks)
                for a, b, own in zip(words.first[:-1], words.first[1:], names):
                    counts.append(int(b - a))
                    spans.append([{"start": s, "end": e} for s, e in _spans(hit[a:b])])
                    found.append(sorted(own))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "n_words", "spans", "items"],
            )

    schema = "doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def remove_benchmark_words(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``docs`` with the covered words, and what stands between them, taken out of
    ``text``; a space takes their place.  Other columns and texts stay as they are."""
    blocks, place = _blocks(benchmark, size), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for lo, _, words in word_blocks(batch.column(place), PLAIN_WORDS):
                hit, _ = _search(words, blocks)
                for i in np.flatnonzero(np.add.reduceat(np.r_[hit, False], words.first[:-1]) * (np.diff(words.first) > 0)).tolist():
                    a, b = words.first[i], words.first[i + 1]
                    raw, at, kept = texts[lo + i].encode(), 0, []
                    origin = words.text_starts[i]
                    for s, e in _spans(hit[a:b]):
                        kept.append(raw[at : words.starts[a + s] - origin])
                        at = words.ends[a + e - 1] - origin
                    texts[lo + i] = b" ".join([*kept, raw[at:]]).decode()
            columns = batch.columns
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
