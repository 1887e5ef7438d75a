"""Join documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

The join is exact.  A hash deals the universe of shingles into segments, more of
them for larger sets: two similar sets differ in few shingles, so in the size band
of the larger one they must agree on more segments than the differences can touch.
Each set is indexed by a subset of its segments only.  Full segments come first in
the order that all sets share, since they rarely agree by chance and cost the
least to compare; a set may then leave out its most frequent segments, because it
has indexed some to spare.  Pairs that share a rare segment must also pass a sketch,
which bounds their difference from below.  What remains is verified on the whole
texts: sets that frequent segments or a closest partner bring together form groups,
compared in blocks, and pairs between groups are compared by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from logmetrics.llm.components import connected_components, cut
from logmetrics.llm.exchange import KEYS_PER_PACK, bucket_count, pack, packed_schema, unpack
from logmetrics.llm.hashing import FOLDED_WORDS, mix, prefix_sums, sequence_hash, word_blocks

SHINGLE_WORDS = 5
#: Similar sets agree on this share of their union, in per cent.
SIMILAR = 80
#: Sets that share a segment are paired one by one up to this number.
RARE = 12
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 1_500_000
SHELF_SETS = 2_000
#: Bins of the sketches of small sets.  Larger sets have more, with fewer than ``BIN_SHINGLES`` shingles
#: a bin on average: chance evens out fuller bins, so sketches of unlike sets would look alike.
SKETCH_BINS = 128
BIN_SHINGLES = 8


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  Fewer words than ``size``
    are one shingle, no words are none."""
    for lo, hi, words in word_blocks(column, FOLDED_WORDS):
        sums = prefix_sums(words.hashes)
        at = np.arange(len(words.hashes))
        ends = np.minimum(at + size, len(at))
        all_hashes = sequence_hash(sums, at, ends)
        first = words.first.tolist()
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(all_hashes[a : b - size + 1])
            elif b > a:
                yield sequence_hash(sums, np.array([a]), np.array([b]))
            else:
                yield all_hashes[:0]


def set_id(shingles: np.ndarray) -> int:
    """Equal for equal sets."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)], np.uint64) + np.uint64(len(shingles))).astype(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """How many shingles fall in each bin (255 stands for more)."""
    bins = max(SKETCH_BINS, 1 << (len(shingles) // BIN_SHINGLES).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins), 255).astype(np.uint8).tobytes()


def sketches_apart(x: bytes, y: bytes) -> int:
    """A number of shingles in which the two sets differ at least.  The longer sketch is
    folded to the bins of the shorter one, full bins included."""
    bins = min(len(x), len(y))
    x, y = (np.minimum(np.frombuffer(s, np.uint8).reshape(-1, bins).sum(0, dtype=np.int64), 255) for s in (x, y))
    return int(np.abs(x - y).sum())


def set_profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch) of every document."""

    def run(batches):
        for batch in batches:
            sets = [(len(s), set_id(s), sketch(s)) for s in shingle_sets(batch.column(1))]
            sizes, ids, sketches = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_id long, sketch binary")


def _bands() -> Iterator[int]:
    """Smallest set size of each band; a similar smaller set is in the same band or the one below."""
    low = 1
    while True:
        yield low
        low = -(-low * 100 // SIMILAR)


def band_of(size: int) -> tuple[int, int]:
    """(largest size of the band, largest size of the next band)."""
    bands = _bands()
    while (low := next(bands)) <= size:
        pass
    return low - 1, next(bands) - 1


def segment_keys(shingles: np.ndarray, largest: int) -> tuple[np.ndarray, int]:
    """Keys of the segments that index a set in the band up to ``largest``, and how many are spare.

    Sets of ``n`` and ``m`` shingles that are similar differ in at most
    ``(n + m) * (100 - SIMILAR) / (100 + SIMILAR)`` of them.
    """
    differ = 2 * largest * (100 - SIMILAR) // (100 + SIMILAR)
    if not differ:
        return shingles[:0], 0  # only equal sets are similar
    segments, spare = (differ + 1) * 3 // 2, min((differ + 1) // 8, 30_000)
    at = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    bounds = np.searchsorted(at, np.arange(segments + 1))  # hashes are sorted, and so are their segments
    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles))]
    full = np.diff(bounds)
    keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(np.arange(segments, dtype=np.uint64) + np.uint64(segments << 32)))
    best = np.lexsort((keys, -full))[: differ + 1 + spare]
    return keys[best], spare


def _shared_segments(docs: DataFrame) -> DataFrame:
    """(a, b, frequency, spare): pairs of sets that share a rare segment, with frequency 0;
    and for frequent segments b the sets a that have them."""
    buckets = bucket_count(docs, 0.11)
    kinds = {"keys": np.uint32, "owners": np.int64, "spare": np.uint16}

    def emit(batches):
        held, seen, size = [], set(), 0

        def flush():
            keys, owners, spare = (np.concatenate(x) for x in zip(*held))
            yield from pack(keys % np.uint64(buckets), keys=(keys >> np.uint64(32)).astype(np.uint32), owners=owners, spare=spare)

        for batch in batches:
            for shingles in shingle_sets(batch.column(1)):
                if not len(shingles) or (own := set_id(shingles)) in seen:
                    continue
                seen.add(own)
                for side, largest in enumerate(band_of(len(shingles))):
                    keys, spare = segment_keys(shingles, largest)
                    held.append((keys, np.full(len(keys), own), np.full(len(keys), 2 * spare + side, np.uint16)))
                    size += len(keys)
                if size >= KEYS_PER_PACK:
                    yield from flush()
                    held, seen, size = [], set(), 0
        if held:
            yield from flush()

    def match(table: pa.Table) -> pa.Table:
        keys, owners, spare = unpack(table, **kinds)
        order = np.lexsort((owners, keys))
        keys, owners, spare = keys[order], owners[order], spare[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])]
        keys, owners, spare = keys[new], owners[new], spare[new]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        size = np.repeat(sizes, sizes)
        pairs = []
        for step in range(1, RARE):  # neighbours at each distance within a rare segment
            i = np.flatnonzero((size[:-step] <= RARE) & (keys[:-step] == keys[step:])) if len(keys) > step else []
            pairs.append(np.stack([owners[i], owners[i + step]], 1) if len(i) else np.zeros((0, 2), np.int64))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        often = size > RARE
        bucket = int(table.column("bucket")[0].as_py())
        return pa.table(
            {
                "a": np.r_[pairs[:, 0], owners[often]],
                "b": np.r_[pairs[:, 1], keys[often].astype(np.int64) * buckets + bucket],
                "frequency": np.r_[np.zeros(len(pairs), np.int64), size[often]],
                "spare": np.r_[np.zeros(len(pairs), np.int32), spare[often].astype(np.int32)],
            }
        )

    packed = docs.select("text").withColumn("doc_id", F.lit(0)).select("doc_id", "text").mapInArrow(emit, packed_schema(*kinds))
    return packed.groupBy("bucket").applyInArrow(match, "a long, b long, frequency long, spare int")


def _close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, apart): the pairs whose sketches allow them to be similar."""

    def run(batches):
        for batch in batches:
            apart = np.array([sketches_apart(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3))], np.int64)
            most = np.array(batch.column(4)) * (100 - SIMILAR) // (100 + SIMILAR)
            close = pa.array(apart <= most)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(apart)], ["a", "b", "apart"]).filter(close)

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n").alias(f"n_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("n"))
    return both.mapInArrow(run, "a long, b long, apart long")


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links of similar sets reach."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, word, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[word] > 1
    owner, word = owner[shared], (np.cumsum(count > 1) - 1)[word[shared]]
    order = np.argsort(word, kind="stable")
    owner, word = owner[order], word[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(word[-1]) + 1 if len(word) else 0, 2048):
        a, b = np.searchsorted(word, (lo, lo + 2048))
        part = np.zeros((len(sets), min(2048, int(word[-1]) + 1 - lo)), np.float32)
        part[owner[a:b], word[a:b] - lo] = 1
        common += part @ part.T
    similar = 100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    label = np.arange(len(sets))
    while True:
        new = np.where(similar, label[None, :], len(sets)).min(1)
        if (new == label).all():
            return label
        label = new


def _links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """(a, b): links that connect the similar documents of each group; ``members`` has
    group, doc and the number of shingles n, and a document may be in several groups."""
    sizes = members.groupBy("group").agg(F.count("*").alias("count"), F.sum("n").alias("size"))
    parts = F.ceil(F.greatest(F.col("count") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    split = members.join(sizes.select("group", parts.alias("parts")), "group")
    split = split.withColumn("own", F.pmod(F.xxhash64("doc"), "parts").cast("int"))
    dealt = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = cut(dealt.select("doc", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("block")))
    shelves = dealt.count() // SHELF_SETS + int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, block = np.array(table.column("doc"), np.int64), np.array(table.column("block"), np.int64)
        sets = [s for chunk in table.column("text").chunks for s in shingle_sets(chunk)]
        order = np.lexsort((ids, block))
        a, b = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            label = linked_sets([sets[i] for i in rows])
            linked = label != np.arange(len(rows))
            a.append(ids[rows[linked]])
            b.append(ids[rows[label[linked]]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    # members grow with the corpus, so they are never sent to every task
    texts = docs.select(F.col("doc_id").alias("doc"), "text").join(dealt.hint("merge"), "doc")
    return texts.withColumn("shelf", F.pmod("block", F.lit(shelves))).groupBy("shelf").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the component is the smallest doc_id that
    links of similar documents reach, the document itself included.

    Words are runs without white space, A-Z read as a-z.  Documents without words or
    text have no shingles and no links.  Equal documents are one set and are never
    paired.  An empty table gives no rows.
    """
    profiles = cut(set_profiles(docs))
    sets = profiles.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    sets = cut(sets)
    shared = cut(_shared_segments(docs))
    close = cut(_close(shared.where("frequency = 0").select("a", "b").distinct(), sets))
    both = close.union(close.select("b", "a", "apart"))
    closest = both.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best")).select("a", F.col("best.b").alias("b"))

    # frequent segments: leave out as many as the set has spare, the most frequent first
    order = Window.partitionBy("a", "spare").orderBy(F.desc("frequency"), "b")
    often = shared.where("frequency > 0").withColumn("nth", F.row_number().over(order)).where("nth > floor(spare / 2)").select("a", "b")
    heads = often.groupBy("b").agg(F.min("a").alias("head"))
    groups = connected_components(closest.union(often.join(heads, "b").select("a", "head")))

    side = lambda x: groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}"))
    between = close.join(side("a"), "a").join(side("b"), "b").where("group_a <> group_b")
    pair = F.struct("a", "b")
    members = groups.select(F.struct(F.col("component").alias("a"), F.lit(None).cast("long").alias("b")).alias("group"), F.col("node").alias("set_id")).union(
        between.select(pair, F.explode(F.array("a", "b")))
    )
    components = connected_components(_links(docs, members.join(sets.select("set_id", "doc", "n"), "set_id").select("group", "doc", "n")))
    components = components.withColumnRenamed("node", "doc")
    found = sets.select("set_id", "doc").join(components, "doc", "left").select("set_id", F.coalesce("component", "doc").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
