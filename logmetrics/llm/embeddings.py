"""Find vectors that are nearly the same.

Every vector gets binary codes: the signs of its coordinates under a few random
rotations, with a correction factor that makes inner products estimated from the
code unbiased.  Groups of code bits index the vectors; how many bits and groups
follows from the number of vectors and the recall asked for.  Within an index cell
the codes estimate each cosine, and only pairs whose confidence bound reaches the
threshold are computed again from the vectors in double precision.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from logmetrics.llm.components import connected_components, cut

RECALL = 0.995
#: Vectors that share a cell with a given one by chance, over all groups of bits.
CHANCE_PARTNERS = 400
#: Standard errors by which an estimate may miss the threshold before a pair is left out.
CONFIDENCE = 4.0
CELL_ROWS = 2_000
SHELF_ROWS = 8_000


@lru_cache(maxsize=4)
def rotations(size: int, number: int) -> np.ndarray:
    """``number`` random rotations of ``size`` dimensions, side by side; always the same ones."""
    random = np.random.default_rng(size)
    return np.hstack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(number)])


def index_shape(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """(bits in a group, groups) so that a pair at the threshold shares a cell with probability ``recall``."""
    agree = 1 - math.acos(threshold) / math.pi
    bits = 1
    while True:
        groups = math.ceil(math.log(1 - recall) / math.log(1 - agree**bits))
        if vectors * groups / 2**bits <= CHANCE_PARTNERS or bits == 60:
            return bits, groups
        bits += 1


def _codes(vectors: np.ndarray, bits: int, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rotated vectors, signs, keys of each group of bits)."""
    number = -(-bits * groups // vectors.shape[1])
    turned = vectors @ rotations(vectors.shape[1], number)
    signs = turned >= 0
    weights = np.uint64(1) << np.arange(bits, dtype=np.uint64)
    keys = (signs[:, : bits * groups].reshape(len(vectors), groups, bits) * weights).sum(2, dtype=np.uint64)
    return turned, signs, keys


def _labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first member of each node's group, for links i-j among n nodes."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of ``vectors(vec_id, embedding)``.

    Two vectors link when their cosine is ``threshold`` or more; the component is the
    smallest vec_id that links reach, the vector itself included.  Vectors that are
    null, empty, zero or hold a null or non-finite component have no links, nor do
    vectors of different lengths.  Equal vectors are compared once and all counted.
    An empty table gives no rows.
    """
    e = F.col("embedding")
    clean = F.size(e) > 0
    clean &= F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    own = vectors.select("vec_id", F.when(F.coalesce(clean, F.lit(False)), e.cast("array<double>")).alias("embedding"))
    own = own.withColumn("same", F.sha2(F.array_join("embedding", ",").cast("binary"), 256))
    classes = cut(own.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    bits, groups = index_shape(classes.count(), threshold)

    def place(batches):
        for f in batches:
            for _, part in f.groupby(f["embedding"].map(len)):
                x = np.stack(part["embedding"].to_numpy())
                _, _, keys = _codes(x / np.abs(x).max(1, keepdims=True), bits, groups)
                yield pd.DataFrame({"vec": np.repeat(part["vec"].to_numpy(), groups), "band": np.tile(np.arange(groups), len(x)), "cell": keys.astype(np.int64).ravel()})

    cells = cut(classes.select("vec", "embedding").mapInPandas(place, "vec long, band int, cell long"))
    # cells of many vectors are cut into parts, and each pair of parts is a piece of work of its own
    large = cells.groupBy("band", "cell").count().where(F.col("count") > CELL_ROWS)
    large = large.select("band", "cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    dealt = cells.join(large, ["band", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("vec"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("vec", "band", "cell", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    shelves = cells.count() // SHELF_ROWS + 1
    shelf = F.when(F.col("j") == 0, F.pmod(F.xxhash64("band", "cell"), F.lit(shelves))).otherwise(F.xxhash64("band", "cell", "i", "j"))
    rows = dealt.withColumn("shelf", shelf).join(classes.select("vec", "copies", "embedding"), "vec")

    def compare(f: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in f.groupby(f["embedding"].map(len)):
            part = part.sort_values(["band", "cell", "i", "j", "own", "vec"], ignore_index=True)
            x = np.stack(part["embedding"].to_numpy())
            x /= np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            turned, signs, keys = _codes(x, bits, groups)
            turned, signs = turned.astype(np.float32), np.where(signs, 1, -1).astype(np.float32)
            length = np.abs(turned).sum(1)  # what the code's inner product with its own vector is
            share = length / np.sqrt(turned.shape[1] * turned.shape[1] / x.shape[1])
            slack = CONFIDENCE * np.sqrt(np.maximum(1 - share**2, 0)) / share / np.sqrt(turned.shape[1] - 1)
            band, side = part["band"].to_numpy(), part["own"].to_numpy()
            piece = part[["band", "cell", "i", "j"]].to_numpy()
            bounds = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]).any(1), True])
            a, b = [], []
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                if hi - lo < 2:
                    continue
                middle = lo + int(np.searchsorted(side[lo:hi], piece[lo][2], "right")) if piece[lo][2] != piece[lo][3] else hi
                across = (middle, hi) if middle < hi else (lo, hi)
                estimate = signs[lo:middle] @ turned[across[0] : across[1]].T / length[lo:middle, None]
                i, j = np.nonzero(estimate + slack[lo:middle, None] >= threshold)
                i, j = i + lo, j + across[0]
                a.append(i[i < j])
                b.append(j[i < j])
            if not a:
                continue
            a, b = np.concatenate(a), np.concatenate(b)
            near = np.zeros(len(a), bool)
            for lo in range(0, len(a), 100_000):
                i, j = a[lo : lo + 100_000], b[lo : lo + 100_000]
                # a pair counts in the first group of bits whose cell it shares
                near[lo : lo + 100_000] = np.einsum("ij,ij->i", x[i], x[j]) >= threshold
                hit = lo + np.flatnonzero(near[lo : lo + 100_000])
                near[hit] = (keys[a[hit]] == keys[b[hit]]).argmax(1) == band[a[hit]]
            a, b = a[near], b[near]
            copies, vec = part["copies"].to_numpy(), part["vec"].to_numpy()
            links = np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
            hit = np.flatnonzero(links)
            out.append(pd.DataFrame({"vec": vec[hit], "links": links[hit].astype(np.int64), "head": vec[_labels(len(x), a, b)[hit]]}))
        return pd.concat(out) if out else pd.DataFrame({"vec": [], "links": [], "head": []}, dtype="int64")

    found = cut(rows.groupBy("shelf").applyInPandas(compare, "vec long, links long, head long"))
    components = connected_components(found.select(F.col("vec").alias("a"), F.col("head").alias("b"))).withColumnRenamed("node", "vec")
    totals = found.groupBy("vec").agg(F.sum("links").alias("links"))
    known = classes.select("same", "vec", "copies").join(totals, "vec", "left").join(components, "vec", "left")
    known = known.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    return own.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
