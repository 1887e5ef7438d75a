"""Mine phrases whose words come together more often than apart.

Only the longest windows are counted: each word leads a window of itself and the words
that follow it in its piece, padded behind the end of the piece.  ``ROLLUP`` over the
window's columns then sums the counts of all shorter phrases, since every occurrence of a phrase
begins exactly one window.

Most windows of four words occur once.  Before the rollup, fingerprints tell which windows
are too rare to be a phrase.  Those lose their last word, then the next; the shorter
window keeps their count, so no sum changes.  Two windows with one fingerprint can only
spare a rare window, which the exact sums then leave out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from logmetrics.llm.components import cut
from logmetrics.llm.exchange import KEYS_PER_BUCKET, pack
from logmetrics.llm.hashing import U64, Words, mix, word_blocks, word_rule

LONGEST = 4
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
PHRASE_WORDS = word_rule(PIECE_ENDS + b"\x20\x09", fold_case=True)
SCORE_SCALE = 2_000_000
#: Text that is looked at in one piece of work; a longer document is one of its own.
HOME_BYTES = 6 << 20
#: Fingerprints that a byte of text gives.
PRINTS_PER_BYTE = 0.35
#: Places of a table of fingerprints; one that falls on another's place counts as known.
MEMBER_PLACES = 1 << 25
_ENDS = np.isin(np.arange(256), np.frombuffer(PIECE_ENDS, np.uint8))
_COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]


def _windows(words: Words) -> list[np.ndarray]:
    """For each word its hash and those of the words that follow it in its piece; 0 pads."""
    piece = np.zeros(len(words.data) + 1, np.int64)
    piece[1:] = np.cumsum(_ENDS[words.data])
    piece = piece[words.starts] + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)) * (len(words.data) + 1)
    columns = [np.maximum(words.hashes, U64(1))]
    for k in range(1, LONGEST):
        lead = np.zeros(len(piece), U64)
        lead[: max(0, len(piece) - k)] = np.where(piece[k:] == piece[:-k], columns[0][k:], U64(0))
        columns.append(lead)
    return columns


def _prints(lang: np.ndarray, columns: list[np.ndarray], buckets: int) -> list[np.ndarray]:
    """Fingerprints of the first word, two words and so on of each window, led by their bucket."""
    key, prints = lang.view(U64), []
    for column in columns:
        key = mix(key * U64(0x9E3779B97F4A7C15) + column)
        prints.append(key % U64(buckets) << U64(32) | key >> U64(32))
    return prints


def _member_table(prints: np.ndarray) -> np.ndarray:
    table = np.zeros(MEMBER_PLACES, bool)
    table[prints % prints.dtype.type(MEMBER_PLACES)] = True
    return table


def _blocks(texts: pa.Table):
    """(language of each word, words, windows) of each block of texts."""
    for batch in texts.select(["lang_key", "text"]).to_batches():
        langs = np.array(batch.column(0), np.int64)
        for lo, hi, words in word_blocks(batch.column(1), PHRASE_WORDS):
            yield np.repeat(langs[lo:hi], np.diff(words.first)), words, _windows(words)


def _spelled(hashes: np.ndarray, blocks: list[Words]) -> pa.Array:
    """The texts of sorted word hashes, found in ``blocks``; 0 is the empty text."""
    texts = np.full(len(hashes), "", object)
    for words in blocks:
        own, first = np.unique(np.maximum(words.hashes, U64(1)), return_index=True)
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        new = np.flatnonzero((own[at] == hashes) & (texts == ""))
        data, places = words.data.tobytes(), first[at[new]]
        texts[new] = [data[a:b].lower().decode() for a, b in zip(words.starts[places].tolist(), words.ends[places].tolist())]
    return pa.array(texts, pa.string())


def longest_windows(docs: DataFrame, lang: Column, least: int) -> DataFrame:
    """(lang, w1, w2, w3, w4, n) whose sums over w4, then w3, then w2 count every phrase that
    occurs ``least`` times or more in its language; empty words pad."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes, buckets = size // HOME_BYTES + 1, int(size * PRINTS_PER_BYTE) // KEYS_PER_BUCKET + 1
    home = F.pmod(F.xxhash64("doc_id"), F.lit(homes)).cast("int").alias("home")
    texts = docs.select(home, lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), "text").groupBy("home")

    def emit(texts: pa.Table) -> pa.Table:
        found = [p[c > 0] for langs, _, columns in _blocks(texts) for p, c in zip(_prints(langs, columns, buckets), columns)]
        prints = np.sort(np.concatenate(found or [np.zeros(0, U64)]))
        first = np.flatnonzero(np.diff(prints, prepend=~prints[:1]))
        prints, counts = prints[first], np.diff(first, append=len(prints))
        rows = pa.Table.from_batches(pack(prints >> U64(32), prints=prints.astype(np.uint32), counts=np.minimum(counts, least).astype(np.uint32)), packed)
        return rows.append_column("home", pa.array(np.full(len(rows), texts["home"][0].as_py(), np.int32)))

    def common(rows: pa.Table) -> pa.Table:
        """What each home has of the fingerprints that are found often enough."""
        prints = [np.frombuffer(x, np.uint32) for x in rows["prints"].to_pylist()]
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)
        every = np.sort(np.repeat(np.concatenate(prints), counts))
        often = _member_table(every[least - 1 :][every[least - 1 :] == every[: len(every) - least + 1]])
        bucket = U64(rows["bucket"][0].as_py()) << U64(32)
        known = [(bucket | p[often[p % np.uint32(MEMBER_PLACES)]].astype(U64)).tobytes() for p in prints]
        return pa.table({"home": rows["home"], "known": pa.array(known, pa.binary())})

    def shorten(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = _member_table(np.frombuffer(b"".join(found["known"].to_pylist()), U64))
        blocks, rows = [], [[np.zeros(0, np.int64)], *([np.zeros(0, U64)] for _ in _COLUMNS)]
        for langs, words, columns in _blocks(texts):
            kept = np.ones(len(langs), bool)
            rows[0].append(langs)
            for prints, column, short in zip(_prints(langs, columns, buckets), columns, rows[1:]):
                kept = kept & (column > 0) & known[prints % U64(MEMBER_PLACES)]
                short.append(np.where(kept, column, U64(0)))
            if len(langs):
                blocks.append(words)
        langs, *columns = map(np.concatenate, rows)
        key = _prints(langs, columns, 1 << 31)[-1]
        order = np.argsort(key)
        first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
        at, n = order[first], np.diff(first, append=len(key))
        hashes = np.unique(np.r_[U64(0), *(c[at] for c in columns)])
        spelled = _spelled(hashes, blocks)
        keys, name = np.unique(np.array(texts["lang_key"]), return_index=True)
        named = texts["lang"].combine_chunks().take(pa.array(name[np.searchsorted(keys, langs[at])]))
        leads = [spelled.take(pa.array(np.searchsorted(hashes, c[at]))) for c in columns]
        return pa.table([named, *leads, pa.array(n, pa.int64())], ["lang", *_COLUMNS, "n"])

    packed = pa.schema([("bucket", pa.int32()), ("prints", pa.binary()), ("counts", pa.binary())])
    sent = texts.applyInArrow(emit, "bucket int, prints binary, counts binary, home int")
    known = sent.groupBy("bucket").applyInArrow(common, "home int, known binary")
    schema = f"lang string, {', '.join(f'{c} string' for c in _COLUMNS)}, n long"
    return texts.cogroup(known.groupBy("home")).applyInArrow(shorten, schema).groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, lang: Column, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, f) of the phrases that occur ``least`` times or more, and (lang, n) with
    the number of words of each language."""
    sums = longest_windows(docs, lang, least).rollup("lang", *_COLUMNS).agg(F.sum("n").alias("f"), F.grouping_id().alias("summed"))
    only_lang = 2**LONGEST - 1
    sums = cut(sums.where(f"f >= {least} or summed = {only_lang}"))
    words = F.filter(F.array(*_COLUMNS), lambda w: w.isNotNull())
    phrases = sums.withColumn("words", words).where(f"summed < {only_lang} and element_at(words, -1) <> ''")
    return phrases.select("lang", "words", "f"), sums.where(f"summed = {only_lang}").select("lang", F.col("f").alias("n"))


def scored(phrases: DataFrame) -> DataFrame:
    """(lang, words, a, l, r, score) of phrases of two words or more, by their weakest cut."""
    parts = {side: phrases.select("lang", F.col("words").alias(side), F.col("f").alias(f"f_{side}")) for side in ("head", "rest")}
    cuts = []
    for k in range(1, LONGEST):
        longer = phrases.where(F.size("words") > k).withColumns({"head": F.slice("words", 1, k), "rest": F.slice("words", k + 1, LONGEST)})
        both = longer.join(parts["head"], ["lang", "head"]).join(parts["rest"], ["lang", "rest"])
        score = F.expr(f"cast({SCORE_SCALE} * cast(f as decimal(20, 0)) div (cast(f_head as decimal(20, 0)) + f_rest) as long)")
        cuts.append(both.select("lang", "words", "f", score.alias("score"), F.lit(k).alias("k"), "f_head", "f_rest"))
    weakest = F.min(F.struct("score", "k", "f_head", "f_rest")).alias("cut")
    found = cuts[0].union(cuts[1]).union(cuts[2]).groupBy("lang", "words", F.col("f").alias("a")).agg(weakest)
    return found.select("lang", "words", "a", F.col("cut.f_head").alias("l"), F.col("cut.f_rest").alias("r"), "cut.score")


def without_fragments(found: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur inside one longer phrase."""
    inner = [(a, n) for n in range(2, LONGEST) for a in range(1, LONGEST - n + 2)]
    parts = F.filter(F.array(*(F.slice("words", a, n) for a, n in inner)), lambda p: F.size(p) > 1)
    own = F.array_except(parts, F.array("words"))
    longer = found.where(F.size("words") > 2).select("lang", F.explode(own).alias("words"), F.col("a").alias("longer"))
    most = longer.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    return found.join(most, ["lang", "words"], "left").where("longer is null or 100 * longer < 80 * a").drop("longer")


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2_000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the first ``most`` phrases of each language.

    A phrase has two to four words of one piece and occurs ``a >= least`` times.  Of its cuts in
    two, occurring ``l`` and ``r`` times, the one with the lowest ``score``, 2,000,000 a / (l + r)
    rounded down, counts.  ``n`` is the language's number of words.  A phrase is left out if a longer one
    containing it occurs 80 % as often.  Ties go to the more frequent, then to the first in
    byte order.  Documents without a language count as ``und``; null and empty texts have no words.
    Each row counts, also one that repeats another.  An empty table gives no rows.
    """
    phrases, sizes = count_phrases(docs, F.coalesce("lang", F.lit("und")), least)
    found = without_fragments(cut(scored(phrases))).withColumn("phrase", F.array_join("words", " "))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = found.withColumn("rank", place.cast("long")).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
