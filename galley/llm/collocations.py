"""Phrases whose words come together more often than chance, per language.

Texts are cut into chunks where their words say so, so that equal passages give
equal chunks whatever surrounds them. Each distinct chunk is kept once, with how
often it occurs, and phrases are counted in distinct chunks only, times that
number. A chunk repeats the first words of the next one, for phrases that cross
the cut; a phrase counts where its first word is the chunk's own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.llm import text as tx
from galley.llm.storage import written
from galley.sources.tables import read_table

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
# A phrase is dropped if a longer one around it has at least this share of its occurrences.
COVERED_PERCENT = 100
# On average one pair of words in so many ends a chunk.
CHUNK_WORDS = 32
# Pairs of words are first counted in 2**FILTER_BITS bins. What lies in a rare bin is rare
# and not looked at again. Corpora far beyond ten billion words fill all bins: this costs
# time, as more phrases are counted exactly, but changes no result.
FILTER_BITS = 27
# Parts in which a language's best phrases are looked for before they are compared.
PARTS = 64

PIECE_ENDS = tx.byte_table(*b".,;:!?\n\x0b\x0c\r")
BLANKS = tx.byte_table(*b" \t")
# Within chunks, words are separated by a blank, by a new line where a piece of text
# ends, and by a tab before the words that belong to the next chunk.
SAME, PIECE, SHARED = 32, 10, 9
SEPARATORS = tx.byte_table(SAME, PIECE, SHARED)
MULTIPLIER = 0x9E3779B97F4A7C15


def chunks(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """The distinct chunks of each language: ``lang``, ``chunk`` and how often it occurs, ``n``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(_parse(max_words), "lang string, chunk string").groupBy("lang", "chunk").agg(
        F.count("*").alias("n"))


def _parse(max_words: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.chunks(batches):
            doc, found = cut(batch.column("text"), max_words - 1)
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang").take(pa.array(doc)), "chunk": found})
    return run


def cut(texts: pa.Array, shared: int) -> tuple[np.ndarray, pa.Array]:
    """The chunks of the texts, and the number of the text that each is from.

    A chunk ends with up to ``shared`` words of the next, if these continue its last piece."""
    data, bounds = tx.column_bytes(texts)
    ends = PIECE_ENDS[data]
    inside = ~(ends | BLANKS[data])
    words = tx.runs(inside, bounds)
    n = len(words)
    doc, sizes = words.documents(), words.ends - words.starts
    # All words side by side, each with the separator that follows it.
    after = np.cumsum(sizes + 1)
    starts = after - sizes - 1
    joined = np.zeros(after[-1] if n else 0, np.uint8)
    joined[np.arange(sizes.sum()) + np.repeat(np.arange(n), sizes)] = tx.LOWER[data[inside]]
    last = np.ones(n, bool)
    last[:-1] = doc[1:] != doc[:-1]
    ended = np.searchsorted(np.flatnonzero(ends), np.append(words.starts, len(data)))
    new_piece = last | (np.diff(ended) > 0)

    hashes = word_hashes(joined, starts)
    opens = np.ones(n, bool)
    opens[1:] = last[:-1] | (_mixed(hashes[:-1], hashes[1:]) % np.uint64(CHUNK_WORDS) == 0)
    first = np.flatnonzero(opens)
    own_end = np.append(first, n)[1:]
    stop = own_end.copy()
    for _ in range(shared):
        stop += ~new_piece[stop - 1]
    joined[after - 1] = np.where(new_piece, PIECE, SAME)
    values, offsets = slices(joined, starts[first], after[stop - 1] - 1)
    crossing = np.flatnonzero(stop > own_end)
    values[offsets[crossing] + after[own_end[crossing] - 1] - 1 - starts[first[crossing]]] = SHARED
    return doc[first], _strings(values, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; between words, ``data`` is zero."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(data)))
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(sizes.max(), MULTIPLIER, np.uint64))
        place = np.arange(len(data)) - np.repeat(starts, sizes)
        return _mixed(np.add.reduceat(data * powers[place], starts), np.uint64(0))


def _mixed(one: np.ndarray, other: np.ndarray | np.uint64) -> np.ndarray:
    """A hash of two hashes, in order."""
    with np.errstate(over="ignore"):
        value = (one ^ (one >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + other
        value = (value ^ (value >> np.uint64(32))) * np.uint64(MULTIPLIER)
        return value ^ (value >> np.uint64(29))


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies of parts of an array, one after another, and their bounds; parts may overlap."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    return data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)], offsets


def _strings(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)).cast(pa.string())


class Chunks:
    """The words of a batch of distinct chunks, and how often each word's chunk occurs (``weights``)."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, bounds = tx.column_bytes(batch.column("chunk"))
        self.inside = ~SEPARATORS[self.data]
        self.words = tx.runs(self.inside, bounds)
        self.chunk = self.words.documents()
        self.weights = batch.column("n").to_numpy()[self.chunk]
        shared = np.flatnonzero(self.data == SHARED)
        # Whether a word is the chunk's own, and whether the next one continues its piece.
        self.own = np.searchsorted(shared, self.words.starts) == np.searchsorted(shared, bounds[self.chunk])
        self.linked = np.zeros(len(self.words), bool)
        self.linked[:-1] = ((self.chunk[1:] == self.chunk[:-1])
                            & (self.data[np.minimum(self.words.ends, len(self.data) - 1)][:-1] != PIECE))
        seeds = batch.column("seed").to_numpy().view(np.uint64)[self.chunk]
        hashes = word_hashes(np.where(self.inside, self.data, 0).astype(np.uint8), self.words.starts)
        pairs = _mixed(_mixed(hashes, np.append(hashes[1:], np.uint64(0))[:len(hashes)]), seeds)
        # The bin in which a word and the next are counted.
        self.bins = (pairs >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


def _pair_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.chunks(batches, "chunk"):
        found = Chunks(batch)
        pairs = found.own & found.linked
        bins, at = np.unique(found.bins[pairs], return_inverse=True)
        yield pa.RecordBatch.from_pydict({
            "bin": bins, "n": np.bincount(at, found.weights[pairs], len(bins)).astype(np.int64)})


def common_bins(distinct: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each bin of pairs of words: whether it holds ``min_count`` or more."""
    counts = distinct.mapInArrow(_pair_bins, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    blocks = (counts.where(F.col("n") >= min_count).groupBy(F.shiftright("bin", 3).alias("at"))
                    .agg(F.bit_or(F.expr("shiftleft(1, bin & 7)")).cast("short").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[blocks.column("at").to_numpy()] = blocks.column("bits").to_numpy()
    return bits


def _count(bits: np.ndarray, max_words: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.chunks(batches, "chunk"):
            yield from phrases_in(batch, bits, max_words)
    return run


def phrases_in(batch: pa.RecordBatch, bits: np.ndarray, max_words: int) -> Iterator[pa.RecordBatch]:
    """The phrases of a batch of chunks by length, each once per language; as
    phrase of no words, how many words there are."""
    found = Chunks(batch)
    langs = batch.column("lang").dictionary_encode()
    coded = tx.strings(found.data, found.inside, found.words).dictionary_encode()
    word, n_codes = coded.indices.to_numpy().astype(np.int64), max(len(coded.dictionary), 1)
    common = found.linked & ((bits[found.bins >> 3] >> (found.bins & 7).astype(np.uint8)) & 1).astype(bool)
    text = np.where(found.data == SHARED, SAME, found.data).astype(np.uint8)
    at = np.flatnonzero(found.own)
    codes = langs.indices.to_numpy().astype(np.int64)[found.chunk][at]
    for size in range(max_words + 1):
        if size > 1:
            going_on = common[at + size - 2]
            at, codes = at[going_on], codes[going_on]
        if size:
            codes = codes * n_codes + word[at + size - 1]
        _, example, codes = np.unique(codes, return_index=True, return_inverse=True)
        begin = at[example]
        starts = found.words.starts[begin]
        values, offsets = slices(text, starts, found.words.ends[begin + size - 1] if size else starts)
        yield pa.RecordBatch.from_pydict({
            "lang": batch.column("lang").take(pa.array(found.chunk[begin])), "phrase": _strings(values, offsets),
            "size": np.full(len(begin), size, np.int32),
            "n": np.bincount(codes, found.weights[at], len(begin)).astype(np.int64)})


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase``, its number of words ``size`` and of occurrences ``n``, for
    all phrases with at least ``min_count``. The phrase of no words counts all words."""
    distinct = written(chunks(docs, max_words), "chunks", "zstd").withColumn("seed", F.xxhash64("lang"))
    bits = common_bins(distinct, min_count)
    counts = distinct.mapInArrow(_count(bits, max_words), "lang string, phrase string, size int, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each ``lang`` by ``score``, numbered by ``rank``.

    A phrase is 2 to ``max_words`` neighbouring words of a piece of text, that is,
    without a punctuation mark or line end between them, and occurs ``a`` times,
    ``min_count`` at least. Cut in two parts that occur ``l`` and ``r`` times among
    ``n`` words, it scores 1000 * a * n / (l * r), rounded down; the cut with the
    lowest score counts, of equal ones the first. A phrase inside a longer one with
    ``covered_percent`` of its occurrences is left out.

    ``docs`` needs ``lang`` and ``text``; other columns are ignored. Only A-Z are
    lower-cased. A null ``lang`` is ``und``, a null text is empty, repeated rows
    count again, texts may have any length, and an empty table gives no rows.
    """
    counts = written(phrase_counts(docs, max_words, min_count), "phrases")
    totals = written(counts.where("size = 0").select("lang", F.col("n").alias("total")), "totals")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    k = F.col("k")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
                   .select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), k).alias("head"),
                           part(k + 1, F.col("size") - k).alias("tail")))
    of = lambda name, count: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(of("head", "l"), ["lang", "head"]).join(of("tail", "r"), ["lang", "tail"]).join(totals, "lang")
                  .withColumn("score", _floor(exact("a") * exact("total") * 1000, exact("l") * exact("r"))))
    best = (scored.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
                  .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))

    # Whatever surrounds a phrase is at most as common as the phrase with one more word.
    inner = F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1)))
    around = (phrases.where("size > 2").select("lang", inner.alias("phrase"), "n")
                     .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    kept = best.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered_percent))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    first_in = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    parts = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    return (parts.withColumn("rank", first_in("lang", "part")).where(F.col("rank") <= top)
                 .withColumn("rank", first_in("lang").cast("long")).where(F.col("rank") <= top)
                 .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _floor(dividend: Column, divisor: Column) -> Column:
    """The whole part of a quotient of whole decimals, as a long."""
    return F.call_function("div", dividend, divisor)


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read_table(spark, root, "documents"))
