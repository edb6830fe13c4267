"""Near-duplicate documents by the bit distance of their SimHash fingerprints.

Two fingerprints at most ``max_bits`` apart have a common point at most half as
far from each. Every distinct fingerprint is therefore sent, in all its variants
within half the distance, to where equal variants meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import text as tx
from galley.llm.components import smallest_members
from galley.llm.storage import written
from galley.sources.tables import read_table

BITS = 64
SEED = 42


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a long) of each document.

    Letters A-Z are lower-cased, words joined by one space, and every run of
    ``shingle`` words hashed with XXH64. A bit is set if it is set in more than
    half of the hashes. A shorter document is hashed whole; one without words,
    null included, has fingerprint zero.
    """
    return docs.select("doc_id", "text").mapInArrow(_fingerprint(shingle), "doc_id long, fingerprint long")


def _fingerprint(shingle: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": chunk.column("doc_id"),
                "fingerprint": simhash(chunk.column("text"), shingle).view(np.int64)})
    return run


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    data, bounds = tx.column_bytes(texts)
    word = ~tx.SPACES[data]
    words = tx.runs(word, bounds)
    sizes = words.ends - words.starts
    ends = np.cumsum(sizes + 1) - 1
    joined = np.full(ends[-1] if len(ends) else 0, 32, np.uint8)
    joined[np.arange(sizes.sum()) + np.repeat(np.arange(len(words)), sizes)] = tx.LOWER[data[word]]

    n_words = words.per_document()
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), n_shingles)
    first = np.concatenate(([0], np.cumsum(n_shingles)))
    head = words.first[doc] + np.arange(len(doc)) - first[doc]
    tail = np.minimum(head + shingle, words.first[doc + 1]) - 1
    content, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(content[a:b], SEED) for a, b in
                          zip((ends - sizes)[head].tolist(), ends[tail].tolist())), np.uint64, len(doc))
    return majority(hashes, n_shingles)


def majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, the bits set in more than half of each."""
    result = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        for bit in range(BITS):
            flags = (hashes >> np.uint64(bit)) & np.uint64(1)
            more = 2 * np.add.reduceat(flags, starts).astype(np.int64) > counts[filled]
            result[filled] |= more.astype(np.uint64) << np.uint64(bit)
    return result


def ball(radius: int) -> list[tuple[int, int]]:
    """All patterns of at most ``radius`` set bits, as signed longs, with their number of bits."""
    patterns = [(sum(1 << b for b in bits), n) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [(p - (1 << BITS) if p >> (BITS - 1) else p, n) for p, n in patterns]


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``src``, ``dst`` of distinct fingerprints at most ``max_bits`` apart
    that connect whatever is connected by all such pairs.

    In a bucket of equal variants, all fingerprints are linked to the smallest
    of those within the smaller half of the distance, so a bucket gives fewer
    links than it has members. Each link is then verified.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = F.array(*[F.struct(F.lit(p).cast("long").alias("flip"), F.lit(n).alias("bits")) for p, n in ball(far)])
    variants = (prints.select("fingerprint", F.explode(flips).alias("v"))
                      .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("v.flip")).alias("variant"),
                              F.col("v.bits").alias("bits")))
    inner = F.when(F.col("bits") <= near, F.col("fingerprint"))
    buckets = (variants.groupBy("variant")
                       .agg(F.min(inner).alias("src"), F.collect_list("fingerprint").alias("members"))
                       .where((F.size("members") > 1) & F.col("src").isNotNull()))
    pairs = buckets.select("src", F.explode("members").alias("dst")).where("src != dst").distinct()
    return pairs.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of each document:
    the smallest id that is reachable over fingerprints at most ``max_bits`` apart.

    Equal fingerprints are one point, so copies cost nothing beyond the count.
    Documents without words share fingerprint zero. A row without id gets the
    group's smallest id, or null if no row of the group has one.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    points = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "points")
    groups = smallest_members(written(links(points, max_bits), "links"))
    points = (points.join(groups, points["fingerprint"] == groups["member"], "left")
                    .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")))
    ids = points.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = points.join(ids, "root").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
                  .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                          "component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
