"""Training sequences of related documents, packed almost without padding.

Documents are dealt into shards of lexically close ones. Each shard has a BM25
inverted index over its token ids. The document that opens a sequence is the
query, and its best unused neighbours fill the sequence. The one that no longer
fits is cut, and its rest opens the next sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import text as tx
from galley.llm.storage import written
from galley.llm.tokens import N_IDS, binary_rows, encoder, ids_in, vocabulary_file
from galley.sources.tables import read_table

SEQUENCE = 2048
# Token ids per shard: bounds the index that a task holds.
SHARD_IDS = 1 << 21
# Documents per shard, more or less: each one placed looks at all that are left.
SHARD_DOCUMENTS = 8192
# BM25's usual saturation and length normalisation.
K1, B = 1.2, 0.75
# Ids in more than one of so many documents have a row of weights for all
# documents in place of a posting list; that bounds the rows by the postings.
COMMON = 8

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def packed(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A piece
    holds ``length`` token ids (``ids``, unsigned 32-bit) of a document from
    ``start`` on, at ``offset`` of sequence ``sequence_id``. ``doc_tokens``
    counts the document's ids with its end id. All sequences are full but the
    last of each partition. A null or empty text is just an end id. Repeated
    rows are packed each; an empty table gives none.
    """
    tokens = docs.select("doc_id", "text").mapInArrow(_sketched(vocabulary), "doc_id long, ids binary, sketch long")
    near = written(tokens, "tokens", codec="zstd").repartitionByRange("sketch", "doc_id")
    return near.sortWithinPartitions("sketch", "doc_id").mapInArrow(_pack, PIECES)


def _sketched(vocabulary: str) -> Callable:
    # Two random orders of the vocabulary. Texts with much the same ids have the
    # same first id in each, so they sort next to each other.
    orders = [np.random.default_rng(seed).permutation(N_IDS).astype(np.int64) for seed in (1, 2)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            ids, bounds = encoder(vocabulary).encode(chunk.column("text"))
            first, second = (np.minimum.reduceat(order[ids], bounds[:-1]) for order in orders)
            yield pa.RecordBatch.from_pydict({"doc_id": chunk.column("doc_id"), "ids": binary_rows(ids, bounds),
                                              "sketch": first * N_IDS + second})
    return run


class Shard:
    """A BM25 index over documents of token ids."""

    def __init__(self, ids: np.ndarray, bounds: np.ndarray):
        self.lengths = np.diff(bounds)
        n = len(self.lengths)
        doc = np.repeat(np.arange(n), self.lengths)
        postings, counts = np.unique(ids.astype(np.int64) * n + doc, return_counts=True)
        term, self.posted = np.divmod(postings, n)
        self.term_bounds = np.searchsorted(term, np.arange(N_IDS + 1))
        found_in = np.diff(self.term_bounds)
        rarity = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        relative = self.lengths / self.lengths.mean()
        self.weights = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * relative[self.posted]))
        common = np.flatnonzero(found_in * COMMON > n)
        self.row = np.full(N_IDS, -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n), np.float32)
        dense = self.row[term] >= 0
        self.rows[self.row[term[dense]], self.posted[dense]] = self.weights[dense]
        self.terms = term[np.argsort(self.posted, kind="stable")]
        self.doc_bounds = np.concatenate(([0], np.cumsum(np.bincount(self.posted, minlength=n))))

    def scores(self, query: int) -> np.ndarray:
        """How well each document matches the different ids of document ``query``."""
        terms = self.terms[self.doc_bounds[query]:self.doc_bounds[query + 1]]
        row = self.row[terms]
        chosen = np.zeros(len(self.rows), np.float32)
        chosen[row[row >= 0]] = 1
        terms = terms[row < 0]
        starts = self.term_bounds[terms]
        sizes = self.term_bounds[terms + 1] - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return chosen @ self.rows + np.bincount(self.posted[at], self.weights[at], len(self.lengths))

    def order(self, filled: int) -> np.ndarray:
        """All documents in packing order, if the open sequence has ``filled`` ids."""
        unused = np.ones(len(self.lengths), dtype=bool)
        order, chosen, scores = [], 0, None
        while True:
            order.append(chosen)
            unused[chosen] = False
            filled += self.lengths[chosen]
            if len(order) == len(unused):
                return np.array(order)
            if scores is None or filled >= SEQUENCE:
                # This document's rest opens the next sequence: it is the new query.
                scores = self.scores(chosen)
                filled %= SEQUENCE
            chosen = int(np.argmax(np.where(unused, scores, -1)))


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token ids and bounds of successive shards."""
    held, size, documents = [], 0, 0
    for batch in tx.chunks(batches, "ids"):
        held.append(batch)
        size += batch.column("ids").nbytes // 2
        documents += batch.num_rows
        if size >= SHARD_IDS or documents >= SHARD_DOCUMENTS:
            yield _shard(held)
            held, size, documents = [], 0, 0
    if held:
        yield _shard(held)


def _shard(batches: list[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    return (table["doc_id"].combine_chunks(), *ids_in(table["ids"].combine_chunks()))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # The partition's sequences are one stream of ids, cut every SEQUENCE.
    first_sequence, at = TaskContext.get().partitionId() << 32, 0
    for doc_ids, ids, bounds in _shards(batches):
        order = Shard(ids, bounds).order(at % SEQUENCE)
        lengths = np.diff(bounds)[order]
        ends = at + np.cumsum(lengths)
        starts = ends - lengths
        n_pieces = (ends - 1) // SEQUENCE - starts // SEQUENCE + 1
        piece = np.repeat(np.arange(len(order)), n_pieces)
        number = np.arange(len(piece)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
        sequence = starts[piece] // SEQUENCE + number
        begin = np.maximum(starts[piece], sequence * SEQUENCE)
        length = np.minimum(ends[piece], (sequence + 1) * SEQUENCE) - begin
        stream = np.concatenate([ids[bounds[d]:bounds[d + 1]] for d in order]).astype("<u4")
        yield pa.RecordBatch.from_pydict({
            "doc_id": doc_ids.take(pa.array(order[piece])), "start": begin - starts[piece], "length": length,
            "ids": binary_rows(stream, np.append(begin, ends[-1]) - at), "doc_tokens": lengths[piece],
            "sequence_id": first_sequence + sequence, "offset": begin % SEQUENCE})
        at = int(ends[-1])


def digested(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The packing of the whole ``documents`` table, with checksums of the pieces."""
    return digested(packed(read_table(spark, root, "documents"), vocabulary_file()))
