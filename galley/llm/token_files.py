"""Compressed files of token ids that many tasks can decode at once.

A range asymmetric numeral system codes each id in about as many bits as its
frequency in the corpus asks for. All files share one frequency table. A file is
a row of blocks that hold whole documents and decode on their own. Within a
block, ids are dealt to interleaved lanes, each with its own coder state, so that
numpy codes one id of every lane in one step.

Beside the files, their folder holds the table of counts that the frequencies come
from and the index of blocks, so that the folder alone is enough to decode them.

A block is a header (``HEADER``), the documents' ids and lengths, the lanes' final
states, and the coded words.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galley.llm import text as tx
from galley.llm.files import create, read_range
from galley.llm.storage import written
from galley.llm.tokens import ID, N_IDS, ids_in, token_table, vocabulary_file
from galley.session import new_run_dir
from galley.sources.tables import read_table

# Frequencies add up to this power of two.
SCALE = 20
# States stay at or above this; one word of 32 bits is moved out or in at a time.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
MAX_LANES = 4096
# Ids that a lane codes at least, so that its state weighs little.
LANE_IDS = 256
# Blocks that a reading task decodes.
TASK_BLOCKS = 8
# Magic, documents, ids, lanes, words, and the ids' checksum.
HEADER = struct.Struct("<4sIQIQI")
MAGIC = b"TOK1"

INDEX = "file string, part long, at long, size long, first long, n_ids long"
DOCUMENTS = "part long, doc_id long, start long, n_tokens long, ids_crc32 long"


class Coder:
    """Codes ids by a table of counts; ids that never occurred can be coded too."""

    def __init__(self, counts: np.ndarray):
        spare = (1 << SCALE) - len(counts)
        shares = 1 + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
        shares[np.argmax(shares)] += (1 << SCALE) - shares.sum()
        self.shares = shares.astype(np.uint64)
        self.below = np.cumsum(self.shares) - self.shares
        self.ids = np.repeat(np.arange(len(counts), dtype=ID), shares)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lanes' final states and the words moved out, in decoding order."""
        lanes = int(np.clip(len(ids) // LANE_IDS, 1, MAX_LANES))
        steps = -(-len(ids) // lanes)
        rows = np.full(steps * lanes, np.argmax(self.shares), ID)
        rows[:len(ids)] = ids
        states, moved = np.full(lanes, LOWEST), []
        for row in rows.reshape(steps, lanes)[::-1]:
            share = self.shares[row]
            full = states >= share << np.uint64(63 - SCALE)
            moved.append(states[full].astype("<u4"))
            states[full] >>= WORD
            whole, rest = np.divmod(states, share)
            states = (whole << np.uint64(SCALE)) + rest + self.below[row]
        return states, np.concatenate([*moved[::-1], np.zeros(0, "<u4")])

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        states, lanes, at = states.copy(), len(states), 0
        rows = np.empty((-(-n // lanes), lanes), ID)
        for row in rows:
            slots = states & np.uint64((1 << SCALE) - 1)
            row[:] = self.ids[slots]
            states = self.shares[row] * (states >> np.uint64(SCALE)) + slots - self.below[row]
            low = np.flatnonzero(states < LOWEST)
            states[low] = states[low] << WORD | words[at:at + len(low)]
            at += len(low)
        return rows.reshape(-1)[:n]

    def block(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> bytes:
        states, words = self.encode(ids)
        header = HEADER.pack(MAGIC, len(doc_ids), len(ids), len(states), len(words), zlib.crc32(ids.tobytes()))
        return b"".join([header, doc_ids.astype("<i8").tobytes(), lengths.astype("<u8").tobytes(),
                         states.astype("<u8").tobytes(), words.tobytes()])

    def read_block(self, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document ids, token ids and lengths; a damaged block raises."""
        magic, n_docs, n, lanes, n_words, checksum = HEADER.unpack_from(block)
        if magic != MAGIC:
            raise ValueError("not a block of token ids")
        parts, at = [], HEADER.size
        for kind, count in (("<i8", n_docs), ("<u8", n_docs), ("<u8", lanes), ("<u4", n_words)):
            parts.append(np.frombuffer(block, kind, count, at))
            at += parts[-1].nbytes
        ids = self.decode(parts[2], parts[3], n)
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError("damaged block of token ids")
        return parts[0], ids, parts[1].astype(np.int64)


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each ``id`` of the vocabulary occurs in the corpus, if at all."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_IDS, np.int64)
        for batch in tx.chunks(batches, "ids"):
            total += np.bincount(ids_in(batch.column("ids"))[0], minlength=N_IDS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def stored_coder(spark: SparkSession, folder: str) -> Coder:
    """The coder of the token files in ``folder``."""
    counts = np.zeros(N_IDS, np.int64)
    # At most one row per id of the vocabulary.
    for id_, n in spark.read.schema("id long, n long").parquet(f"{folder}/counts").collect():
        counts[id_] = n
    return Coder(counts)


def write_tokens(tokens: DataFrame, folder: str) -> None:
    """Write ``doc_id`` and ``ids`` to a new folder, in ascending order of ``doc_id``, null first.

    The index of checkpoints has one row per block: its ``file``, the file's
    number ``part``, the block's byte range, and the ids of its file before it.
    """
    id_counts(tokens).coalesce(1).write.parquet(f"{folder}/counts")
    coder = stored_coder(tokens.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, first, rows = TaskContext.get().partitionId(), 0, 0, []
        path, file = create(f"{folder}/blocks", f"part-{part:05d}")
        with file:
            for chunk in tx.chunks(batches, "ids"):
                ids, bounds = ids_in(chunk.column("ids"))
                doc_ids = chunk.column("doc_id").fill_null(NO_DOCUMENT).to_numpy(zero_copy_only=False)
                block = coder.block(doc_ids, ids, np.diff(bounds))
                file.write(block)
                rows.append((path.rpartition("/")[2], part, at, len(block), first, len(ids)))
                at, first = at + len(block), first + len(ids)
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip([f.split()[0] for f in INDEX.split(", ")], zip(*rows))))

    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")


# Stands for a missing document id in the files.
NO_DOCUMENT = -(1 << 63)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all blocks of a folder in parallel: per document its ``start`` among the ids of
    all documents, its number of ids, and their CRC-32 as unsigned 32-bit integers."""
    coder, index = stored_coder(spark, folder), spark.read.schema(INDEX).parquet(f"{folder}/index")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, ids, lengths = coder.read_block(read_range(f"{folder}/blocks/{row['file']}", row["at"], row["size"]))
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4").tobytes())
                checksums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(ends), row["part"]),
                    "doc_id": pa.array(doc_ids, mask=doc_ids == NO_DOCUMENT), "start": row["first"] + ends - lengths,
                    "n_tokens": lengths, "ids_crc32": pa.array(checksums, pa.int64())})

    # One row per file: few enough for a single running sum.
    files = index.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    blocks = index.repartition(1 + index.count() // TASK_BLOCKS)
    return (blocks.mapInArrow(read, DOCUMENTS).join(F.broadcast(files), "part")
                  .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write the token ids of all documents to files, and report each document as
    the files have it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts are just an end id. Repeated rows are written each; documents
    without id come first; an empty table gives no rows.
    """
    tokens = written(token_table(docs, vocabulary), "tokens", codec="zstd")
    folder = new_run_dir(docs.sparkSession, "token-files")
    write_tokens(tokens, folder)
    return read_tokens(docs.sparkSession, folder)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """The token files of the whole ``documents`` table, read back."""
    return token_file_report(read_table(spark, root, "documents"), vocabulary_file())
