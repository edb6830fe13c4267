"""Log probabilities of documents under models learnt from the corpus itself.

The language model is a self-attention network over subword ids. Beside it stands
a plain count of words, as a base to compare with. Both learn only from documents
that are not held out.

Texts are encoded once, into chunks of a few megabytes. Word counts travel by
chunk, not by document: a chunk sends each of its different words once, and gets
back how often the corpus has it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import attention
from galley.llm import text as tx
from galley.llm.storage import written
from galley.llm.tokens import END_ID, ID, N_IDS, encoder, vocabulary_file
from galley.sources.tables import read_table

FOLDS, HELD_OUT = 7, 2
# The network sees every training document once, in one of so many rounds of training.
ROUNDS = 2
# Counted like a word at the end of every text; words have no spaces.
END = " "

CHUNKS = ("chunk long, doc_ids array<long>, folds array<long>, ids binary, id_bounds binary, codes binary, "
          "code_bounds binary, words array<long>, seen array<long>")
BASE = "chunk long, place long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double"


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Chunks of documents: their subword ids, and their words as numbers into the
    chunk's different ``words`` (hashes), with how often its training texts have each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in tx.chunks(batches):
            doc_ids = batch.column("doc_id")
            # The remainder by FOLDS sets texts aside; the rest of the checksum picks the round.
            folds = np.array([zlib.crc32(str(i).encode()) for i in doc_ids.to_pylist()], np.int64)
            ids, id_bounds = encoder(vocabulary).encode(batch.column("text"))
            data, bounds = tx.column_bytes(batch.column("text"))
            inside = ~tx.SPACES[data]
            spans = tx.runs(inside, bounds)
            coded = tx.strings(tx.LOWER[data], inside, spans).dictionary_encode()
            words = [*coded.dictionary.to_pylist(), END]
            codes = np.insert(coded.indices.to_numpy(), spans.first[1:], len(words) - 1).astype(np.uint32)
            code_bounds = spans.first + np.arange(len(bounds))
            learnt = np.repeat(folds % FOLDS != HELD_OUT, np.diff(code_bounds))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "chunk": [chunk], "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
                "folds": [folds], "ids": [ids.tobytes()],
                "id_bounds": [id_bounds.tobytes()], "codes": [codes.tobytes()],
                "code_bounds": [code_bounds.tobytes()], "words": [hashes],
                "seen": [np.bincount(codes[learnt], minlength=len(words))]})
            chunk += 1

    return written(docs.select("doc_id", "text").mapInArrow(run, CHUNKS), "encoded", codec="zstd")


def word_scores(chunks: DataFrame) -> DataFrame:
    """Per document its tokens (words and the end), those that training texts have,
    their number there in all, and the text's log10 probability by counts plus one."""
    words = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "seen")).alias("code", "w"))
    words = words.select("chunk", "code", F.col("w.words").alias("word"), F.col("w.seen").alias("seen"))
    counts = written(words.groupBy("word").agg(F.sum("seen").alias("n")).where("n > 0"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def score(known: pa.Table, texts: pa.Table) -> pa.Table:
        rows = []
        for text in texts.to_pylist():
            codes, bounds = np.frombuffer(text["codes"], np.uint32), np.frombuffer(text["code_bounds"], np.int64)
            n = np.zeros(int(codes.max(initial=0)) + 1)
            n[known["code"].to_numpy()] = known["n"].to_numpy()
            found, logs = (np.concatenate(([0], np.cumsum(x[codes]))) for x in (n > 0, np.log10(n + 1)))
            folds = np.array(text["folds"])
            size = len(folds)
            rows.append(pa.table({
                "chunk": np.full(size, text["chunk"]), "place": np.arange(size),
                "doc_id": pa.array(text["doc_ids"], pa.int64()), "held_out": folds % FOLDS == HELD_OUT,
                "n_tokens": np.diff(bounds), "n_known": np.diff(found[bounds]).astype(np.int64),
                "logs": np.diff(logs[bounds])}))
        return pa.concat_tables(rows)

    known = words.join(counts, "word").select(F.col("chunk").alias("of_chunk"), "code", "n")
    texts = chunks.select("chunk", "doc_ids", "folds", "codes", "code_bounds")
    scores = known.groupBy("of_chunk").cogroup(texts.groupBy("chunk")).applyInArrow(score, BASE)
    return scores.select(
        "chunk", "place", "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"))


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunk, folds, subword ids and bounds of each encoded chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in ("chunk", "folds", "ids", "id_bounds")}
            yield (row["chunk"].as_py(), row["folds"].values.to_numpy(), np.frombuffer(row["ids"].as_buffer(), ID),
                   np.frombuffer(row["id_bounds"].as_buffer(), np.int64))


def vocabulary_of(chunks: DataFrame) -> attention.Vocabulary:
    """The network's view of the ids, from their counts in all training texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_IDS, np.int64)
        for _, folds, ids, bounds in _texts(batches):
            total += np.bincount(ids[np.repeat(folds % FOLDS != HELD_OUT, np.diff(bounds))], minlength=N_IDS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": total[seen]})

    counts = np.zeros(N_IDS)
    for id_, n in _ids(chunks).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[id_] = n
    return attention.Vocabulary.of(counts)


def prior_of(chunks: DataFrame, words: attention.Vocabulary) -> attention.Prior:
    """What follows each id in all training texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(attention.SLOTS ** 2, np.int64)
        for _, folds, ids, bounds in _texts(batches):
            before = np.concatenate(([END_ID], ids[:-1]))
            before[bounds[:-1]] = END_ID
            pairs = words.slot[before].astype(np.int64) * attention.SLOTS + words.slot[ids]
            total += np.bincount(pairs[np.repeat(folds % FOLDS != HELD_OUT, np.diff(bounds))], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": seen, "n": total[seen]})

    counts = np.zeros((attention.SLOTS, attention.SLOTS), np.float32)
    # At most one row per pair of slots, however large the corpus.
    pairs = _ids(chunks).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts.reshape(-1)[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return attention.Prior.of(words, counts)


def _ids(chunks: DataFrame) -> DataFrame:
    return chunks.select("chunk", "folds", "ids", "id_bounds")


def trained(chunks: DataFrame, words: attention.Vocabulary, prior: attention.Prior) -> dict[str, np.ndarray]:
    """The network's weights. The rounds share out the training documents. In each,
    every task trains on those it has, and the results are averaged by their numbers of ids."""
    weights = attention.new_weights()
    for turn in range(ROUNDS):
        sums = _ids(chunks).mapInArrow(_trainer(weights, words, prior, turn), "i long, value double, n double")
        mean = sums.groupBy("i").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("value")).collect()
        if mean:
            flat = np.zeros(len(mean), np.float32)
            for i, value in mean:
                flat[i] = value
            parts = np.split(flat, np.cumsum([w.size for w in weights.values()])[:-1])
            weights = {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), parts)}
    return weights


def _trainer(weights: dict[str, np.ndarray], words: attention.Vocabulary, prior: attention.Prior, turn: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = weights, 0
        for _, folds, ids, bounds in _texts(batches):
            chosen = (folds % FOLDS != HELD_OUT) & (folds // FOLDS % ROUNDS == turn)
            lengths = np.diff(bounds)
            if chosen.any():
                own = attention.train(own, words, prior, ids[np.repeat(chosen, lengths)],
                                      np.concatenate(([0], np.cumsum(lengths[chosen]))), END_ID)
                n += int(lengths[chosen].sum())
        if n:
            flat = np.concatenate([w.reshape(-1) for w in own.values()]).astype(np.float64)
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat)), "value": flat,
                                              "n": np.full(len(flat), float(n))})
    return run


def network_scores(chunks: DataFrame, words: attention.Vocabulary, prior: attention.Prior,
                   weights: dict[str, np.ndarray]) -> DataFrame:
    """``score`` of each document by its ``chunk`` and ``place`` there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, ids, bounds in _texts(batches):
            scores = attention.log10_probabilities(weights, words, prior, ids, bounds, END_ID)
            yield pa.RecordBatch.from_pydict({"chunk": np.full(len(scores), chunk), "place": np.arange(len(scores)),
                                              "score": scores})
    return _ids(chunks).mapInArrow(run, "chunk long, place long, score double")


def scored(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document with its log10 probability by word counts
    (``base_score``) and by the network (``score``).

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is just an end. Repeated rows are scored each; an empty table
    gives none. Ids that no training text has still have a small probability.
    """
    chunks = encoded(docs, vocabulary)
    words = vocabulary_of(chunks)
    prior = prior_of(chunks, words)
    network = network_scores(chunks, words, prior, trained(chunks, words, prior))
    return word_scores(chunks).join(network, ["chunk", "place"]).drop("chunk", "place")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the whole ``documents`` table."""
    return scored(read_table(spark, root, "documents"), vocabulary_file())
