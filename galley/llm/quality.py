"""Quality rules: documents that mostly repeat themselves are rejected.

A document's words are hashed in windows of several lengths with one rolling
hash. Characters inside windows that occur more than once, and inside lines
that repeat an earlier line, are measured against all of its characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from galley.llm import text as tx
from galley.sources.tables import read_table

# Numbers of words in the windows whose repeats are measured.
WINDOWS = (5, 7, 10)
# Largest share of a document's characters inside windows, or lines, that
# repeat an earlier one. A header that comes again as a footer stays below it.
MAX_SHARE = 0.20
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

SYMBOLS = tx.byte_table(*b"#*$%&|<>")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, window_share double, line_share double")


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition figures and the verdict ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    or empty text has no words and is rejected for its length. Repeated rows
    give repeated results; an empty table gives none. ``window_share`` is the
    largest share of characters inside repeats of earlier windows of one
    length, ``line_share`` that of repeated lines.
    """
    return docs.select("doc_id", "text").mapInArrow(_measure, SCHEMA)


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in tx.chunks(batches):
        figures = repetition(chunk.column("text"))
        yield pa.RecordBatch.from_pydict({"doc_id": chunk.column("doc_id"), **figures})


def repetition(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures of ``quality_report`` for a column of texts."""
    data, bounds = tx.column_bytes(texts)
    space = tx.SPACES[data]
    words = tx.runs(~space, bounds)
    coded = tx.strings(data, ~space, words).dictionary_encode()
    codes = coded.indices.to_numpy()
    chars = pc.utf8_length(coded.dictionary).to_numpy(zero_copy_only=False)[codes]
    n_words, doc = words.per_document(), words.documents()
    word_chars = np.bincount(doc, chars, len(texts)).astype(np.int64)

    window_share = np.zeros(len(texts))
    for length, starts in windows_seen_twice(codes, doc, {REPEAT_WINDOW, *WINDOWS}):
        if length == REPEAT_WINDOW:
            n_repeat = np.bincount(doc[_covered(starts.index, length, len(doc))], minlength=len(texts))
        if length in WINDOWS:
            later = _covered(starts.index[starts.duplicated()], length, len(doc))
            share = np.bincount(doc[later], chars[later], len(texts)) / np.maximum(word_chars, 1)
            window_share = np.maximum(window_share, share)

    n_dup_lines, line_share = repeated_lines(data, bounds, words)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": tx.count_in(SYMBOLS[data], bounds),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat, "base_failed": failed,
        "kept": ~failed & (window_share <= MAX_SHARE) & (line_share <= MAX_SHARE),
        "window_share": window_share, "line_share": line_share,
    }


def windows_seen_twice(codes: np.ndarray, doc: np.ndarray,
                       lengths: set[int]) -> Iterator[tuple[int, pd.Series]]:
    """For each length, the windows of words that occur at least twice in their
    document: their hashes, indexed by the number of their first word.

    ``codes`` are equal for equal words. The hash of n words is that of the
    first n - 1 times a constant plus the next word's value, so that each
    further length costs one step.
    """
    with np.errstate(over="ignore"):
        values = _scramble(codes.astype(np.uint64) + np.uint64(1))
        rolled = _scramble(doc.astype(np.uint64) + (np.uint64(1) << np.uint64(40)))
        for length in range(1, max(lengths) + 1):
            n = max(0, len(codes) - length + 1)
            rolled = rolled[:n] * MULTIPLIER + values[length - 1:]
            if length in lengths:
                whole = np.flatnonzero(doc[:n] == doc[length - 1:])
                hashes = pd.Series(rolled[whole], index=whole)
                yield length, hashes[hashes.duplicated(keep=False)]


def _covered(starts: pd.Index, length: int, n: int) -> np.ndarray:
    """Flags of the words inside the windows that begin at ``starts``."""
    flags = np.zeros(n, dtype=bool)
    for ahead in range(length):
        flags[starts.to_numpy(np.int64) + ahead] = True
    return flags


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread small integers over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def repeated_lines(data: np.ndarray, bounds: np.ndarray, words: tx.Spans) -> tuple[np.ndarray, np.ndarray]:
    """Per document: lines with a word that equal an earlier line, and the share
    of bytes of such lines."""
    inside = data != 10
    lines = tx.runs(inside, bounds)
    codes = tx.strings(data, inside, lines).dictionary_encode().indices.to_numpy()
    doc, sizes = lines.documents(), lines.ends - lines.starts
    wordy = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    again = wordy & pd.Series(doc * (len(codes) + 1) + codes).duplicated().to_numpy()
    n = len(bounds) - 1
    total = np.bincount(doc[wordy], sizes[wordy], n)
    return np.bincount(doc[again], minlength=n), np.bincount(doc[again], sizes[again], n) / np.maximum(total, 1)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality report of the whole ``documents`` table."""
    return quality_report(read_table(spark, root, "documents"))
