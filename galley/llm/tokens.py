"""Token ids of whole texts.

The vocabulary's tokenizer drops white space and splits what is left into runs of
letters, single digits and runs of other characters. Texts are cut in the same
way here, and each different part is encoded once per worker, however often the
corpus repeats it. Words with characters that need the tokenizer's own rules are
left whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from galley.llm import text as tx

VOCABULARY = "word_bpe_49k.json"
# Tables hold ids in two bytes; the vocabulary has 49,408.
ID = np.dtype("<u2")
N_IDS = 49_408
END_ID = 1
# Parts remembered by a worker before it starts anew; bounds its memory.
MAX_REMEMBERED = 400_000


def vocabulary_file(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


# Kinds of bytes in words: letters, digits, other characters, and those that
# leave a word whole: apostrophes, "<" (which begins special tokens), control
# characters, and first bytes of all but the characters U+00C0 to U+00FF.
LETTER, DIGIT, OTHER, WHOLE = 1, 2, 3, 4
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[*range(0x20), ord("'"), ord("<"), 0x7F, *range(0xC0, 0x100)]] = WHOLE
KINDS[[*b"abcdefghijklmnopqrstuvwxyz", 0xC3, *range(0x80, 0xC0)]] = LETTER
KINDS[list(b"0123456789")] = DIGIT
PART = re.compile(r"""[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+""")
# Bytes that the vocabulary writes as characters from U+0100 on, in this order.
SHIFTED = {byte: 256 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, tx.Spans]:
    """Lower-case bytes, flags of those in words, and the parts to encode."""
    data, inside = tx.LOWER[data], ~tx.SPACES[data]
    words = tx.runs(inside, bounds)
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = data[accented]
    signs = accented[(second == 0x97) | (second == 0xB7)]  # multiplication and division
    data[accented[(second < 0x9F) & (second != 0x97)]] += 0x20

    kinds = KINDS[data]
    kinds[signs] = WHOLE
    whole = np.zeros(len(words), dtype=bool)
    whole[np.searchsorted(words.starts, np.flatnonzero(inside & (kinds == WHOLE)), side="right") - 1] = True
    kinds[inside] = np.where(np.repeat(whole, words.ends - words.starts), WHOLE, kinds[inside])
    begins = inside.copy()
    begins[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    begins[words.starts] = True
    starts = np.flatnonzero(begins)
    # A part ends where the next one or the white space after its word begins.
    ends = np.append(starts[1:], len(data))
    ends = np.minimum(ends, words.ends[np.searchsorted(words.starts, starts, side="right") - 1])
    return data, inside, tx.Spans(starts, ends, np.searchsorted(starts, bounds))


class WordEncoder:
    """Encodes columns of texts, remembering the ids of parts it has seen."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, list[int]] = {}

    def ids_of(self, part: str) -> list[int]:
        if not PART.fullmatch(part):
            return self.tokenizer.encode(part, add_special_tokens=False).ids
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(SHIFTED)
        return [token.id for token in self.tokenizer.model.tokenize(part)]

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by ``end_id``, and each
        text's bounds. A null text has no ids but the end."""
        data, bounds = tx.column_bytes(texts)
        data, inside, spans = parts(data, bounds)
        coded = tx.strings(data, inside, spans).dictionary_encode()
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        pieces = []
        for part in coded.dictionary.to_pylist():
            if (ids := self.known.get(part)) is None:
                ids = self.known[part] = self.ids_of(part)
            pieces.append(ids)
        pieces.append([end_id])
        # The end is one more part after those of each text.
        codes = np.insert(coded.indices.to_numpy(), spans.first[1:], len(pieces) - 1)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        flat = np.fromiter(chain.from_iterable(pieces), ID, sizes.sum())
        ids = flat[np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], lengths)]
        return ids, ends[spans.first + np.arange(len(bounds))]


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)


def token_table(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each document: its token ids and the end id,
    each as two little-endian bytes."""
    return docs.select("doc_id", "text").mapInArrow(_encode(path), "doc_id long, ids binary")


def _encode(path: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in tx.chunks(batches):
            ids, bounds = encoder(path).encode(chunk.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": chunk.column("doc_id"), "ids": binary_rows(ids, bounds)})
    return run


def ids_in(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column in a row, and each row's bounds."""
    data, bounds = tx.column_bytes(column)
    return data.view(ID), bounds // ID.itemsize


def binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Slices of an array as the rows of a binary column."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1,
                                       [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
