import shutil
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from galley.llm.packing import SEQUENCE, digested, packed
from galley.llm.token_files import Coder, read_tokens, token_file_report, write_tokens
from galley.llm.tokens import N_IDS, encoder, token_table, vocabulary_file

from .rows import documents, empty


def plain_ids(text):
    ids = encoder(vocabulary_file()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text(st.characters(exclude_categories=["Cs"])) | st.text("aAéÉß×' <|>́'sTre12.\n"), max_size=5))
def test_ids_equal_those_of_whole_texts(texts):
    ids, bounds = encoder(vocabulary_file()).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [plain_ids(t).tolist() for t in texts]


def test_coder_round_trip():
    draw = np.random.default_rng(0)
    for n in (0, 1, 255, 70_000):
        ids = np.minimum(draw.geometric(0.01, n), N_IDS - 1).astype("<u2")
        coder = Coder(np.bincount(ids, minlength=N_IDS) if n != 255 else np.zeros(N_IDS))
        doc_ids, back, lengths = coder.read_block(coder.block(np.arange(1), ids, np.array([n])))
        assert (back == ids).all() and lengths.tolist() == [n]


def test_token_files_hold_all_documents_in_order(spark):
    docs = documents(spark)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    got = token_file_report(docs, vocabulary_file()).orderBy("start").collect()
    ids = [plain_ids(r.text) for r in rows]
    starts = np.cumsum([0, *map(len, ids)])
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got] == [
        (row.doc_id, start, len(i), zlib.crc32(i.tobytes())) for row, start, i in zip(rows, starts, ids)]
    assert token_file_report(empty(spark), vocabulary_file()).collect() == []


def test_token_files_can_be_read_where_they_are_copied_to(spark, scratch):
    docs = documents(spark)
    write_tokens(token_table(docs, vocabulary_file()), f"{scratch}/written")
    shutil.copytree(f"{scratch}/written", f"{scratch}/copied")
    (Path(scratch) / "written").rename(f"{scratch}/away")
    got = read_tokens(spark.newSession(), f"{scratch}/copied").collect()
    assert sorted(r.ids_crc32 for r in got) == sorted(zlib.crc32(plain_ids(r.text).tobytes()) for r in docs.collect())


def test_packing_places_every_id_once(spark):
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = digested(packed(docs, vocabulary_file())).collect()
    texts = {r.doc_id: plain_ids(r.text) for r in docs.collect()}
    for doc_id, ids in texts.items():
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= SEQUENCE and sum(n < SEQUENCE for n in ends.values()) <= 8
    assert packed(empty(spark), vocabulary_file()).collect() == []


def test_very_many_empty_texts_are_packed_in_seconds(spark):
    docs = spark.range(200_000).selectExpr("id doc_id", "cast(null as string) text").coalesce(1)
    began = time.monotonic()
    pieces = packed(docs, vocabulary_file())
    assert pieces.selectExpr("count(*)", "count(distinct doc_id)", "sum(length)", "count(distinct sequence_id, offset)").first() == (
        (200_000,) * 4)
    assert time.monotonic() - began < 90
