import numpy as np
import xxhash

from galley.llm.components import smallest_members
from galley.llm.simhash import links, near_duplicates

from .rows import LOWER, documents, empty, words


def plain_fingerprint(text):
    found = words((text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + 3]), 42) for i in range(max(1, len(found) - 2))] if found else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark):
    docs = documents(spark).where("doc_id is not null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert {i: f for i, (f, _) in got.items()} == {i: plain_fingerprint(t) for i, t in texts.items()}
    assert [got[i][1] for i in (0, 1, 2, 4, 5)] == [0, 0, 0, 4, 4]


def test_links_connect_all_that_are_close(spark):
    draw = np.random.default_rng(1)
    prints = {0, (1 << 63) - 1}
    for start in draw.integers(-(1 << 62), 1 << 62, 12).tolist():
        for _ in range(12):  # a walk, so that groups are chains as well as balls
            prints.add(start)
            start ^= 1 << int(draw.integers(0, 62))
            start ^= 1 << int(draw.integers(0, 62))
    prints = sorted(prints)
    for max_bits in (1, 2, 3):
        found = links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), max_bits)
        roots = {r.member: r.root for r in smallest_members(found).collect()}
        label = {p: p for p in prints}
        for _ in prints:
            label = {p: min(label[q] for q in prints if bin((p ^ q) & (1 << 64) - 1).count("1") <= max_bits)
                     for p in prints}
        assert {p: roots.get(p, p) for p in prints} == label


def test_rows_without_id_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "same words here"), (7, "same words here"), (None, "alone")],
                                 "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect()) == [
        ("7", "7"), ("None", "7"), ("None", "None")]
    assert near_duplicates(empty(spark)).collect() == []
