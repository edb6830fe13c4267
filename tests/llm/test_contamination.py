import re

from galley.llm.contamination import contamination

from .rows import LOWER, PROSE, documents, empty


def plain(texts, items):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = {}
    for item_id, text in items:
        found = split(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i:i + size]), set()).add(item_id)
    for text in texts:
        found, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids |= windows[tuple(found[i:i + size])]
        yield len(found), len(hit), len(ids), bool(hit)


def test_equals_a_plain_search(spark):
    part = " ".join(PROSE.split()[3:16])
    items = [(1, PROSE), (1, PROSE), (2, "It was here: " + part + ", they say."), (3, "old mills"), (4, None), (5, "--"),
             (6, "words that no document has at all in any place whatsoever anywhere"), (7, "w5É w6é w7é")]
    docs = documents(spark, [f"Intro. {part}; the end", "mills old and new", part + " " + part]).where("doc_id is not null")
    got = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = list(plain([r.text for r in docs.collect()], items))
    assert sorted((r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got) == sorted(want)


def test_near_phrases_and_empty_tables(spark):
    item = spark.createDataFrame([(1, "zebra one two three four five six seven eight quagga")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zebra one two three and four five six seven eight quagga"), (2, "zebra")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.contaminated, r.n_near) for r in contamination(docs, item).collect()}
    assert got == {1: (False, 1), 2: (False, 0)}
    nothing = item.where("item_id < 0")
    assert [r.contaminated for r in contamination(docs, nothing).collect()] == [False, False]
    assert contamination(empty(spark), item).collect() == []
