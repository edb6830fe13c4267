from collections import Counter

from galley.llm.quality import quality_report

from .rows import PROSE, documents, empty, words


def test_counts_equal_a_plain_count(spark):
    docs = documents(spark, ["a b # | $\nsame line\nsame line\n\n\nsame line"])
    texts = [r.text for r in docs.orderBy("doc_id", "text").collect()]
    got = quality_report(docs).orderBy("doc_id", "n_words", "word_chars").collect()
    assert len(got) == len(texts)
    want = []
    for text in texts:
        found, text = words(text), text or ""
        windows = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
        inside = {j for i in range(len(found) - 7) if windows[tuple(found[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        want.append((len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
                     len(lines) - len(set(lines)), len(inside)))
    assert sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == sorted(want)


def test_repetition_is_rejected_and_prose_is_kept(spark):
    footer = "\n".join([PROSE, *(f"line {i} says that {i * 7} birds flew over {i * 3} hills" for i in range(12)), PROSE])
    loops = " ".join(f"{w} " * 6 for w in PROSE.split())
    docs = spark.createDataFrame([(1, PROSE), (2, footer), (3, loops), (4, "too short")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality_report(docs).collect()}
    assert kept == {1: True, 2: True, 3: False, 4: False}


def test_empty_table(spark):
    assert quality_report(empty(spark)).collect() == []
