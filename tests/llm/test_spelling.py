import re
from collections import Counter

from galley.llm.spelling import document_spellings, variants

from .rows import LOWER, documents, empty


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 5 and n >= 3}
    forms, found = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        forms[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
        found[word] = len(others)
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield word, forms[word], root, n, found[word], counts.get(forms[word])


def test_equals_a_comparison_of_all_words(spark):
    stems = ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "aabaa", "aabaaa", "letter", "leter", "lettér", "lettter", "better",
             "bitter", "bittern", "litter", "lether", "abcde", "abcdé", "abcdef", "bcdef", "xabcde", "×÷×÷×", "×÷×÷×a"]
    words = [w for i, w in enumerate(stems) for _ in range(2 + i * i % 23)]
    frame = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 2)], "word string, n int")
    assert sorted(map(tuple, variants(frame).collect())) == sorted(plain(words))


def test_whole_texts(spark):
    docs = documents(spark, ["Brücke BRÜCKE brücke Brücken " * 4, "Brücke stone2stone ston’e " * 3 + "stones stones stones"])
    words = [w.translate(LOWER) for r in docs.collect() for w in re.findall(r"[A-Za-zÀ-ÿ]+", r.text or "")]
    assert sorted(map(tuple, document_spellings(docs).collect())) == sorted(plain(words))


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = ["aaaaaaaa", "baaaaaaa", "bbaaaaaa", "bbbaaaaa", "bbbbaaaa", "bbbbbaaa", "bbbbbbaa"]
    frame = spark.createDataFrame([(w,) for i, w in enumerate(chain) for _ in range(3 * 2 ** i)], "word string")
    assert {r.root for r in variants(frame).collect()} == {chain[-1]}


def test_empty_table(spark):
    assert document_spellings(empty(spark)).collect() == []
