import random
import re
from collections import Counter

from pyspark.sql import functions as F

from galley.llm.collocations import _floor, collocations

from .rows import LOWER, documents, empty


def plain(rows, min_count, covered_percent=100, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    common = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    around = {}
    for (lang, words), a in common.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = lang, words[i:i + size]
                around[inner] = max(a, around.get(inner, 0))
    found = {}
    for (lang, words), a in common.items():
        if 100 * around.get((lang, words), 0) >= covered_percent * a:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    for lang, phrases in found.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


def texts(seed=0, n=300):
    draw = random.Random(seed)
    phrases = ["New  York City", "a b a b a b", "é\x01é zz\ttop", "stop. Go on!\nthen", "in the", "one two three four five six"]
    return [(draw.choice(["en", "de", None]), draw.choice([" ", ", "]).join(
        draw.choice([*phrases, *"abcdefgh"]) for _ in range(draw.randint(0, 60)))) for _ in range(n)]


def test_equals_a_plain_count(spark):
    rows = [*texts(), ("en", None), ("en", ""), ("en", " .;"), ("de", "a " * 20_000), ("de", " ".join("abcab" * 9_000))]
    rows += [("en", "The same text, again and again in all of these places, as if somebody had copied it.")] * 40
    docs = spark.createDataFrame([(*row, 0) for row in rows], "lang string, text string, rank int")
    for options in ({"min_count": 7}, {"min_count": 7, "covered_percent": 60, "top": 50}):
        assert sorted(map(tuple, collocations(docs, **options).collect())) == sorted(plain(rows, **options))


def test_scores_stay_exact_beyond_64_bits(spark):
    a, n, l, r = 2**55 + 1, 2**57 + 3, 2**56 - 1, 2**56 - 5
    row = spark.range(1).selectExpr(*[f"cast({v} as decimal(19,0)) {name}" for name, v in dict(a=a, n=n, l=l, r=r).items()])
    got = row.select(_floor(F.col("a") * F.col("n") * 1000, F.col("l") * F.col("r"))).first()[0]
    assert got == 1000 * a * n // (l * r)


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark).selectExpr("cast(null as string) lang", "text", "kept")
    rows = [(None, r.text) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs, min_count=4).collect())) == sorted(plain(rows, 4))
    assert collocations(empty(spark).selectExpr("text lang", "text")).collect() == []
