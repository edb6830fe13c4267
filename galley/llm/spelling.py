"""Spelling variants: words one letter apart, grouped under their commonest form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. All beginnings of words form a trie, and so do all their endings read
backwards. A word is entered in a dictionary under pairs of node numbers: the
beginning and the ending around each place between its letters, and around each
letter left out. Near words are those that meet under a pair. Few words can: at
most one that has nothing between, and one for each letter of the alphabet.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.storage import written

# Everything but Latin letters, accented ones included, ends a word.
NO_LETTERS = r"[^A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
# A word's form is at least this many times as common as the word.
MIN_RATIO = 2


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters; A-Z are lower-cased."""
    ascii_only = F.length("text") == F.octet_length("text")
    lowered = F.when(ascii_only, F.lower("text")).otherwise(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    return docs.select("doc_id", F.explode(F.split(lowered, NO_LETTERS)).alias("word")).where("word != ''")


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for words that are long and common enough."""
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= min_count))


def node_pairs(words: DataFrame) -> DataFrame:
    """The dictionary: each word under all its pairs of a beginning and an ending.

    Nodes are numbered by the hash of their letters, so that tasks agree on them
    without sharing a trie. ``rest`` holds these letters and keeps pairs apart
    whose numbers are equal by chance. ``skipped`` tells whether a letter of the
    word lies between them. In a row of equal letters, leaving out any gives the
    same rest; ``first`` marks the first one, so that a neighbour is met once.
    """
    word, size = F.col("word"), F.length("word")
    place = F.explode(F.sequence(F.lit(0), 2 * size)).alias("place")
    at, skipped = F.floor(F.col("place") / 2).cast("int"), F.col("place") % 2
    placed = words.select("word", "n", place).select("word", "n", at.alias("at"), skipped.alias("skip"))
    around = placed.select(
        "word", "n", (F.col("skip") == 1).alias("skipped"), word.substr(F.lit(1), F.col("at")).alias("head"),
        word.substr(F.col("at") + F.col("skip") + 1, size).alias("tail"),
        word.substr(F.col("at") + 1, F.lit(1)).alias("letter"))
    return around.select("word", "n", "skipped", (~F.endswith("head", "letter") | (F.col("head") == "")).alias("first"),
                         F.xxhash64("head").alias("prefix_node"), F.xxhash64("tail").alias("suffix_node"),
                         F.concat("head", "tail").alias("rest"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, its number of near words ``n_near``, and the commonest of these as
    ``nearest`` with its count ``nearest_n``; ties go to the first in code-point
    order. Words without near words are left out. ``words`` has ``word``, each
    once, and ``n``.

    Members of a pair are never matched with each other: all that a member needs
    is how many others there are and which two come first.
    """
    ranked = F.struct((-F.col("n")).alias("order"), "word", "first")
    met = (node_pairs(words).groupBy("prefix_node", "suffix_node", "rest")
           .agg(F.array_sort(F.collect_list(F.when(F.col("skipped"), ranked))).alias("others"),
                F.max(F.when(~F.col("skipped"), ranked)).alias("whole"))
           .where(F.size("others") + F.col("whole").isNotNull().cast("int") > 1))
    longer = F.filter("others", lambda o: o["first"])
    found = lambda member, count, best: F.struct(member["word"].alias("word"), count.alias("near"), best.alias("best"))
    best_of = lambda o: F.struct(o["order"].alias("order"), o["word"].alias("word"))
    other = lambda o, i: best_of(F.get("others", F.when(i == 0, 1).otherwise(0)))
    to_whole = lambda o: o["first"] & F.col("whole").isNotNull()
    shorter_too = lambda o, i: F.array_min(F.array(
        F.when(F.size("others") > 1, other(o, i)), F.when(to_whole(o), best_of(F.col("whole")))))
    members = F.transform("others", lambda o, i: found(
        o, F.size("others") - 1 + to_whole(o).cast("int"), shorter_too(o, i)))
    whole = F.filter(F.array(found(F.col("whole"), F.size(longer), best_of(F.get(longer, F.lit(0))))),
                     lambda m: m["word"].isNotNull())
    return (met.select(F.explode(F.concat(members, whole)).alias("m")).where("m.near > 0")
               .groupBy(F.col("m.word").alias("word"))
               .agg(F.sum("m.near").alias("n_near"), F.min("m.best").alias("best"))
               .select("word", "n_near", F.col("best.word").alias("nearest"), (-F.col("best.order")).alias("nearest_n")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Rows
    without form are left out. Every round doubles the steps taken; a form is
    commoner than its word by a fixed ratio, so few rounds are needed."""
    steps = written(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = written(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
             min_ratio: int = MIN_RATIO) -> DataFrame:
    """One row per distinct word of ``words`` that has at least ``min_letters``
    letters and ``min_count`` occurrences ``n``.

    ``form`` is its commonest near word, if that is at least ``min_ratio`` times
    as common, and ``form_n`` that word's count; ``root`` is where forms lead in
    the end, the word itself if it has none. Null words and other columns are
    ignored; repeated rows count as occurrences; an empty table gives no rows.
    """
    counted = written(vocabulary(words, min_letters, min_count), "vocabulary")
    clear = F.col("nearest_n") >= min_ratio * F.col("n")
    found = written(counted.join(neighbours(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("nearest")).alias("form"), F.when(clear, F.col("nearest_n")).alias("form_n")), "variants")
    return found.join(roots(found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants in whole texts of any length; null texts have no words."""
    return variants(letter_runs(docs))
