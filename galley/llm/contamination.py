"""Documents that contain passages of benchmark texts.

Works like a phrase search in a positional inverted index. The corpus positions
of each benchmark window's two rarest words are stored as postings. Shifted by
the words' places in the window, the two lists are intersected. What is left is
compared word by word. Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm.storage import written
from galley.sources.tables import read_table

WINDOW = 10
# How far two rare words may be off their distance in a benchmark text to count as near.
SLOP = 5
# What separates words, after lower-casing A-Z: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str | Column) -> Column:
    """The words of a text in order; none for null. Only A-Z are lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_phrases(items: DataFrame) -> DataFrame:
    """Distinct word sequences of the items, each with an id ``phrase``, its
    window length ``size`` and the ids of its items. Items without words have none."""
    phrases = (items.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
                    .groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids")))
    return phrases.select(F.monotonically_increasing_id().alias("phrase"), "words", "item_ids",
                          F.least(F.size("words"), F.lit(WINDOW)).alias("size"))


def term_counts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each word of the phrases occurs in the whole corpus."""
    terms = written(phrases.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    return docs.select(F.explode(words("text")).alias("term")).join(terms, "term").groupBy("term").count()


def anchors(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The two rarest words of each window of ``size`` words, with their places
    in the phrase. A window with a word that the corpus lacks cannot occur and
    has no anchors. Windows with the same anchors share a row."""
    places = phrases.select("phrase", "size", F.posexplode("words").alias("at", "term"))
    ranked = (places.join(counts, "term", "left")
                    .groupBy("phrase", "size")
                    .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("count", F.lit(0)).alias("count"),
                                                              "term"))).alias("places")))
    by_rarity = F.transform("places", lambda p: F.struct(p["count"].alias("count"), p["at"].alias("at"),
                                                         p["term"].alias("term")))
    window = F.transform(F.sequence(F.lit(1), F.size("places") - F.col("size") + 1),
                         lambda start: F.array_sort(F.slice(F.col("ranks"), start, F.col("size"))))
    rare = (ranked.withColumn("ranks", by_rarity).select("phrase", F.explode(window).alias("w"))
                  .where(F.col("w")[0]["count"] > 0))
    second = F.coalesce(F.get("w", F.lit(1)), F.get("w", F.lit(0)))
    return rare.select("phrase", F.col("w")[0]["term"].alias("term"), F.col("w")[0]["at"].alias("at"),
                       second["term"].alias("second_term"), second["at"].alias("second_at")).distinct()


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc_id`` and ``position`` of every occurrence of the terms."""
    return docs.select("doc_id", F.posexplode(words("text")).alias("position", "term")).join(terms, "term")


def matches(index: DataFrame, rare: DataFrame, slop: int = SLOP) -> DataFrame:
    """``doc_id``, ``phrase``, ``start`` and ``off``: where a phrase would begin
    by its rarest word, if its second rarest is at most ``slop`` words off its
    place. ``off`` is zero where both lists agree, as in every exact match."""
    first = index.join(rare, "term").select(
        "doc_id", "phrase", (F.col("position") - F.col("at")).alias("start"), F.col("second_term").alias("term"),
        (F.col("position") - F.col("at") + F.col("second_at")).alias("expected"))
    # Positions are compared within blocks wide enough that two or three cover the range.
    block = lambda position: F.floor(position / F.lit(slop + 1))
    first = first.withColumn("block", F.explode(F.sequence(block(F.col("expected") - slop),
                                                           block(F.col("expected") + slop))))
    second = index.select(F.col("doc_id").alias("id"), "term", "position", block(F.col("position")).alias("block"))
    same = (first["doc_id"].eqNullSafe(second["id"]) & (first["term"] == second["term"])
            & (first["block"] == second["block"]))
    return (first.join(second, same)
                 .select("doc_id", "phrase", "start", F.abs(F.col("position") - F.col("expected")).alias("off"))
                 .where(F.col("off") <= slop).distinct())


def contamination(docs: DataFrame, items: DataFrame, slop: int = SLOP) -> DataFrame:
    """One row per document with its words inside benchmark passages.

    A passage is any run of ten words of an item, or all words of a shorter one.
    ``n_hit`` counts the document's words inside passages, ``n_items`` the items
    these come from, ``items_sha256`` digests the sorted item ids, and
    ``n_near`` counts benchmark texts with two rare words near their places,
    exact matches included. ``docs`` needs ``doc_id`` and ``text``, ``items``
    needs ``item_id`` and ``text``; other columns are ignored. Null texts have no
    words. Items without id count as hits but are not listed. Repeated rows are
    reported each; an empty table of items leaves every document clean.
    """
    phrases = written(benchmark_phrases(items), "benchmark-phrases")
    rare = written(anchors(phrases, term_counts(docs, phrases)), "benchmark-anchors")
    terms = written(rare.select("term").union(rare.select("second_term")).distinct(), "benchmark-rare-terms")
    index = written(postings(docs, terms), "postings")
    found = matches(index, rare, slop).join(phrases, "phrase")
    by_document = found.groupBy(F.col("doc_id").alias("id")).agg(
        F.size(F.collect_set("phrase")).alias("n_near"),
        F.collect_list(F.when(F.col("off") == 0, F.struct("start", "words", "size", "item_ids"))).alias("places"))

    texts = docs.select("doc_id", "text").join(by_document, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    hits_in = lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.filter(F.transform("places", lambda p: F.struct(_matched_positions(found, p).alias("positions"),
                                                          p["item_ids"].alias("item_ids"))),
                 lambda hit: F.size(hit["positions"]) > 0).alias("hits"))
    hits = (texts.select("doc_id", "n_near", _once(words("text"), hits_in).alias("found"))
                 .select("doc_id", "n_near", "found.n_words", "found.hits"))
    listed = F.array_sort(F.array_distinct(F.flatten("hits.item_ids")))
    count = lambda column: F.coalesce(F.when(F.col("hits").isNotNull(), F.size(column)), F.lit(0)).cast("long")
    return hits.select("doc_id", "n_words",
                       count(F.array_distinct(F.flatten("hits.positions"))).alias("n_hit"),
                       count(listed).alias("n_items"),
                       F.sha2(F.coalesce(F.array_join(listed, ","), F.lit("")), 256).alias("items_sha256"),
                       (F.coalesce(F.size("hits"), F.lit(0)) > 0).alias("contaminated"),
                       F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))


def _matched_positions(document: Column, place: Column) -> Column:
    """Positions of the document's words inside windows that equal the phrase
    when it is laid at ``place.start``."""
    size, start = place["size"], place["start"]
    equal = F.transform(place["words"], lambda word, i: F.coalesce(F.get(document, start + i) == word, F.lit(False)))
    windows = _once(equal, lambda flags: F.filter(
        F.sequence(F.lit(0), F.size(flags) - size), lambda i: F.forall(F.slice(flags, i + 1, size), lambda same: same)))
    return F.flatten(F.transform(windows, lambda i: F.sequence(start + i, start + i + size - 1)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used in
    there. Spark would repeat a plain expression for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
