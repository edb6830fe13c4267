"""From raw documents to packed training sequences, one stage after another.

Each stage works on all documents that the one before it kept. Its result is
written to the shared folder and read again, so that a lost executor costs no
more than its own tasks. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galley.llm import contamination, packing, quality, secrets, simhash
from galley.llm.storage import written
from galley.llm.tokens import vocabulary_file
from galley.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of its own for each row as ``doc_id``, which may
    be missing or repeated, and the given one as ``given_id``. Numbers depend on how
    rows are dealt over tasks, so they are written once."""
    return written(docs.withColumns({"doc_id": F.monotonically_increasing_id(), "given_id": F.col("doc_id")}), "rows", "zstd")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The numbered rows that are not among the rejected, with their given ``doc_id``."""
    kept = rows.join(written(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti")
    return kept.select(*[F.col("given_id").alias("doc_id") if name == "doc_id" else name
                         for name in rows.columns if name != "given_id"])


def keep_readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    rows = _numbered(docs)
    return _without(rows, quality.quality_report(rows).where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest ``doc_id``."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows, shingle=3, max_bits=2).select("doc_id", "component_id")
    groups = written(groups.join(rows.select("doc_id", "given_id"), "doc_id"), "groups")
    # Rows without a given id come last.
    first = F.min(F.struct(F.col("given_id").isNull(), "given_id", "doc_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.doc_id")
    return _without(rows, groups.join(kept, "doc_id", "left_anti"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    rows = _numbered(docs)
    found = contamination.contamination(rows, read_table(spark, root, "benchmark"))
    return _without(rows, found.where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    masked = secrets.without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack related documents into training sequences of token ids."""
    return packing.packed(docs, vocabulary_file())


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
