"""Connected components of graphs with hubs and long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.llm.storage import written


def smallest_members(links: DataFrame) -> DataFrame:
    """``member`` and ``root``, the smallest vertex of its component, for every
    vertex but the roots. ``links`` has ``src`` and ``dst``.

    Alternates two contractions until nothing changes: every vertex points its
    larger neighbours, then its smaller ones, to the smallest vertex it knows.
    Rounds grow with the logarithm of the longest chain. Neighbours are never
    gathered: each step is an aggregate joined back to the links.
    """
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src != dst")
    state = None
    while True:
        both = links.union(links.select("dst", "src"))
        large = (_towards_smallest(both).where("dst > src")
                                        .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        small = _towards_smallest(large.distinct())
        links = written(small.select(F.col("dst").alias("src"), F.col("least").alias("dst"))
                             .union(small.select("src", F.col("least").alias("dst")))
                             .where("src != dst").distinct(), "components")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("src").alias("member"), F.col("dst").alias("root"))
        state = found


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links with ``least``: the smallest of ``src`` and all its neighbours."""
    least = links.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
    return links.join(least, "src")
