"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galley.session import CACHED_PLAN_CONF, scoped_conf

# Rounds between lineage cuts of the iterative label propagation.
CHECKPOINT_EVERY = 4


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000,
                         checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst``.
    Minimum-label propagation: each round every vertex takes the smallest
    label among itself and its neighbours, until no label changes. Each
    round is one join and one grouped aggregate. The edges and the starting
    labels are checkpointed once (to the shared checkpoint folder), labels
    are kept between rounds and their lineage is cut every few rounds.
    """
    with scoped_conf(vertices.sparkSession, CACHED_PLAN_CONF):
        return _propagate(vertices, edges, max_rounds, checkpoint_every)


def _propagate(vertices: DataFrame, edges: DataFrame, max_rounds: int,
               checkpoint_every: int) -> DataFrame:
    both = (edges.select("src", "dst")
                 .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                 .where(F.col("src") != F.col("dst")).distinct()).checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    for round_ in range(1, max_rounds + 1):
        offered = (both.join(labels.withColumnRenamed("id", "src"), "src")
                       .select(F.col("dst").alias("id"), "label"))
        updated = (labels.unionByName(offered).groupBy("id")
                         .agg(F.min("label").alias("label")))
        updated = updated.checkpoint() if round_ % checkpoint_every == 0 else updated.persist()
        changed = (updated.join(labels.withColumnRenamed("label", "_old"), "id")
                          .where(F.col("label") != F.col("_old")).limit(1).count())
        labels.unpersist()
        labels = updated
        if changed == 0:
            return labels
    raise RuntimeError("label propagation did not converge")
