"""Connected components of a graph given as an edge table.

Two steps alternate until nothing changes. In the first every node hands the
least id of its neighbourhood to its larger neighbours, in the second to its
smaller ones and itself. Chains shrink by a factor each time, so a chain of a
million links takes some twenty rounds, not a million. Each round is a
partial aggregate and a join that adaptive execution can split at a hub, and
is written to the shared checkpoint folder, so a lost executor costs one round
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.sources.scratch import fresh_dir


def _store(edges: DataFrame, folder: str) -> tuple[DataFrame, tuple]:
    """The stored edges and a fingerprint of them as a set."""
    edges.write.parquet(folder)
    stored = edges.sparkSession.read.schema(edges.schema).parquet(folder)
    mark = stored.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
    return stored, tuple(mark)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that isn't the least of its component.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and nulls don't matter. The least node of each component, and nodes without
    an edge, are absent: their component is their own id.
    """
    a, b = edges.columns
    folder = fresh_dir(edges.sparkSession, "components")
    now, mark = _store(
        edges.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .distinct(),
        f"{folder}/0",
    )
    step = 0
    while mark[0]:
        step += 1
        both = now.unionByName(now.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        large = (
            both.filter(F.col("component") > F.col("node"))
            .join(least, "node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = (
            large.join(least, "node")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
            .unionByName(least.select("node", F.col("least").alias("component")))
            .filter(F.col("node") != F.col("component"))
            .distinct()
        )
        before = mark
        now, mark = _store(small, f"{folder}/{step}")
        if mark == before:
            break
    return now
