"""Customer records that belong to one person, linked through a shared email.

Emails are normalised (outer ASCII and full-width spaces removed, letters
lower-cased). Each email group links its ids to the group's least id, a star
instead of every pair, so a group holding a third of all records yields one
edge per record. Connected components of these stars are the clusters, found in
rounds whose number grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.operators.components import connected_components

# Outer white space stripped from emails: ASCII white space and the full-width space U+3000.
OUTER_SPACE = r"^[\s\u3000]+|[\s\u3000]+$"


def normalised_email(c: str = "email"):
    return F.lower(F.regexp_replace(F.col(c), OUTER_SPACE, ""))


def email_edges(customers: DataFrame) -> DataFrame:
    """Edges ``(customer_id, hub)`` from each id to the least id sharing its normalised email."""
    keyed = customers.select("customer_id", normalised_email().alias("_email")).filter(
        F.col("_email").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct()
    hubs = keyed.groupBy("_email").agg(F.min("customer_id").alias("_hub"))
    star = keyed.join(hubs, "_email").filter(F.col("customer_id") != F.col("_hub"))
    return star.select("customer_id", F.col("_hub").alias("hub"))


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Per distinct customer id: ``cluster_id`` (least id of its component) and ``cluster_size``."""
    nodes = customers.select(F.col("customer_id").alias("node")).filter(F.col("node").isNotNull()).distinct()
    linked = connected_components(email_edges(customers))
    labels = nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    clustered = labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
    missing = customers.filter(F.col("customer_id").isNull()).select(
        F.col("customer_id"), F.col("customer_id").alias("cluster_id"), F.lit(1).cast("long").alias("cluster_size")
    ).distinct()
    return clustered.unionByName(missing)
