"""How the filters of a corpus interact: what each one removes, in every order.

For any set of filters, the documents that it removes are those which fail one of
them. From these counts alone follows what each filter removes at each step of each
order, because a step removes the difference between two such sets. So the texts are
read once, each document becomes a mask of the filters that it fails, and equal masks
are counted before anything else.

A filter's Shapley value, its share of all removals averaged over the orders, is a
difference of potentials: that of all filters less that of all others. The potential
of a set follows from those of the sets with one filter less.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.sources.scratch import fresh_dir


def potentials(removed: Sequence[int], scale: int) -> list[int]:
    """The potential of every set of filters, times ``scale``, from how much each set removes.

    Sets are bit masks. With a ``scale`` of n! for n filters, every value is a whole number.
    """
    out = [0] * len(removed)
    for group in range(1, len(removed)):
        smaller = [out[group ^ 1 << i] for i in range(group.bit_length()) if group >> i & 1]
        out[group] = (scale * removed[group] + sum(smaller)) // len(smaller)
    return out


def _removed(masks: Sequence[int], counts: Sequence[int], n: int) -> list[int]:
    """How many documents fail at least one filter of each set."""
    return [sum(c for m, c in zip(masks, counts) if m & group) for group in range(1 << n)]


def _orders(filters: Sequence[str], lost: Sequence[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    n, everything = len(filters), (1 << len(filters)) - 1

    def orders(counts: pd.DataFrame) -> pd.DataFrame:
        masks, total = counts["mask"].tolist(), int(counts["n"].sum())
        gone = _removed(masks, counts["n"].tolist(), n)
        gone_of = [_removed(masks, counts[name].tolist(), n) for name in lost]
        potential = potentials(gone, factorial(n))
        rows = []
        for order in permutations(range(n)):
            before = 0
            for step, i in enumerate(order, 1):
                after, others = before | 1 << i, everything ^ 1 << i
                here = gone[after] - gone[before]
                rows.append((
                    counts["part"].iloc[0], "".join(filters[j] for j in order), step, total - gone[after], here,
                    gone[1 << i] - here, gone[everything] - gone[others], *[g[after] - g[before] for g in gone_of],
                    potential[everything] - potential[others],
                ))
                before = after
        return pd.DataFrame(rows)

    return orders


def filter_interactions(flagged: DataFrame, filters: Sequence[str], lost: Mapping[str, str] | None = None) -> DataFrame:
    """A row for each ``part``, order of the filters and step in that order.

    ``flagged`` has a row per document: its ``part``, a boolean column per name in
    ``filters`` that says whether it fails there, and boolean columns that mark documents
    one would rather keep or lose; ``lost`` maps those to the names of their counts. A null
    flag counts as false, a null part as an empty one.

    A step's filter is at its place in ``filter_order``. ``kept`` counts what is left after it,
    ``removed`` what it removes there, ``redundant`` what fails it but was gone before,
    ``unique_fails`` what no other filter removes, and ``shapley`` is the sum of ``removed``
    over all orders. The number of orders grows fast: use six filters at most.
    """
    lost = dict(lost or {})
    names = list(lost.values())
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    counts = flagged.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c)).alias(name) for c, name in lost.items()]
    )
    numbers = ["kept", "removed", "redundant", "unique_fails", *names, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in numbers)
    return counts.groupBy("part").applyInPandas(_orders(filters, names), schema)


def flag_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, five filters and two labels for each row of ``documents`` (``doc_id, text, source``).

    A: under 50 words. B: under 65 percent of the words are distinct. C: over 5 percent of the
    characters are capitals A-Z. D: one of ``#$%&*|`` occurs. E: a smaller ``doc_id`` has the
    same text. A null text is an empty one; a row without ``doc_id`` is no copy and has no labels.
    ``good`` and ``toxic`` say whether a row of ``labels`` marks the document so.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    read = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.inline(sizes),
        (F.regexp_count("text", F.lit("[A-Z]")) * F.lit(100).cast("long") > 5 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    folder = fresh_dir(spark, "filter-audit")
    read.select("doc_id", "part", "digest", (F.col("n") < 50).alias("A"), (100 * F.col("distinct") < 65 * F.col("n")).alias("B"), "C", "D").write.parquet(folder)
    stored = spark.read.parquet(folder)
    # A text with very many copies is reduced to its first document before the shuffle, and joined by id.
    first = stored.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return stored.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", "A", "B", "C", "D", copy.alias("E"), "good", "toxic"
    )
