"""Find credentials in texts, and link their parts.

Some strings are credentials by themselves: assigned passwords and tokens, access
identifiers, long hexadecimal keys. Others are weak candidates: a bare string of
40 characters may be the secret that belongs to an access identifier, and an
address may be where a credential is used. An interval join reports these only
when a complementary part begins within the same scope.

All steps are built-in column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uriage.sources.scratch import fresh_dir

#: Kind, pattern, the group whose length counts, and the least length. The order settles ties.
ASSIGN = ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12)
ACCESS = ("access", r"AKIA[A-Z0-9]+", 0, 18)
HEX = ("hex", r"[0-9a-f]{16,}", 0, 16)
KEY = ("key", r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40)
ENDPOINT = ("endpoint", r"""[a-z]+://[^\x20\x09-\x0D"'<>]+""", 0, 8)
KINDS = [k[0] for k in (ASSIGN, ACCESS, HEX, KEY, ENDPOINT)]
#: The parts that complement a weak candidate.
COMPLEMENTS = {"key": ["access"], "endpoint": ["access", "assign"]}
SCOPE = 300  # characters on either side of a part
CELL = 1000
SPAN = "struct<start:int,rank:int,end:int,kind:string>"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """The places of all matches, in characters with the end exclusive, whose group is long enough.

    The text between matches and the matches themselves are as long as the text, so
    their lengths add up to the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), found.alias("found"), value.alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["between"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        more = F.when(F.length(part["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), more.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(none)


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, base, linked`` for every row: arrays of ``(start, rank, end, kind)`` in order.

    ``base`` has the credentials that stand by themselves, ``linked`` the weak candidates
    that begin within ``SCOPE`` characters of a complementary part and overlap no base
    credential. Matches of one kind don't overlap; those of different kinds may. A null
    text is empty. Each row is judged by itself, also where ids repeat or are null.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    base = documents.select("doc_id", F.monotonically_increasing_id().alias("_row"), text.alias("text"))
    base = base.withColumn("base", F.array_sort(F.concat(*[spans(F.col("text"), *k) for k in (ASSIGN, ACCESS, HEX)])))
    strong = F.exists("base", lambda s: s["kind"] != "hex")
    weak = F.when(strong, F.concat(*[spans(F.col("text"), *k) for k in (KEY, ENDPOINT)])).otherwise(F.array().cast(f"array<{SPAN}>"))
    folder = fresh_dir(spark, "secrets")
    base.select("doc_id", "_row", "base", weak.alias("weak")).write.parquet(folder)
    found = spark.read.parquet(folder)

    alone = F.filter("weak", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    candidates = found.filter(F.size("weak") > 0).select("_row", F.explode(alone).alias("weak"))
    candidates = candidates.withColumn("_cell", F.floor(F.col("weak.start") / CELL))
    cells = F.sequence(F.floor((F.col("part.start") - SCOPE) / CELL), F.floor((F.col("part.end") + SCOPE) / CELL))
    parts = (
        found.filter(F.size("weak") > 0).select(F.col("_row").alias("_of"), F.explode("base").alias("part"))
        .select("_of", "part", F.explode(cells).alias("_in"))
    )
    fits = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        fits |= (F.col("weak.kind") == kind) & F.col("part.kind").isin(others)
    near = F.col("weak.start").between(F.col("part.start") - SCOPE, F.col("part.end") + SCOPE)
    same = (F.col("_row") == F.col("_of")) & (F.col("_cell") == F.col("_in"))
    linked = candidates.join(parts, same & near & fits, "left_semi").groupBy("_row").agg(F.array_sort(F.collect_list("weak")).alias("linked"))
    return found.join(linked, "_row", "left").select(
        "doc_id", "base", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked")
    )


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
