"""Remove lines that stand earlier in the corpus, also with small changes.

This is an exact set-similarity join. A line's tokens are its words, ordered from
rare to common. Two lines of the needed similarity must share a token among the
first few of both, and where the first common one stands bounds how many can
follow; so only lines that pass these prefix, positional and length filters are
compared on their full sets.

Each set also carries a map of 64 bits that tells how many words two sets can't have in
common. It holds back nearly all unrelated pairs before any text is read.

Lines meet by each rare word. Words that many lines have would bring too many together.
But similar lines also share a second token if one more is looked at, so lines meet by a
frequent word only together with another, and there first with the earliest line.

Equal lines are settled first, by one grouping, so a line that stands in a third
of all documents is one line from then on. A line is then compared with its closest
candidate. Only lines which that doesn't remove are compared with the others.

How common a token is comes from counts over the whole corpus, held in an array
of fixed size; a shared entry makes a token look more common and changes no
result. The same goes for the bit map that holds back lines which no pair names.
All steps are built-in column functions, groupings and joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uriage.llm import text as T
from uriage.sources import scratch

COUNT_BITS = 18  # entries of the array of counts
RARE = 1022  # a word that occurs no more often brings lines together by itself: so many comparisons cost less than the pairs of words would
MAP_BITS = 18  # words of 64 bits in a bit map: 2 MB
HASH_BITS = 63 - COUNT_BITS  # of a token; the bits above hold how common it is


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _bit_map(hashes: DataFrame) -> Column:
    """A bit map of a column of 64-bit hashes, as an array of longs."""
    (name,) = hashes.columns
    bit = F.expr(f"shiftleft(1L, cast({name} & 63 as int))")
    words = hashes.groupBy(F.shiftrightunsigned(name, 64 - MAP_BITS).alias("at")).agg(F.bit_or(bit).alias("word"))
    all_words = hashes.sparkSession.range(0, 1 << MAP_BITS, 1, 8).join(words, F.col("id") == F.col("at"), "left")
    pairs = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return all_words.agg(pairs["word"]).scalar()


def _level(count: int) -> int:
    """A small number that grows with the count: two for each doubling."""
    return int(2 * math.log2(count + 1))


def _may_have(bits: Column, value: Column) -> Column:
    word = F.get(bits, F.shiftrightunsigned(value, 64 - MAP_BITS).cast("int"))
    return F.getbit(word, value.bitwiseAND(63).cast("int")) == 1


def _lines(documents: DataFrame) -> DataFrame:
    return documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _words(line: Column) -> Column:
    """The words of a line, in order and with repetitions, and an empty string for each space too many."""
    other = [F.contains(line, F.lit(c)) for c in "\t\v\f\r"]  # much faster than a pattern
    return F.split(F.when(reduce(or_, other), F.translate(line, "\t\v\f\r", "    ")).otherwise(line), " ")


def similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, line_no, source_id``: the lines that have an equal or similar line earlier on.

    Lines are similar if the Jaccard similarity of their sets of words is ``percent`` /
    100 or more; case counts. Earlier means in a document of a smaller ``doc_id`` or further up in the
    same one; ``source_id`` is the document of such a line. Lines count from 0. Those
    without words match nothing, and neither do lines of documents without an id.
    """
    folder = scratch.fresh_dir(documents.sparkSession, "lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return scratch.stored(df, f"{folder}/{name}")

    lines = _lines(documents)
    counted = lines.select(F.explode(_words(F.col("line"))).alias("word")).filter("word != ''").groupBy(
        F.shiftrightunsigned(F.xxhash64("word"), 64 - COUNT_BITS).cast("int").alias("at")
    ).count()
    levels = {r["at"]: _level(r["count"]) << HASH_BITS for r in counted.collect()}  # a row per entry
    common = F.split(F.lit(" ".join(str(levels.get(i, 0)) for i in range(1 << COUNT_BITS))), " ").cast("array<long>")  # folded into a constant
    frequent = _level(RARE + 1) << HASH_BITS  # tokens from here on

    def token(word: Column) -> Column:
        level = F.get(common, F.shiftrightunsigned(F.xxhash64(word), 64 - COUNT_BITS).cast("int"))
        return level.bitwiseOR(F.xxhash64(word).bitwiseAND((1 << HASH_BITS) - 1))

    def needed(n: Column) -> Column:
        """How many tokens a set of ``n`` has in common with any similar one, at least."""
        return F.ceil(n * percent / 100).cast("int")

    def odd_bits(tokens: Column) -> Column:
        """64 bits, each set if an odd number of tokens fall on it."""
        bit = lambda t: F.call_function("shiftleft", F.lit(1).cast("long"), t.bitwiseAND(63).cast("int"))
        return F.aggregate(tokens, F.lit(0).cast("long"), lambda bits, t: bits.bitwiseXOR(bit(t)))

    n, tokens = F.size("tokens"), F.col("tokens")
    alone = n * 100 < percent * (n + 1)  # of sets this small only equal ones are similar
    places = stored(
        lines.filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
        .select("doc_id", "line_no", F.sort_array(F.array_remove(F.array_distinct(F.transform(_words(F.col("line")), token)), token(F.lit("")))).alias("tokens"))
        .select(
            "doc_id", "line_no", F.xxhash64("tokens").alias("set_id"), n.alias("n"),
            odd_bits(tokens).alias("bits"),
            F.when(alone, F.array().cast("array<long>")).otherwise(F.slice(tokens, 1, n - needed(n) + 2)).alias("prefix"),
        ),
        "places",
    )

    def sets(having: Column) -> DataFrame:
        """The distinct sets among the places, each as the first line that has it."""
        facts = [F.first(c).alias(c) for c in ("n", "bits", "prefix")]
        found = places.filter(having).groupBy("set_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), *facts)
        return found.select("first.*", "n", "bits", "prefix")

    def earlier(a: str, b: str) -> Column:
        """Whether line ``b`` comes before line ``a``."""
        same = F.col(f"{b}.doc_id") == F.col(f"{a}.doc_id")
        return (F.col(f"{b}.doc_id") < F.col(f"{a}.doc_id")) | (same & (F.col(f"{b}.line_no") < F.col(f"{a}.line_no")))

    def unlike(a: str, b: str) -> Column:
        """How many tokens only one of two sets has, at least."""
        return F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))

    def fits(a: str, b: str) -> Column:
        """Length, positional and bit filter for two sets whose first common token this is."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        most = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
        return ((100 + percent) * most >= percent * (n + m)) & ((100 + percent) * (n + m - unlike(a, b)) >= 2 * percent * (n + m))

    def pair(a: str, b: str) -> list[Column]:
        ends = [F.struct(f"{x}.doc_id", f"{x}.line_no").alias(name) for x, name in ((a, "a"), (b, "b"))]
        return [*ends, (unlike(a, b) / (F.col(f"{a}.n") + F.col(f"{b}.n"))).alias("unlike")]

    # Rare tokens: so few lines have one that all of them can meet.
    rare = (
        sets(F.get("prefix", F.lit(0)) < frequent)
        .select("doc_id", "line_no", "n", "bits", F.posexplode("prefix").alias("at", "token"))
        .filter((F.col("token") < frequent) & (F.col("at") <= F.col("n") - needed(F.col("n"))))
    )
    met = rare.alias("me").join(rare.alias("other"), (F.col("me.token") == F.col("other.token")) & earlier("me", "other") & fits("me", "other"))
    by_rare = stored(met.select(*pair("me", "other")).distinct(), "by-rare")

    # Frequent ones: pairs of tokens, and first only the earliest line that has the pair.
    def keys(n: Column, prefix: Column) -> Column:
        """What a set meets others by, and how many of its tokens can't be in common before that."""
        def of(a: Column, i: Column) -> Column:
            alone = F.array(F.struct(a.alias("token"), i.alias("at")))
            pairs = F.transform(F.slice(prefix, i + 2, F.size(prefix)), lambda b, j: F.struct(F.xxhash64(a, b).alias("token"), (i + j).alias("at")))
            some = F.when(needed(n) < 2, F.concat(alone, pairs)).otherwise(pairs)
            return F.when(a < frequent, F.slice(some, 1, 0)).otherwise(some)

        return F.flatten(F.transform(F.slice(prefix, 1, n - needed(n) + 1), of))

    me = F.struct("doc_id", "line_no", "n", "bits", "at").alias("me")
    postings = stored(
        sets(F.element_at("prefix", F.when(F.size("prefix") > 0, -1)) >= frequent)
        .select("doc_id", "line_no", "n", "bits", F.inline(keys(F.col("n"), F.col("prefix")))).select("token", me),
        "postings",
    )
    hubs = postings.groupBy("token").agg(F.min("me").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = stored(postings.join(hubs.select("token", "hub"), "token"), "shared")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The later lines of the pairs that are similar as a whole, with the earliest document found."""
        pairs = stored(pairs.select("a", "b").distinct(), f"{name}-pairs")
        ends = pairs.select(F.col("a").alias("place")).union(pairs.select("b")).distinct()
        marked = _bit_map(ends.select(F.xxhash64("place.doc_id", "place.line_no").alias("h")))
        full = stored(
            lines.filter(_may_have(marked, F.xxhash64("doc_id", "line_no")))
            .select(F.struct("doc_id", "line_no").alias("place"), "line").join(ends, "place", "left_semi"),
            f"{name}-lines",
        )
        words = {end: F.array_remove(F.array_distinct(_words(F.col(f"line_{end}"))), "") for end in "ab"}
        for end in "ab":
            pairs = pairs.join(full.select(F.col("place").alias(end), F.col("line").alias(f"line_{end}")), end)
        compared = pairs.select("a", "b", *[w.alias(f"words_{end}") for end, w in words.items()])
        both = F.size(F.array_intersect("words_a", "words_b"))
        return stored(
            compared.filter((100 + percent) * both >= percent * (F.size("words_a") + F.size("words_b")))
            .groupBy("a").agg(F.min("b.doc_id").alias("source_id")),
            name,
        )

    # Most lines that have a similar one are settled by the most similar candidate; only the others meet them all.
    closest = by_rare.groupBy("a").agg(F.min(F.struct("unlike", "b")).alias("best")).select("a", "best.b")
    first_met = shared.filter(earlier("me", "hub") & fits("me", "hub")).select(*pair("me", "hub")).select("a", "b")
    settled = confirmed(closest.union(first_met), "settled")
    known = settled.select("a")
    rest = shared.select("token", "me", "hub", F.struct("me.doc_id", "me.line_no").alias("a")).filter(earlier("me", "hub")).join(known, "a", "left_anti")
    others = shared.select("token", F.col("me").alias("other"))
    by_frequent = rest.join(others, "token").filter(earlier("me", "other") & fits("me", "other")).select(*pair("me", "other"))
    tried = closest.union(first_met)
    left = by_rare.join(known, "a", "left_anti").select("a", "b").union(by_frequent.select("a", "b")).join(tried, ["a", "b"], "left_anti")
    near = settled.union(confirmed(left, "others"))

    firsts = places.groupBy("set_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    copies = places.select("set_id", "doc_id", "line_no").join(firsts, "set_id").filter(F.struct("doc_id", "line_no") != F.col("first"))
    return copies.select("doc_id", "line_no", F.col("first.doc_id").alias("source_id")).union(near.select("a.*", "source_id"))


def remove_similar_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with ``n_lines``, ``n_removed``, ``source_ids`` and ``kept_text``.

    Lines that ``similar_lines`` finds are taken out, all others stay as they are, blank
    ones too. ``source_ids`` lists the documents that have the removed lines earlier, in
    order. A null text has no lines and stays null; an empty one is one blank line.
    Rows that share a ``doc_id`` count as one text, and a row without an id stays whole.
    All rows and columns stay, except that columns of the four new names are replaced.
    """
    out = documents.drop("n_lines", "n_removed", "source_ids", "kept_text")
    found, gone = T.free_name("_id", out.columns), T.free_name("_gone", out.columns)
    removed = similar_lines(documents.select("doc_id", "text"), percent).groupBy(F.col("doc_id").alias(found)).agg(
        F.collect_set("line_no").alias(gone), F.array_sort(F.collect_set("source_id")).alias("source_ids")
    )
    joined = out.join(removed, F.col("doc_id").cast("long") == F.col(found), "left")
    lines = F.split("text", "\n")
    stays = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    kept = F.array_join(_let(lines, lambda x: _let(stays(x), lambda i: F.transform(i, lambda k: x[k]))), "\n")
    n_lines = F.coalesce(F.size(lines), F.lit(0)).cast("long")
    return joined.select(
        *[F.col(f"`{c}`") for c in out.columns],
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("source_ids", F.array().cast("array<long>")).alias("source_ids"),
        F.when(F.col(gone).isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
