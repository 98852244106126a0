"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set is reduced to 192 minima, of which only the low
eight bits are kept and packed into a signature. Runs of five packed minima form
bands; documents that share a band are candidates. The share of equal lanes of
two signatures, counted on their xor and corrected for chance collisions,
estimates their similarity, and candidates that come close to the threshold are
confirmed on their full shingle sets.

Groups of copies may be huge, so pairs within a bucket are never listed. Equal
sets collapse to one representative. Every bucket first compares its members
with one hub; what is then linked is contracted, and only members of a bucket
that are still apart are compared with one another, block by block. A block returns no
more links than it has members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.llm import text as T
from uriage.operators.components import connected_components
from uriage.operators.joins import keyed_join
from uriage.sources.scratch import fresh_dir

LANES = 192  # minima kept in a signature, eight bits each
BANDS, ROWS = 24, 5  # a pair of similarity 0.85 shares no band once in a million times, one of 0.8 once in 12,000
MARGIN = 5.5  # standard deviations that an estimate may be too low; misses fewer links of 0.85 than the bands do
BLOCK = 1024  # members of a bucket compared at once
BLOCK_SHINGLES = 1 << 22  # and about how many shingles they have together
_MULTIPLIER = T._odd(np.random.default_rng(77), LANES).astype(np.uint32)
_LANE = np.uint64(0x0101010101010101)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The packed low bits of all minima, one row per non-empty set."""
    ends = np.cumsum([len(s) for s in sets])
    codes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty((len(sets), LANES), np.uint8)
    for i, m in enumerate(_MULTIPLIER):
        out[:, i] = np.minimum.reduceat(codes * m, starts) & np.uint32(0xFF)
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures (last axis), corrected for chance collisions."""
    x = a.view(np.uint64) ^ b.view(np.uint64)
    x |= x >> np.uint64(4)
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    equal = 1 - np.bitwise_count(x & _LANE).sum(axis=-1, dtype=np.int64) / LANES
    return (equal - 1 / 256) / (1 - 1 / 256)


def lowest_estimate(percent: int) -> float:
    """The estimate from which pairs are compared on their full sets, for links of ``percent`` / 100 or more."""
    return percent / 100 - MARGIN * (percent / 100 * (1 - percent / 100) / LANES) ** 0.5


def _lanes(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].reshape(-1, LANES)


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch):
                sets = T.shingle_sets(part.column("text"), width)
                full = [s for s in sets if len(s)]
                packed = iter(signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(packed).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "digest", "signature"],
                )

    return sign


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch):
                found = T.shingle_sets(part.column("text"), width)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                values = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "shingles"]
                )

    return sets


def _close(floor: float):
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                near = similarity(_lanes(b.column("signature")), _lanes(b.column("hub_signature"))) >= floor
                yield pa.RecordBatch.from_arrays([b.column("a"), b.column("b")], ["a", "b"]).filter(pa.array(near))

    return close


def _root(parents: dict[int, int], x: int) -> int:
    while parents.setdefault(x, x) != x:
        parents[x] = x = parents[parents[x]]
    return x


def _apart(floor: float, percent: int):
    """Links between different components within runs of equal ``cell``; rows come sorted by it.

    Pairs that come close by their signatures are compared on their full sets, unless links found
    before already join them. So there are fewer links than rows, however many pairs there are.
    """

    def links(rows: pa.Table) -> pa.RecordBatch:
        ids, comps = rows["rep"].to_numpy(), rows["component"].to_numpy()
        bands, side = rows["band_no"][0].as_py(), rows["side"].to_numpy()
        lanes = _lanes(rows["signature"].combine_chunks())
        sets = rows["shingles"].combine_chunks()
        ends, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        of = lambda i: values[ends[i] : ends[i + 1]]
        parents: dict[int, int] = {}
        found: list[tuple[int, int]] = []
        others = np.flatnonzero(side != 0)
        for i in np.flatnonzero(side != 1):
            j = others[comps[others] != comps[i]]
            if side[i] == 2:
                j = j[j > i]
            j = j[similarity(lanes[i], lanes[j]) >= floor]
            if not len(j):
                continue
            # A pair is compared by the first band that it shares.
            same = (lanes[j, : bands * ROWS] == lanes[i, : bands * ROWS]).reshape(len(j), bands, ROWS).all(axis=2).any(axis=1)
            for k in j[~same].tolist():
                a, b = _root(parents, int(comps[i])), _root(parents, int(comps[k]))
                if a == b:
                    continue
                common = len(np.intersect1d(of(i), of(k), assume_unique=True))
                if 100 * common >= percent * (len(of(i)) + len(of(k)) - common):
                    parents[a] = b
                    found.append((int(ids[i]), int(ids[k])))
        both = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "cell"):
            yield links(rows)

    return apart


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of rows with an equal integer ``key``, joined over batch borders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            held.append(batch.slice(start, end - start))
            if end < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("_a") + F.size("_b")).alias("total"))
        .filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common")))
        .select("a", "b")
    )


def near_duplicates(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked when their sets of ``width``-word shingles (letters
    A-Z in lower case) have a Jaccard similarity of ``percent`` / 100 or more;
    ``component_id`` is the least ``doc_id`` reachable over links, and ``kept``
    marks that document. A text of fewer words is one shingle; a null, empty or
    blank text has none, is linked with nothing and is kept. Rows that share a
    ``doc_id`` are one document. A row without ``doc_id`` is linked with nothing:
    its ``component_id`` is null and it is kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "near-dedup")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    floor = lowest_estimate(percent)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        texts.mapInArrow(_sign(width), "doc_id long, n_shingles long, digest binary, signature binary"), "signed"
    )
    linked = signed.filter(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    groups = linked.groupBy("digest").agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"))
    groups = stored(groups, "groups")
    copies = linked.join(groups.select("digest", "rep"), "digest").filter("doc_id != rep").select("doc_id", "rep")

    bands = F.explode(F.array(*[
        F.struct(F.lit(i).alias("band_no"), F.xxhash64(F.lit(i), F.substring("signature", 1 + i * ROWS, ROWS)).alias("band"))
        for i in range(BANDS)
    ])).alias("_band")
    banded = groups.select("rep", bands).select("rep", "_band.*")
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    buckets = stored(banded.join(hubs, "band").filter("rep != hub"), "buckets")

    signature = groups.select("rep", "signature")
    star = (
        buckets.select("rep", "hub").distinct()
        .join(signature, "rep")
        .join(signature.select(F.col("rep").alias("hub"), F.col("signature").alias("hub_signature")), "hub")
        .select(F.col("rep").alias("a"), F.col("hub").alias("b"), "signature", "hub_signature")
    )
    star = stored(star.mapInArrow(_close(floor), "a long, b long"), "star")
    near = star.select(F.col("a").alias("doc_id")).union(star.select("b")).distinct()
    first = _confirm(star, _texts_of(texts, near, width, stored, "sets"), percent)
    first = stored(first, "first")

    merged = connected_components(first).withColumnRenamed("node", "rep")
    placed = (
        buckets.filter("members > 2").join(merged, "rep", "left")
        .withColumn("component", F.coalesce("component", "rep"))
    )
    open_ = placed.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).filter("_low != _high")
    placed = stored(placed.join(open_.select("band"), "band"), "placed")
    sets = _texts_of(texts, placed.select(F.col("rep").alias("doc_id")).distinct(), width, stored, "more-sets")
    sizes = placed.join(sets.select(F.col("doc_id").alias("rep"), F.size("shingles").alias("_size")), "rep")
    sizes = sizes.groupBy("band").agg(F.sum("_size").alias("_shingles"))
    placed = placed.join(sizes, "band").join(signature, "rep").join(sets.withColumnRenamed("doc_id", "rep"), "rep")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("_shingles") / BLOCK_SHINGLES)).cast("int")
    mine = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    # A block meets itself (side 2) and each other block once, as the left (0) or the right side (1).
    cells = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda o: F.struct(
            F.xxhash64("band", F.least(o, F.col("_mine")), F.greatest(o, F.col("_mine"))).alias("cell"),
            F.when(o == F.col("_mine"), 2).when(F.col("_mine") < o, 0).otherwise(1).alias("side"),
        ),
    )
    cells = (
        placed.withColumn("_blocks", blocks).withColumn("_mine", mine)
        .select("band_no", "rep", "component", "signature", "shingles", F.explode(cells).alias("_cell"))
        .select("_cell.*", "band_no", "rep", "component", "signature", "shingles")
        .repartition("cell").sortWithinPartitions("cell")
    )
    second = stored(cells.mapInArrow(_apart(floor, percent), "a long, b long"), "second")

    edges = copies.toDF("a", "b").union(first).union(second)
    components = connected_components(edges).withColumnRenamed("node", "doc_id")
    return signed.select("doc_id", "n_shingles").join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.col("doc_id").isNull() | F.col("component").isNull()).alias("kept"),
    )


def _texts_of(texts: DataFrame, ids: DataFrame, width: int, stored, name: str) -> DataFrame:
    """The stored shingle sets of some documents. Their ids are broadcast if they are few, so that texts stay where they are."""
    return stored(keyed_join(texts, ids, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles array<long>"), name)
