"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The top eight bits choose one of 256 bins and the
least hash of each bin is kept. An empty bin copies a full one, tried in an order
that depends on the bin alone, so alike texts fill their gaps alike. Four low
bits of each bin are packed into the fingerprint; the share of equal bins,
corrected for chance, estimates the similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.llm import text as T

BINS = 256
CHANCE = 1 / 16  # of equal low bits in bins that differ


def fingerprints(texts: pa.Array, width: int = 5) -> np.ndarray:
    """The low bits of all bins, one row per text; all 0 for a text without words."""
    sets = T.shingle_sets(texts, width)
    least = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    codes = np.concatenate(sets)
    cell = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * BINS + (codes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(cell, prepend=-1))  # sets are sorted, so a bin's least hash comes first
    least.reshape(-1)[cell[first]] = codes[first]
    full.reshape(-1)[cell[first]] = True
    some = full.any(axis=1, keepdims=True)
    row, gap = np.nonzero(~full & some)
    attempt = 0
    while len(row):
        attempt += 1
        draw = (T.mix(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS * attempt)) % np.uint64(BINS)).astype(np.int64)[gap]
        found = full[row, draw]
        least[row[found], gap[found]] = least[row[found], draw[found]]
        row, gap = row[~found], gap[~found]
    # Each bin scrambles its hash in its own way, so copies of one hash don't all agree by chance at once.
    bits = T.mix(least + np.arange(BINS, dtype=np.uint64)) & np.uint64(15)
    return np.where(some, bits, 0).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity, 0 to 1, of fingerprints row by row."""
    return np.clip(((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE), 0, 1)


def _hex(bins: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in bins[:, ::2] << 4 | bins[:, 1::2]]


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each row, of its edited text and of the row after it, for rows that come in order."""
    held: list[tuple] = []
    for batch in batches:
        for part in T.slices(batch):
            rows = held + list(zip(*(part.column(c).to_pylist() for c in ("bucket", "doc_id", "extra", "text"))))
            held = rows[-1:]
            pairs = [i for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][2]]
            if not pairs:
                continue
            texts = [r[3] or "" for r in rows]
            edited = []
            for i in pairs:
                size = len(texts[i]) // 4
                edited.append(texts[i][: len(texts[i]) - size] + texts[i + 1][:size])
            own, changed = fingerprints(pa.array(texts)), fingerprints(pa.array(edited))
            at = np.array(pairs)
            # Two texts without words are alike; one alone has nothing in common with the other.
            words = np.array([bool(t.strip(" \t\n\r\v\f")) for t in texts])
            edited_words = np.array([bool(t.strip(" \t\n\r\v\f")) for t in edited])
            near = lambda a, b, x, y: np.where(x & y, likeness(a, b), (x == y).astype(float))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([rows[i][1] for i in pairs], pa.int64()),
                "n_chars": pa.array([len(texts[i]) for i in pairs], pa.int64()),
                "edited_sha256": [sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": _hex(own[at]),
                "edited_fingerprint": _hex(changed),
                "near_edited": near(own[at], changed, words[at], edited_words),
                "near_next": near(own[at], own[at + 1], words[at], words[at + 1]),
            })


def fingerprint_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts, held against an edited version and against the next document.

    The edited text has its last quarter (rounded down, in characters) replaced by
    the beginning of the next document's text; documents follow by ``doc_id`` and
    the first comes after the last. Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next`` for every row. A null
    text is empty; rows of one id follow by their text, and those without an id come
    first. Equal texts have equal fingerprints.

    Rows are dealt into ranges of ids, as many as the table has partitions. The
    first row of a range is also sent to the range before it, so the texts move
    once and no task holds more than a batch of them.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", order.alias("_order"))
    parts = max(1, documents.rdd.getNumPartitions())
    cuts = texts.agg(F.percentile_approx("_order", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("_order"))) if cuts else F.lit(0)
    texts = texts.withColumn("bucket", bucket)
    firsts = sorted(tuple(r) for r in texts.groupBy("bucket").agg(F.min("_order")).collect())  # a row per range
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    also = F.lit(None).cast("int")
    if before:
        also = F.try_element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("_order"))
    dealt = texts.withColumn("_also", also)
    copies = F.when(F.col("_also").isNull(), F.array(F.struct(F.col("bucket"), F.lit(0).alias("extra")))).otherwise(
        F.array(F.struct(F.col("bucket"), F.lit(0).alias("extra")), F.struct(F.col("_also").alias("bucket"), F.lit(1).alias("extra")))
    )
    return (
        dealt.select("doc_id", "text", "_order", F.explode(copies).alias("_copy"))
        .select("_copy.*", "doc_id", "text", "_order")
        .repartitionByRange(parts, "bucket")  # hashing would send several ranges to one task
        .sortWithinPartitions("bucket", "extra", "_order", "text")
        .mapInArrow(
            _with_next,
            "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        )
    )
