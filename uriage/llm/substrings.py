"""Remove passages that stand earlier in the corpus, exactly and to the word.

A window is a run of 20 words. Of the ten-word runs inside a window the one with
the least hash is its anchor, so equal windows have equal anchors. Only about
every sixth run of a text is an anchor of any window. First all anchors are
counted; those seen twice are marked in a bit map of fixed size that every task
gets. Then only windows with a marked anchor are compared by their hashes, and
all but the first of each kind cover words that go.

A full bit map lets more windows through to the comparison and changes no
result. Repeats within one task's slice of texts are settled there and leave it
as runs, so a passage that half of the documents share isn't sent once for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from uriage.llm import text as T

WIDTH, ANCHOR = 20, 10
MAP_BITS = 28  # a bit map of 32 MB
CHUNK_BITS = 17
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    out = x[: len(x) - width + 1].copy()
    for i in range(1, width):
        pick(out, x[i : i + len(out)], out=out)
    return out


def _words(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = T.buffers(texts)
    starts, ends, at = T.word_spans(data, offsets)
    words = T.span_hashes(data, starts, ends)
    return [words[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def _anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window, and all runs of a text that are anchors, one entry per place."""
    runs = T.window_hashes(words, ANCHOR)
    least = _slide(runs, WIDTH - ANCHOR + 1, np.minimum)
    padded = np.concatenate([np.zeros(WIDTH - ANCHOR, np.uint64), least, np.zeros(WIDTH - ANCHOR, np.uint64)])
    return least, runs[_slide(padded, WIDTH - ANCHOR + 1, np.maximum) == runs]


def _bits(anchors: np.ndarray) -> np.ndarray:
    return (anchors >> np.uint64(64 - MAP_BITS)).astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in T.slices(batch):
            found = [_anchors(w)[1] for w in _words(part.column("text")) if len(w) >= WIDTH]
            bits, n = np.unique(_bits(np.concatenate(found)), return_counts=True) if found else (np.zeros(0, np.int32), np.zeros(0))
            yield pa.RecordBatch.from_pydict({"bit": bits, "n": pa.array(np.minimum(n, 2).astype(np.int32), pa.int32())})


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the bit map from the numbers of its set bits; pieces of one chunk may come apart."""
    for batch in batches:
        bits = batch.column("bit").to_numpy()
        chunks = bits >> CHUNK_BITS
        found = {}
        for c in np.unique(chunks).tolist():
            flags = np.zeros(1 << CHUNK_BITS, bool)
            flags[bits[chunks == c] & ((1 << CHUNK_BITS) - 1)] = True
            found[c] = np.packbits(flags).tobytes()
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(list(found), pa.int32()), "bits": pa.array(list(found.values()), pa.binary())})


def _windows(sent):
    """Rows ``(anchor, doc_id, start, count, codes)``: runs of windows.

    Windows to compare come with their codes and common anchor; those known to repeat
    have neither.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            for part in T.slices(batch):
                found = []
                for doc, words in zip(part.column("doc_id").to_pylist(), _words(part.column("text"))):
                    if len(words) >= WIDTH:
                        anchors = _anchors(words)[0]
                        bits = _bits(anchors)
                        at = np.flatnonzero(marked[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1)
                        found.append((T.window_hashes(words, WIDTH)[at], anchors[at], np.full(len(at), doc), at))
                if not found:
                    continue
                code, anchor, doc, start = map(np.concatenate, zip(*found))
                order = np.lexsort((start, doc, code))
                new = np.ones(len(code), bool)
                new[1:] = code[order][1:] != code[order][:-1]
                first = order[np.maximum.accumulate(np.where(new, np.arange(len(code)), 0))]
                repeats = np.zeros(len(code), bool)
                repeats[order] = (doc[order] != doc[first]) | (start[order] != start[first])
                fresh = np.zeros(len(code), bool)
                fresh[order[new]] = True
                yield _runs(doc[fresh], start[fresh], anchor[fresh], code[fresh])
                order = np.lexsort((start[repeats], doc[repeats]))
                yield _runs(doc[repeats][order], start[repeats][order])

    return run


def _runs(doc: np.ndarray, start: np.ndarray, anchor: np.ndarray | None = None, code: np.ndarray | None = None) -> pa.RecordBatch:
    """Windows in order, joined where they follow each other with one anchor."""
    cut = np.ones(len(doc), bool)
    cut[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    if anchor is not None:
        cut[1:] |= (anchor[1:] != anchor[:-1]) | (start[1:] == start[:-1])
    at = np.flatnonzero(cut)
    ends = np.append(at, len(doc))
    if anchor is None:
        anchors, codes = pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.list_(pa.int64()))
    else:
        anchors = pa.array(anchor[at].view(np.int64))
        codes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(code.view(np.int64)))
    count = start[ends[1:] - 1] - start[at] + 1
    return pa.RecordBatch.from_arrays(
        [anchors, pa.array(doc[at], pa.int64()), pa.array(start[at], pa.int32()), pa.array(count, pa.int32()), codes],
        ["anchor", "doc_id", "start", "count", "codes"],
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in T.slices(batch):
            sizes, gone, kept = [], [], []
            *rest, spans = part.columns
            for text, found in zip(part.column("text").to_pylist(), spans):
                words = WORD.findall(text or "")
                sizes.append(len(words))
                if found.is_valid:
                    steps = np.zeros(len(words) + 1, np.int64)
                    start, count = (found.values.field(n).to_numpy() for n in ("start", "count"))
                    np.add.at(steps, np.minimum(start, len(words)), 1)
                    np.add.at(steps, np.minimum(start + count + WIDTH - 1, len(words)), -1)
                    stays = steps.cumsum()[:-1] == 0
                    words = [w for w, s in zip(words, stays.tolist()) if s]
                gone.append(sizes[-1] - len(words))
                kept.append(" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                [*part.schema.names[:-1], "n_words", "n_removed", "kept_text"],
            )


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Words are runs of anything but ASCII white space. A word goes if it is in a window
    of 20 words whose sequence also starts earlier: in a document of a smaller ``doc_id``
    or further ahead in the same one. Windows are judged on the texts as they came.
    ``kept_text`` has the other words, joined by single spaces. Null and empty texts
    have no words. Texts without a ``doc_id`` stay whole and don't count as earlier ones;
    rows that share an id count as one text. All rows and columns stay, except that columns of
    the three new names are replaced.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    twice = texts.mapInArrow(_count, "bit int, n int").groupBy("bit").agg(F.sum("n").alias("n")).filter("n > 1").select("bit")
    chunked = twice.repartition(F.shiftright("bit", CHUNK_BITS)).sortWithinPartitions("bit").mapInArrow(_chunk, "chunk int, bits binary")
    marked = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    size = 1 << (CHUNK_BITS - 3)
    for chunk, bits in chunked.toLocalIterator():
        marked[chunk * size : (chunk + 1) * size] |= np.frombuffer(bits, np.uint8)
    sent = spark.sparkContext.broadcast(marked.tobytes())

    windows = texts.mapInArrow(_windows(sent), "anchor long, doc_id long, start int, count int, codes array<long>")
    # A run that is known to repeat gets an anchor of its own, so that such runs don't meet in one task.
    windows = windows.withColumn("anchor", F.coalesce("anchor", F.xxhash64("doc_id", "start"))).repartition("anchor")
    single = windows.select("anchor", "doc_id", "start", "count", F.posexplode_outer("codes").alias("_at", "_code")).select(
        "anchor", "_code", "doc_id",
        (F.col("start") + F.coalesce("_at", F.lit(0))).alias("start"),
        F.when(F.col("_code").isNull(), F.col("count")).otherwise(1).alias("count"),
    )
    first = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("anchor", "_code"))
    out = documents.drop("n_words", "n_removed", "kept_text")
    found, spans = T.free_name("_id", out.columns), T.free_name("_spans", out.columns)
    later = (
        single.withColumn("_first", first)
        .filter(F.col("_code").isNull() | (F.struct("doc_id", "start") != F.col("_first")))
        .groupBy(F.col("doc_id").alias(found)).agg(F.collect_list(F.struct("start", "count")).alias(spans))
    )
    new = [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())]
    joined = out.join(later, F.col("doc_id").cast("long") == F.col(found), "left").drop(found)
    return joined.mapInArrow(_cut, StructType([*out.schema.fields, *new]))
