"""Find benchmark items in documents, also where they were edited.

An item may differ from its copy by a budget of edits, a share of its length.
Cut into one piece more than the budget, at least one piece must be intact, so
exact hits of pieces find all places worth a look. There the edit distance is
computed column by column with Myers' bit vectors. Case and white space don't
count.

The items are the query set: they go to every task in blocks of bounded size,
and each block passes over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from uriage.llm import text as T

EDITS = 0.08  # edits allowed per character of an item
BLOCK_CHARS = 4_000_000  # of items sent to a task at once
LEAK = StructType([StructField(n, LongType()) for n in ("item_id", "start", "end", "distance")])


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and the end of that part."""
    size = len(item)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, (size, 0)
    for end, c in enumerate(text, 1):
        same = places.get(c, 0)
        level = ((((same & up) + up) ^ up) | same | down) & full
        rise, fall = (down | ~(level | up)) & full, up & level
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(level | rise)) & full, rise & level
        if score < best[0]:
            best = score, end
    return best


class Leaks:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], edits: float):
        self.items = [(i, t, math.floor(len(t) * edits)) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item, budget) in enumerate(self.items):
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(item[a:b], []).append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """The places of items in a text, in characters of its plain form."""
        text = plain(text)
        tried: dict[int, int] = {}
        found = []
        for last, (size, places) in self.pieces.iter(text):
            for n, offset in places:
                number, item, budget = self.items[n]
                low = max(0, last + 1 - size - offset - budget)
                if last < tried.get(n, 0):  # inside a part that was searched
                    continue
                high = low + len(item) + 3 * budget
                distance, end = best_match(item, text[low:high])
                if distance <= budget:
                    tried[n] = low + end
                    found.append({"item_id": number, "start": max(low, low + end - len(item)), "end": low + end, "distance": distance})
        return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """``documents`` with a column ``leaks``: the benchmark items found in each text, empty if none.

    A leak holds ``item_id``, ``start`` and ``end`` in the lower-case text with single
    spaces, and ``distance``. All rows and columns stay; a column ``leaks`` that was
    there is replaced. Null and empty texts have no leaks, null and empty items match
    nothing, and an item that comes twice is reported twice.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("trim(text) != ''")
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    out = documents.drop("leaks")
    schema = StructType([*out.schema.fields, StructField("leaks", ArrayType(LEAK))])
    out = out.withColumn("leaks", F.array().cast(ArrayType(LEAK)))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(sorted((r[0] or 0, plain(r[1])) for r in rows if plain(r[1])))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            leaks = Leaks(sent.value, edits) if sent.value else None
            for batch in batches:
                for part in T.slices(batch):
                    known = part.column("leaks").to_pylist()
                    if leaks:
                        known = [old + leaks.find(t) for old, t in zip(known, part.column("text").to_pylist())]
                    column = pa.array(known, part.schema.field("leaks").type)
                    yield part.set_column(part.schema.get_field_index("leaks"), part.schema.field("leaks"), column)

        out = out.mapInArrow(search, schema)
    return out
