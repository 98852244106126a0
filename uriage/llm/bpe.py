"""Byte-pair encoding and decoding by a deterministic automaton.

The automaton reads tokens. After a token it is in that token's state, and the
arcs out of the state are labelled with the tokens that may follow in a correct
encoding. It starts with one arc per byte everywhere, and each merge (a, b) then
adds one gadget:

* the arc b leaves the state of a, since that pair is now written as ab;
* the state of ab starts as a copy of the state of b;
* every state that had an arc a, with b after it, gets an arc ab.

A text has exactly one path through the finished automaton, and its arc labels
are the encoding. Copied rows are shared: a row holds only the arcs looked up so
far, each worked out from the rows that it was copied from, so the table grows
with the pairs in use instead of the square of the vocabulary.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uriage.llm import text as T

#: How byte-level vocabularies split a text before merging.
PRE_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space inside a run of white space. Without one, cutting a text before each space never cuts a piece of ``PRE_SPLIT``.
INNER_SPACE = re.compile(r"\s (?:\s|$)")
NEVER = 1 << 60
CACHED_WORDS = 1 << 17
CACHED_ARCS = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """Encodes by the gadgets of the merges of a vocabulary file; decodes by its arc labels."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letter = _byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.label = {i: (t.encode() if t in self.special else bytes(letter[c] for c in t)) for t, i in vocab.items()}
        self.label |= {i: t.encode() for t, i in self.special.items()}
        self.born: dict[int, int] = {}  # the merge that added a token; bytes were there before the first
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}  # the merge that removed an arc from a state
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._gadget(rank, vocab[a], vocab[b], vocab[a + b])
        self.tokens = {label: i for i, label in self.label.items() if i in self.born or len(label) == 1}
        self.reach: dict[bytes, int] = {}  # the longest token for its first two bytes
        for label in self.tokens:
            self.reach[label[:2]] = max(len(label), self.reach.get(label[:2], 1))
        self.arcs: dict[tuple[int, int], int] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _gadget(self, rank: int, a: int, b: int, ab: int) -> None:
        self.removed.setdefault((a, b), rank)
        if ab not in self.born:
            self.born[ab] = rank
            self.parts[ab] = (a, b)

    def arc(self, state: int, token: int) -> int:
        """The merge that removes this arc: ``NEVER`` if it stays, -1 if it was never there."""
        known = self.arcs.get((state, token))
        if known is None:
            x, y = self.born.get(state, -1), self.born.get(token, -1)
            if x == y == -1:
                there = True
            elif x == y:  # a token after itself: both come from the same merge
                there = self.arc(self.parts[state][1], self.parts[token][0]) >= x
            elif y > x:  # the label is younger: it came where its first part led on. Of a run aaa the first two merge
                there = self.arc(state, self.parts[token][0]) > y
            else:  # the state is younger: its row is a copy of its last part's, taken just before the merge
                there = self.arc(self.parts[state][1], token) >= x
            known = self.removed.get((state, token), NEVER) if there else -1
            if len(self.arcs) > CACHED_ARCS:
                self.arcs.clear()
            self.arcs[state, token] = known
        return known

    def path(self, word: bytes) -> list[int]:
        """The labels of the one path that spells ``word``.

        Long labels are tried first. A beginning of the word has one path only, so a
        position from which no arc leads on is never entered again.
        """
        tokens, reach, arcs, label, size = self.tokens, self.reach, self.arcs, self.label, len(word)
        out, at, state, dead = [], 0, -1, set()
        end = min(reach.get(word[:2], 1), size)
        while at < size:
            while end > at:
                token = tokens.get(word[at:end])
                if token is not None and end not in dead:
                    if state < 0 or (arcs.get((state, token)) or self.arc(state, token)) == NEVER:
                        break
                end -= 1
            else:
                dead.add(at)
                end = at - 1
                at -= len(label[out.pop()])
                state = out[-1] if out else -1
                continue
            out.append(token)
            state, at = token, end
            end = min(at + reach.get(word[at : at + 2], 1), size)
        return out

    def _packed(self, chunk: str) -> bytes:
        """The ids of a chunk as bytes, kept for short ones; those in use outlive a full table."""
        found = self.older.get(chunk)
        if found is None:
            words = PRE_SPLIT.findall(chunk)
            if len(words) == 1:
                found = array("i", self.path(chunk.encode())).tobytes()
            else:
                found = b"".join([self.words.get(w) or self._packed(w) for w in words])
        if len(chunk) <= 64:
            if len(self.words) >= CACHED_WORDS:
                self.words, self.older = {}, self.words
            self.words[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of added tokens count as those tokens."""
        packed, out = self._packed, []
        for i, part in enumerate(self.split_special.split(text) if self.split_special else [text]):
            if i % 2:
                out.append(np.int32(self.special[part]).tobytes())
            else:
                whole = "\0" in part or INNER_SPACE.search(part)
                chunks = PRE_SPLIT.findall(part) if whole else part.replace(" ", "\0 ").split("\0")
                known = self.words.get
                out += [known(c) or packed(c) for c in chunks if c]
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.label.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _automaton(definition: str) -> MergeAutomaton:
    """One automaton per worker process and vocabulary."""
    return MergeAutomaton(definition)


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids``: the token ids of every whole text; none for a null or empty one.

    ``vocabulary`` is the path of a byte-level BPE definition, a file of a few
    megabytes that the calling process reads and every task receives. Rows stay
    as they are, repeated ids and null ids too; other columns are dropped.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(definition.value)
        for batch in batches:
            for part in T.slices(batch):
                ids = [automaton.encode(t or "") for t in part.column("text").to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))], ["doc_id", "ids"]
                )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, text`` from ``doc_id, ids``: the labels of the ids, joined; null ids give an empty text."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = part.column("ids").fill_null([])
                flat = ids.flatten().to_numpy().tolist()  # far faster than a Python list per row
                ends = np.cumsum(ids.value_lengths().to_numpy()).tolist()
                texts = [automaton.decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
