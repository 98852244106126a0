"""Judge documents by quality rules, the most useful ones first.

Every document is measured: words, symbols, repeated lines and passages. Those that pass
a basic check go through further rules, each of which only sees what the earlier
ones left. The order makes no difference to the verdict, only to the cost. So each task
first tries all rules on a sample of its own documents, measures how long each takes and
how many it rejects, and then orders them by rejections per second.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from uriage.llm import text as T

SAMPLE = 500  # texts on which a task tries its rules, at most
WINDOW = 5  # words of a passage that may repeat
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _is(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOL = _is("#*$%&|<>")
_CAPITAL, _SMALL = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _is("abcdefghijklmnopqrstuvwxyz")
_SHOUT = _is("!")
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80  # of a UTF-8 character


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set between each offset and the next."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(marks[: offsets[-1]], offsets[full], dtype=np.int64)
    return out


def _repeated(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether it stands earlier in its row, and whether it stands there more than once."""
    order = np.lexsort((hashes, rows))  # stable, so equal hashes stay in order
    h, r = hashes[order], rows[order]
    same = (h[1:] == h[:-1]) & (r[1:] == r[:-1])
    later, several = np.zeros(len(h), bool), np.zeros(len(h), bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return later, several


class Measured:
    """The texts of a batch as bytes, and what the rules need to know about them."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.data, self.offsets = T.buffers(texts)

    def __len__(self) -> int:
        return len(self.texts)

    def count(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of a kind each text has."""
        return _per_row(table[self.data], self.offsets)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return T.word_spans(self.data, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words[2])

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(_FIRST_BYTE & ~T.IS_SPACE)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """For each line with a word, whether it stands earlier in its text; and the offsets of the texts."""
        if not len(self.data):
            return np.zeros(0, bool), np.zeros(len(self) + 1, np.int64)
        breaks = np.flatnonzero(self.data == ord("\n"))
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))
        ends -= self.data[ends - 1] == ord("\n")
        first_words = np.searchsorted(self.words[0], [starts, ends])
        full = first_words[0] < first_words[1]
        starts, ends = starts[full], ends[full]
        at = np.searchsorted(starts, self.offsets)
        return _repeated(T.span_hashes(self.data, starts, ends), np.repeat(np.arange(len(self)), np.diff(at)))[0], at

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.diff(self.lines[1])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return _per_row(*self.lines)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in runs of ``WINDOW`` words that their text has more than once."""
        starts, ends, at = self.words
        windows = T.window_hashes(T.span_hashes(self.data, starts, ends), WINDOW)
        rows = np.repeat(np.arange(len(self)), np.diff(at))
        inside = np.flatnonzero(rows[: len(windows)] == rows[WINDOW - 1 :])
        covered = np.zeros(len(starts), bool)
        twice = inside[_repeated(windows[inside], rows[inside])[1]]
        for i in range(WINDOW):
            covered[twice + i] = True
        return _per_row(covered, at)

    @cached_property
    def base_failed(self) -> np.ndarray:
        return (self.n_words < 10) | (100 * self.n_repeat_words > 20 * self.n_words)

    def take(self, rows: np.ndarray) -> Measured:
        """Some of the texts, with everything already counted for them."""
        part = Measured(self.texts.take(pa.array(rows)))
        for name in (*COUNTS, "n_lines"):
            part.__dict__[name] = getattr(self, name)[rows]
        return part


class Rule(NamedTuple):
    name: str
    fails: Callable[[Measured], np.ndarray]


def _compressible(texts: Measured) -> np.ndarray:
    small = np.zeros(len(texts), bool)
    for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        small[i] = b - a >= 1000 and 5 * len(zlib.compress(texts.data[a:b], 1)) < b - a
    return small


def _wordless(texts: Measured) -> np.ndarray:
    """More than three words in ten have no letter (any character beyond ASCII counts as one)."""
    starts, _, at = texts.words
    letter = _CAPITAL | _SMALL | (np.arange(256) >= 0x80)
    if not len(starts):
        return np.zeros(len(texts), bool)
    with_letter = np.add.reduceat(letter[texts.data], starts, dtype=np.int64) > 0
    return 10 * (texts.n_words - _per_row(with_letter, at)) > 3 * texts.n_words


#: What a clean text never is. Each takes a batch and says which of its texts fail.
RULES = (
    Rule("mostly symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("odd word length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)),
    Rule("repeated lines", lambda t: 10 * t.n_dup_lines > 3 * t.n_lines),
    Rule("shouting", lambda t: 10 * t.count(_CAPITAL) > 3 * (t.count(_CAPITAL) + t.count(_SMALL))),
    Rule("exclamations", lambda t: 10 * t.count(_SHOUT) > t.n_words),
    Rule("words without letters", _wordless),
    Rule("compressible", _compressible),
)


def by_rejections(rules: Sequence[Rule], sample: Measured) -> list[Rule]:
    """The rules in order of how many texts of the sample they reject per second, most first."""
    rates = []
    for rule in rules:
        start = time.perf_counter()
        rejected = int(rule.fails(sample).sum())
        rates.append((rejected + 0.5) / (time.perf_counter() - start + 1e-6))  # a rule that rejects nothing yet may do so later
    return [rules[i] for i in np.argsort(-np.array(rates), kind="stable")]


def passes(texts: Measured, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts fail no rule; each rule only sees those that the rules before it left."""
    out = np.zeros(len(texts), bool)
    left = np.arange(len(texts))
    for rule in rules:
        stay = np.flatnonzero(~rule.fails(texts))
        if len(stay) < len(left):
            left, texts = left[stay], texts.take(stay)
        if not len(left):
            return out
    out[left] = True
    return out


def _judge(rules: Sequence[Rule]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ordered: Sequence[Rule] = ()
        for batch in batches:
            for part in T.slices(batch):
                texts = Measured(part.column("text"))
                fine = np.flatnonzero(~texts.base_failed)
                if not ordered and len(fine):
                    ordered = by_rejections(rules, texts.take(fine[:SAMPLE]))
                kept = np.zeros(len(texts), bool)
                if len(fine):
                    kept[fine[passes(texts.take(fine), ordered)]] = True
                counts = [pa.array(getattr(texts, name), pa.int64()) for name in COUNTS]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *counts, pa.array(texts.base_failed), pa.array(kept)],
                    ["doc_id", *COUNTS, "base_failed", "kept"],
                )

    return judge


def judge_documents(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The measures of each row of ``documents`` and whether it is ``kept``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier one; ``n_repeat_words``, words in
    runs of five words that the text has more than once. ``base_failed`` is true for fewer
    than 10 words or more than 20 percent of repeated ones. A row is kept if it passes this
    check and all ``rules``. A null text counts as empty, so it fails. Every row is judged by
    itself, also those that share a ``doc_id`` or have none; other columns are ignored.
    """
    counts = ", ".join(f"{name} long" for name in COUNTS)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _judge(rules), f"doc_id {kind}, {counts}, base_failed boolean, kept boolean"
    )
