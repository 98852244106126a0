"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A batch of texts is one byte buffer with offsets. Words are runs of bytes other
than ASCII white space (0x20, 0x09-0x0D), found and hashed for the whole buffer
at once, so the cost per word is a few array passes and no Python loop. Hashes
are 64-bit and depend on the word's bytes alone, never on the batch or machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
_SEED = 20_240_607


def _odd(rng: np.random.Generator, n: int) -> np.ndarray:
    return rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_RNG = np.random.default_rng(_SEED)
BYTE_CODE = _odd(_RNG, 256)
LOWER_CODE = BYTE_CODE.copy()
LOWER_CODE[ord("A") : ord("Z") + 1] = BYTE_CODE[ord("a") : ord("z") + 1]
_BASE = int(_odd(_RNG, 1)[0])
_STEP = _odd(_RNG, 64)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores added until no column in ``taken`` has it; case doesn't count."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name += "_"
    return name


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble, so that close inputs get unrelated hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text, to bound memory."""
    _, offsets = buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each row the index of its first word (one more at the end)."""
    word = ~IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next row
    first[inner] = word[inner]
    last[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray = BYTE_CODE) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        if ends[to - 1] - base > SLICE_BYTES:  # one word longer than a slice
            total = np.uint64(0)
            for piece in range(base, ends[at], SLICE_BYTES):
                part = data[piece : min(piece + SLICE_BYTES, ends[at])]
                total = mix(np.array([total ^ (code[part] * _POWER[: len(part)]).sum(dtype=np.uint64)]))[0]
            out[at] = total
        else:
            part = data[base : ends[to - 1]]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(code[part] * _POWER[: len(part)], out=sums[1:])
            s = starts[at:to] - base
            out[at:to] = (sums[ends[at:to] - base] - sums[s]) * _INVERSE[s]
        at = to
    return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _STEP[0]
    for i in range(1, width):
        total += words[i : i + n] * _STEP[i]
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = 5, lower: bool = True) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its word shingles.

    A text of fewer than ``width`` words has its whole sequence as one shingle;
    a null text or one without words has none.
    """
    data, offsets = buffers(texts)
    starts, ends, at = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, LOWER_CODE if lower else BYTE_CODE)
    runs = window_hashes(words, width)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            out.append(window_hashes(words[a:b], b - a) if b > a else runs[:0])
    return out
