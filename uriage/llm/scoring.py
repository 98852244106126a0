"""Score texts by masked pseudo-likelihood.

A small network predicts each word from the two words on either side of it, as if
the word itself were masked. The sum of the log-probabilities of all words of a
text is its pseudo-log-likelihood: text that goes on as the corpus does scores high,
jumbled words score low.

The context decides a word in two steps: first its class, then the word within the
class, by a binary tree of which every fork weighs the context. Frequent words are a
class of their own, the others share one with words about as frequent. Before training,
the forks follow the words' counts over the whole corpus. Words are hashed to a vocabulary of fixed size, so counts and network
have the same size for any corpus.

Training passes over all texts. Every task trains the network on its own part, and
Spark averages the changes, weighted by the words that each task predicted. A change is
sent as one byte for each number and a scale for each fork, for many forks in one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from uriage.llm import text as T

SIDE = 2  # words seen on either side
VOCABULARY_BITS = 18
CLASSES, OWN_CLASS = 248, 192  # classes, and how many of them are a single word
INPUTS, OWN_INPUT = 4096, 2047  # word vectors, and how many of them stand for a single word; the last marks the ends of a text
VECTOR, HIDDEN = 16, 32
MASKED_EVERY = 8  # one word in so many is predicted in a training pass
ROUNDS = 2  # passes over the corpus, with the parameters averaged after each
BATCH, RATE = 512, 0.05
SHAPES = {"vectors": (INPUTS, VECTOR), "inner": (2 * SIDE * VECTOR, HIDDEN), "inner_bias": (HIDDEN,), "outer": (HIDDEN, CLASSES), "outer_bias": (CLASSES,)}
WIDTH = HIDDEN + 1  # weights and bias of a fork
PACKED = 256  # forks whose changes are sent and added up together


@dataclass
class WindowNetwork:
    """The network's parameters, the forks of all classes, and the class, vector and leaf of every word."""

    parameters: dict[str, np.ndarray]
    word_class: np.ndarray
    word_input: np.ndarray
    leaf: np.ndarray
    depth: np.ndarray
    forks: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray) -> WindowNetwork:
        size = len(counts)
        rank = np.empty(size, np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(size)
        word = np.arange(size)
        # Four classes each of 4, 8, 16 ... words; the lower bits of a leaf are the way to it within its class.
        leaf = np.maximum(rank - OWN_CLASS + 16, 16)
        depth = np.where(rank < OWN_CLASS, 0, np.log2(leaf).astype(np.int64) - 2)
        word_class = np.where(rank < OWN_CLASS, rank, OWN_CLASS + 4 * (depth - 2) + ((leaf >> depth) & 3)).astype(np.int16)
        word_input = np.where(rank < OWN_INPUT, rank, OWN_INPUT + word % (INPUTS - 1 - OWN_INPUT)).astype(np.int16)
        seen = counts + 1.0
        totals = np.bincount(word_class, seen, CLASSES)
        rng = np.random.default_rng(11)
        parameters = {n: (rng.standard_normal(s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for n, s in SHAPES.items()}
        parameters["outer_bias"] = np.log(totals / totals.sum()).astype(np.float32)
        mass = np.full(1 << VOCABULARY_BITS, 1e-6)
        mass[leaf[depth > 0]] = seen[depth > 0]
        forks = np.zeros((1 << VOCABULARY_BITS, WIDTH), np.float32)
        for d in range(2, VOCABULARY_BITS - 2):
            first = (4 + np.arange(4)[:, None]) << d
            below = mass[4 << d : 8 << d].reshape(4, -1)
            for k in reversed(range(d)):
                forks[first + (1 << k) + np.arange(1 << k), HIDDEN] = np.log(below[:, 1::2] / below[:, ::2])
                below = below[:, 1::2] + below[:, ::2]
        return cls(parameters, word_class, word_input, leaf, depth, forks)

    def ways(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All forks on the ways to the words: the place of the word, the fork, and 1 where the way goes right."""
        depth = self.depth[words]
        of = np.repeat(np.arange(len(words)), depth)
        level = np.arange(len(of)) - np.repeat(np.cumsum(depth) - depth, depth)
        d, leaf = depth[of], self.leaf[words][of]
        inner = leaf & ((1 << d) - 1)
        return of, leaf - inner + (1 << level) + (inner >> (d - level)), (inner >> (d - level - 1)) & 1

    def right(self, hidden: np.ndarray, of: np.ndarray, fork: np.ndarray) -> np.ndarray:
        """The log-odds of going right at the forks."""
        at = self.forks[fork]
        return np.einsum("ij,ij->i", hidden[of], at[:, :HIDDEN]) + at[:, HIDDEN]

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p = self.parameters
        x = p["vectors"][around].reshape(len(around), -1)
        return x, np.tanh(x @ p["inner"] + p["inner_bias"])

    def log_classes(self, hidden: np.ndarray) -> np.ndarray:
        z = hidden @ self.parameters["outer"] + self.parameters["outer_bias"]
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def log_probabilities(self, words: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The log-probability of each word given the inputs around it."""
        out = np.empty(len(words), np.float32)
        order = np.argsort(-self.depth[words], kind="stable")  # so that the words with a fork at some level come first
        for at in range(0, len(words), 4096):
            places = order[at : at + 4096]
            w = words[places]
            hidden = self.hidden(around[places])[1]
            z = hidden @ self.parameters["outer"] + self.parameters["outer_bias"]
            z -= z.max(axis=1, keepdims=True)
            found = z[np.arange(len(w)), self.word_class[w]]
            found -= np.log(np.exp(z, out=z).sum(axis=1))
            depth, leaf = self.depth[w], self.leaf[w]
            for level in range(depth[0]):
                n = int(np.searchsorted(-depth, -level))
                d, end = depth[:n], leaf[:n]
                inner = end & ((1 << d) - 1)
                weights = self.forks[end - inner + (1 << level) + (inner >> (d - level))]
                odds = np.einsum("ij,ij->i", hidden[:n], weights[:, :HIDDEN]) + weights[:, HIDDEN]
                odds *= 2 * ((inner >> (d - level - 1)) & 1) - 1
                found[:n] += np.minimum(odds, 0) - np.log1p(np.exp(-np.abs(odds)))
            out[places] = found
        return out

    def step(self, words: np.ndarray, around: np.ndarray, squares: dict[str, np.ndarray]) -> None:
        """One gradient step on a batch, each parameter slowed by the gradients that it has had."""
        p = self.parameters
        x, hidden = self.hidden(around)
        error = np.exp(self.log_classes(hidden))
        error[np.arange(len(words)), self.word_class[words]] -= 1
        error /= len(words)
        of, fork, goes_right = self.ways(words)
        wrong = ((1 / (1 + np.exp(-self.right(hidden, of, fork))) - goes_right) / len(words)).astype(np.float32)
        back = error @ p["outer"].T
        if len(of):
            starts = np.flatnonzero(np.diff(of, prepend=-1))
            back[of[starts]] += np.add.reduceat(wrong[:, None] * self.forks[fork, :HIDDEN], starts)
        back *= 1 - hidden**2
        vectors = np.zeros_like(p["vectors"])
        np.add.at(vectors, around.reshape(-1), (back @ p["inner"].T).reshape(-1, VECTOR))
        gradients = {"vectors": vectors, "inner": x.T @ back, "inner_bias": back.sum(0), "outer": hidden.T @ error, "outer_bias": error.sum(0)}
        for name, g in gradients.items():
            squares[name] += g * g
            p[name] -= RATE * g / np.sqrt(squares[name] + 1e-8)
        if len(of):
            order = np.argsort(fork, kind="stable")
            starts = np.flatnonzero(np.diff(fork[order], prepend=-1))
            met = fork[order][starts]
            g = np.add.reduceat(wrong[order, None] * np.pad(hidden, ((0, 0), (0, 1)), constant_values=1)[of[order]], starts)
            squares["forks"][met] += g * g
            self.forks[met] -= RATE * g / np.sqrt(squares["forks"][met] + 4 / BATCH**2)  # what is seen once moves little
            squares["visits"][met] += np.diff(starts, append=len(order))


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers of the vocabulary, and the row of each."""
    data, offsets = T.buffers(texts)
    starts, ends, at = T.word_spans(data, offsets)
    words = (T.span_hashes(data, starts, ends, T.LOWER_CODE) >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int32)
    return words, np.repeat(np.arange(len(texts)), np.diff(at))


def windows(network: WindowNetwork, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each word the inputs around it; beyond the ends of its text stands the end mark."""
    place = np.arange(len(words)) + SIDE * (rows + 1)
    padded = np.full(len(words) + SIDE * (int(rows[-1]) + 2 if len(rows) else 1), INPUTS - 1, np.int16)
    padded[place] = network.word_input[words]
    return np.stack([padded[place + d] for d in range(-SIDE, SIDE + 1) if d], axis=1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in T.slices(batch):
            words, n = np.unique(hashed_words(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.int32()), "n": pa.array(n, pa.int64())})


_CHANGE = np.dtype([("row", np.uint8), ("weight", np.float32), ("scale", np.float32), ("values", np.int8, WIDTH)])


def pack(at: np.ndarray, weight: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    """``block, changes``: weighted changes of the parameter rows ``at`` (ascending), one value for each block of rows."""
    packed = np.empty(len(at), _CHANGE)
    packed["row"], packed["weight"] = at % PACKED, weight
    packed["scale"] = np.abs(change).max(axis=1) / 127 + 1e-30
    packed["values"] = np.rint(change / packed["scale"][:, None])
    starts = np.flatnonzero(np.diff(at // PACKED, prepend=-1))
    changes = [packed[i:j].tobytes() for i, j in zip(starts, [*starts[1:], len(at)])]
    return pa.RecordBatch.from_arrays([pa.array(at[starts] // PACKED, pa.int32()), pa.array(changes, pa.binary())], ["block", "changes"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of each parameter row, packed again; all changes of a block are in one task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, changes in zip(batch.column("block").to_pylist(), batch.column("changes")):
            found = np.frombuffer(changes.as_buffer(), _CHANGE)
            total = sums.setdefault(block, np.zeros((PACKED, WIDTH + 1)))
            total[found["row"], :WIDTH] += found["values"] * (found["scale"] * found["weight"])[:, None]
            total[found["row"], WIDTH] += found["weight"]
    for block, total in sums.items():
        met = np.flatnonzero(total[:, WIDTH])
        yield pack(block * PACKED + met, total[met, WIDTH], total[met, :WIDTH] / total[met, WIDTH:])


def _rows(parameters: dict[str, np.ndarray]) -> np.ndarray:
    """All parameters but the forks, in rows as wide as a fork."""
    flat = np.concatenate([p.ravel() for p in parameters.values()])
    return np.pad(flat, (0, -len(flat) % WIDTH)).reshape(-1, WIDTH)


def train(documents: DataFrame) -> WindowNetwork:
    """A network trained on all texts of ``documents``; null and empty texts teach nothing.

    The result depends a little on how the table is partitioned, since parts are
    trained on at the same time.
    """
    texts = documents.select("text")
    counted = texts.mapInArrow(_count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << VOCABULARY_BITS)
    counts[counted["word"].to_numpy()] = counted["n"].to_numpy()
    network = WindowNetwork.untrained(counts)

    for turn in range(ROUNDS):
        sent = documents.sparkSession.sparkContext.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, turn=turn) -> Iterator[pa.RecordBatch]:
            start = sent.value
            own = WindowNetwork({n: p.copy() for n, p in start.parameters.items()}, start.word_class, start.word_input, start.leaf, start.depth, start.forks.copy())
            squares = {n: np.zeros_like(p) for n, p in own.parameters.items()}
            squares |= {"forks": np.zeros_like(own.forks), "visits": np.zeros(len(own.forks))}
            seen = 0
            for batch in batches:
                for part in T.slices(batch):
                    words, rows = hashed_words(part.column("text"))
                    masked = np.random.default_rng([turn, len(words)]).permutation(len(words))[: -(-len(words) // MASKED_EVERY)]
                    around = windows(own, words, rows)
                    for at in range(0, len(masked), BATCH):
                        pick = masked[at : at + BATCH]
                        own.step(words[pick], around[pick], squares)
                    seen += len(masked)
            if seen:
                met = np.flatnonzero(squares["visits"])
                shared = _rows(own.parameters) - _rows(start.parameters)
                yield pack(met, squares["visits"][met], own.forks[met] - start.forks[met])
                yield pack(len(own.forks) + np.arange(len(shared)), np.full(len(shared), seen), shared)

        changes = texts.mapInArrow(learn, "block int, changes binary").repartition("block").mapInArrow(_add_up, "block int, changes binary").toArrow()
        forks, shared = network.forks.copy(), _rows(network.parameters)
        for block, packed in zip(changes["block"].to_pylist(), changes["changes"].to_pylist()):
            found = np.frombuffer(packed, _CHANGE)
            first = block * PACKED
            rows, first = (forks, first) if first < len(forks) else (shared, first - len(forks))
            rows[first + found["row"].astype(np.int64)] += found["values"] * found["scale"][:, None]
        cuts = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
        parameters = {n: x.reshape(s) for (n, s), x in zip(SHAPES.items(), np.split(shared.ravel(), cuts))}
        network = WindowNetwork(parameters, network.word_class, network.word_input, network.leaf, network.depth, forks)
    return network


def score(documents: DataFrame, network: WindowNetwork) -> DataFrame:
    """``documents`` with ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``.

    The log-likelihood is summed over all words of the whole text; the mean is per word.
    A null, empty or blank text has 0 words, a sum of 0 and a null mean. All rows and
    columns stay, except that columns of the three new names are replaced.
    """
    out = documents.drop("n_words", "log_likelihood", "mean_log_likelihood")
    sent = documents.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch):
                words, rows = hashed_words(part.column("text"))
                found = sent.value.log_probabilities(words, windows(sent.value, words, rows))
                n = np.bincount(rows, minlength=part.num_rows)
                total = np.bincount(rows, found, part.num_rows).astype(np.float64)
                mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
                new = [pa.array(n, pa.int64()), pa.array(total), mean]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, "n_words", "log_likelihood", "mean_log_likelihood"])

    fields = [StructField("n_words", LongType()), StructField("log_likelihood", DoubleType()), StructField("mean_log_likelihood", DoubleType())]
    return out.mapInArrow(run, StructType([*out.schema.fields, *fields]))
