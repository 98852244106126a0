"""Toxicity of documents from a learnt lexicon that also catches misspelled terms.

The lexicon is a trie of whole words and of stems (which match however a word
goes on). It is learnt from labelled documents: terms are added while each
explains toxic documents that no earlier term explains. Text words are read by
the intersection of the trie with Levenshtein automata that allow one edit; its
states are worked out when first needed and shared by all words.

What surrounds a term matters: within a window of words, terms in quotation marks
count apart from plain ones, and so do terms in company. A logistic regression
on these counts gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from uriage.llm import text as T
from uriage.sources.scratch import fresh_dir

SAMPLE = 10_000  # labelled documents that the lexicon and the regression are learnt from
LEAST = 4  # toxic documents that a term must explain
EXPLAINED_BY = 3  # terms that explain a document
STEMS = (4, 5, 6, 7, 8)  # letters of a stem
FUZZY_FROM = 5  # letters a term needs before an edit is allowed
WINDOW = 8  # words on each side
WORD = re.compile(r"[^\W_]+")
QUOTES = re.compile("[\"“”„«»]")
CACHED_WORDS = 1 << 17


class FuzzyTrie:
    """Reads words against a trie of terms with at most one edit."""

    def __init__(self, terms: list[str]):
        """``terms``: words; one that ends in ``*`` is a stem."""
        self.next: list[dict[str, int]] = [{}]
        self.depth, self.word, self.stem = [0], [False], [False]
        for term in terms:
            node = 0
            for c in term.rstrip("*"):
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    self.depth.append(self.depth[node] + 1)
                    self.word.append(False)
                    self.stem.append(False)
                node = self.next[node][c]
            (self.stem if term.endswith("*") else self.word)[node] = True
        self.states: list[dict[int, int]] = []
        self.table: list[dict[str, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self.start = self._state({0: 0})
        self.known: dict[str, int] = {}

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a set of trie nodes with their edits; a letter missing from the word costs one."""
        nodes = dict(nodes)
        for node, edits in list(nodes.items()):
            if not edits:
                for child in self.next[node].values():
                    nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(nodes)
            self.table.append({})
        return self.numbers[key]

    def _step(self, state: int, letter: str) -> int:
        out: dict[int, int] = {}
        for node, edits in self.states[state].items():
            child = self.next[node].get(letter)
            if child is not None:
                out[child] = min(edits, out.get(child, 9))
            if not edits:
                for other in [node, *self.next[node].values()]:
                    out[other] = min(1, out.get(other, 9))
        self.table[state][letter] = found = self._state(out)
        return found

    def edits(self, word: str) -> int:
        """0 for a term, 1 for a misspelled one, 2 for any other word."""
        found = self.known.get(word)
        if found is None:
            state, found = self.start, 2
            for letter in word:
                state = self.table[state].get(letter, -1) if letter in self.table[state] else self._step(state, letter)
                nodes = self.states[state]
                if not nodes:
                    break
                found = min([found, *(e for n, e in nodes.items() if self.stem[n] and (not e or self.depth[n] > FUZZY_FROM))])
            else:
                found = min([found, *(e for n, e in self.states[state].items() if self.word[n] and (not e or self.depth[n] >= FUZZY_FROM))])
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = found
        return found


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(7))

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: constant; plain and quoted terms, exact and misspelled; terms in company; share of the words."""
        trie = self.trie
        out = np.zeros((len(texts), 7))
        out[:, 0] = 1
        for row, text in zip(out, texts):
            text = (text or "").lower()
            words = WORD.findall(text)
            hits = {w: e for w in set(words) if (e := trie.edits(w)) < 2}
            if not hits:
                continue
            at = [(i, m.start(), m.end(), hits[m[0]]) for i, m in enumerate(WORD.finditer(text)) if m[0] in hits]
            last = -WINDOW - 1
            for i, start, end, edits in at:
                around = 10 * WINDOW
                quoted = len(QUOTES.findall(text, max(0, start - around), start)) % 2 and QUOTES.search(text, end, end + around)
                row[1 + edits + 2 * bool(quoted)] += 1
                row[5] += i - last <= WINDOW
                last = i
            row[6] = len(at) / len(words)
        out[:, 1:6] = np.log1p(out[:, 1:6])
        return out

    @cached_property
    def trie(self) -> FuzzyTrie:
        return FuzzyTrie(self.terms)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -40, 40)))

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "weights": self.weights}  # each worker grows its own table of states


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps; a small penalty keeps weights finite where classes part cleanly."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(w)), x.T @ (p - y) + penalty @ w)
    return w


def _lexicon(toxic: list[set[str]], clean: dict[str, int]) -> list[str]:
    """Terms that explain toxic documents, given by their terms; ``clean`` counts the other documents with a term.

    A document needs ``EXPLAINED_BY`` terms to be explained. Each term must help with
    ``LEAST`` more documents than it costs in clean ones, so words that only copies of
    one text share don't get in once that text is explained.
    """
    where: dict[str, set[int]] = {}
    for i, terms in enumerate(toxic):
        for t in terms:
            where.setdefault(t, set()).add(i)
    left = [EXPLAINED_BY] * len(toxic)
    chosen = []
    while where:
        # Of equal ones, take the longest term and the word before its stem.
        best = max(where, key=lambda t: (len(where[t]) - 3 * clean.get(t, 0), len(t.rstrip("*")), not t.endswith("*"), t))
        docs, text = where.pop(best), best.rstrip("*")
        if len(docs) - 3 * clean.get(best, 0) < LEAST:
            break
        chosen.append(best)
        for i in docs:
            left[i] -= 1
        done = {i for i in docs if not left[i]}
        kin = lambda t: t.startswith(text) or text.startswith(t.rstrip("*"))
        where = {t: rest for t, found in where.items() if len(rest := found - done) >= LEAST and not kin(t)}
    return chosen


def terms_of(text: str | None) -> set[str]:
    """The words of a text and their stems."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}


def learn(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from the documents that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``sample`` labelled documents are used, chosen by a hash of their id; their
    ids are sent to the tasks, and what comes back is their frequent terms and counts.
    If all labels are alike, or there are none, every score is that label, or 0.
    """
    marked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    folder = fresh_dir(documents.sparkSession, "toxicity")
    documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").write.parquet(folder)
    rows = documents.sparkSession.read.schema("toxic int, text string").parquet(folder)
    toxic = rows.filter("toxic = 1")

    def counts(df: DataFrame, among: frozenset[str] | None) -> dict[str, int]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found: Counter[str] = Counter()
                for text in batch.column("text").to_pylist():
                    found.update(terms_of(text) if among is None else terms_of(text) & among)
                yield pa.RecordBatch.from_pydict({"term": pa.array(list(found), pa.string()), "n": pa.array(list(found.values()), pa.int64())})

        summed = df.mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
        return dict(map(tuple, summed.filter(F.col("n") >= (LEAST if among is None else 1)).collect()))

    often = counts(toxic, None)
    clean = counts(rows.filter("toxic = 0"), frozenset(often))
    able = frozenset(t for t, n in often.items() if n >= 10 * clean.get(t, 0))

    def incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(terms_of(t) & able) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"terms": pa.array(terms, pa.list_(pa.string()))})

    model = ToxicityModel(_lexicon([set(r[0]) for r in toxic.mapInArrow(incidence, "terms array<string>").collect()], clean))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.features(batch.column("text").to_pylist()).tolist()
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "x": pa.array(found, pa.list_(pa.float64()))})

    found = sorted(map(tuple, rows.mapInArrow(described, "toxic int, x array<double>").collect()))
    y = np.array([t for t, _ in found], float)
    if 0 < y.sum() < len(y):
        model.weights = _regression(np.array([x for _, x in found]), y)
    else:
        model.weights[0] = 40 if y.any() else -40
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1; null and empty texts are scored too.

    All rows and columns stay; a column ``toxicity`` that was there is replaced.
    """
    out = documents.drop("toxicity")
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch):
                scores = pa.array(sent.value.score(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, "toxicity"])

    return out.mapInArrow(run, StructType([*out.schema.fields, StructField("toxicity", DoubleType())]))
