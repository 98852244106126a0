"""The merge automaton against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from uriage.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for the test: runs, mixed scripts, control characters and the text of a special token.
TEXTS = [
    "", " ", "aaa aaaa aaaaaaaaaaa", "Hello world's  end\n\n\tnow", "é ñ 漢字 🙂🙂 ​\x00", "x<|endoftext|>y <|endoftext|>",
    "=" * 3000 + " " * 999 + "0" * 501, "they'll we've 12345.678 CamelCase ﬁ ſ", None,
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_equals_library_on_random_texts(library):
    with open(VOCABULARY, encoding="utf-8") as f:
        automaton = bpe.MergeAutomaton(f.read())
    rng = random.Random(5)
    pieces = ["a", "an", "the", "ing", "tion", " ", "e", "s", "aa", "ss", "é", "\n", "0", "--", "'", "re", "th", "漢", "==", "A"]
    for n in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 30)))
        ids = automaton.encode(text).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert automaton.decode(ids) == text


def test_encode_and_decode_tables(spark, library):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", "extra"), (1, " ", "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = bpe.decode(bpe.encode(documents, VOCABULARY), VOCABULARY).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t, _ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    empty = spark.createDataFrame([], documents.schema)
    assert bpe.decode(bpe.encode(empty, VOCABULARY), VOCABULARY).collect() == []
