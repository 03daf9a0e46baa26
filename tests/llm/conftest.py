"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_bytes int, id string, body string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeghiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Copies, near copies, a repeated passage, odd texts, nulls, and clashing column names."""
    base, shared = sentence(1, 300), sentence(2, 90)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), sentence(3, 200), None, "", "   ", "one", "one", "One two\tthree",
             sentence(4, 40) + " " + shared + " " + sentence(5, 50), sentence(6, 20) + " " + shared,
             "a  <|endoftext|>  b it's\r\n\r\n 日本語 🎉 ½ é", "x" * 5000, "ab " * 900, sentence(7, 4000)]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", i, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)  # one row comes twice


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts(docs) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in docs.collect()]
