from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, ties, and columns named like the operators' own."""
    words = [f"word{i}" for i in range(400)]
    texts = [
        None, "", " \n", "one", "Two words", "half ½ and 10²\t漢字。 <|endoftext|> it's", " ".join(words), " ".join(words), " ".join(words[:-3]) + " other end here",
        "shared line\n" + "x" * 50_000, "Shared Line \nown text\n\n", "a  b\n \n c", "no spaces" * 9_000,
    ]
    return spark.createDataFrame([(i, text, -1, "clash") for i, text in enumerate(texts)], "doc_id long, text string, id int, label string")
