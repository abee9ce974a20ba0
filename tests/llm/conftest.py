import os

import pytest

#: Texts made up for the tests: nulls, blanks, repeats, marks and long runs.
ODD_TEXTS = [None, "", " \n\t ", "a", "One two three four five.", "One  two three\nfour five.", "12345 !?", "word " * 3000, "x" * 20000, "É ü ß 漢字 🙂", "a"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 2 else None, "shard", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string, score int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
