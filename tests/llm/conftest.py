import os

import pytest

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, part STRING, id INT, block INT, found STRING, marks INT"
PROSE = "The house by the river was old and it had a garden that nobody kept in order for years. "


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: nulls everywhere, empty and long texts, repeated rows, and columns named like inner ones."""
    texts = [
        None, "", " \n\t ", "é漢😀", "one", PROSE, PROSE, PROSE * 40, PROSE * 900, "x" * 30_000, " " * 5_000 + "end",
        "THE SAME OLD NOISE!! " * 30, "mail me at a.b@example.com or +1 (640) 555-0953", "Released under the MIT License.",
    ]
    rows = [(i, t, "en" if i % 3 else None, None, 1, None, "f", 2) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
