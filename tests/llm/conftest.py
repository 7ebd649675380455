import random

import pytest

WORDS = "the river carries old stones past a quiet mill while people talk about bread and rain over small wooden tables".split()


@pytest.fixture(scope="session")
def prose():
    """prose(seed, n): n made-up words, the same for the same seed."""
    return lambda seed, n: " ".join(random.Random(seed).choices(WORDS, k=n)).capitalize() + "."


@pytest.fixture(scope="session")
def rows(prose):
    """Documents with nulls, empty and long texts, repeated rows and ids; all made up for the tests."""
    long = prose(1, 30_000)
    return [
        (1, long, "en", "a"), (2, prose(2, 80), "en", "a"), (3, prose(2, 80), "en", None), (3, prose(2, 80), "en", None),
        (4, None, None, "b"), (5, "", "en", "b"), (6, "!!! ...", None, None), (None, prose(3, 60), "en", "a"), (None, None, None, None),
        (7, "One", "en", "a"), (8, "été\n\n  où? <|endoftext|> 中文\x00 ﬁn ", "fr", "a"), (9, "x" * 5_000, "en", "a"), (10, prose(1, 30_000), "en", "b"),
    ]


SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 0.5, "x", "y") for r in rows], SCHEMA + ", score double, topic string, kept_id string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("run") / "out")
