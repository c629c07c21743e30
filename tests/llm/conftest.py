import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: null, empty, repeated, very long, and columns whose names clash."""
    prose = " ".join(f"word{i}" for i in range(120))
    rows = [(1, prose, "a", "en"), (2, prose, "a", "en"), (2, prose, "a", "en"), (3, prose.replace("word7 ", "other "), "b", "en"),
            (4, None, None, None), (5, "", "b", None), (6, "one two", "b", "de"), (None, "one  two", None, "de"),
            (7, "x y z " * 20_000, "c", "fr"), (8, " ".join(f"new{i}" for i in range(300)), "c", "fr")]
    return spark.createDataFrame([(*r, 0, "x") for r in rows],
                                 "doc_id long, text string, source string, lang string, size int, found string")
