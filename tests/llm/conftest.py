import pytest
from madeup import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, node string, kept boolean"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts of every odd kind, with extra columns whose names the operators use themselves."""
    texts = [None, None, "", "", " \t\n", "one", prose(1), prose(1), prose(1) + " more", prose(2), "\n\n" + prose(3, 4000), "é" * 5000, "!!! ### 123"]
    rows = [(i, t, "en", "a" if i % 2 else None, None, 7, "n", None) for i, t in enumerate(texts)]
    rows += [rows[6], (None, prose(4), None, "b", 1, None, None, True), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
