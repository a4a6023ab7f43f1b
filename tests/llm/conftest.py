import os

import pytest

ODD_TEXTS = [None, "", "   \n\t ", "word", "é ß 漢字", "same words " * 3000]  # made up for the tests


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents with every column null somewhere and a column whose name clashes with results."""
    def make(texts, **columns):
        rows = [(k, t, "en", f"src{k % 3}", *(v[k] for v in columns.values())) for k, t in enumerate(texts)]
        extra = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string{extra}")

    return make


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(k, t, None, None, "clash") for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (None, "no id", "en", "src1", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")
