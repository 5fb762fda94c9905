import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with columns whose names operators use."""
    def make(rows):
        full = [(i, t, "en", "s", len(t) if t is not None else None, "x", 1) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENT + ", fp string, row int")
    return make
