import pytest

SCHEMA = "doc_id long, text string, rank int, label string, row long"


@pytest.fixture
def documents(spark):
    """Make a documents table of texts; ids count from 1.  Its other columns have names that operations may use too."""

    def make(texts, extra=()):
        rows = [(i, t, 0, "x", 7) for i, t in enumerate(texts, 1)] + [(i, t, 0, None, 7) for i, t in extra]
        return spark.createDataFrame(rows, SCHEMA)

    return make
