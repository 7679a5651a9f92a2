import pytest


@pytest.fixture()
def documents(spark):
    """Builds documents from texts, numbered from 0, with columns that clash with results."""
    def build(texts, schema="doc_id long, text string, score string, kept string, own_id int"):
        return spark.createDataFrame(
            [(i, t, "x", "y", 1) for i, t in enumerate(texts)], schema)
    return build
