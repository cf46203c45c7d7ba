import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text)`` pairs, with clashing extra columns."""
    def build(*rows):
        table = [(i, text, "en", "web", 1, 2, "x") for i, text in rows]
        return spark.createDataFrame(
            table, "doc_id long, text string, lang string, source string, n_chars long, rank int, ids string")
    return build
