import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a table from rows; strings like ``doc_id long, text string`` give its columns."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
