import pytest

from hangarworks.session import temporary_settings


@pytest.fixture
def small_batches(spark):
    """Force groups to span Arrow batches and joins to shuffle, as they do on large data."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
