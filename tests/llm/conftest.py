import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Use three partitions with AQE coalescing off, so equal keys must be shuffled across tasks."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def small_batches(settings):
    """Use small Arrow record batches, so that groups span batch boundaries."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")
