"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import get_executed_plan


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that groups span partitions as they would in a large table."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def staged(monkeypatch) -> list[tuple[str, DataFrame]]:
    """Record the physical plan and result of every DataFrame checkpointed during the test."""
    checkpoints = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpoints.append((get_executed_plan(df), original_checkpoint(df)))
        return checkpoints[-1][1]

    monkeypatch.setattr(DataFrame, "checkpoint", record_checkpoint)
    return checkpoints
