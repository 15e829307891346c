"""Tests for the size of Arrow batches sent to Python workers. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pytest

from pitwall.llm.batches import SLICE_BYTES, map_batches, with_computed_columns

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def texts(spark):
    """Return 20 MB of text in a single partition, in a new session that no operator has configured."""
    return (
        spark.newSession()
        .range(2000, numPartitions=1)
        .selectExpr("concat(id, repeat(' word', 2000)) AS text")
    )


def test_columns_are_computed_from_small_batches(texts):
    sizes_df = with_computed_columns(
        texts,
        "held long",
        lambda: lambda batch: [[batch.get_total_buffer_size()] * len(batch)],
    )
    row_count, max_bytes = sizes_df.selectExpr("count(*)", "max(held)").first()
    assert row_count == 2000 and max_bytes < 2 * SLICE_BYTES


def test_rows_are_mapped_in_small_batches(texts):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "held": [batch.nbytes]})
            for batch in batches
        )

    row_count, max_bytes = (
        map_batches(texts, measure_batches, "rows long, held long")
        .selectExpr("sum(rows)", "max(held)")
        .first()
    )
    assert row_count == 2000 and max_bytes < 2 * SLICE_BYTES


def test_configured_batch_size_is_not_overridden(texts):
    texts.sparkSession.conf.set(MAX_BATCH_BYTES_KEY, "12345678")
    with_computed_columns(texts, "one long", lambda: lambda batch: [[1] * len(batch)])
    assert texts.sparkSession.conf.get(MAX_BATCH_BYTES_KEY) == "12345678"
