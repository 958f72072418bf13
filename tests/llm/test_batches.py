import pyarrow as pa

from aeromart.llm.batches import (
    BATCH_BYTES_SETTING,
    coalesce_batches,
    limit_arrow_batch_size,
)
from aeromart.session import session_settings


def test_coalesce_batches_preserves_rows_and_order():
    batches = (pa.record_batch({"n": [2 * i, 2 * i + 1]}) for i in range(5))
    rows = [batch["n"].to_pylist() for batch in coalesce_batches(batches, 32)]
    assert rows == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_configured_batch_size_is_not_overridden(spark):
    with session_settings(spark, {BATCH_BYTES_SETTING: "9m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "9m"
