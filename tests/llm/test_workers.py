from __future__ import annotations

import pyarrow as pa
import pytest

from orderloom.llm.workers import BATCH_BYTES, assign_shards, apply_text_udf
from tests.llm import corpus

TEXT_SIZE = 100_000


@pytest.mark.parametrize("own_size", [None, 1 << 20])
def test_batches_respect_byte_limit_and_preserve_row_count(spark, own_size):
    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    texts = session.range(300, numPartitions=1).selectExpr(
        f"rpad(id, {TEXT_SIZE}, 'x') AS text"
    )
    batch_row_count = apply_text_udf(
        session, lambda batch: pa.repeat(len(batch), len(batch)), "long", 1 << 30
    )
    batch_sizes = [
        count * TEXT_SIZE for (count,) in texts.select(batch_row_count).collect()
    ]
    assert len(batch_sizes) == 300
    assert max(batch_sizes) == pytest.approx(own_size or BATCH_BYTES, abs=TEXT_SIZE)


@pytest.mark.parametrize(
    "row", [(7, corpus.generate_text(7, 20)), (None, None)], ids=["text", "nulls"]
)
def test_duplicate_rows_do_not_skew_shards(spark, row):
    rows = [row] * 4000 + [(n, corpus.generate_text(n, 20)) for n in range(500)]
    sharded_df, _ = assign_shards(
        corpus.make_documents(spark, rows), shard_bytes=20_000
    )
    shard_sizes = [size for _, size in sharded_df.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == len(rows)
    assert max(shard_sizes) < 2 * len(rows) / len(shard_sizes)
