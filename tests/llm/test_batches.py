"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from pagetide.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)
from pagetide.llm.tables import read_table
from tests.comparing import collect_rows


def test_read_table_limits_arrow_batch_size_for_long_texts(spark, tmp_path):
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    texts_df = spark.range(20, numPartitions=1).select(
        F.repeat(F.lit("a"), BATCH_BYTES // 4).alias("text")
    )
    texts_df.write.parquet(str(tmp_path / "documents.parquet"))
    docs_df = read_table(spark.newSession(), str(tmp_path), "documents")
    batch_sizes = [
        size for (size,) in collect_rows(docs_df.mapInArrow(count_rows, "rows long"))
    ]
    assert sum(batch_sizes) == 20 and max(batch_sizes) <= 5


def test_preserves_existing_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "1000b")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000b"
