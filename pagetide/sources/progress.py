"""Read a streaming query's progress from its checkpoint directory."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pagetide.sources import folders


@dataclass(frozen=True)
class BatchEnd:
    """A micro-batch's end offset for each source, and the watermark in effect for that batch."""

    spark: SparkSession
    progress: str
    positions: list[dict]
    watermark_millis: int

    @classmethod
    def of(cls, spark: SparkSession, checkpoint_dir: str, batch_id: int) -> "BatchEnd":
        """Load the end offsets and watermark of a started batch from the offset log."""
        _, metadata, *lines = folders.read_text(
            spark, folders.join_path(checkpoint_dir, "offsets", str(batch_id))
        ).splitlines()
        offsets = [{} if line == "-" else json.loads(line) for line in lines]
        return cls(
            spark, checkpoint_dir, offsets, json.loads(metadata)["batchWatermarkMs"]
        )

    @classmethod
    def last_finished(cls, spark: SparkSession, checkpoint_dir: str) -> "BatchEnd":
        """Return the end of the last committed batch, or the start of the stream if there is none."""
        commits = folders.list_names(
            spark, folders.join_path(checkpoint_dir, "commits")
        )
        batch_ids = [int(name) for name in commits if name.isdigit()]
        return (
            cls.of(spark, checkpoint_dir, max(batch_ids))
            if batch_ids
            else cls(spark, checkpoint_dir, [], 0)
        )

    def files_read(self) -> list[DataFrame]:
        """Return one DataFrame per file source, with the ``path`` of each file assigned to this or an earlier batch."""
        reader = self.spark.read.schema("path string, batchId long").option(
            "ignoreMissingFiles", True
        )
        return [
            reader.json(folders.join_path(self.progress, "sources", str(i))).filter(
                f"batchId <= {offset['logOffset']}"
            )
            for i, offset in enumerate(self.positions)
            if "logOffset" in offset
        ]
