"""Reading the whole topic as a stream and accounting for every partition.

A streaming aggregate per partition (messages, null bodies, first and last
offset) runs in ``complete`` mode; each micro-batch rewrites the small
summary table (one row per partition), so a replay leaves the same table.
New partitions simply appear as new groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rechargewatch.operators.offsets import partition_read_summary


def start_partition_summary(
    log_stream: DataFrame, path: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (
        partition_read_summary(log_stream)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
