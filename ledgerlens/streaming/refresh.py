"""Snapshot objects as an append stream: stored gold is brought up to date with every micro-batch.

The object table is read with the Parquet file stream source.  ``GoldStore.update`` takes in the snapshots of a batch
that it has not met, so a batch replayed after a restart changes nothing, batches may hold any number of objects in any
order, and the final state equals a full replay.  The cursor is an aggregate of the stored snapshots, not a table of its
own that each batch would have to rewrite.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.context import Inputs
from ledgerlens.plans.store import GoldStore
from ledgerlens.session import prepare_session


def snapshot_stream_refresh(spark: SparkSession, folder: str, store_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the object table as a stream until caught up; return the stream cursor.

    One row per client and logical platform with an accepted snapshot:
    the decimal text of the greatest accepted generation and its object.
    Restarting with the same ``store_root`` resumes from the checkpoint.
    """
    prepare_session(spark)
    store_root = store_root or Inputs(spark, folder).job_root("snapshot_stream_refresh")
    table = os.path.join(folder, "snapshot_objects.parquet")
    present = spark.read.parquet(table)
    reader = spark.readStream.schema(present.schema)
    if os.path.basename(table) in {os.path.basename(file) for file in present.inputFiles()}:
        # A table in a single file: a stream reads folders only, so it takes that file of its folder.
        reader, table = reader.option("pathGlobFilter", os.path.basename(table)), folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(table)
    store = GoldStore(spark, store_root)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: store.update(batch))
        .option("checkpointLocation", os.path.join(store_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = F.max_by(F.struct("generation", "object_id"), F.struct("generation", "object_id"))
    cursor = store.snapshots.where("accepted").groupBy("client_key", "platform").agg(last.alias("s"))
    return cursor.select("client_key", "platform", F.col("s.generation").cast("string").alias("last_generation"), "s.object_id")
