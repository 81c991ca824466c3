"""Stored gold: the rows that each snapshot yields, kept for good, and the tables read from them.

``GoldStore`` keeps three plain Parquet tables that only ever grow:

* ``parsed``: every snapshot generation with its verdict and typed payload, so that no body is read twice;
* ``rows/<table>``: the gold rows of every accepted snapshot, with the snapshot they come from;
* ``applied``: which batches of parsed snapshots have their rows in all gold tables, written last.

A gold table is the newest row of each key. Nothing is overwritten, so late generations, repeated runs and runs that
stopped halfway all lead to the same tables, the state at an earlier instant can still be read, and every gold row can
be traced to its snapshot. Rows are partitioned by month, and keys hold the date a table is partitioned by, so a filter
on months reads only those.

``StagedTable`` is for a table that a job builds and changes within one run: an upsert rewrites only the partitions its
source touches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.quarantine import SNAPSHOT_COLUMNS, parse_all_platforms
from ledgerlens.plans.gold import LINEAGE, TABLE_PLATFORM, TransformClock, newest_per_key, transform_table
from ledgerlens.schemas import GOLD_KEYS, GOLD_PARTITION, GOLD_TABLES, gold_schema
from ledgerlens.session import materialize
from ledgerlens.sources.snapshots import snapshot_paths

# Name of this storage layout; default folders include it, so that one layout is never read as another.
LAYOUT = "rows-1"
# JSON text that one task parses and one file of ``parsed`` holds, unless a single body is larger.
BYTES_AT_ONCE = 8 << 20
TABLES_AT_ONCE = 4
OBJECTS = "object_id bigint, path string, generation bigint, uploaded_at timestamp, content string"


def read_log(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The rows appended to ``path`` so far; none when nothing was."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema).limit(0)  # with a limit, joins with it are left out of the plan
    return spark.read.schema(schema).parquet(path)


def append(rows: DataFrame, path: str, *partition: str, cluster: tuple[str, ...] = ()) -> None:
    """Add ``rows`` to the table at ``path``; adaptive execution sizes the files of each partition."""
    out = rows.hint("rebalance", *partition) if partition else rows
    out = out.sortWithinPartitions(*partition, *cluster) if cluster else out
    out.write.mode("append").partitionBy(*partition).parquet(path)


def side_by_side(spark: SparkSession, write: Callable[[str], object], tables: Iterable[str]) -> list:
    """Call ``write`` for several tables at once, as the jobs of a small table leave most of a cluster idle."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(write), tables))


def by_size(objects: DataFrame, parts: dict[str, int]) -> DataFrame:
    """Snapshot objects dealt out evenly, each platform over its own number of ``parts``.

    Bodies of different platforms differ a thousandfold in size, and a whole table may lie in a few files.
    """
    part, first = F.lit(0), 0
    for platform, count in parts.items():
        part = F.when(F.col("platform") == platform, first + F.pmod(F.xxhash64("object_id"), F.lit(count))).otherwise(part)
        first += count
    return snapshot_paths(objects).repartitionById(first, part.cast("int")).select(*objects.columns)


def partition_date(table: str) -> Column:
    """The date that a gold table is partitioned by."""
    column = GOLD_PARTITION[table]
    return F.to_date("fetched_at") if column == "fetched_date" else F.col(column)


class GoldStore:
    """The eight gold tables under ``root``, brought up to date from the landing bucket by ``update``."""

    def __init__(self, spark: SparkSession, root: str, clock: TransformClock = TransformClock()):
        self.spark, self.root, self.clock = spark, root.rstrip("/"), clock

    def path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    @cached_property
    def _parsed_schema(self) -> T.StructType:
        parsed = parse_all_platforms(self.spark.createDataFrame([], OBJECTS), keep_docs=True)
        return T.StructType([T.StructField(f.name, f.dataType) for f in parsed.schema]).add("batch", "string")

    @property
    def parsed(self) -> DataFrame:
        """Every snapshot generation met so far with its verdict and parsed payload."""
        return read_log(self.spark, self.path("parsed"), self._parsed_schema)

    @property
    def snapshots(self) -> DataFrame:
        """Every snapshot generation met so far: identity, accepted or not, and the reason if not."""
        return self.parsed.select(*SNAPSHOT_COLUMNS, "accepted", "reason")

    def accepted(self, platform: str, parsed: DataFrame | None = None) -> DataFrame:
        """Accepted generations of a platform with their payload as ``doc``."""
        rows = (self.parsed if parsed is None else parsed).where((F.col("platform") == platform) & F.col("accepted"))
        return rows.select(*SNAPSHOT_COLUMNS, F.col(f"doc_{platform}").alias("doc"))

    def update(self, objects: DataFrame) -> int:
        """Parse and transform the snapshot generations in ``objects`` that were not met before; return their number.

        Without any, no body is read and nothing is written.
        """
        listed = snapshot_paths(objects).select("object_id", "uploaded_at", "platform", "size_bytes")
        new = listed.join(self.parsed.select("object_id"), "object_id", "left_anti")
        parts = F.greatest(F.lit(1), F.ceil(F.sum("size_bytes") / BYTES_AT_ONCE)).alias("parts")
        found = new.groupBy("platform").agg(F.count(F.lit(1)).alias("objects"), F.unix_micros(F.min("uploaded_at")).alias("first"), parts).collect()
        batch = uuid.uuid4().hex
        if found:
            # The upload time is a filter that the scan of the bodies can use.
            recent = F.col("uploaded_at") >= F.timestamp_micros(F.lit(min(r["first"] for r in found)))
            bodies = objects.where(recent).join(self.parsed.where(recent).select("object_id"), "object_id", "left_anti")
            parsed = parse_all_platforms(by_size(bodies, {r.platform: r.parts for r in found}), keep_docs=True)
            parsed.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("platform", "batch").parquet(self.path("parsed"))
        applied = read_log(self.spark, self.path("applied"), "batch string")
        pending = [r.batch for r in self.parsed.select("batch").distinct().join(applied, "batch", "left_anti").collect()]
        if pending:
            self._transform(pending, recovering=pending != [batch])
            append(self.spark.createDataFrame([(b,) for b in pending], "batch string"), self.path("applied"))
        return sum(r.objects for r in found)

    def _transform(self, batches: list[str], recovering: bool) -> None:
        parsed = self.parsed.where(F.col("batch").isin(batches))

        def write(table: str) -> None:
            rows = transform_table(table, self.accepted(TABLE_PLATFORM[table], parsed), self.clock)
            if recovering:
                # A run that stopped halfway may have left the rows of some snapshots.
                rows = rows.join(self.rows(table).select("object_id").distinct(), "object_id", "left_anti")
            rows = rows.withColumn("part", F.trunc(partition_date(table), "month"))
            append(rows, self.path("rows", table), "part", cluster=("client_key", "platform"))

        side_by_side(self.spark, write, GOLD_TABLES)

    def rows(self, table: str) -> DataFrame:
        """The gold rows of every accepted snapshot, with ``object_id`` and ``part``, the month they are stored under."""
        schema = T.StructType([T.StructField("object_id", T.LongType()), *gold_schema(table).fields, T.StructField("part", T.DateType())])
        return read_log(self.spark, self.path("rows", table), schema)

    def newest(self, table: str, where: Column | None = None, clients: DataFrame | None = None, turns: DataFrame | None = None) -> DataFrame:
        """For each key of a gold table the row of the greatest generation, with lineage.

        ``where`` may name ``part`` and key columns; it and ``clients`` leave rows out before the newest are looked
        for. ``turns`` (object_id, turn) keeps only rows of the snapshots it lists; a later turn then wins over an
        earlier one, whatever the generations.
        """
        rows, order = self.rows(table), LINEAGE
        if where is not None:
            rows = rows.where(where)
        if clients is not None:
            rows = rows.join(clients, "client_key", "left_semi")
        if turns is not None:
            rows, order = rows.join(turns, "object_id"), ("turn", *LINEAGE)
        return newest_per_key(rows, table, order).drop("part", "turn")

    def __getitem__(self, table: str) -> DataFrame:
        return self.newest(table)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(table, self[table]) for table in GOLD_TABLES]

    def clients(self) -> DataFrame:
        """Every client with a gold row."""
        return reduce(DataFrame.unionAll, [self.rows(table).select("client_key") for table in GOLD_TABLES]).distinct()


class StagedTable:
    """A partitioned table that one run writes and changes, in a fresh folder of its own."""

    def __init__(self, rows: DataFrame, folder: str, partition: str):
        self.spark, self.partition = rows.sparkSession, partition
        self.folder = os.path.join(folder, uuid.uuid4().hex)
        self.schema = rows.schema
        self._write(rows)

    def _write(self, rows: DataFrame) -> None:
        rows.hint("rebalance", self.partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            self.partition).parquet(os.path.join(self.folder, "table"))

    def read(self) -> DataFrame:
        rows = read_log(self.spark, os.path.join(self.folder, "table"), self.schema)
        return rows.select(*self.schema.names)

    def touched(self, source: DataFrame) -> DataFrame:
        """The rows in the partitions that ``source`` has rows for; their values are a constant filter."""
        values = [r[0] for r in source.select(self.partition).distinct().collect()]
        column = F.col(self.partition)
        known = column.isin([v for v in values if v is not None])
        return self.read().where(known | column.isNull() if None in values else known)

    def upsert(self, source: DataFrame, keys: tuple[str, ...]) -> tuple[int, int]:
        """Replace rows with equal keys (NULLs match) and add the others; return how many were added and replaced.

        ``source`` has one row for each key. Only the partitions it touches are read and written.
        """
        source = materialize(source.select(*self.schema.names), self.folder, f"source-{uuid.uuid4().hex}")
        both = self.touched(source).withColumn("_new", F.lit(False)).unionByName(source.withColumn("_new", F.lit(True)))
        values = [c for c in self.schema.names if c not in keys]
        merged = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"), F.min("_new").alias("_added"), F.max("_new").alias("_set"))
        merged = materialize(merged.select(*keys, "_row.*", "_added", "_set"), self.folder, f"merged-{uuid.uuid4().hex}")
        self._write(merged.select(*self.schema.names))
        added, replaced = merged.agg(F.count_if("_added"), F.count_if(F.col("_set") & ~F.col("_added"))).first()
        return added, replaced


def upsert_gold(table: str, old: DataFrame, new: DataFrame, folder: str) -> tuple[StagedTable, tuple[int, int]]:
    """A gold table of the snapshots in ``old`` with the rows of those in ``new`` merged in, and how many were added and replaced."""
    def typed(rows: DataFrame) -> DataFrame:
        return newest_per_key(rows, table).withColumn("_date", partition_date(table)).drop("part")

    staged = StagedTable(typed(old), folder, "_date")
    return staged, staged.upsert(typed(new), GOLD_KEYS[table])
