"""Session settings the operators rely on.

* Session time zone UTC: instants are stored in UTC and "the date of an
  instant" always means its UTC date.
* Duplicate keys in a JSON object are accepted by the Variant parser, the
  last one winning, as every JSON reader in the pipeline does.
* The last of several equal keys of a JSON object counts when it is read as a
  map, too.
* Adaptive execution on, so shuffle partitions are coalesced and skewed
  joins split at run time.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every ledgerlens job needs to an existing session."""
    for key, value in REQUIRED_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the ledgerlens settings.

    On a cluster pass nothing for ``master`` and let spark-submit decide; the
    shuffle partition count should then be sized to the data (about 128 MB
    per partition after the snapshot parse).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**REQUIRED_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return prepare_session(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables that cut lineage and job state (gold tables, cursor, stream checkpoints) live under it, so it must
    be visible to every executor. A local session that names none gets a temporary folder; a cluster must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError("spark.checkpoint.dir is not set; name a shared folder for job state")
        root = tempfile.mkdtemp(prefix="ledgerlens-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def input_tag(folder: str) -> str:
    """A short name for an input folder, the same from any working directory; it keeps the state of jobs apart."""
    where = folder if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder) else os.path.abspath(folder)
    return hashlib.sha1(where.encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, name: str) -> str:
    """A folder for one job's written tables under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), name)


def run_folder(spark: SparkSession) -> str:
    """A fresh folder for this run's intermediate tables under the checkpoint root."""
    import uuid

    return os.path.join(checkpoint_root(spark), "runs", uuid.uuid4().hex)


def materialize(df, folder: str, name: str):
    """Write ``df`` as Parquet under ``folder`` and read it back, cutting its lineage.

    Used for intermediate results that several later stages read (the gold
    state, the monthly facts): they are computed once, survive the loss of
    executors, and keep later plans small.
    """
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
