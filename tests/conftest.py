from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import prepare_session


@pytest.fixture(scope="session")
def spark():
    state = tempfile.mkdtemp(prefix="ledgerlens-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", state)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    prepare_session(s)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1 (required environment variable TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return root


OBJECT_SCHEMA = (
    "object_id bigint, path string, generation bigint, uploaded_at timestamp, size_bytes bigint, content string"
)


def make_objects(spark, rows):
    """An object table from (object_id, path, generation, body) rows; bodies may be dicts or raw text."""
    out = []
    for oid, path, gen, body in rows:
        text = body if isinstance(body, str) else json.dumps(body)
        uploaded = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=gen // 100 * 100)
        out.append((oid, path, gen, uploaded, len(text.encode()), text))
    return spark.createDataFrame(out, OBJECT_SCHEMA)


def snap_path(client, d):
    return f"landing/{client}/{d}/snapshot-latest.json"
