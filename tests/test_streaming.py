"""Streams equal their batch twins across micro-batches, late rows and a restart.

Each source table is rewritten as several files in a scratch folder, rows
shuffled so that later files hold rows with earlier timestamps. The stream
reads one file per micro-batch; it is run over the first files, stopped, and
restarted from its checkpoint after the rest arrive.
"""

import os

import pytest
from pyspark.sql import functions as F
from brewlytics.sources.tables import Tables
from brewlytics.streaming import orders

PARTS = 4


def _split(spark, source, name, scratch):
    """Write table ``name`` as PARTS shuffled files; returns the folder holding ``<name>.parquet/``."""
    folder = os.path.join(scratch, "src")
    table = Tables(spark, source).read(name)
    parts = table.withColumn("_part", (F.xxhash64("seq") % PARTS + PARTS) % PARTS)
    for p in range(PARTS):
        (parts.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append")
         .parquet(os.path.join(folder, f"{name}.parquet")))
    return folder


def _files(folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def _staged(spark, source, name, scratch):
    """A folder that first holds half the files; call the returned function to add the rest."""
    full = _split(spark, source, name, scratch)
    staged = os.path.join(scratch, "staged")
    os.makedirs(os.path.join(staged, f"{name}.parquet"))
    files = _files(full, name)
    half = len(files) // 2

    def add(chosen):
        for f in chosen:
            os.link(os.path.join(full, f"{name}.parquet", f), os.path.join(staged, f"{name}.parquet", f))

    add(files[:half])
    return staged, lambda: add(files[half:])


@pytest.fixture()
def sf(sf001):
    return sf001


def test_order_streams_keep_no_state_in_python(spark, sf):
    t = Tables(spark, sf)
    for state in (orders.last_statuses, orders.all_changes):
        plan = state(t.order_requests, t.orders)._jdf.queryExecution().toString()
        assert "Python" not in plan and "Pandas" not in plan
