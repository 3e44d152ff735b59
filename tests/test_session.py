"""Files that intermediate tables leave on disk."""

import os
import time

from pyspark.sql import functions as F

from brewlytics.session import discard, materialize


def _shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for top in blocks for _, _, names in os.walk(top.getPath()) for name in names if name.startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    table = materialize(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    end = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before and table.count() == 7


def test_only_the_discarded_table_is_deleted(spark):
    kept, gone = materialize(spark.range(3), "kept"), materialize(spark.range(3), "gone")
    folder = os.path.dirname(gone.inputFiles()[0].removeprefix("file://"))
    discard(gone)
    assert not os.path.exists(folder) and kept.count() == 3
