"""Storage of what a job changes: its result, the tables it leaves behind and the requests it rejects.

Each table is a folder with a part ``run=<number>`` for every run that had something new. The result is written last, so
a run without a whole result was interrupted: it doesn't count, and the next run does its work again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from brewlytics.session import materialize, new_work_dir


def _runs(spark: SparkSession, output: str, name: str, whole: bool = True) -> list[int]:
    """The numbers of the runs that wrote a table, in order."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/{name}")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    parts = [part.getPath() for part in files.listStatus(folder)] if files.exists(folder) else []
    done = lambda part: files.exists(spark._jvm.org.apache.hadoop.fs.Path(part, "_SUCCESS"))
    return sorted(int(part.getName()[4:]) for part in parts if part.getName().startswith("run=") and (done(part) or not whole))


def stored_table(spark: SparkSession, output: str | None, name: str, adds: bool = False) -> DataFrame | None:
    """A table under ``output`` as the last run left it, or with ``adds`` the rows of all runs; None before the first."""
    runs = _runs(spark, output, "result") if output else []
    return spark.read.parquet(*[f"{output}/{name}/run={run}" for run in (runs if adds else runs[-1:])]) if runs else None


def _digest(table: DataFrame) -> tuple:
    """The same for tables with the same rows in any order."""
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def save_results(job: str, output: str | None, result: DataFrame, adds: bool = False, grown: dict[str, DataFrame] | None = None,
                 **tables: DataFrame) -> DataFrame:
    """Write ``result`` and each of ``tables`` as Parquet under ``output``, and return the stored result.

    Without ``output``, a fresh folder under the session's shared work folder is used. A run that finds nothing new
    writes nothing. Otherwise its tables take the place of the last run's, or with ``adds``, for jobs that leave out
    what earlier runs have applied, their rows are added to them. The tables of ``grown`` hold new rows only, which are
    always added; with them, a run without new rows has nothing new.
    """
    spark, grown = result.sparkSession, grown or {}
    output = output or new_work_dir(spark, job)
    tables = {**grown, **tables, "result": result}
    if _runs(spark, output, "result"):
        if grown:
            grown = {name: materialize(table, f"{job}-{name}") for name, table in grown.items()}
            tables |= grown
            new = any(not table.isEmpty() for table in grown.values())
        else:
            tables = {name: materialize(table, f"{job}-{name}") for name, table in tables.items()}
            if adds:
                new = not tables["result"].isEmpty()
            else:
                new = any(_digest(table) != _digest(stored_table(spark, output, name)) for name, table in tables.items())
        if not new:
            return stored_table(spark, output, "result", adds)
    run = max((run for name in tables for run in _runs(spark, output, name, whole=False)), default=0) + 1
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{output}/{name}/run={run}")
    return stored_table(spark, output, "result", adds)
