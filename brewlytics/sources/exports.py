"""Report sinks: quoted CSV and JSON records with a summary.

Both write with Spark's file writers, one part file per task, so an export
grows with the cluster rather than funnelling through one writer. Each CSV
part starts with the header line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType, TimestampNTZType, TimestampType


def as_text(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Every column rendered as text: decimals at their scale, timestamps formatted, null as ''."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.date_format(c, timestamp_format)
        elif isinstance(f.dataType, DecimalType):
            c = c.cast("string")
        else:
            c = c.cast("string")
        cols.append(F.coalesce(c, F.lit("")).alias(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; every value quoted, inner quotes doubled, no trimming."""
    (as_text(df).write.mode("errorifexists")
     .option("header", "true").option("quoteAll", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""')
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with every column as text; quoted empty fields stay ''."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true").option("emptyValue", "").option("nullValue", "\u0000null\u0000")
            .csv(path))


def export_csv(report: DataFrame, path: str) -> DataFrame:
    """Write ``report`` to ``path`` as quoted CSV and return the written rows read back as text."""
    write_csv(report, path)
    return read_csv_text(report.sparkSession, path, report.columns)


def export_json(report: DataFrame, path: str, report_type: str, start: str, end: str,
                generated_at: dt.datetime | None = None) -> DataFrame:
    """Write report rows as JSON records (null fields kept) and a one-row summary beside them.

    Records go to ``<path>/records`` and the summary to ``<path>/summary``;
    the summary row is returned, counted from the records as written.
    """
    report.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{path}/records")
    return write_summary(report.sparkSession.read.schema(report.schema).json(f"{path}/records"), path, report_type, start, end, generated_at)


def write_summary(written: DataFrame, path: str, report_type: str, start: str, end: str, generated_at: dt.datetime | None = None) -> DataFrame:
    """Write one row that describes the records read back as ``written`` to ``<path>/summary``, and return it."""
    spark = written.sparkSession
    generated_at = generated_at or dt.datetime.now().replace(microsecond=0)
    summary = written.agg(F.count(F.lit(1)).alias("total_records")).select(
        F.lit(report_type).alias("report_type"),
        F.lit(dt.date.fromisoformat(start)).alias("start_date"),
        F.lit(dt.date.fromisoformat(end)).alias("end_date"),
        F.lit(generated_at).cast("timestamp_ntz").alias("generated_at"),
        F.col("total_records").cast("bigint"))
    summary.write.mode("errorifexists").option("ignoreNullFields", "false").json(f"{path}/summary")
    summary_schema = "report_type string, start_date date, end_date date, generated_at timestamp_ntz, total_records bigint"
    return spark.read.schema(summary_schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(
        f"{path}/summary")


def export_report(report: DataFrame, path: str, fmt: str, report_type: str, start: str, end: str) -> DataFrame:
    """Write a report as ``csv`` or ``json`` to ``<path>/records`` with its summary beside it, and return the summary."""
    if fmt == "json":
        return export_json(report, path, report_type, start, end)
    if fmt != "csv":
        raise ValueError(f"unknown format {fmt!r}")
    return write_summary(export_csv(report, f"{path}/records"), path, report_type, start, end)
