"""Continuous stock ledger: arriving movements into live balances and low-stock alerts.

The replay is order-sensitive (deductions clamp at zero), and a movement may
arrive after later ones. The batch ledger's chunk decomposition makes late
rows cheap: each (ingredient, day) chunk reduces to one ``(lo, b)`` pair, so
a micro-batch recomputes only the chunks its rows fall in (from the stored
movements of those chunks), replaces their pairs, and rescans the small
per-ingredient table of pairs for new balances. Nothing is kept per
ingredient beyond its chunk pairs, so a hot ingredient costs one pair per day.

Sinks: ``movements`` (valid, de-duplicated by ``seq``), ``rejects``,
``log`` (ledger rows in versions), ``chunks`` (pairs recomputed by each
batch) and ``balances`` (closing balances after each batch).

A late movement changes the balances logged for later ones. So a batch logs
the rows of every chunk that it touches or whose opening balance it changes,
and of several rows with one ``seq`` the one of the last batch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlytics.operators import ledger, stock
from brewlytics.session import materialize
from brewlytics.sources import schemas
from brewlytics.streaming.common import read_sink, run_until_caught_up, write_batch

ORDER = ["ts", "seq"]
MOVEMENT_SCHEMA = ("seq long, ts timestamp_ntz, ingredient_id long, change_type string, amount decimal(10,2), "
                   "order_id long, notes string, kind string")
REJECT_SCHEMA = ("seq long, ts timestamp_ntz, ingredient_id long, change_type string, amount decimal(10,2), "
                 "order_id long, notes string, reason string")
CHUNK_SCHEMA = "ingredient_id long, _chunk timestamp_ntz, _lo decimal(38,2), _b decimal(38,2)"
# Chunk units the live ledger accepts: the movement sink is read back by month.
WITHIN_MONTH = ["month", "day", "hour", "minute", "second"]
BALANCE_SCHEMA = "ingredient_id long, closing_quantity decimal(20,2)"


MONTH = "_month string"


def _month(col: str = "ts"):
    return F.date_format(col, "yyyy-MM")


def stock_batch(batch: DataFrame, batch_id: int, ingredients: DataFrame, out_dir: str, chunk: str = "day") -> None:
    """Apply one micro-batch of stock commands.

    The movement sink is partitioned by month below each batch, and a batch
    reads back only the months its own rows fall in (a short list, taken from
    the batch), so the work per batch follows the batch, not the history.
    """
    if chunk not in WITHIN_MONTH:
        raise ValueError(f"live ledger chunks must not span months, got {chunk!r}")
    spark = batch.sparkSession
    moves_sink, chunk_sink = f"{out_dir}/movements", f"{out_dir}/chunks"
    valid, rejected = ledger.classify_movements(batch.dropDuplicates(["seq"]), ingredients)
    valid = valid.withColumn("_month", _month())
    months = [r[0] for r in valid.select("_month").distinct().collect()]
    earlier = (read_sink(spark, moves_sink, MOVEMENT_SCHEMA, before=batch_id, partitions=MONTH)
               .filter(F.col("_month").isin(months)).select("_month", "seq"))
    rejected = rejected.withColumn("_month", _month())
    reject_months = [r[0] for r in rejected.select("_month").distinct().collect()]
    earlier_rejects = (read_sink(spark, f"{out_dir}/rejects", REJECT_SCHEMA, before=batch_id, partitions=MONTH)
                       .filter(F.col("_month").isin(reject_months)).select("_month", "seq"))
    fresh = valid.join(earlier, ["_month", "seq"], "left_anti").withColumn("kind", F.col("change_type"))
    columns = [f.split(" ")[0] for f in MOVEMENT_SCHEMA.split(", ")]
    write_batch(fresh.select(*columns, "_month"), moves_sink, batch_id, partition_by=["_month"])
    write_batch(rejected.join(earlier_rejects, ["_month", "seq"], "left_anti"), f"{out_dir}/rejects", batch_id, partition_by=["_month"])

    stored = read_sink(spark, moves_sink, MOVEMENT_SCHEMA, before=batch_id + 1, partitions=MONTH)
    touched = (stored.filter(F.col("_month").isin(months) & (F.col("batch_id") == batch_id))
               .select("ingredient_id", F.date_trunc(chunk, "ts").alias("_chunk")).distinct())
    rows = ledger.chunk_rows(_of_chunks(stored, touched, months, chunk), ORDER, chunk)
    pairs_now = ledger.chunk_summaries(rows, ORDER).select(
        "ingredient_id", "_chunk", F.col("_lo").cast("decimal(38,2)").alias("_lo"),
        F.col("_b").cast("decimal(38,2)").alias("_b"))
    write_batch(pairs_now, chunk_sink, batch_id)

    opening = ledger.opening_balances(ingredients)
    openings = _openings(spark, chunk_sink, opening, batch_id + 1)
    write_batch(ledger.closing_balances(openings, opening), f"{out_dir}/balances", batch_id)

    before = _openings(spark, chunk_sink, opening, batch_id).select("ingredient_id", "_chunk", F.col("_open").alias("_was"))
    moved = (openings.join(before, ["ingredient_id", "_chunk"], "left").filter(~F.col("_open").eqNullSafe(F.col("_was")))
             .select("ingredient_id", "_chunk").unionByName(touched).distinct())
    moved = materialize(moved, "moved-chunks")
    months = [r[0] for r in moved.select(_month("_chunk")).distinct().collect()]
    rows = ledger.chunk_rows(_of_chunks(stored, moved, months, chunk), ORDER, chunk)
    write_batch(ledger.log_rows(ledger.rows_with_balances(rows, openings)), f"{out_dir}/log", batch_id)


def _of_chunks(stored: DataFrame, chunks: DataFrame, months: list[str], chunk: str) -> DataFrame:
    """The stored movements of some chunks, read from the months that these lie in."""
    return (stored.filter(F.col("_month").isin(months)).drop("batch_id", "_month")
            .withColumn("_chunk", F.date_trunc(chunk, "ts"))
            .join(chunks, ["ingredient_id", "_chunk"], "left_semi").drop("_chunk"))


def _openings(spark: SparkSession, sink: str, opening: DataFrame, before: int) -> DataFrame:
    """The opening balance of every chunk after the batches below ``before``."""
    pairs = (read_sink(spark, sink, CHUNK_SCHEMA, before=before)
             .groupBy("ingredient_id", "_chunk")
             .agg(F.max_by(F.struct("_lo", "_b"), "batch_id").alias("p"))
             .select("ingredient_id", "_chunk", "p._lo", "p._b"))
    return ledger.chunk_openings(pairs, opening)


def live_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stock log as the batch ledger gives it: the last version of each row."""
    log = read_sink(spark, f"{out_dir}/log", schemas.DERIVED["inventory_logs"])
    columns = [c for c in log.columns if c not in ("seq", "batch_id")]
    last = log.groupBy("seq").agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return last.select("seq", "row.*")


def start_stock_alerts(movements: DataFrame, ingredients: DataFrame, out_dir: str, checkpoint: str,
                       trigger: dict | None = None):
    writer = movements.writeStream.foreachBatch(lambda df, bid: stock_batch(df, bid, ingredients, out_dir))
    if trigger is None:
        return run_until_caught_up(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def live_alerts(spark: SparkSession, ingredients: DataFrame, out_dir: str) -> DataFrame:
    """Per ingredient: the latest closing balance, its usage status and its capacity warning."""
    balances = read_sink(spark, f"{out_dir}/balances", BALANCE_SCHEMA)
    latest = balances.groupBy("ingredient_id").agg(F.max_by("closing_quantity", "batch_id").alias("closing_quantity"))
    closed = (ingredients.join(latest, ingredients["id"] == latest["ingredient_id"], "left")
              .withColumn("closing_quantity", F.coalesce(F.col("closing_quantity"), F.col("available_quantity"))
                          .cast("decimal(20,2)"))
              .drop("ingredient_id"))
    usage = stock.low_stock_by_usage(closed.withColumn("available_quantity", F.col("closing_quantity")))
    warnings = stock.low_stock_warnings(closed, available="closing_quantity")
    return (closed.select("id", "closing_quantity")
            .join(usage.select("id", F.col("status").alias("usage_status")), "id", "left")
            .join(warnings, "id", "left")
            .select("id", "closing_quantity", "usage_status", "warning"))
