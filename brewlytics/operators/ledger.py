"""Stock ledger: replay deductions, restocks and adjustments into balances.

Each movement maps the balance before it to the balance after it:

* deduction ``d``: ``x -> max(0, x - d)`` (a shortfall is lost, never blocks)
* restock ``r``:   ``x -> x + r``
* adjustment ``a``: ``x -> a``

All three have the form ``x -> max(lo, x + b)`` (an adjustment is
``lo = a, b = -inf``), a form closed under composition, so a sequence of
movements composes associatively and the replay needs no sequential fold:

1. **Within a chunk** (one ingredient's movements in one time bucket, a day by
   default) the running count of adjustments splits the chunk into segments.
   In a segment, ``S`` is the running sum of ``+restock`` and ``-deduction``
   (starting from the adjustment's value after the first segment) and ``m``
   is the running minimum of ``S`` over deduction rows. The balance after a
   row is ``greatest(base + S, S - m)``, where ``base`` is the chunk's opening
   balance in the first segment and 0 after an adjustment.
2. **Across chunks** each chunk reduces to one ``(lo, b)`` pair. A running sum
   and running maximum over an ingredient's chunk pairs (a few hundred rows
   per ingredient a year at day granularity) give every chunk's opening
   balance in closed form.
3. The openings are joined back to the rows of step 1.

Chunks are processed in parallel, so an ingredient that holds a large share
of all movements is spread over as many tasks as it has chunks rather than
sorted in one task. A negative opening balance stays negative until a
deduction or adjustment, as the recursion says.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.sources.schemas import STOCK_CHANGE_TYPES

BALANCE = "decimal(20,2)"
DEDUCTION, RESTOCK, ADJUSTMENT = STOCK_CHANGE_TYPES

# Default notes when a manual movement carries none.
DEFAULT_NOTES = {RESTOCK: "Manual restock", ADJUSTMENT: "Manual adjustment"}


@dataclass
class Replay:
    """Ledger rows (one per applied movement) and the closing balance per ingredient."""

    rows: DataFrame
    closing: DataFrame


def _dec(col: Column) -> Column:
    return col.cast(BALANCE)


def chunk_rows(movements: DataFrame, order: list[str], chunk: str = "day", drop_copies: bool = True) -> DataFrame:
    """Step 1: per-row running sums within each (ingredient, chunk), independent of opening balances.

    Adds ``_chunk``, the segment number ``_seg``, the running sum ``_S``, the
    running deduction minimum ``_m`` and the same three for the previous row
    of the chunk (``_pS``, ``_pm``, ``_pseg``).
    """
    kind, amount = F.col("kind"), _dec(F.col("amount"))
    # Exact copies share ingredient, chunk and order keys, so they are removed
    # inside the partitioning the windows need, without a shuffle of their own.
    rows = (movements
            .withColumn("_chunk", F.date_trunc(chunk, F.col("ts")))
            .repartition("ingredient_id", "_chunk"))
    if drop_copies:
        rows = rows.dropDuplicates(["ingredient_id", "_chunk", *order])
    rows = (rows.withColumn("_is_adj", (kind == ADJUSTMENT).cast("int"))
            .withColumn("_step", F.when(kind == RESTOCK, amount).when(kind == DEDUCTION, -amount)
                        .otherwise(F.lit(0).cast(BALANCE))))
    in_chunk = Window.partitionBy("ingredient_id", "_chunk").orderBy(*order)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_seg", F.sum("_is_adj").over(upto))
    in_seg = (Window.partitionBy("ingredient_id", "_chunk", "_seg").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seg_start = F.when(F.col("_seg") > 0, F.first(F.when(kind == ADJUSTMENT, amount), ignorenulls=True).over(in_seg))
    rows = (rows
            .withColumn("_S", _dec(F.coalesce(seg_start, F.lit(0)) + F.sum("_step").over(in_seg)))
            .withColumn("_m", F.min(F.when(kind == DEDUCTION, F.col("_S"))).over(in_seg)))
    return (rows
            .withColumn("_pS", F.lag("_S").over(in_chunk))
            .withColumn("_pm", F.lag("_m").over(in_chunk))
            .withColumn("_pseg", F.lag("_seg").over(in_chunk))
            .drop("_is_adj", "_step"))


def chunk_summaries(rows: DataFrame, order: list[str]) -> DataFrame:
    """Step 2a: each chunk as one ``(lo, b)`` pair from its last row; ``b`` is null after an adjustment."""
    last = F.col("_last")
    return (rows.groupBy("ingredient_id", "_chunk")
            .agg(F.max_by(F.struct("_S", "_m", "_seg"), F.struct(*order)).alias("_last"))
            .select("ingredient_id", "_chunk",
                    F.when(last["_seg"] == 0, last["_S"] - last["_m"])
                    .otherwise(F.greatest(last["_S"], last["_S"] - last["_m"])).alias("_lo"),
                    F.when(last["_seg"] == 0, last["_S"]).alias("_b")))


def chunk_openings(summaries: DataFrame, opening: DataFrame) -> DataFrame:
    """Step 2b: every chunk's opening ``_open`` and closing ``_X`` balance, in closed form.

    ``X_c = max(X_{c-1} + b_c, lo_c)``; within a run of chunks after the last
    absorbing one (an adjustment), ``X_c = Q_c + max(V, max_j (lo_j - Q_j))``
    with ``Q`` the running sum of ``b`` and ``V`` the run's starting balance.
    """
    chunks = summaries.join(opening.select("ingredient_id", _dec(F.col("opening")).alias("_x0")), "ingredient_id")
    by_chunk = Window.partitionBy("ingredient_id").orderBy("_chunk")
    absorbing = F.col("_b").isNull()
    chunks = chunks.withColumn("_cseg", F.sum(absorbing.cast("int"))
                               .over(by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    in_cseg = (Window.partitionBy("ingredient_id", "_cseg").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunks = (chunks
              .withColumn("_V", F.when(F.col("_cseg") == 0, F.col("_x0"))
                          .otherwise(F.first(F.when(absorbing, F.col("_lo")), ignorenulls=True).over(in_cseg)))
              .withColumn("_Q", F.coalesce(F.sum(F.col("_b")).over(in_cseg), F.lit(0)))
              .withColumn("_R", F.max(F.col("_lo") - F.col("_Q")).over(in_cseg)))
    chunks = chunks.withColumn(
        "_X", _dec(F.when(absorbing, F.col("_lo")).otherwise(F.col("_Q") + F.greatest(F.col("_V"), F.col("_R")))))
    return (chunks.withColumn("_open", F.coalesce(F.lag("_X").over(by_chunk), F.col("_x0")))
            .select("ingredient_id", "_chunk", "_open", "_X"))


def rows_with_balances(rows: DataFrame, openings: DataFrame) -> DataFrame:
    """Step 3: previous and new balance of every row from its chunk's opening."""
    kind, amount = F.col("kind"), _dec(F.col("amount"))
    rows = rows.join(openings.select("ingredient_id", "_chunk", "_open"), ["ingredient_id", "_chunk"])
    base = F.when(F.col("_seg") == 0, F.col("_open")).otherwise(F.lit(0))
    new_q = _dec(F.greatest(base + F.col("_S"), F.col("_S") - F.col("_m")))
    prev_base = F.when(F.col("_pseg") == 0, F.col("_open")).otherwise(F.lit(0))
    prev_q = _dec(F.when(F.col("_pseg").isNull(), F.col("_open"))
                  .otherwise(F.greatest(prev_base + F.col("_pS"), F.col("_pS") - F.col("_pm"))))
    return (rows.withColumn("previous_quantity", prev_q).withColumn("new_quantity", new_q)
            .withColumn("quantity_change", _dec(F.when(kind == ADJUSTMENT, amount - F.col("previous_quantity"))
                                                .otherwise(amount)))
            .drop("_chunk", "_seg", "_S", "_m", "_pS", "_pm", "_pseg", "_open"))


def closing_balances(openings: DataFrame, opening: DataFrame) -> DataFrame:
    """Each ingredient's balance after its last chunk, or its opening balance without movements."""
    final = openings.groupBy("ingredient_id").agg(F.max_by("_X", "_chunk").alias("_close"))
    return (opening.join(final, "ingredient_id", "left")
            .select("ingredient_id", _dec(F.coalesce(F.col("_close"), F.col("opening"))).alias("closing_quantity")))


def replay(movements: DataFrame, opening: DataFrame, order: list[str], chunk: str = "day",
           drop_copies: bool = True) -> Replay:
    """Replay valid ``movements`` onto ``opening`` balances.

    ``movements`` needs ``ingredient_id``, ``kind`` (deduction, restock or
    adjustment), a non-negative ``amount``, ``ts`` and the columns of
    ``order`` (a total order within an ingredient that starts with ``ts``);
    other columns pass through. ``opening`` has ``ingredient_id`` and
    ``opening``. ``chunk`` is a ``date_trunc`` unit; any unit gives the same
    result, a finer one spreads hot ingredients over more tasks.

    Returns rows with ``previous_quantity``, ``new_quantity`` and
    ``quantity_change`` (the amount for deductions and restocks, the signed
    difference for adjustments) and the closing balance of every ingredient
    in ``opening`` (its opening balance when it has no movement).

    Rows that agree in ingredient and ``order`` are copies of one movement and
    count once, unless ``drop_copies`` is false.
    """
    rows = chunk_rows(movements, order, chunk, drop_copies)
    openings = chunk_openings(chunk_summaries(rows, order), opening)
    return Replay(rows=rows_with_balances(rows, openings), closing=closing_balances(openings, opening))


def movement_reason(ingredient_known: Column) -> Column:
    """Why a stock command cannot be applied, or null when it is valid."""
    ct, amount = F.col("change_type"), F.col("amount")
    return (F.when(~ct.isin(*STOCK_CHANGE_TYPES) | ct.isNull(), F.lit("unknown change type"))
            .when(~ingredient_known, F.lit("unknown ingredient"))
            .when(amount.isNull(), F.lit("missing amount"))
            .when((ct == RESTOCK) & (amount <= 0), F.lit("restock amount not positive"))
            .when(amount < 0, F.lit("negative amount")))


def classify_movements(movements: DataFrame, ingredients: DataFrame, kinds: list[str] | None = None
                       ) -> tuple[DataFrame, DataFrame]:
    """Split commands into valid and rejected; rejected rows carry a ``reason``.

    Only rows whose ``change_type`` is in ``kinds`` take part (all three types
    by default). Exact copies (rows repeating a ``seq``) are removed from the
    rejects here and from the valid rows by :func:`replay`, inside the
    partitioning its windows use.
    """
    kinds = kinds or list(STOCK_CHANGE_TYPES)
    cmds = movements
    if kinds != list(STOCK_CHANGE_TYPES):
        cmds = cmds.filter(F.col("change_type").isin(*kinds))
    known = ingredients.select(F.col("id").alias("ingredient_id"), F.lit(True).alias("_known")).distinct()
    tagged = (cmds.join(known, "ingredient_id", "left")
              .withColumn("reason", movement_reason(F.coalesce(F.col("_known"), F.lit(False)))).drop("_known"))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull()).dropDuplicates(["seq"])
    return valid, rejected


def opening_balances(ingredients: DataFrame) -> DataFrame:
    return ingredients.select(F.col("id").alias("ingredient_id"), F.col("available_quantity").alias("opening"))


def log_rows(rows: DataFrame) -> DataFrame:
    """Replayed stock commands as rows of the stock log, with the default notes of manual movements."""
    notes = F.coalesce(F.col("notes"), F.when(F.col("kind") == RESTOCK, F.lit(DEFAULT_NOTES[RESTOCK]))
                       .when(F.col("kind") == ADJUSTMENT, F.lit(DEFAULT_NOTES[ADJUSTMENT])))
    return rows.select("seq", "ingredient_id", "order_id", "change_type", "quantity_change",
                       "previous_quantity", "new_quantity", notes.alias("notes"), F.col("ts").alias("created_at"))


def stock_ledger(ingredients: DataFrame, movements: DataFrame, kinds: list[str] | None = None,
                 chunk: str = "day") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replay stock commands into inventory log rows, closing balances and rejects.

    Returns ``(log_rows, closing, rejected)``.
    """
    valid, rejected = classify_movements(movements, ingredients, kinds)
    valid = valid.withColumn("kind", F.col("change_type"))
    result = replay(valid, opening_balances(ingredients), ["ts", "seq"], chunk)
    return log_rows(result.rows), result.closing, rejected


def deduct_stock(ingredients: DataFrame, demand: DataFrame, chunk: str = "day") -> tuple[DataFrame, DataFrame]:
    """Deduct completion demand from stock, never below zero, logging the requested amount.

    ``demand`` rows (from :func:`ingredient_demand`) apply per ingredient in
    the completion's ``(ts, seq)`` order, then by line and amount. An ingredient
    that a recipe lists twice is deducted twice. Returns
    ``(log_rows, closing)``; demand for unknown ingredients is dropped.
    """
    known = ingredients.select(F.col("id").alias("ingredient_id"))
    rows = (demand.join(known, "ingredient_id", "left_semi")
            .withColumn("kind", F.lit(DEDUCTION)).withColumn("amount", F.col("demand")))
    result = replay(rows, opening_balances(ingredients), ["ts", "seq", "line_id", "demand"], chunk, drop_copies=False)
    notes = F.concat(F.lit("Order #"), F.col("order_id").cast("string"), F.lit(" completed - "),
                     F.col("product_name"))
    log = result.rows.select("seq", "line_id", "ingredient_id", "order_id", "quantity_change", "previous_quantity",
                             "new_quantity", notes.alias("notes"), F.col("ts").alias("created_at"))
    return log, result.closing


def with_closing_balances(ingredients: DataFrame, closing: DataFrame) -> DataFrame:
    """The ingredients table with ``available_quantity`` replaced by the closing balance.

    The column has the type of balances, since restocks can add up to more than a stored quantity holds.
    """
    bal = closing.select("ingredient_id", "closing_quantity")
    joined = ingredients.join(bal, ingredients["id"] == bal["ingredient_id"], "left")
    return joined.select(*[
        _dec(F.coalesce(F.col("closing_quantity"), ingredients["available_quantity"]))
        .alias("available_quantity") if c == "available_quantity" else ingredients[c]
        for c in ingredients.columns])


def inventory_history(log: DataFrame, ingredients: DataFrame, ingredient_id: int | None = None,
                      limit: int = 50) -> DataFrame:
    """The latest ``limit`` log rows with the ingredient name; newest first, ties by higher seq."""
    rows = log if not ingredient_id else log.filter(F.col("ingredient_id") == ingredient_id)
    names = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient_name"))
    order = [F.col("created_at").desc(), F.col("seq").desc()]
    top = rows.orderBy(*order).limit(limit)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(names, "ingredient_id", "left")
            .select("position", "seq", "ingredient_id", "ingredient_name", "change_type", "quantity_change",
                    "previous_quantity", "new_quantity", "notes", "created_at"))


def closing_from_log(log: DataFrame, ingredients: DataFrame, order: list[str]) -> DataFrame:
    """Closing balance per ingredient from written log rows: the last row's new balance, else the opening."""
    last = log.groupBy("ingredient_id").agg(F.max_by("new_quantity", F.struct(*order)).alias("_close"))
    opening = opening_balances(ingredients)
    return (opening.join(last, "ingredient_id", "left")
            .select("ingredient_id", _dec(F.coalesce(F.col("_close"), F.col("opening"))).alias("closing_quantity")))
