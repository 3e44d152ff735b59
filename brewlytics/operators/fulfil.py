"""End-to-end fulfilment of staff status changes.

Composes the lifecycle, rollup, recipe and ledger operators the way one
status-change request does in the shop: update the order, and when it is
newly completed, roll its lines into the daily product rollup, expand them
through recipes, deduct the ingredients (never below zero, logging the
requested amount) and report the ingredients that end up low.

Completions feed two branches (rollup and deduction); callers pass them in
already materialised so both branches read the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from brewlytics.operators import ledger, lifecycle, recipes, rollup, stock


@dataclass
class Fulfilment:
    orders: DataFrame
    status_rejects: DataFrame
    product_order_stats: DataFrame
    rollup_rejects: DataFrame
    ingredients: DataFrame
    inventory_logs: DataFrame
    low_stock_warnings: DataFrame


def fulfil_orders(orders: DataFrame, items: DataFrame, products: DataFrame, recipe_rows: DataFrame,
                  ingredients: DataFrame, requests: DataFrame, completions: DataFrame,
                  stats: DataFrame | None = None) -> Fulfilment:
    """Apply ``requests`` end to end; ``completions`` are their completion events (seq, order_id, ts).

    With ``stats=None`` the rollup is rebuilt from orders stored as completed
    plus the completions; otherwise the completions are merged into ``stats``.
    """
    _, updated, rejects = lifecycle.apply_status_changes(orders, requests)
    if stats is None:
        new_stats, rollup_rejects = rollup.merge_product_stats(None, orders, items, products, completions)
    else:
        weights = rollup.completion_weights(orders, completions)
        delta, rollup_rejects = rollup.rollup_delta(rollup.distinct_lines(items).join(weights, "order_id"), products)
        new_stats = rollup.merge_rollup(stats, delta)
    demand = recipes.ingredient_demand(completions, items, recipe_rows)
    log, closing = ledger.deduct_stock(ingredients, demand)
    balances = ledger.with_closing_balances(ingredients, closing)
    warnings = stock.low_stock_warnings(balances)
    return Fulfilment(orders=updated, status_rejects=rejects, product_order_stats=new_stats,
                      rollup_rejects=rollup_rejects, ingredients=balances, inventory_logs=log,
                      low_stock_warnings=warnings)
