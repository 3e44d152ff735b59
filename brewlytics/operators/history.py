"""Every version of each menu item: when it held, and what it sold then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.numbers import MONEY_SUM
from brewlytics.functions.ordering import ordered_index
from brewlytics.functions.periods import in_force
from brewlytics.functions.sequencing import with_latest, with_previous
from brewlytics.functions.text import clean_text
from brewlytics.operators.sales import distinct_lines, is_completed
from brewlytics.session import materialize

FIELDS = ["name", "category", "base_price", "is_available"]
START = "0001-01-01"  # stands for the time before all requests


def _accepted(products: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored products and the requests that changed one, with the values each gives (null: unchanged)."""
    stored = products.select(F.col("id").alias("product_id"), F.lit(START).cast("timestamp_ntz").alias("ts"), F.lit(0).cast("bigint").alias("seq"),
                             F.lit("stored").alias("outcome"), *FIELDS)
    done = outcomes.filter(F.col("outcome").isin("created", "patched", "deleted")).select("seq", F.col("id").alias("product_id"), "outcome")
    # A new product is available unless its request says otherwise.
    available = F.coalesce("is_available", F.when(F.col("outcome") == "created", F.lit(True)))
    given = requests.drop("id").join(done, "seq").select(
        "product_id", "ts", "seq", "outcome", clean_text(F.col("name")).alias("name"), clean_text(F.col("category")).alias("category"),
        "base_price", available.alias("is_available"))
    return stored.unionByName(given)


def product_versions(products: DataFrame, requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``product_id, version, valid_from, valid_to`` and the fields that make a version.

    ``outcomes`` are those of :func:`catalog.apply_product_requests`. Requests of one moment count together, so a product
    that is changed and changed back at once has no version of its own for that. Edits are carried forward month by
    month, so a product that is edited all the time is spread over its months.
    """
    month = F.trunc("ts", "month")
    edits = with_latest(_accepted(products, requests, outcomes), "product_id", ["ts", "seq"], {f"new_{f}": f for f in FIELDS}, month)
    state = F.when(F.col("outcome") != "deleted", F.struct(*[F.col(f"new_{f}").alias(f) for f in FIELDS]))
    moments = edits.groupBy("product_id", "ts").agg(F.max_by(F.struct(state.alias("state")), "seq").alias("_last"))
    moments = with_previous(moments.select("product_id", "ts", "_last.state"), "product_id", ["ts"], "state", month, "before")
    changes = ordered_index(moments.filter(~F.col("state").eqNullSafe(F.col("before"))), [F.col("ts")], groups=["product_id"], name="version")
    following = changes.select("product_id", (F.col("version") - 1).alias("version"), F.col("ts").alias("valid_to"))
    return (changes.filter("state IS NOT NULL").join(following, ["product_id", "version"], "left")
            .select("product_id", F.col("version").cast("int").alias("version"), F.when(F.col("ts") > F.lit(START).cast("timestamp_ntz"), F.col("ts")).alias("valid_from"),
                    "valid_to", "state.*"))


def with_sales(versions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``units_sold`` and ``revenue`` of completed orders placed while each version held."""
    versions = materialize(versions, "product-versions")
    dated = orders.filter(is_completed() & F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), "order_date")
    lines = distinct_lines(items).join(dated, "order_id").select("product_id", "order_date", "quantity", "subtotal")
    periods = versions.select("product_id", "version", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    sold = (in_force(lines, periods, "product_id", "order_date", times=dated).groupBy("product_id", "version")
            .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("amount")))
    return (versions.join(sold, ["product_id", "version"], "left")
            .select(*versions.columns, F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"), F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("revenue")))
