"""Browser checkout: price cart lines, total carts and check the checkout rules.

A line's unit price is the product's base price plus its recognised add-ons
plus a flat charge for non-blank custom text; add-on names are trimmed and
matched with case. The student discount is rounded half up to cents first and
then subtracted, so total, discount and amount to pay always add up.

Lines are exploded in place (no shuffle) and priced against the catalog with
a join that adaptive execution broadcasts when the catalog is small; cart
totals are one grouped aggregate by cart.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlytics.functions.text import is_blank, trim_blanks
from brewlytics.sources.schemas import PROOF_METHODS

# Add-on prices in pesos, as offered on the menu.
ADD_ON_PRICES = {"Extra Shot": "20.00", "Caramel": "15.00", "Vanilla": "10.00", "Whipped": "15.00"}
CUSTOM_TEXT_PRICE = "20.00"
STUDENT_DISCOUNT = "0.10"
DEFAULT_SIZE = "medium"
DEFAULT_TEMPERATURE = "iced"

LINE_PRICE = "decimal(10,2)"
CART_MONEY = "decimal(12,2)"


def _price_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v).cast(LINE_PRICE)) for k, v in ADD_ON_PRICES.items()))


def extras_price(customizations: Column) -> Column:
    """The price of what a line's customization text asks for.

    Add-ons stand before the first part that starts with ``Custom:``. All that follows is custom text, commas included.
    """
    prices = _price_map()
    parts = F.transform(F.split(F.coalesce(customizations, F.lit("")), ","), trim_blanks)
    custom = F.array_position(F.transform(parts, lambda part: part.startswith("Custom:")), True).cast("int")
    add_ons = F.when(custom > 0, F.slice(parts, 1, F.greatest(custom - 1, F.lit(0)))).otherwise(parts)
    text = F.array_join(F.slice(parts, F.greatest(custom, F.lit(1)), F.size(parts)), ",")
    has_text = (custom > 0) & ~is_blank(F.substr(text, F.lit(len("Custom:") + 1)))
    total = F.aggregate(add_ons, F.lit(0).cast(LINE_PRICE),
                        lambda sum_, part: (sum_ + F.coalesce(F.try_element_at(prices, part), F.lit(0))).cast(LINE_PRICE))
    return (total + F.when(has_text, F.lit(CUSTOM_TEXT_PRICE)).otherwise(F.lit("0")).cast(LINE_PRICE)).cast(LINE_PRICE)


def cart_lines(carts: DataFrame) -> DataFrame:
    """One row per element of each cart's ``lines``."""
    return carts.select("cart_id", F.explode("lines").alias("ln")).select("cart_id", "ln.*")


def price_cart_lines(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Priced cart lines; an unknown product gives null name, unit price and subtotal."""
    prices = _price_map()
    names = F.transform(F.coalesce(F.col("add_ons"), F.array()), trim_blanks)
    known = F.filter(names, lambda n: F.map_contains_key(prices, n))
    add_on_total = F.aggregate(known, F.lit(0).cast(LINE_PRICE),
                               lambda acc, n: (acc + F.element_at(prices, n)).cast(LINE_PRICE))
    custom = trim_blanks(F.col("custom_text"))
    has_custom = custom.isNotNull() & (custom != "")
    custom_charge = F.when(has_custom, F.lit(CUSTOM_TEXT_PRICE).cast(LINE_PRICE)).otherwise(F.lit(0).cast(LINE_PRICE))
    parts = F.when(has_custom, F.concat(known, F.array(F.concat(F.lit("Custom: "), custom)))).otherwise(known)
    quantity = F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit(1)).otherwise(F.col("quantity"))
    catalog = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "base_price")
    lines = cart_lines(carts).join(catalog, "product_id", "left")
    unit = (F.col("base_price") + add_on_total + custom_charge).cast(LINE_PRICE)
    return lines.select(
        "cart_id", "line_no", "product_id", "product_name",
        F.lit(DEFAULT_SIZE).alias("size"), F.lit(DEFAULT_TEMPERATURE).alias("temperature"),
        quantity.cast("int").alias("quantity"),
        unit.alias("unit_price"),
        (unit * quantity).cast(CART_MONEY).alias("subtotal"),
        F.array_join(parts, ", ").alias("customizations"),
    )


def checkout_totals(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Per cart: line count, total, student discount and amount to pay."""
    sums = (price_cart_lines(carts, products).groupBy("cart_id")
            .agg(F.sum("subtotal").alias("_total")))
    base = carts.select("cart_id", "is_student", F.coalesce(F.size("lines"), F.lit(0)).cast("int").alias("line_count"))
    total = F.coalesce(F.col("_total"), F.lit(0)).cast(CART_MONEY)
    discount = (F.when(F.col("is_student") == F.lit(True), F.round(total * F.lit(STUDENT_DISCOUNT).cast("decimal(3,2)"), 2))
                .otherwise(F.lit(0)).cast(CART_MONEY))
    return (base.join(sums, "cart_id", "left")
            .select("cart_id", "line_count", total.alias("total_amount"), discount.alias("discount_amount"),
                    (total - discount).cast(CART_MONEY).alias("final_amount")))


def violation() -> Column:
    """The first checkout rule a cart breaks, or null."""
    lines = F.col("lines")
    method = F.col("payment_method")
    return (F.when(lines.isNull() | (F.size(lines) == 0), F.lit("no_lines"))
            .when(~F.coalesce(F.col("terms"), F.lit(False)), F.lit("terms"))
            .when(is_blank(F.col("customer_name")), F.lit("customer_name"))
            .when(is_blank(F.col("customer_phone")), F.lit("customer_phone"))
            .when(is_blank(F.col("room_number")), F.lit("room_number"))
            .when(method.isin(*PROOF_METHODS) & is_blank(F.col("payment_proof")), F.lit("payment_proof")))


def checkout_violations(carts: DataFrame) -> DataFrame:
    """Carts that cannot be checked out, with the first rule each breaks."""
    return carts.select("cart_id", violation().alias("violation")).filter(F.col("violation").isNotNull())


def checkout_carts(carts: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Price, total and check every cart.

    Returns ``(summary, orders, lines, rejects)``: one summary row per cart,
    passing carts as pending orders, their priced lines, and failing carts
    with their violation.
    """
    checked = carts.withColumn("violation", violation())
    totals = checkout_totals(carts, products)
    summary = (checked.select("cart_id", "violation").join(totals, "cart_id")
               .select("cart_id", F.col("violation").isNull().alias("accepted"), "violation", "line_count",
                       "total_amount", "discount_amount", "final_amount"))
    passing = checked.filter(F.col("violation").isNull())
    orders = (passing.join(totals, "cart_id")
              .select("cart_id", "customer_name", "customer_phone", "room_number", "payment_method", "payment_proof",
                      "is_student", "total_amount", "discount_amount", "final_amount",
                      F.lit("pending").alias("status"), F.lit("pending").alias("payment_status"),
                      F.col("created_at").alias("order_date")))
    lines = price_cart_lines(passing.select("cart_id", "lines"), products)
    rejects = checked.filter(F.col("violation").isNotNull()).drop("lines")
    return summary, orders, lines, rejects
