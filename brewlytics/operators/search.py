"""Catalog and order listings: searches, the public menu and recipe views.

Search terms are prepared like stored text (trimmed, then HTML-escaped), so a
term such as ``O'`` finds the stored ``O&#039;``. ``%`` and ``_`` in a term
keep their wildcard meaning; matching ignores case but not accents, and a
null field never matches. Positions come from :func:`ordered_index`, which
numbers rows in a total order without gathering them into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewlytics.functions import stock as S
from brewlytics.functions.ordering import ordered_index
from brewlytics.functions.text import clean_term, contains_literally, form_urlencode, matches_any

PLACEHOLDER_IMAGE = "https://placeholder.invalid/300x200?text="


def search_orders(orders: DataFrame, status: str | None, term: str | None, literal: bool = False) -> DataFrame:
    """Orders with ``status`` (exact) whose number, name or email contains ``term``; newest first.

    ``literal`` gives the staff screen's filter instead: the raw term as a
    plain substring (no escaping, no wildcards), also matched on the phone.
    """
    hits = orders
    if status:
        hits = hits.filter(F.col("status") == F.lit(status))
    if term and literal:
        hits = hits.filter(contains_literally(["order_number", "customer_name", "customer_email", "customer_phone"],
                                              term))
    elif term:
        hits = hits.filter(matches_any(["order_number", "customer_name", "customer_email"], clean_term(term)))
    ranked = ordered_index(hits.select("id", "order_number", "customer_name", "order_date"),
                           [F.col("order_date").desc_nulls_last(), F.col("id").asc()])
    return ranked.select(F.col("position").cast("bigint"), "id", "order_number", "customer_name", "order_date")


def search_products(products: DataFrame, category: str | None, term: str | None, literal: bool = False
                    ) -> DataFrame:
    """Products of ``category`` (exact) whose name or description contains ``term``; newest first.

    Unavailable products are included. ``literal`` gives the staff screen's
    plain substring filter, which also searches the category.
    """
    hits = products
    if category:
        hits = hits.filter(F.col("category") == F.lit(category))
    if term and literal:
        hits = hits.filter(contains_literally(["name", "description", "category"], term))
    elif term:
        hits = hits.filter(matches_any(["name", "description"], clean_term(term)))
    ranked = ordered_index(hits.select("id", "name", "category", "base_price", "is_available", "created_at"),
                           [F.col("created_at").desc_nulls_last(), F.col("id").asc()])
    return ranked.select(F.col("position").cast("bigint"), "id", "name", "category", "base_price", "is_available")


def search_ingredients(ingredients: DataFrame, term: str | None, literal: bool = False) -> DataFrame:
    """Ingredients whose name contains ``term``, with whole-number usage; by name, ignoring case.

    ``literal`` matches the raw term as a plain substring, as the staff screen does.
    """
    hits = ingredients
    if term and literal:
        hits = hits.filter(contains_literally(["name"], term))
    elif term:
        hits = hits.filter(matches_any(["name"], clean_term(term)))
    rows = hits.select("id", "name", "unit", S.usage_percentage().alias("usage"))
    ranked = ordered_index(rows, [F.lower(F.col("name")).asc(), F.col("id").asc()])
    return ranked.select(F.col("position").cast("bigint"), "id", "name", "unit", "usage")


def public_menu(products: DataFrame, category: str | None = None) -> DataFrame:
    """Available products for customers, with a placeholder image link when none is stored."""
    menu = products.filter(F.col("is_available") == F.lit(True))
    if category:
        menu = menu.filter(F.col("category") == F.lit(category))
    image = F.col("image_url")
    img = (F.when(image.isNull() | (image == ""), F.concat(F.lit(PLACEHOLDER_IMAGE), form_urlencode(F.col("name"))))
           .otherwise(image))
    rows = menu.select("id", "name", F.col("base_price").alias("price"), F.col("category").alias("cat"),
                       img.alias("img"), "description")
    ranked = ordered_index(rows, [F.col("cat").asc(), F.lower(F.col("name")).asc(), F.col("id").asc()])
    return ranked.select(F.col("position").cast("bigint"), "id", "name", "price", "cat", "img", "description")


def product_recipe(recipes: DataFrame, ingredients: DataFrame, product_id: int) -> DataFrame:
    """One product's recipe rows with the ingredient's name and unit."""
    ing = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient_name"), "unit")
    return (recipes.filter(F.col("product_id") == F.lit(product_id))
            .join(ing, "ingredient_id", "inner")
            .select("id", "product_id", "ingredient_id", "quantity_needed", "ingredient_name", "unit"))


def recipe_catalog(recipes: DataFrame, products: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Every recipe row with both names and the unit, by product then ingredient name."""
    prod = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    ing = ingredients.select(F.col("id").alias("ingredient_id"), F.col("name").alias("ingredient_name"), "unit")
    rows = (recipes.join(prod, "product_id", "inner").join(ing, "ingredient_id", "inner")
            .select("id", "product_id", "product_name", "ingredient_id", "ingredient_name", "unit",
                    "quantity_needed"))
    ranked = ordered_index(rows, [F.lower(F.col("product_name")).asc(), F.lower(F.col("ingredient_name")).asc(),
                                  F.col("id").asc()])
    return ranked.select(F.col("position").cast("bigint"), "id", "product_id", "product_name", "ingredient_id",
                         "ingredient_name", "unit", "quantity_needed")
