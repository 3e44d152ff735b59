"""Customers over time: what returning ones spend, and how many of each month's new ones come back.

An order's customer is looked up by order id; 0 and null mean unknown. A customer may have a large share of all orders (a
shared front-desk account), so only sums per customer and month are brought together by customer, never the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlytics.functions.components import connected_components
from brewlytics.functions.numbers import MONEY_SUM
from brewlytics.functions.text import trim_blanks
from brewlytics.operators.orders import audit_emails
from brewlytics.operators.sales import is_completed


def customer_orders(orders: DataFrame, order_customers: DataFrame) -> DataFrame:
    """Completed orders: ``id, order_date, final_amount, customer_id`` (null if unknown)."""
    known = order_customers.filter("customer_id <> 0").select(F.col("order_id").alias("id"), "customer_id")
    return orders.filter(is_completed()).select("id", "order_date", "final_amount").join(known, "id", "left")


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Revenue of new, returning and unknown customers per month, and in the row ``all`` overall.

    ``orders`` comes from :func:`customer_orders`. A customer's first order (by date, nulls first, then id) is new, and all
    others are returning. Orders without a date count in ``all`` only.
    """
    first = orders.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(F.struct("order_date", "id")).alias("first"))
    first = first.select(F.col("first.id").alias("id"), F.lit(True).alias("is_first"))
    kind = F.when(F.col("customer_id").isNull(), "unknown").when(F.col("is_first"), "new").otherwise("returning")
    parts = (orders.join(first, "id", "left").groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), "customer_id", kind.alias("kind"))
             .agg(F.sum("final_amount").alias("revenue")))
    revenue = lambda which: F.coalesce(F.sum(F.when(F.col("kind") == which, F.col("revenue"))), F.lit(0)).cast(MONEY_SUM).alias(f"{which}_revenue")
    measures = [F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"), *map(revenue, ("new", "returning", "unknown")),
                F.count_distinct(F.when(F.col("kind") == "returning", F.col("customer_id"))).alias("returning_customers")]
    monthly = parts.filter("month IS NOT NULL").groupBy("month").agg(*measures)
    overall = parts.agg(*measures).select(F.lit("all").alias("month"), "*")
    share = F.try_divide(F.col("returning_revenue").cast("double"), F.col("total_revenue").cast("double"))
    return monthly.unionByName(overall).withColumn("returning_share", share)


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first orders: how many of its customers ordered again so many months later."""
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    active = orders.filter("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", number.alias("month")).distinct()
    active = active.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))  # a row per month at most
    counts = active.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("months_since")).agg(F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"))
    return (counts.withColumn("cohort_size", size)
            .select(cohort.alias("cohort"), "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def contact_keys(orders: DataFrame) -> DataFrame:
    """``id, key``: what an order shares with others of the same person, a valid email or a name with its phone number."""
    plain = lambda column: F.lower(trim_blanks(F.col(column)))
    orders = orders.select("id", plain("customer_email").alias("customer_email"), plain("customer_name").alias("name"),
                           F.regexp_replace("customer_phone", "[^0-9]", "").alias("digits"))
    emails = orders.join(audit_emails(orders).filter("email_status = 'valid'"), "id").select("id", F.struct("customer_email", F.lit("")).alias("key"))
    named = orders.filter("name NOT IN ('', 'walk-in') AND digits <> ''").select("id", F.struct("name", "digits").alias("key"))
    return emails.union(named)


def link_customers(orders: DataFrame) -> DataFrame:
    """Each order's person, named by the lowest order id, and how many orders that person has.

    Orders that share a contact key are linked to the first of them, never to each other, so a contact that very many
    orders share costs one link per order. Links then chain into persons.
    """
    keys = contact_keys(orders)
    first = keys.groupBy("key").agg(F.min("id").alias("first"))
    persons = connected_components(keys.join(first, "key").select("id", "first"))
    linked = (orders.select("id").join(persons.withColumnRenamed("node", "id"), "id", "left")
              .select(F.col("id").alias("order_id"), F.coalesce("component", "id").alias("person_id")))
    return linked.join(linked.groupBy("person_id").agg(F.count("*").alias("person_orders")), "person_id").select("order_id", "person_id", "person_orders")
