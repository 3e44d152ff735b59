"""Order listings, lookups, receipts and data-quality labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from brewlytics.functions.text import clean_text, clean_text_array, upper_first
from brewlytics.operators.sales import distinct_lines

LINE_FIELDS = ["id", "product_id", "product_name", "size", "temperature", "quantity", "unit_price", "subtotal",
               "customizations"]

# An address is local@domain. The local part is 1 to 64 characters from the
# allowed set with no leading, trailing or doubled dot; the domain is two or
# more labels of letters, digits and inner hyphens (1 to 63 characters each),
# the last all letters and at least two long. Matched case-insensitively.
EMAIL_PATTERN = (
    r"^(?=[^@]{1,64}@)[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+(\.[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+)*"
    r"@([A-Za-z0-9]([A-Za-z0-9-]{0,61}[A-Za-z0-9])?\.)+[A-Za-z]{2,63}\z"
)


def blank(column: str):
    """Null or empty text."""
    return F.col(column).isNull() | (F.col(column) == "")


def orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its distinct lines nested (sorted by line id) and the line count.

    Lines are grouped per order before the join, so the join sees one row per
    order; a group is one order's lines, which an order bounds.
    """
    nested = (distinct_lines(items)
              .groupBy("order_id")
              .agg(F.sort_array(F.collect_list(F.struct(*LINE_FIELDS))).alias("items")))
    empty = F.array().cast(nested.schema["items"].dataType)
    joined = orders.join(nested, orders["id"] == nested["order_id"], "left")
    items_col = F.coalesce(F.col("items"), empty)
    return joined.select(orders["id"], "order_number", "status", F.size(items_col).cast("int").alias("items_count"),
                         items_col.alias("items"))


def lookup_by_id(table: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``table`` for a table of keys (column ``key``), with ``found`` false for keys matching nothing.

    The keys are de-duplicated and joined to the table; a table's columns are
    null for keys not found.
    """
    keys = ids.select(F.col(key).alias("_key")).distinct()
    tagged = table.withColumn("_found", F.lit(True))
    joined = keys.join(tagged, keys["_key"] == tagged[key], "left")
    return joined.select(F.col("_key").alias(key), F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                         *[tagged[c] for c in table.columns if c != key])


def lookup_orders(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """Orders for a table of ``order_id`` keys, with ``found`` false for keys matching no order."""
    keys = ids.select("order_id").distinct()
    found = orders.select(F.col("id").alias("order_id"), "order_number", "customer_name", "status", "final_amount")
    return (keys.join(found, "order_id", "left")
            .select("order_id", F.col("order_number").isNotNull().alias("found"), "order_number", "customer_name",
                    "status", "final_amount"))


def order_receipts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each distinct line of an existing order rendered as receipt text."""
    lines = distinct_lines(items)
    o = orders.select(F.col("id").alias("order_id"), "order_number", "order_date", "status", "payment_method",
                      "customer_phone", "final_amount")
    joined = lines.join(o, "order_id", "inner")
    label = F.concat(
        F.col("product_name"),
        F.when(~blank("size"), F.concat(F.lit(" ("), F.col("size"), F.lit(")"))).otherwise(F.lit("")),
        F.when(~blank("temperature"), F.concat(F.lit(" - "), F.col("temperature"))).otherwise(F.lit("")),
    )
    return joined.select(
        F.col("id").alias("line_id"), "order_number",
        F.date_format("order_date", "MM/dd/yyyy").alias("date_text"),
        upper_first(F.col("status")).alias("status_text"),
        F.when(blank("payment_method"), F.lit("Cash")).otherwise(upper_first(F.col("payment_method")))
        .alias("payment_text"),
        F.when(blank("customer_phone"), F.lit("N/A")).otherwise(F.col("customer_phone")).alias("phone_text"),
        F.concat(F.lit("₱"), F.col("final_amount").cast("decimal(10,2)").cast("string")).alias("total_text"),
        label.alias("item_label"),
        F.concat(F.lit("₱"), F.col("subtotal").cast("decimal(10,2)").cast("string")).alias("subtotal_text"),
    )


def audit_emails(orders: DataFrame) -> DataFrame:
    """Label each order's customer email as missing, valid or invalid."""
    email = F.col("customer_email")
    status = (F.when(email.isNull() | (email == ""), F.lit("missing"))
              .when(email.rlike(EMAIL_PATTERN), F.lit("valid"))
              .otherwise(F.lit("invalid")))
    return orders.select("id", status.alias("email_status"))


def clean_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sanitise the named text columns (trim, then HTML-escape); other columns pass through.

    String columns are cleaned as a whole, string-array columns element by element.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def cleaned(c: str):
        if isinstance(types[c], ArrayType):
            return clean_text_array(F.col(c)).alias(c)
        return clean_text(F.col(c)).alias(c)

    return df.select([cleaned(c) if c in columns else F.col(c) for c in df.columns])
