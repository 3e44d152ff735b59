"""Typed scans of the business tables.

``Tables`` reads each table of a folder lazily against its declared schema.
A file that lacks a required column is an error; optional columns that are
absent read as null. ``with_defaults`` fills the declared column defaults.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from brewlytics.sources import schemas


class MissingColumnError(ValueError):
    """A stored file lacks a column its table requires."""


def _with_all_digits(declared: DataType, stored: DataType | None) -> DataType:
    decimals = isinstance(declared, DecimalType) and isinstance(stored, DecimalType) and declared.scale == stored.scale
    return stored if decimals and stored.precision > declared.precision else declared


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table at ``path`` against its declared schema.

    The file's own column list is checked first (a footer read), so a missing
    required column fails fast instead of silently reading as null. A decimal
    stored with more digits than declared, such as a balance, keeps them.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    present = {f.name: f.dataType for f in reader.load(path).schema.fields}
    missing = [c for c in schemas.REQUIRED.get(name, []) if c not in present]
    if missing:
        raise MissingColumnError(f"{name} at {path} lacks required columns {missing}")
    declared = StructType([StructField(f.name, _with_all_digits(f.dataType, present.get(f.name))) for f in schemas.schema(name).fields])
    return reader.schema(declared).load(path)


def with_defaults(name: str, df: DataFrame) -> DataFrame:
    """Fill the declared column defaults of table ``name`` where values are null."""
    defaults = schemas.DEFAULTS.get(name, {})
    declared = {f.name: f.dataType for f in schemas.schema(name).fields}
    return df.select([
        F.coalesce(F.col(c), F.expr(defaults[c]).cast(declared[c])).alias(c) if c in defaults else F.col(c)
        for c in df.columns
    ])


def defaulted_cells(name: str, df: DataFrame) -> Column:
    """An aggregate counting the null cells ``with_defaults`` would fill."""
    cols = list(schemas.DEFAULTS.get(name, {}))
    if not cols:
        return F.lit(0).cast("bigint")
    return sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0)).cast("bigint")


class Tables:
    """Lazy, typed access to the tables of one folder (``<name>.parquet`` each)."""

    def __init__(self, spark: SparkSession, source: str, fmt: str = "parquet"):
        self.spark = spark
        self.source = source.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.source}/{name}.{self.fmt}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name, self.fmt)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def ingredients(self) -> DataFrame:
        return self.read("ingredients")

    @cached_property
    def product_ingredients(self) -> DataFrame:
        return self.read("product_ingredients")

    @cached_property
    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self.read("order_items")

    @cached_property
    def attachments(self) -> DataFrame:
        return self.read("attachments")

    @cached_property
    def ingredient_costs(self) -> DataFrame:
        return self.read("ingredient_costs")

    @cached_property
    def unit_conversions(self) -> DataFrame:
        return self.read("unit_conversions")

    @cached_property
    def order_customers(self) -> DataFrame:
        return self.read("order_customers")

    @cached_property
    def order_payloads(self) -> DataFrame:
        return self.read("order_payloads")

    @cached_property
    def order_requests(self) -> DataFrame:
        return self.read("order_requests")

    @cached_property
    def stock_movements(self) -> DataFrame:
        return self.read("stock_movements")

    @cached_property
    def carts(self) -> DataFrame:
        return self.read("carts")

    @cached_property
    def product_requests(self) -> DataFrame:
        return self.read("product_requests")

    @cached_property
    def ingredient_requests(self) -> DataFrame:
        return self.read("ingredient_requests")

    @cached_property
    def recipe_requests(self) -> DataFrame:
        return self.read("recipe_requests")


STORED_TABLE_FILES = ["products", "ingredients", "product_ingredients", "shop_orders", "order_items"]


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five stored tables, typed and with their column defaults filled."""
    tables = Tables(spark, source, fmt)
    return {name: with_defaults(name, tables.read(name)) for name in STORED_TABLE_FILES}


def load_report(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Per stored table: rows read (repeats included) and null cells given a default.

    One scan per table with a single aggregate each; the five one-row results
    are unioned.
    """
    tables = Tables(spark, source, fmt)
    parts = []
    for name in STORED_TABLE_FILES:
        df = tables.read(name)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), defaulted_cells(name, df).alias("defaulted_cells"))
                     .select(F.lit(name).alias("table_name"), "row_count", "defaulted_cells"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
