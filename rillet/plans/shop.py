"""Jobs over shop orders and their items: window and interval joins, folds, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import aggregates as agg
from rillet.operators import joins
from rillet.sources.tables import read_table


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, time and money of distinct orders (a repeated order row is a whole copy)."""
    return read_table(spark, tables_dir, "shop_orders").select("order_id", "order_ms", "money").distinct()


def items(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The given columns of distinct items, with their id (a repeated item row is a whole copy)."""
    return read_table(spark, tables_dir, "order_items").select("item_id", *columns).distinct()


def keyed_reduce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item quantities folded per SKU by addition."""
    rows = items(spark, tables_dir, "sku", "amount")
    return agg.keyed_reduce(rows, ["sku"], "amount", "amount_total")


def window_left_join(spark: SparkSession, tables_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Items paired with orders of the same id in the same window; items without one kept."""
    left = items(spark, tables_dir, "order_id", "item_ms", "sku")
    right = orders(spark, tables_dir)
    joined = joins.window_join(left, right, "order_id", "item_ms", "order_ms", size_ms, "left")
    return joined.select("item_id", "order_id", "window_start", "item_ms", "sku", "order_ms", "money")


def window_inner_join(spark: SparkSession, tables_dir: str, size_ms: int = 5_000) -> DataFrame:
    """Items paired with orders of the same id in the same window."""
    left = items(spark, tables_dir, "order_id", "item_ms", "sku")
    right = orders(spark, tables_dir)
    joined = joins.window_join(left, right, "order_id", "item_ms", "order_ms", size_ms, "inner")
    return joined.select("item_id", "order_id", "item_ms", "sku", "money")


def interval_join(spark: SparkSession, tables_dir: str, lower_ms: int = -1_000,
                  upper_ms: int = 1_000) -> DataFrame:
    """Items paired with orders of the same id placed within a time range around the item."""
    left = items(spark, tables_dir, "order_id", "item_ms")
    right = orders(spark, tables_dir)
    joined = joins.interval_join(left, right, "order_id", "item_ms", "order_ms", lower_ms, upper_ms)
    return joined.select("item_id", "order_id", "item_ms", "order_ms", "money")


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders merged with themselves by column name, duplicates kept."""
    rows = read_table(spark, tables_dir, "shop_orders").select("order_id", "order_ms", "money")
    return rows.unionByName(rows)


def item_amount_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item row's amount times ten as decimal text (null stays null)."""
    rows = read_table(spark, tables_dir, "order_items")
    return rows.select((F.col("amount").cast("bigint") * 10).cast("string").alias("value"))


def order_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Each order's money beside the total of its items, and what is missing on either side.

    ``status`` is ``no_order``, ``no_items``, ``unknown`` (an amount is missing),
    ``equal`` (within ``tolerance``) or ``different``.  Items without an order id
    form one row.
    """
    placed = orders(spark, tables_dir).select("order_id", F.col("money").alias("order_money"), F.lit(True).alias("_placed"))
    lines = items(spark, tables_dir, "order_id", "amount", "price")
    cost = F.col("amount").cast("double") * F.col("price")
    sums = lines.withColumn("_cost", cost).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.when(F.count("_cost") == F.count(F.lit(1)), agg.exact_sum("_cost")).alias("items_money"))
    both = placed.join(sums, "order_id", "full").withColumn("items", F.coalesce("_items", F.lit(0).cast("bigint")))
    status = (F.when(F.col("_placed").isNull(), "no_order").when(F.col("items") == 0, "no_items")
              .when(F.col("order_money").isNull() | F.col("items_money").isNull(), "unknown")
              .when(F.abs(F.col("order_money") - F.col("items_money")) < tolerance, "equal").otherwise("different"))
    return both.select("order_id", "order_money", "items", "items_money", status.alias("status"))
