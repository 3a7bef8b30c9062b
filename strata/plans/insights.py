"""Analyses of raw order lines: product pairs, customer retention, wrong charges, hot orders.

All of them count repeated deliveries of a line once, and reduce rows before each
shuffle, so a customer, product or order with a large share of the lines stays harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_mixed_date
from strata.operators.quality import dedup
from strata.session import broadcast_if_bounded, run_folder
from strata.sources.tables import read_current, read_parquet_table, replace_table
from strata.streaming.orders import latest_versions


def frequently_bought_together(lines: DataFrame, baskets_location: str, one_in: int = 10_000) -> DataFrame:
    """Product pairs found together in at least one of `one_in` baskets, with their lift.

    A basket is the distinct products of an order. The baskets are stored at
    `baskets_location`, as they are read several times. Products in too few baskets
    can't be in a frequent pair, so they go before any pair is made.
    """
    baskets = (lines.filter(F.col("product_id").isNotNull() & (F.trim("order_id") != ""))
               .select("order_id", "product_id").distinct())
    replace_table(baskets, baskets_location)
    baskets = read_current(lines.sparkSession, baskets_location)
    total = baskets.select("order_id").distinct().count()
    frequent = baskets.groupBy("product_id").agg(F.count("*").alias("baskets")).filter(F.col("baskets") * one_in >= total)
    kept = baskets.join(frequent, "product_id")
    a = kept.toDF("product_a", "order_id", "in_a")
    b = kept.toDF("product_b", "order_id", "in_b")
    pairs = (a.join(b, "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b", "in_a", "in_b").agg(F.count("*").alias("orders"))
             .filter(F.col("orders") * one_in >= total))
    lift = F.col("orders").cast("double") * float(total) / (F.col("in_a").cast("double") * F.col("in_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """For customers by the month of their first order: how many order in each later month."""
    active = (lines.filter(F.col("customer_id") != "")
              .select("customer_id", F.trunc(parse_mixed_date("order_date"), "month").alias("month"))
              .filter("month IS NOT NULL").distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_since"))
              .agg(F.count("*").alias("customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size")))


def wrong_charges(lines: DataFrame, products: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Current order lines whose price fits none of their product's listed prices.

    `expected` is the nearest amount that a listed price, the quantity and the discount give.
    """
    listed = (products.filter((F.col("product_id") != "") & (F.col("price_per_product") > 0))
              .groupBy("product_id").agg(F.collect_set(F.col("price_per_product").cast("double")).alias("listed")))
    priced = latest_versions(lines).filter("price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL")

    def distance(listed_price):
        amount = listed_price * F.col("quantity") * (1 - F.col("discount"))
        return F.struct(F.abs(F.col("price") - amount).alias("off"), amount.alias("expected"))
    nearest = priced.join(broadcast_if_bounded(listed), "product_id").withColumn(
        "nearest", F.array_min(F.transform("listed", distance)))
    return nearest.filter(F.col("nearest.off") > tolerance).select(
        "row_id", "order_id", "product_id", "price", F.col("nearest.expected").alias("expected"),
        (F.col("price") - F.col("nearest.expected")).alias("difference"))


def one_line_per_order(lines: DataFrame) -> DataFrame:
    """The line with the smallest other columns of every order; lines without an order ID go.

    Every task first keeps its own smallest line of an order, so an order with a large
    share of all lines sends one line for each task.
    """
    others = [F.col(c).asc_nulls_last() for c in lines.columns if c != "order_id"]
    return dedup(lines.filter(F.col("order_id") != ""), ["order_id"], others)


def frequently_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequently_bought_together(read_parquet_table(spark, data_dir, "raw_orders"), run_folder(spark, "baskets"))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(read_parquet_table(spark, data_dir, "raw_orders"))


def price_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wrong_charges(read_parquet_table(spark, data_dir, "raw_orders"), read_parquet_table(spark, data_dir, "raw_products"))


def dedup_orders_hot_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_line_per_order(read_parquet_table(spark, data_dir, "raw_marketplace_orders"))
