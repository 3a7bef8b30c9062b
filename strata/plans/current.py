"""Sales tables that follow their deliveries without being rebuilt, and lines as things stood when they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import CUSTOMER_HEADERS
from strata.functions.dates import parse_mixed_date, reads_day_first
from strata.functions.money import cents, from_cents, round_money
from strata.operators.quality import SHIPPED_RULES, RuleSet, cleanse, dedup
from strata.plans import sales
from strata.plans.reports import align_orders_like
from strata.session import broadcast_if_bounded, run_folder
from strata.sources.tables import read_current_part, read_parquet_table, replace_tables, upsert
from strata.streaming.orders import latest_versions

KEYS = {"orders": "Order_ID", "customers": "Customer_ID", "products": "Product_ID"}


def totals(orders: DataFrame, customers: DataFrame, products: DataFrame, sign: int = 1) -> DataFrame:
    """What the orders add to each group of the sales snapshot (or take from it): cents, prices and orders."""
    enriched = sales.enrich_orders(orders.withColumn("Order_Date", parse_mixed_date("Order_Date")), customers, products)
    return enriched.withColumnRenamed("Order_year", "Order_Year").groupBy(*sales.SNAPSHOT_KEYS).agg(
        (F.coalesce(F.sum(cents("Profit")), F.lit(0)) * sign).alias("cents"), (F.count("Profit") * sign).alias("priced"),
        (F.count("*") * sign).alias("orders"))


def start_snapshot(orders: DataFrame, customers: DataFrame, products: DataFrame, location: str) -> None:
    """Store the first sales snapshot, with the cleansed tables behind it. ``orders`` has dates as typed."""
    replace_tables(location, {"orders": orders, "customers": customers, "products": products,
                              "snapshot": totals(orders, customers, products)})


def update_snapshot(delivery: DataFrame, table: str, location: str) -> None:
    """Bring a delivery of cleansed ``orders``, ``customers`` or ``products`` into the stored snapshot.

    Only orders that the delivery touches are enriched: as they were, to take their profit
    out of its groups, and as they are now, to add it. Groups without orders vanish. The changed table
    and the snapshot become visible together, so a stopped run can be repeated, and a
    delivery that is applied twice changes nothing. Deliveries may come in any order.
    """
    spark, key = delivery.sparkSession, KEYS[table]
    old = {name: read_current_part(spark, location, name) for name in (*KEYS, "snapshot")}
    delivery = delivery.select(*old[table].columns)
    new = dict(old)
    if table == "orders":
        hit = broadcast_if_bounded(delivery.select(key))
        before = old[table].join(hit, key, "left_semi").select(*delivery.columns)
        after = sales.distinct_orders(before.unionByName(delivery))
        new[table] = old[table].join(hit, key, "left_anti").select(*delivery.columns).unionByName(after)
    else:
        changed = broadcast_if_bounded(delivery.subtract(old[table]).select(key))
        before = after = old["orders"].join(changed, key, "left_semi")
        new[table] = upsert(old[table], delivery, [key])
    moved = totals(before, old["customers"], old["products"], -1).unionByName(totals(after, new["customers"], new["products"]))
    snapshot = old["snapshot"].unionByName(moved).groupBy(*sales.SNAPSHOT_KEYS).agg(
        *(F.sum(c).alias(c) for c in ("cents", "priced", "orders"))).filter("orders > 0")
    replace_tables(location, {table: new[table], "snapshot": snapshot})


def stored_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The snapshot as it stands; groups with only NULL profits have a NULL total."""
    return read_current_part(spark, location, "snapshot").select(
        *sales.SNAPSHOT_KEYS, F.when(F.col("priced") > 0, from_cents("cents")).alias("Total_Profit"))


def snapshot_kept_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales snapshot after later deliveries of customers, products and orders, none of which rebuilt it."""
    location, regular = run_folder(spark, "current-sales"), read_parquet_table(spark, data_dir, "raw_orders")
    orders = lambda table: sales.distinct_orders(align_orders_like(read_parquet_table(spark, data_dir, table), regular.schema))
    customers = lambda table: sales.cleanse_customers(sales.bronze_customers(spark, data_dir, table))
    products = lambda table: sales.cleanse_products(sales.bronze_products(spark, data_dir, table))
    start_snapshot(orders("raw_orders"), customers("raw_customers"), products("raw_products"), location)
    update_snapshot(customers("raw_customer_updates"), "customers", location)
    update_snapshot(products("raw_product_updates"), "products", location)
    update_snapshot(orders("raw_orders_drift"), "orders", location)
    return stored_snapshot(spark, location)


def customer_versions(sheets: DataFrame) -> DataFrame:
    """Cleansed customers of all dated sheets, each valid from its sheet's landing until the customer's next one.

    ``sheets`` has bronze names and ``landed_at``; sheets that landed together are one delivery, cleansed by itself.
    """
    rows = sheets.select(*sales.SILVER_CUSTOMER_COLUMNS, F.col("landed_at").alias("valid_from"))
    valid = dedup(cleanse(rows, RuleSet(SHIPPED_RULES["customers"].filters)), ["valid_from", "Customer_ID"])
    following = Window.partitionBy("Customer_ID").orderBy("valid_from")
    return valid.withColumn("valid_to", F.lead("valid_from").over(following))


def with_customer_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Order lines with their customer as known when the line landed; lines without one are left out.

    A line meets only the versions of its own customer, of which there are no more than sheets.
    """
    versions = broadcast_if_bounded(versions.withColumnRenamed("Customer_ID", "customer"))
    known = ((F.col("customer_id") == F.col("customer")) & (F.col("landed_at") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("landed_at") < F.col("valid_to"))))
    return lines.join(versions, known).select(
        "row_id", "order_id", "customer_id", F.col("Customer_Name").alias("customer_name"), F.col("Country").alias("country"),
        round_money("profit").alias("profit"), "landed_at", "valid_from")


def orders_with_customer_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines with the customer's name and country of the time they landed."""
    sheets = sales.rename_landed(read_parquet_table(spark, data_dir, "raw_customer_sheets"), CUSTOMER_HEADERS)
    return with_customer_as_of(latest_versions(read_parquet_table(spark, data_dir, "raw_orders")), customer_versions(sheets))


def dates_by_file(lines: DataFrame, text: str = "order_date", file: str = "source_file") -> DataFrame:
    """``lines`` with day_first, how their file writes numeric dates; its votes; and the date read that way.

    Dates that can be read only one way vote. More votes for day first make the file day first;
    otherwise, also without votes, it is month first.
    """
    votes = lines.groupBy(F.col(file).alias("__file")).agg(
        F.count_if(reads_day_first(text)).alias("day_first_votes"), F.count_if(~reads_day_first(text)).alias("month_first_votes"))
    read = lines.join(broadcast_if_bounded(votes), F.col(file).eqNullSafe(F.col("__file"))).drop("__file")
    read = read.withColumn("day_first", F.col("day_first_votes") > F.col("month_first_votes"))
    return read.withColumn("date", F.when(F.col("day_first"), parse_mixed_date(text, day_first=True)).otherwise(parse_mixed_date(text)))


def partner_order_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order dates of partners, read in the day-month order that each partner file uses."""
    lines = read_parquet_table(spark, data_dir, "raw_partner_orders").select("source_file", "row_id", "order_date")
    return dates_by_file(lines).select("source_file", "row_id", F.col("order_date").alias("order_date_text"),
                                       F.col("date").alias("order_date"), "day_first", "day_first_votes", "month_first_votes")
