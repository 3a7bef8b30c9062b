"""Silver and gold sales logic: cleansed dimensions and facts, the enriched
order table, the sales snapshot and the profit KPIs.

Plan shape: orders are deduplicated on their key (one shuffle, pre-reduced by a
partial ``WindowGroupLimit``), then joined to the two dimensions. A dimension
is broadcast only after a bounded row count proves it small; otherwise the
join is a shuffle join and AQE splits the hot customer's partition. Profit is
rounded per line and summed as exact integer cents, so totals are identical
whatever the partitioning. The snapshot aggregate and every KPI use partial
(map-side) aggregation, so the walk-in customer that holds a tenth of all lines
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.config import (
    CUSTOMER_HEADERS,
    ORDER_HEADERS,
    PRODUCT_HEADERS,
    SILVER_CUSTOMER_COLUMNS,
    SILVER_ORDER_COLUMNS,
    SILVER_PRODUCT_COLUMNS,
    bronze_names,
    landed_names,
)
from strata.functions.dates import parse_mixed_date
from strata.functions.money import round_money, sum_money
from strata.operators.quality import SHIPPED_RULES, RuleSet, cleanse
from strata.operators.schema import quoted
from strata.session import broadcast_all_bounded, broadcast_if_bounded
from strata.sources.tables import read_parquet_table

ENRICHED_COLUMNS = [
    "Customer_Name", "Customer_ID", "Country", "Order_ID", "Order_Date",
    "Profit", "Product_ID", "Category", "Sub_Category", "Order_year",
]
SNAPSHOT_KEYS = ["Category", "Sub_Category", "Customer_ID", "Order_Year"]


def rename_landed(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Give landed lower-case columns (``order_id``) their bronze names (``Order_ID``).

    Other columns keep their names and values.
    """
    mapping = dict(zip(landed_names(headers), bronze_names(headers)))
    new = [mapping.get(c, c) for c in df.columns]
    return df if new == df.columns else df.toDF(*new)


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only ``columns``, in that order."""
    return df.select(*[quoted(c) for c in columns])


def cleanse_customers(bronze: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Customers with a valid name and a non-empty ID, one row per Customer_ID."""
    return cleanse(project(bronze, SILVER_CUSTOMER_COLUMNS), rules or SHIPPED_RULES["customers"])


def cleanse_products(bronze: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Products with a non-empty ID, one row per Product_ID."""
    return cleanse(project(bronze, SILVER_PRODUCT_COLUMNS), rules or SHIPPED_RULES["products"])


def distinct_orders(bronze: DataFrame, rules: RuleSet | None = None) -> DataFrame:
    """Orders with a non-empty ID, one row per Order_ID, dates as typed.

    The row that stays of an order also stays among the rows that stay of any parts of the table.
    """
    return cleanse(project(bronze, SILVER_ORDER_COLUMNS), rules or SHIPPED_RULES["orders"])


def cleanse_orders(bronze: DataFrame, rules: RuleSet | None = None, day_first: bool = False) -> DataFrame:
    """Orders with a non-empty ID, one row per Order_ID, then dates parsed.

    Dedup compares the raw date text; only the survivors are parsed.
    """
    out = distinct_orders(bronze, rules)
    return out.withColumn("Order_Date", parse_mixed_date("Order_Date", day_first=day_first))


def order_year(col: Column | str) -> Column:
    """Integer calendar year of a date, NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c).cast("int")


def join_customers(orders: DataFrame, customers: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Inner-join cleansed orders to cleansed customers on Customer_ID; round profit."""
    dim = customers.select("Customer_ID", "Customer_Name", "Country")
    dim = _hint(dim, broadcast)
    joined = orders.join(dim, on="Customer_ID", how="inner")
    return joined.select(
        "Order_ID", "Order_Date", "Customer_ID", "Customer_Name", "Country", "Product_ID",
        round_money("Profit").alias("Profit"),
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast: bool | None = None,
) -> DataFrame:
    """The enriched order table: orders with customer and product attributes.

    Orders whose customer or product is missing from the dimensions are
    dropped (inner joins). Profit is rounded to cents and ``Order_year`` added.
    ``broadcast=None`` broadcasts each dimension only if its size is checked
    to be bounded (both checks run as one job); ``True``/``False`` force the
    choice.
    """
    cdim = customers.select("Customer_ID", "Customer_Name", "Country")
    pdim = products.select("Product_ID", "Category", "Sub_Category")
    if broadcast is None:
        cdim, pdim = broadcast_all_bounded([cdim, pdim])
        broadcast_c = broadcast_p = False
    else:
        broadcast_c = broadcast_p = broadcast
    with_customer = join_customers(orders, cdim, broadcast_c)
    joined = with_customer.join(F.broadcast(pdim) if broadcast_p else pdim, on="Product_ID", how="inner")
    return joined.select(
        "Customer_Name", "Customer_ID", "Country", "Order_ID", "Order_Date", "Profit",
        "Product_ID", "Category", "Sub_Category", order_year("Order_Date").alias("Order_year"),
    )


def _hint(dim: DataFrame, broadcast: bool | None) -> DataFrame:
    if broadcast is None:
        return broadcast_if_bounded(dim)
    return F.broadcast(dim) if broadcast else dim


def sales_snapshot(enriched: DataFrame) -> DataFrame:
    """Exact sum of rounded profit per category, sub-category, customer and year."""
    return (
        enriched.groupBy(
            "Category", "Sub_Category", "Customer_ID", F.col("Order_year").alias("Order_Year")
        )
        .agg(sum_money("Profit").alias("Total_Profit"))
    )


def profit_by(snapshot: DataFrame, dims: Sequence[tuple[str, str]]) -> DataFrame:
    """A KPI: rounded total profit of the snapshot grouped by ``dims``.

    ``dims`` are (snapshot column, output name) pairs.
    """
    return snapshot.groupBy(*[F.col(c).alias(o) for c, o in dims]).agg(
        round_money(sum_money("Total_Profit")).alias("TOTAL_PROFIT")
    )


KPI_DIMS: dict[str, list[tuple[str, str]]] = {
    "year": [("Order_Year", "ORDER_YEAR")],
    "category_year": [("Category", "CATEGORY"), ("Order_Year", "ORDER_YEAR")],
    "customer": [("Customer_ID", "CUSTOMER_ID")],
    "customer_year": [("Customer_ID", "CUSTOMER_ID"), ("Order_Year", "ORDER_YEAR")],
}


def profit_by_year(snapshot: DataFrame) -> DataFrame:
    return profit_by(snapshot, KPI_DIMS["year"])


def profit_by_category_year(snapshot: DataFrame) -> DataFrame:
    return profit_by(snapshot, KPI_DIMS["category_year"])


def profit_by_customer(snapshot: DataFrame) -> DataFrame:
    return profit_by(snapshot, KPI_DIMS["customer"])


def profit_by_customer_year(snapshot: DataFrame) -> DataFrame:
    return profit_by(snapshot, KPI_DIMS["customer_year"])


def kpi_report(snapshot: DataFrame) -> DataFrame:
    """All four KPIs in one result, computed in one pass with grouping sets.

    ``kpi`` names the grouping; columns a KPI does not group by are NULL.
    """
    base = snapshot.select(
        F.col("Category").alias("CATEGORY"),
        F.col("Customer_ID").alias("CUSTOMER_ID"),
        F.col("Order_Year").alias("ORDER_YEAR"),
        "Total_Profit",
    )
    grouped = base.groupingSets(
        [["ORDER_YEAR"], ["CATEGORY", "ORDER_YEAR"], ["CUSTOMER_ID"], ["CUSTOMER_ID", "ORDER_YEAR"]],
        "CATEGORY", "CUSTOMER_ID", "ORDER_YEAR",
    ).agg(
        F.grouping_id("CATEGORY", "CUSTOMER_ID", "ORDER_YEAR").alias("gid"),
        round_money(sum_money("Total_Profit")).alias("TOTAL_PROFIT"),
    )
    # grouping_id bits: CATEGORY=4, CUSTOMER_ID=2, ORDER_YEAR=1 (a set bit means "not grouped").
    kpi = (
        F.when(F.col("gid") == 6, "year")
        .when(F.col("gid") == 2, "category_year")
        .when(F.col("gid") == 5, "customer")
        .when(F.col("gid") == 4, "customer_year")
    )
    return grouped.select(kpi.alias("kpi"), "CATEGORY", "CUSTOMER_ID", "ORDER_YEAR", "TOTAL_PROFIT")


def top_customers_by_year(customer_year: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable customers per year (ties by Customer_ID).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per year in each
    map task before the shuffle.
    """
    rows = customer_year.filter(F.col("ORDER_YEAR").isNotNull() & F.col("TOTAL_PROFIT").isNotNull())
    w = Window.partitionBy("ORDER_YEAR").orderBy(F.col("TOTAL_PROFIT").desc(), F.col("CUSTOMER_ID").asc_nulls_last())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("ORDER_YEAR", F.col("rank").cast("int").alias("rank"), "CUSTOMER_ID", "TOTAL_PROFIT")


def yearly_profit_growth(by_year: DataFrame) -> DataFrame:
    """Year-over-year change of the yearly KPI, against the calendar year before."""
    cur = by_year.filter(F.col("ORDER_YEAR").isNotNull())
    prev = cur.select((F.col("ORDER_YEAR") + 1).alias("ORDER_YEAR"), F.col("TOTAL_PROFIT").alias("PREV_PROFIT"))
    j = cur.join(prev, on="ORDER_YEAR", how="left")
    growth = F.when(
        F.col("PREV_PROFIT").isNotNull() & (F.col("PREV_PROFIT") != 0) & F.col("TOTAL_PROFIT").isNotNull(),
        (F.col("TOTAL_PROFIT") - F.col("PREV_PROFIT")) / F.abs(F.col("PREV_PROFIT")),
    )
    return j.select("ORDER_YEAR", "TOTAL_PROFIT", "PREV_PROFIT", growth.cast("double").alias("GROWTH"))


def profit_by_subcategory_year(snapshot: DataFrame) -> DataFrame:
    """Total profit and distinct customers per category, sub-category and year."""
    return snapshot.groupBy(
        F.col("Category").alias("CATEGORY"), F.col("Sub_Category").alias("SUB_CATEGORY"),
        F.col("Order_Year").alias("ORDER_YEAR"),
    ).agg(
        F.countDistinct("Customer_ID").cast("long").alias("CUSTOMERS"),
        round_money(sum_money("Total_Profit")).alias("TOTAL_PROFIT"),
    ).select("CATEGORY", "SUB_CATEGORY", "ORDER_YEAR", "CUSTOMERS", "TOTAL_PROFIT")


def profit_by_country_year(enriched: DataFrame) -> DataFrame:
    """Order count and total profit per customer country and order year."""
    return enriched.groupBy("Country", "Order_year").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        round_money(sum_money("Profit")).alias("total_profit"),
    )


def loss_making_products(enriched: DataFrame) -> DataFrame:
    """Products whose enriched orders lose money in total over all years."""
    per = enriched.groupBy("Product_ID", "Category", "Sub_Category").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        round_money(sum_money("Profit")).alias("total_profit"),
    )
    return per.filter(F.col("total_profit") < 0)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables (``raw_orders.parquet`` and friends).
# ---------------------------------------------------------------------------


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_landed(read_parquet_table(spark, data_dir, "raw_orders"), ORDER_HEADERS)


def bronze_customers(spark: SparkSession, data_dir: str, name: str = "raw_customers") -> DataFrame:
    return rename_landed(read_parquet_table(spark, data_dir, name), CUSTOMER_HEADERS)


def bronze_products(spark: SparkSession, data_dir: str, name: str = "raw_products") -> DataFrame:
    return rename_landed(read_parquet_table(spark, data_dir, name), PRODUCT_HEADERS)


def cleansed_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, customers, products) cleansed by the shipped rules."""
    return (
        cleanse_orders(bronze_orders(spark, data_dir)),
        cleanse_customers(bronze_customers(spark, data_dir)),
        cleanse_products(bronze_products(spark, data_dir)),
    )


def enriched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched order table built from the landed tables."""
    return enrich_orders(*cleansed_inputs(spark, data_dir))


def snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_snapshot(enriched_job(spark, data_dir))


def cleanse_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_customers(bronze_customers(spark, data_dir))


def cleanse_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_products(bronze_products(spark, data_dir))


def cleanse_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_orders(bronze_orders(spark, data_dir))


def order_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse_orders_job(spark, data_dir).select("Order_ID", order_year("Order_Date").alias("Order_year"))


def join_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers, _ = cleansed_inputs(spark, data_dir)
    return join_customers(orders, customers)


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(bronze_orders(spark, data_dir), SILVER_ORDER_COLUMNS)


def round_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_parquet_table(spark, data_dir, "raw_orders")
    return raw.select(
        F.col("row_id").alias("Row_ID"), F.col("profit").alias("Profit"),
        round_money("profit").alias("Profit_rounded"),
    )


def profit_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_year(snapshot_job(spark, data_dir))


def profit_by_category_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_category_year(snapshot_job(spark, data_dir))


def profit_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_customer(snapshot_job(spark, data_dir))


def profit_by_customer_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_customer_year(snapshot_job(spark, data_dir))


def profit_by_subcategory_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_subcategory_year(snapshot_job(spark, data_dir))


def profit_by_country_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit_by_country_year(enriched_job(spark, data_dir))


def loss_making_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_making_products(enriched_job(spark, data_dir))


def top_customers_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_year(profit_by_customer_year_job(spark, data_dir))


def yearly_profit_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_profit_growth(profit_by_year_job(spark, data_dir))


def kpi_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_report(snapshot_job(spark, data_dir))


def sales_snapshot_line_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot that keeps every line of multi-line orders (dedup on Order_ID and Row_ID)."""
    bronze = bronze_orders(spark, data_dir)
    rules = RuleSet(
        filters={"Order_ID": ["not_null", "not_empty"]},
        dedup_key=("Order_ID", "Row_ID"),
        order_by=["Order_Date", "Customer_ID", "Product_ID", "Profit"],
    )
    lines = cleanse(project(bronze, SILVER_ORDER_COLUMNS + ["Row_ID"]), rules)
    lines = lines.withColumn("Order_Date", parse_mixed_date("Order_Date")).drop("Row_ID")
    customers = cleanse_customers(bronze_customers(spark, data_dir))
    products = cleanse_products(bronze_products(spark, data_dir))
    return sales_snapshot(enrich_orders(lines, customers, products))
