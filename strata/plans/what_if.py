"""How yearly figures change: under another cleansing rule, and from one monthly report to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_mixed_date
from strata.functions.money import cents, from_cents, round_money, sum_money
from strata.operators.quality import SHIPPED_RULES, RuleSet, dedup, passes_all
from strata.plans import sales
from strata.sources.tables import read_parquet_table


def rule_change_impact(orders: DataFrame, customers: DataFrame, products: DataFrame, now: RuleSet, then: RuleSet) -> DataFrame:
    """Yearly enriched orders and profit under the customer rules of ``now`` and of ``then``.

    ``orders`` and ``products`` are cleansed, ``customers`` is not. An order is enriched if any row of its customer
    passes, so both rule sets are tried in one pass over the customers and one join.
    """
    known = customers.select("Customer_ID", passes_all(now).alias("now"), passes_all(then).alias("then")).filter("now OR then")
    known = known.groupBy("Customer_ID").agg(F.bool_or("now").alias("now"), F.bool_or("then").alias("then"))
    flags = known.select("Customer_ID", F.to_json(F.struct("now", "then")).alias("Customer_Name"), F.lit(None).alias("Country"))
    flag = lambda name: F.get_json_object("Customer_Name", f"$.{name}") == "true"
    return sales.enrich_orders(orders, flags, products).groupBy("Order_year").agg(
        F.count_if(flag("now")).alias("orders_before"), F.count_if(flag("then")).alias("orders_after"),
        sum_money(F.when(flag("now"), F.col("Profit"))).alias("profit_before"),
        sum_money(F.when(flag("then"), F.col("Profit"))).alias("profit_after"))


def rule_change_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accepting every customer name that isn't empty would do to yearly orders and profit."""
    now = SHIPPED_RULES["customers"]
    then = RuleSet({**now.filters, "Customer_Name": ["not_null", "not_empty"]})
    return rule_change_impact(sales.cleanse_orders(sales.bronze_orders(spark, data_dir)), sales.bronze_customers(spark, data_dir),
                              sales.cleanse_products(sales.bronze_products(spark, data_dir)), now, then)


def profit_restatements(lines: DataFrame) -> DataFrame:
    """Lines and profit of each order year as reported at the end of every month in which lines landed.

    A month adds the versions of lines that landed in it and takes away those they replace;
    running sums over months give the reports, so no report goes through earlier lines again.
    """
    others = [F.col(c).asc_nulls_last() for c in lines.columns if c not in ("row_id", "landed_at")]
    monthly = dedup(lines.filter("row_id IS NOT NULL").withColumn("report_month", F.trunc("landed_at", "month")),
                    ["row_id", "report_month"], [F.col("landed_at").desc_nulls_last(), *others])
    profit = cents(round_money("profit"))
    new = F.struct(F.year(parse_mixed_date("order_date")).alias("order_year"), F.lit(1).alias("lines"),
                   F.coalesce(profit, F.lit(0)).alias("cents"), profit.isNotNull().cast("int").alias("priced"))
    versions = monthly.select("row_id", "report_month", new.alias("new")).withColumn(
        "old", F.lag("new").over(Window.partitionBy("row_id").orderBy("report_month")))
    signed = lambda v, sign: F.when(F.col(v).isNotNull(), F.struct(
        F.col(v)["order_year"].alias("order_year"), *((F.col(v)[c] * sign).alias(c) for c in ("lines", "cents", "priced"))))
    moves = versions.select("report_month", F.explode(F.array_compact(F.array(signed("new", 1), signed("old", -1)))).alias("m"))
    sums = [F.sum(c).alias(c) for c in ("lines", "cents", "priced")]
    moves = moves.select("report_month", "m.*").groupBy("report_month", "order_year").agg(*sums)
    landed = lines.filter("row_id IS NOT NULL").select(F.trunc("landed_at", "month")).distinct().collect()
    months = F.array(*(F.lit(r[0]) for r in landed)).cast("array<date>")
    none = moves.select("order_year").distinct().select(
        F.explode(months).alias("report_month"), "order_year", *(F.lit(0).cast("long").alias(c) for c in ("lines", "cents", "priced")))
    year = Window.partitionBy("order_year").orderBy("report_month")
    reports = moves.union(none).groupBy("report_month", "order_year").agg(*sums)
    return reports.select("report_month", "order_year", F.sum("lines").over(year).alias("lines"),
                          F.when(F.sum("priced").over(year) > 0, from_cents(F.sum("cents").over(year))).alias("total_profit"),
                          from_cents("cents").alias("change")).filter("lines > 0")


def profit_restatements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly reports of yearly profit, as late and corrected lines landed."""
    return profit_restatements(read_parquet_table(spark, data_dir, "raw_orders"))
