"""Data-quality and operations reports over the landed deliveries and layers.

Each report is a distributed aggregate over whole tables; at most a handful of
summary numbers reach the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.config import (
    CUSTOMER_HEADERS,
    ORDER_HEADERS,
    PRODUCT_HEADERS,
    PRODUCT_OPTIONAL_HEADERS,
    bronze_names,
    landed_names,
    shipped_sources,
)
from strata.functions.dates import ambiguous_day_month, date_layout, parse_mixed_date
from strata.functions.money import round_money, sum_money
from strata.operators.quality import SHIPPED_RULES, Rule, cleanse_tables, dedup, rejected_rows, rule_failures
from strata.operators.schema import align_columns, clean_column_names, quoted, schema_changes, with_optional_columns
from strata.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from strata.plans import sales
from strata.session import broadcast_if_bounded, run_folder
from strata.sources.files import read_sources
from strata.sources.landing import corrupt_files, read_landed_csv, read_landed_excel, read_landed_json
from strata.sources.tables import preview, read_parquet_table


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, name)


# --- dates ---------------------------------------------------------------------


def observe_unreadable_dates(parsed: DataFrame, text: str = "Order_Date_text",
                             date: str = "Order_Date") -> tuple[DataFrame, Observation]:
    """Attach a count of non-empty date texts that did not parse.

    The count is collected by ``DataFrame.observe`` while the caller's own
    action computes the rows, so it costs no extra pass; read it with
    ``observation.get["unreadable_dates"]`` afterwards. It also shows in the
    query's observed metrics (event log, listeners).
    """
    obs = Observation("unreadable_order_dates")
    bad = F.col(text).isNotNull() & (F.col(text) != "") & F.col(date).isNull()
    observed = parsed.observe(obs, F.sum(F.when(bad, 1).otherwise(0)).alias("unreadable_dates"),
                              F.count(F.lit(1)).alias("lines"))
    return observed, obs


def parse_mixed_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its date text and the parsed date (NULL when unreadable).

    The number of unreadable texts is observed as the rows are computed;
    ``unparseable_dates`` lists the texts themselves.
    """
    raw = _raw(spark, data_dir, "raw_orders")
    parsed = raw.select(F.col("row_id").alias("Row_ID"), F.col("order_date").alias("Order_Date_text"),
                        parse_mixed_date("order_date").alias("Order_Date"))
    return observe_unreadable_dates(parsed)[0]


def unparseable_dates(orders: DataFrame, col: str = "order_date") -> DataFrame:
    """Distinct non-empty date texts that do not parse, with how many lines carry each."""
    c = quoted(col)
    bad = orders.filter(c.isNotNull() & (c != "") & parse_mixed_date(c).isNull())
    return bad.groupBy(c.alias("order_date_text")).agg(F.count(F.lit(1)).alias("lines"))


def unparseable_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparseable_dates(_raw(spark, data_dir, "raw_orders"))


def date_format_profile(orders: DataFrame, col: str = "order_date") -> DataFrame:
    """How many lines use each textual date layout, and how many are day/month ambiguous."""
    c = quoted(col)
    return orders.groupBy(date_layout(c).alias("layout")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(ambiguous_day_month(c), 1).otherwise(0)).cast("long").alias("ambiguous"),
    )


def date_format_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_format_profile(_raw(spark, data_dir, "raw_orders"))


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Per landing month: lines, lines landing over 30 days after their order date, max delay."""
    d = parse_mixed_date("order_date")
    rows = orders.select(F.col("landed_at"), d.alias("od")).filter(F.col("od").isNotNull())
    delay = F.datediff(F.to_date("landed_at"), F.col("od"))
    return rows.groupBy(F.trunc(F.to_date("landed_at"), "month").alias("landed_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(delay > 30, 1).otherwise(0)).cast("long").alias("late_lines"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def late_arrivals_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(_raw(spark, data_dir, "raw_orders"))


# --- rules and keys --------------------------------------------------------------


def rule_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "raw_products")
    return raw.filter(Rule.parse("not_null").passes(F.col("product_id")))


def rule_not_empty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "raw_products")
    return raw.filter(Rule.parse("not_empty").passes(F.col("product_id")))


def rule_regex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "raw_customers")
    rule = Rule.parse(SHIPPED_RULES["customers"].filters["Customer_Name"][0])
    return raw.filter(rule.passes(F.col("customer_name")))


def dedup_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup(_raw(spark, data_dir, "raw_customers"), ["customer_id"])


def conflicting_keys(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Keys carried by at least two distinct rows (NULL equal to NULL).

    Two partially aggregated group-bys: first per distinct row, then per key,
    so a key with many repeats never lands whole in one task.
    """
    k = quoted(key)
    rows = df.filter(k.isNotNull() & (k != ""))
    per_row = rows.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy(k).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.countDistinct(quoted(attribute)).cast("long").alias("categories"),
    )
    return per_key.filter(F.col("variants") >= 2)


def conflicting_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflicting_keys(_raw(spark, data_dir, "raw_products"), "product_id", "category")


def cleanse_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the customer, product and order deliveries by the shipped rules; the
    drifted order delivery has none and passes through. Reports rows in and out."""
    tables = {
        "customers": sales.project(sales.bronze_customers(spark, data_dir), sales.SILVER_CUSTOMER_COLUMNS),
        "products": sales.project(sales.bronze_products(spark, data_dir), sales.SILVER_PRODUCT_COLUMNS),
        "orders": sales.project(sales.bronze_orders(spark, data_dir), sales.SILVER_ORDER_COLUMNS),
        "orders_drift": _raw(spark, data_dir, "raw_orders_drift"),
    }
    out = cleanse_tables(tables, SHIPPED_RULES)
    out["orders"] = out["orders"].withColumn("Order_Date", parse_mixed_date("Order_Date"))
    marked = [frame.select(F.lit(name).alias("table_name"), F.lit(kept).alias("kept"))
              for kept, frames in ((False, tables), (True, out)) for name, frame in frames.items()]
    rows = reduce(DataFrame.unionByName, marked).groupBy("table_name").agg(
        F.count_if(~F.col("kept")).alias("rows_in"), F.count_if("kept").alias("rows_out"))
    names = spark.createDataFrame([(name,) for name in tables], "table_name string")
    return names.join(F.broadcast(rows), "table_name", "left").fillna(0)


def rule_failure_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, column and rule, how many rows fail that rule alone (plus dedup losers)."""
    inputs = {
        "customers": sales.bronze_customers(spark, data_dir),
        "products": sales.bronze_products(spark, data_dir),
        "orders": sales.bronze_orders(spark, data_dir),
    }
    parts = [rule_failures(df, name, SHIPPED_RULES[name]) for name, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_reject_reasons() -> list[tuple[str, "F.Column"]]:
    """Why the shipped rules drop a customer row, in the order they are tried."""
    name_rule = Rule.parse(SHIPPED_RULES["customers"].filters["Customer_Name"][0])
    return [
        ("null_key", F.col("Customer_ID").isNull()),
        ("empty_key", F.col("Customer_ID") == ""),
        ("invalid_name", name_rule.fails(F.col("Customer_Name"))),
    ]


def rejected_customers(bronze: DataFrame) -> DataFrame:
    """Every customer row the shipped cleansing drops, with the first reason that applies."""
    projected = sales.project(bronze, sales.SILVER_CUSTOMER_COLUMNS)
    return rejected_rows(projected, SHIPPED_RULES["customers"], customer_reject_reasons())


# --- schema ---------------------------------------------------------------------


def align_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_columns(_raw(spark, data_dir, "raw_orders_drift"), landed_names(ORDER_HEADERS), extra="null")


def align_extra_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_columns(_raw(spark, data_dir, "raw_orders"), landed_names(ORDER_HEADERS), extra="null")


def align_orders_like(df: DataFrame, reference: StructType) -> DataFrame:
    """An order delivery with exactly the expected columns under bronze names.

    Columns it lacks (or misspells) are NULL, typed as in ``reference``.
    """
    expected = StructType([reference[n] for n in landed_names(ORDER_HEADERS)])
    return align_columns(df, expected, extra="drop").toDF(*bronze_names(ORDER_HEADERS))


def align_drifted_orders(regular: DataFrame, drifted: DataFrame) -> DataFrame:
    """Both order deliveries in one table with the expected columns under bronze names."""
    return align_orders_like(regular, regular.schema).unionByName(align_orders_like(drifted, regular.schema))


def align_drifted_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return align_drifted_orders(_raw(spark, data_dir, "raw_orders"), _raw(spark, data_dir, "raw_orders_drift"))


def clean_column_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _raw(spark, data_dir, "landing_files")
    return clean_column_names(with_optional_columns(read_landed_csv(files), PRODUCT_OPTIONAL_HEADERS))


EXPECTED_BY_TABLE = {
    "raw_orders": ORDER_HEADERS, "raw_orders_drift": ORDER_HEADERS,
    "raw_customers": CUSTOMER_HEADERS, "raw_customer_updates": CUSTOMER_HEADERS,
    "raw_products": PRODUCT_HEADERS, "raw_product_updates": PRODUCT_HEADERS,
}


def schema_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and extra columns per delivery, and order columns whose type drifted.

    Works on table schemas only (no data is scanned).
    """
    rows = []
    schemas = {t: _raw(spark, data_dir, t).schema for t in EXPECTED_BY_TABLE}
    for table, headers in EXPECTED_BY_TABLE.items():
        rows += [(table, *change) for change in schema_changes(schemas[table], landed_names(headers))]
    base = {f.name: f.dataType for f in schemas["raw_orders"].fields}
    for f in schemas["raw_orders_drift"].fields:
        if f.name in landed_names(ORDER_HEADERS) and f.name in base and base[f.name] != f.dataType:
            rows.append(("raw_orders_drift", f.name, "type_changed", f.dataType.simpleString()))
    schema = StructType([StructField("table_name", StringType()), StructField("column", StringType()),
                         StructField("change", StringType()), StructField("detail", StringType())])
    return spark.createDataFrame(rows, schema)


def corrupt_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrupt_files(_raw(spark, data_dir, "landing_files"))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the raw order delivery for a quick look."""
    return preview(_raw(spark, data_dir, "raw_orders"), 5)


# --- sketches -------------------------------------------------------------------


def approx_distinct_customers_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "raw_orders")
    return raw.groupBy(F.year(parse_mixed_date("order_date")).cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("customer_id").cast("long").alias("customers"),
    )


def approx_profit_quantiles_by_ship_mode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "raw_orders").filter(F.col("profit").isNotNull())
    q = raw.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("n"),
                                     approx_quantiles("profit", [0.5, 0.9, 0.99]).alias("q"))
    return q.select("ship_mode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "raw_orders")
    return heavy_hitters(raw, "product_id", support=0.005, floor=0.0025).select(
        "product_id", F.col("lines").cast("long"))


# --- joins and reconciliation ------------------------------------------------------


def orphan_order_lines(orders: DataFrame, raw_customer_ids: DataFrame, customers: DataFrame,
                       raw_product_ids: DataFrame, products: DataFrame) -> DataFrame:
    """Cleansed orders that the inner joins drop, counted by the first reason that applies."""
    def flags(ids: DataFrame, key: str, name: str) -> DataFrame:
        return broadcast_if_bounded(ids.select(F.col(key).alias(key)).distinct().withColumn(name, F.lit(True)))

    j = (orders
         .join(flags(raw_customer_ids, "Customer_ID", "raw_c"), "Customer_ID", "left")
         .join(flags(customers, "Customer_ID", "clean_c"), "Customer_ID", "left")
         .join(flags(raw_product_ids, "Product_ID", "raw_p"), "Product_ID", "left")
         .join(flags(products, "Product_ID", "clean_p"), "Product_ID", "left"))
    reason = (
        F.when(F.col("Customer_ID").isNull(), "null_customer")
        .when(F.col("raw_c").isNull(), "unknown_customer")
        .when(F.col("clean_c").isNull(), "rejected_customer")
        .when(F.col("Product_ID").isNull(), "null_product")
        .when(F.col("raw_p").isNull(), "unknown_product")
        .when(F.col("clean_p").isNull(), "rejected_product")
    )
    tagged = j.select(reason.alias("reason"), round_money("Profit").alias("Profit"))
    return tagged.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("orders"), sum_money("Profit").alias("profit"))


def orphan_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, customers, products = sales.cleansed_inputs(spark, data_dir)
    return orphan_order_lines(
        orders, sales.bronze_customers(spark, data_dir), customers,
        sales.bronze_products(spark, data_dir), products,
    )


def _exact_sum(col: str):
    return F.sum(F.col(col).cast("decimal(38,10)")).cast("double")


def layer_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and profit totals per stage: raw, cleansed, enriched, snapshot, yearly KPI."""
    raw = _raw(spark, data_dir, "raw_orders")
    orders, customers, products = sales.cleansed_inputs(spark, data_dir)
    enriched = sales.enrich_orders(orders, customers, products).persist()
    snapshot = sales.sales_snapshot(enriched).persist()
    kpi = sales.profit_by_year(snapshot)

    def stage(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"), _exact_sum(col).alias("profit")).select(
            F.lit(name).alias("stage"), "rows", "profit")

    parts = [stage("raw", raw, "profit"), stage("cleansed", orders, "Profit"),
             stage("enriched", enriched, "Profit"), stage("snapshot", snapshot, "Total_Profit"),
             stage("kpi_year", kpi, "TOTAL_PROFIT")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of each KPI against the snapshot total; consistent within rounding."""
    snapshot = sales.snapshot_job(spark, data_dir).persist()
    report = sales.kpi_report(snapshot)
    totals = report.groupBy("kpi").agg(F.count(F.lit(1)).alias("groups"), sum_money("TOTAL_PROFIT").alias("total"))
    snap_total = snapshot.agg(sum_money("Total_Profit").alias("t")).first()["t"]
    st = F.lit(snap_total).cast("double")
    return totals.select(
        "kpi", "groups", "total", st.alias("snapshot_total"),
        F.coalesce(F.abs(F.col("total") - st) <= F.lit(0.005) * F.col("groups"), F.lit(False)).alias("consistent"),
    )


# --- raw readers over the landed file listing -----------------------------------------


def scan_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the landed product CSV files, with source headers and inferred types."""
    return read_landed_csv(_raw(spark, data_dir, "landing_files"))


def scan_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every object of the landed order JSON files (invalid files give no rows)."""
    return read_landed_json(_raw(spark, data_dir, "landing_files"))


def scan_excel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data row of the Worksheet sheet of the landed customer workbooks, as text."""
    return read_landed_excel(_raw(spark, data_dir, "landing_files"), sheet="Worksheet")


def read_configured_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three configured sources by name; one row per source with its rows and columns."""
    sources = shipped_sources("raw", run_folder(spark, "unused-bronze"))
    frames = read_sources(spark, ["Products", "Orders", "Customer"], sources, _raw(spark, data_dir, "landing_files"))
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("source"), "rows", F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
        for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
