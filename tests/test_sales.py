import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import reports, sales, sales_sql

TABLES = ["raw_orders", "raw_customers", "raw_products", "raw_orders_drift",
          "raw_customer_updates", "raw_product_updates"]

# query job -> reference SQL stating the same result
PAIRS = {
    "cleanse_customers": (sales.cleanse_customers_job, sales_sql.CLEANSE_CUSTOMERS_SQL),
    "cleanse_products": (sales.cleanse_products_job, sales_sql.CLEANSE_PRODUCTS_SQL),
    "cleanse_orders": (sales.cleanse_orders_job, sales_sql.CLEANSE_ORDERS_SQL),
    "order_year": (sales.order_year_job, sales_sql.ORDER_YEAR_SQL),
    "join_customers": (sales.join_customers_job, sales_sql.JOIN_CUSTOMERS_SQL),
    "enrich_orders": (sales.enriched_job, sales_sql.ENRICH_ORDERS_SQL),
    "sales_snapshot": (sales.snapshot_job, sales_sql.SALES_SNAPSHOT_SQL),
    "profit_by_year": (sales.profit_by_year_job, sales_sql.PROFIT_BY_YEAR_SQL),
    "profit_by_category_year": (sales.profit_by_category_year_job, sales_sql.PROFIT_BY_CATEGORY_YEAR_SQL),
    "profit_by_customer": (sales.profit_by_customer_job, sales_sql.PROFIT_BY_CUSTOMER_SQL),
    "profit_by_customer_year": (sales.profit_by_customer_year_job, sales_sql.PROFIT_BY_CUSTOMER_YEAR_SQL),
    "profit_by_subcategory_year": (sales.profit_by_subcategory_year_job, sales_sql.PROFIT_BY_SUBCATEGORY_YEAR_SQL),
    "profit_by_country_year": (sales.profit_by_country_year_job, sales_sql.PROFIT_BY_COUNTRY_YEAR_SQL),
    "loss_making_products": (sales.loss_making_products_job, sales_sql.LOSS_MAKING_PRODUCTS_SQL),
    "top_customers_by_year": (sales.top_customers_by_year_job, sales_sql.TOP_CUSTOMERS_BY_YEAR_SQL),
    "yearly_profit_growth": (sales.yearly_profit_growth_job, sales_sql.YEARLY_PROFIT_GROWTH_SQL),
    "kpi_report": (sales.kpi_report_job, sales_sql.KPI_REPORT_SQL),
    "round_profit": (sales.round_profit_job, sales_sql.ROUND_PROFIT_SQL),
    "project_columns": (sales.project_columns_job, sales_sql.PROJECT_COLUMNS_SQL),
    "parse_mixed_dates": (reports.parse_mixed_dates_job, sales_sql.PARSE_MIXED_DATES_SQL),
}


def _norm(rows):
    def v(x):
        return round(x, 6) if isinstance(x, float) else x
    out = [tuple(v(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, folder, duck, name):
    job, sql = PAIRS[name]
    got = _norm(job(spark, folder).collect())
    want = _norm(duck.execute(sql).fetchall())
    assert got == want


def _enriched_frame(spark, rows):
    types = ["string"] * 4 + ["date", "double"] + ["string"] * 3 + ["int"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(sales.ENRICHED_COLUMNS, types)))


def test_snapshot_sums_by_category_customer_and_year(spark):
    d = dt.date(2021, 3, 9)
    rows = [
        ("Zoë", "CU-7", "FR", "OR-1", d, 12.345, "OFF-1", "Office Supplies", "Binders", 2021),
        ("Zoë", "CU-7", "FR", "OR-2", d, -2.005, "OFF-2", "Office Supplies", "Binders", 2021),
        ("Zoë", "CU-7", "FR", "OR-3", None, 4.0, "OFF-1", "Office Supplies", "Binders", None),
        ("Mia", "CU-8", "DE", "OR-4", d, None, "TEC-1", "Technology", "Phones", 2021),
        ("Mia", "CU-8", "DE", "OR-5", d, 0.5, "TEC-1", "Technology", "Phones", 2022),
    ]
    got = {tuple(r) for r in sales.sales_snapshot(_enriched_frame(spark, rows)).collect()}
    assert got == {
        ("Office Supplies", "Binders", "CU-7", 2021, 10.34),  # 12.35 - 2.01, each rounded first
        ("Office Supplies", "Binders", "CU-7", None, 4.0),
        ("Technology", "Phones", "CU-8", 2021, None),
        ("Technology", "Phones", "CU-8", 2022, 0.5),
    }


def test_orphans_null_dates_and_half_cents(spark):
    rows = [("1", "2024/1/1", "C1", "P1", 1.005), ("2", "2024/1/2", "C1", "P1", None),
            ("3", None, "C1", "P1", -2.345), ("4", "x", "C9", "P1", 5.0), ("5", "2024/1/3", "C1", "P9", 7.0)]
    orders = spark.createDataFrame(
        rows, "Order_ID string, Order_Date string, Customer_ID string, Product_ID string, Profit double")
    customers = spark.createDataFrame([("Ann", "C1", "US")], "Customer_Name string, Customer_ID string, Country string")
    products = spark.createDataFrame([("P1", "Furniture", "Chairs")], "Product_ID string, Category string, Sub_Category string")
    enriched = sales.enrich_orders(sales.cleanse_orders(orders), customers, products)
    assert sorted(r.Order_ID for r in enriched.collect()) == ["1", "2", "3"]
    snap = {(r.Order_Year, r.Total_Profit) for r in sales.sales_snapshot(enriched).collect()}
    assert snap == {(2024, 1.01), (None, -2.35)}
    only_null = enriched.filter(F.col("Order_ID") == "2")
    assert sales.sales_snapshot(only_null).first().Total_Profit is None


def test_kpis_add_up(spark, sf001):
    rows = reports.kpi_consistency_check_job(spark, sf001).collect()
    assert {r.kpi for r in rows} == {"year", "category_year", "customer", "customer_year"}
    assert all(r.consistent for r in rows)
    assert len({r.snapshot_total for r in rows}) == 1
