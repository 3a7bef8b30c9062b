import duckdb
from pyspark.sql import functions as F

from strata.plans import reports


def test_heavy_hitters_match_brute_force(spark, sf001):
    got = {r.product_id: r.lines for r in reports.approx_top_products_job(spark, sf001).collect()}
    con = duckdb.connect()
    counts = dict(con.execute(f"SELECT product_id, count(*) FROM '{sf001}/raw_orders.parquet' "
                              "WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    assert all(p in got for p, c in counts.items() if c >= 0.005 * n)
    assert all(counts[p] >= 0.0025 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_distinct_customers_close_to_exact(spark, sf001):
    rows = reports.approx_distinct_customers_by_year_job(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    from strata.functions.dates import parse_mixed_date
    exact = {r.y: r.c for r in raw.groupBy(F.year(parse_mixed_date("order_date")).alias("y"))
             .agg(F.countDistinct("customer_id").alias("c")).collect()}
    for r in rows:
        e = exact[r.order_year]
        assert r.customers == e if e <= 1000 else abs(r.customers - e) <= 0.05 * e


def test_quantiles_rank_bound(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet").filter("profit IS NOT NULL")
    values = {}
    for r in raw.select("ship_mode", "profit").collect():
        values.setdefault(r.ship_mode, []).append(r.profit)
    for r in reports.approx_profit_quantiles_by_ship_mode_job(spark, sf001).collect():
        vs = values[r.ship_mode]
        assert r.n == len(vs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert abs(sum(x <= v for x in vs) - q * len(vs)) <= 0.01 * len(vs) + 1


def test_quarantine_accounts_for_every_row(spark, sf001):
    from strata.plans import sales
    bronze = sales.bronze_customers(spark, sf001)
    kept = sales.cleanse_customers(bronze).count()
    rejected = reports.rejected_customers(bronze)
    assert kept + rejected.count() == bronze.count()
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "null_key", "empty_key", "invalid_name", "duplicate_key"}


def test_unparseable_dates_never_lists_readable_text(spark, sf001):
    from strata.functions.dates import parse_mixed_date
    bad = reports.unparseable_dates_job(spark, sf001)
    assert bad.filter(parse_mixed_date("order_date_text").isNotNull()).count() == 0
    assert bad.filter("order_date_text = 'n/a'").count() == 1


def test_schema_drift_report(spark, sf001):
    got = {(r.table_name, r.column): (r.change, r.detail) for r in reports.schema_drift_report_job(spark, sf001).collect()}
    assert got[("raw_orders_drift", "quantity")] == ("missing", None)
    assert got[("raw_orders_drift", "ship_date")] == ("missing", None)
    assert got[("raw_orders_drift", "quantaty")] == ("extra", "bigint")
    assert got[("raw_orders", "landed_at")] == ("extra", "timestamp_ntz")
    assert not any(t.startswith("raw_customer") or t.startswith("raw_product") for t, _ in got)


def test_corrupt_report_on_landed_files(spark, data_root):
    bad = reports.corrupt_file_report_job(spark, f"{data_root}/sf0.1").collect()
    # the last order file of a folder with several is truncated
    assert [(r.path, r.format) for r in bad] == [("raw/order/p00/Orders-0001.json", "json")]


def test_unreadable_dates_are_observed_without_extra_pass(spark, sf001):
    from strata.functions.dates import parse_mixed_date
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    parsed = raw.select(F.col("order_date").alias("Order_Date_text"), parse_mixed_date("order_date").alias("Order_Date"))
    observed, obs = reports.observe_unreadable_dates(parsed)
    rows = observed.collect()
    bad = sum(1 for r in rows if r.Order_Date_text not in (None, "") and r.Order_Date is None)
    assert obs.get["unreadable_dates"] == bad > 0
    assert obs.get["lines"] == len(rows)


def test_upsert_change_counts_add_up_to_the_result(spark, sf001):
    from strata.plans import pipeline
    summary = {r.change: r.keys for r in pipeline.upsert_change_summary_job(spark, sf001).collect()}
    result = pipeline.upsert_customers_job(spark, sf001)
    assert sum(summary.values()) == result.count()
    assert set(summary) <= {"inserted", "updated", "unchanged", "kept"}
