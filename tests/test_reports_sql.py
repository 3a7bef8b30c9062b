import duckdb
import pytest

from strata.plans import pipeline, reports, reports_sql, sales, sales_sql

TABLES = ["raw_orders", "raw_customers", "raw_products", "raw_orders_drift",
          "raw_customer_updates", "raw_product_updates", "landing_files"]

PAIRS = {
    "sales_snapshot_line_grain": (sales.sales_snapshot_line_grain_job, reports_sql.SALES_SNAPSHOT_LINE_GRAIN_SQL),
    "rule_not_null": (reports.rule_not_null_job, reports_sql.RULE_NOT_NULL_SQL),
    "rule_not_empty": (reports.rule_not_empty_job, reports_sql.RULE_NOT_EMPTY_SQL),
    "rule_regex": (reports.rule_regex_job, reports_sql.RULE_REGEX_SQL),
    "dedup_by_key": (reports.dedup_by_key_job, reports_sql.DEDUP_BY_KEY_SQL),
    "date_format_profile": (reports.date_format_profile_job, reports_sql.DATE_FORMAT_PROFILE_SQL),
    "unparseable_dates": (reports.unparseable_dates_job, reports_sql.UNPARSEABLE_DATES_SQL),
    "late_arrivals_report": (reports.late_arrivals_report_job, reports_sql.LATE_ARRIVALS_REPORT_SQL),
    "conflicting_duplicate_keys": (reports.conflicting_duplicate_keys_job, reports_sql.CONFLICTING_DUPLICATE_KEYS_SQL),
    "align_extra": (reports.align_extra_job, reports_sql.ALIGN_EXTRA_SQL),
    "align_missing": (reports.align_missing_job, reports_sql.ALIGN_MISSING_SQL),
    "align_drifted_orders": (reports.align_drifted_orders_job, reports_sql.ALIGN_DRIFTED_ORDERS_SQL),
    "cleanse_tables": (reports.cleanse_tables_job, reports_sql.CLEANSE_TABLES_SQL),
    "rule_failure_counts": (reports.rule_failure_counts_job, reports_sql.RULE_FAILURE_COUNTS_SQL),
    "orphan_order_lines": (reports.orphan_order_lines_job, reports_sql.ORPHAN_ORDER_LINES_SQL),
    "layer_reconciliation": (reports.layer_reconciliation_job, reports_sql.LAYER_RECONCILIATION_SQL),
    "quarantine_rejected_rows": (pipeline.quarantine_rejected_rows_job, reports_sql.QUARANTINE_REJECTED_ROWS_SQL),
    "upsert_customers": (pipeline.upsert_customers_job, reports_sql.UPSERT_CUSTOMERS_SQL),
    "upsert_products": (pipeline.upsert_products_job, reports_sql.UPSERT_PRODUCTS_SQL),
    "upsert_first_load": (pipeline.upsert_first_load_job, reports_sql.UPSERT_FIRST_LOAD_SQL),
    "upsert_change_summary": (pipeline.upsert_change_summary_job, reports_sql.UPSERT_CHANGE_SUMMARY_SQL),
    "latest_line_version": (pipeline.latest_line_version_job, reports_sql.LATEST_LINE_VERSION_SQL),
    "scan_table_path": (pipeline.scan_table_path_job, reports_sql.SCAN_TABLE_PATH_SQL),
    "scan_table_name": (pipeline.scan_table_name_job, reports_sql.SCAN_TABLE_NAME_SQL),
    "write_table": (pipeline.write_table_job, reports_sql.WRITE_TABLE_SQL),
    "write_partitioned": (pipeline.write_partitioned_job, sales_sql.ENRICH_ORDERS_SQL),
    "zorder_compact": (pipeline.zorder_compact_job, sales_sql.ENRICH_ORDERS_SQL),
    "silver_build": (pipeline.silver_build_job, sales_sql.ENRICH_ORDERS_SQL),
    "gold_build": (pipeline.gold_build_job, sales_sql.SALES_SNAPSHOT_SQL),
    "refresh_restart": (pipeline.refresh_restart_job, sales_sql.SALES_SNAPSHOT_SQL),
    "medallion_refresh": (pipeline.medallion_refresh_job, sales_sql.PROFIT_BY_YEAR_SQL),
    "rebuild_year_partition": (pipeline.rebuild_year_partition_job, reports_sql.REBUILD_YEAR_PARTITION_SQL),
    "kpi_consistency_check": (reports.kpi_consistency_check_job, reports_sql.KPI_CONSISTENCY_CHECK_SQL),
    "schema_drift_report": (reports.schema_drift_report_job, reports_sql.SCHEMA_DRIFT_REPORT_SQL),
    "bronze_load_orders": (pipeline.bronze_load_orders_job, reports_sql.BRONZE_LOAD_ORDERS_SQL),
}


def _norm(rows):
    out = [tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows]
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
    assert _norm(job(spark, folder).collect()) == _norm(duck.execute(sql).fetchall())


def test_first_load_at_most_five_files_and_rerun_unchanged(spark, sf001):
    import os

    from strata.session import run_folder
    from strata.sources.tables import current_version, read_current, upsert_table

    loc = run_folder(spark, "t-first-load")
    src = sales.cleanse_products_job(spark, sf001)
    upsert_table(src, loc, ["Product_ID"])
    assert len([f for f in os.listdir(current_version(spark, loc)) if f.endswith(".parquet")]) <= 5
    before = sorted(read_current(spark, loc).collect())
    upsert_table(src, loc, ["Product_ID"])
    assert sorted(read_current(spark, loc).collect()) == before


def test_bronze_ingest_rejects_unknown_names_before_writing(spark, sf001):
    from strata.config import shipped_sources
    from strata.session import run_folder
    from strata.sources.tables import current_version

    root = run_folder(spark, "t-bronze")
    sources = shipped_sources("raw", root)
    listing = spark.read.parquet(f"{sf001}/landing_files.parquet")
    with pytest.raises(ValueError):
        pipeline.bronze_ingest(spark, ["Products", "Invoices"], sources, listing)
    assert current_version(spark, sources["Products"].write.location) is None
    out = {r.source: r.rows_written for r in pipeline.bronze_ingest(spark, ["Products"], sources, listing).collect()}
    again = {r.source: r.rows_written for r in pipeline.bronze_ingest(spark, ["Products"], sources, listing).collect()}
    assert out == again and out["Products"] > 0


def test_restarted_refresh_upserts_dimensions_once(spark, sf001):
    from strata.session import run_folder
    from strata.sources.tables import read_current, upsert, upsert_table

    layout = pipeline.Layout(run_folder(spark, "t-restart"))
    schema = "Customer_Name string, Customer_ID string, Country string"
    before = spark.createDataFrame([("Old Name", "CU-000000002", "Nowhere"), ("Only Here", "CU-999999999", "X")], schema)
    upsert_table(before, layout.silver("customer"), ["Customer_ID"])
    for step in pipeline.STEPS[:-1]:
        try:
            pipeline.medallion_refresh(spark, sf001, layout, run_id="r1", stop_after=step)
        except pipeline.StopRequested:
            pass
    pipeline.medallion_refresh(spark, sf001, layout, run_id="r1")
    # the silver step is rerun only if it had not finished; either way one upsert's worth
    pipeline.medallion_refresh(spark, sf001, layout, run_id="r2")
    want = upsert(before, sales.cleanse_customers_job(spark, sf001), ["Customer_ID"])
    got = read_current(spark, layout.silver("customer"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
