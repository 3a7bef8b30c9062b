import duckdb
import pytest

from strata.plans import insights, insights_sql, what_if, what_if_sql

PAIRS = {
    "product pairs": (insights.frequently_bought_together_job, insights_sql.FREQUENTLY_BOUGHT_TOGETHER_SQL),
    "retention": (insights.customer_cohort_retention_job, insights_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "wrong charges": (insights.price_audit_job, insights_sql.PRICE_AUDIT_SQL),
    "one line per order": (insights.dedup_orders_hot_key_job, insights_sql.ONE_LINE_PER_ORDER_SQL),
    "changed rule": (what_if.rule_change_impact_job, what_if_sql.RULE_CHANGE_IMPACT_SQL),
    "restated profit": (what_if.profit_restatements_job, what_if_sql.PROFIT_RESTATEMENTS_SQL),
}


def in_order(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows), key=str)


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name):
    con = duckdb.connect()
    for table in ("raw_orders", "raw_products", "raw_customers", "raw_marketplace_orders"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{folder}/{table}.parquet')")
    job, sql = PAIRS[name]
    assert in_order(job(spark, f"{data_root}/{folder}").collect()) == in_order(con.execute(sql).fetchall())
