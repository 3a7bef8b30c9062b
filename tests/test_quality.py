import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.quality import SHIPPED_RULES, Rule, RuleSet, cleanse, cleanse_tables, dedup, rule_failures
from strata.plans.sales import cleanse_customers, cleanse_orders, cleanse_products


def test_products_need_an_id_and_repeat_no_id(spark):
    df = spark.createDataFrame([
        ("TEC-PH-1", "Technology", "Phones"), ("TEC-PH-1", "ZZ RECLASSIFIED", "Phones"), (" ", "Furniture", "Chairs"),
        ("", "Furniture", "Lamps"), (None, None, None), ("OFF-PA-2", None, "Paper"),
    ], "Product_ID string, Category string, Sub_Category string")
    # blank text is no empty text; of a repeated id the smallest category stays
    assert {tuple(r) for r in cleanse_products(df).collect()} == {
        ("TEC-PH-1", "Technology", "Phones"), (" ", "Furniture", "Chairs"), ("OFF-PA-2", None, "Paper")}


def test_customers_need_a_plain_name_and_an_id(spark):
    df = spark.createDataFrame([
        ("Inês Prado", "CU-1", "PT"), ("Inês Prado", "CU-1", "BR"), ("4ever Ltd", "CU-2", "US"), ("Olu Ade", "", "NG"),
        ("Ida_Berg", "CU-3", "SE"), (None, "CU-4", "SE"), ("Wu", None, "CN"), ("Wu", "CU-5", None),
    ], "Customer_Name string, Customer_ID string, Country string")
    assert {tuple(r) for r in cleanse_customers(df).collect()} == {("Inês Prado", "CU-1", "BR"), ("Wu", "CU-5", None)}


def test_orders_repeat_no_id_and_get_dates(spark):
    df = spark.createDataFrame([
        ("OR-9", "17.05.2022", "CU-1", "TEC-PH-1", -3.5), ("OR-9", "20220518", "CU-1", "TEC-PH-1", 8.0),
        ("OR-8", "TBD", "CU-2", "OFF-PA-2", None), ("", "2022-05-17", "CU-1", "TEC-PH-1", 1.0),
        (None, "2022-05-17", "CU-1", "TEC-PH-1", 1.0),
    ], "Order_ID string, Order_Date string, Customer_ID string, Product_ID string, Profit double")
    # dates are compared as text when one of two rows stays: "17.05.2022" comes before "20220518"
    assert {tuple(r) for r in cleanse_orders(df).collect()} == {
        ("OR-9", dt.date(2022, 5, 17), "CU-1", "TEC-PH-1", -3.5), ("OR-8", None, "CU-2", "OFF-PA-2", None)}


@pytest.mark.parametrize("name,ok", [
    ("José Ñ", True), ("李 雷", True), ("Zoë Adams", True), ("Ram\n", True),
    ("O'Neil", False), ("A-B", False), ("Ram  Kumar", False), (" Ram", False), ("Ram ", False),
    ("Jose\u0301", False), ("", False), (None, False), ("R2D2", False), ("N/A", False),
])
def test_name_pattern(spark, name, ok):
    rule = Rule.parse(SHIPPED_RULES["customers"].filters["Customer_Name"][0])
    r = spark.createDataFrame([(name,)], "n string").select(F.coalesce(rule.passes(F.col("n")), F.lit(False))).first()[0]
    assert r is ok


def test_not_empty_on_numbers_and_blanks(spark):
    df = spark.createDataFrame([(1, " "), (None, ""), (0, None)], "k int, s string")
    ne = Rule.parse("not_empty")
    assert df.filter(ne.passes(F.col("k"))).count() == 2
    assert [r.s for r in df.filter(ne.passes(F.col("s"))).collect()] == [" "]


def test_unknown_rules_and_tables_fail(spark):
    with pytest.raises(ValueError):
        Rule.parse("not_blank")
    with pytest.raises(ValueError):
        RuleSet(filters={"x": ["regexp:^a"]})
    df = spark.createDataFrame([("a",)], "x string")
    with pytest.raises(ValueError):
        cleanse_tables({"customers": df}, {"customer": RuleSet(filters={"x": ["not_null"]})})


def test_regex_prefix_stripped_once(spark):
    rule = Rule.parse("regex:^regex:a$")
    assert rule.pattern == "^regex:a$"


def test_cleanse_idempotent(spark):
    df = spark.createDataFrame([("Ram", "1", "US"), ("Ram", "1", "IN"), ("Bo", "2", None)],
                               "Customer_Name string, Customer_ID string, Country string")
    once = cleanse(df, SHIPPED_RULES["customers"])
    assert sorted(cleanse(once, SHIPPED_RULES["customers"]).collect()) == sorted(once.collect())


def test_dedup_ignores_partitioning(spark):
    rows = [(k % 7, f"v{(k * 37) % 11}", None if k % 5 == 0 else k) for k in range(300)]
    df = spark.createDataFrame(rows, "k int, s string, n int")
    a = sorted(dedup(df.repartition(1), ["k"]).collect())
    b = sorted(dedup(df.repartition(13, "s"), ["k"]).collect())
    assert a == b and len(a) == 7
    # brute force: smallest (s, n) per key, NULLs last
    best = {}
    for k, s, n in rows:
        cand = (s, n is None, n or 0)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, (k, s, n))
    assert a == sorted(v[1] for v in best.values())


def test_dedup_null_keys_one_group(spark):
    df = spark.createDataFrame([(None, "b"), (None, "a"), ("x", "c")], "k string, v string")
    assert sorted([tuple(r) for r in dedup(df, ["k"]).collect()], key=str) == sorted([(None, "a"), ("x", "c")], key=str)


def test_rule_failures_counts(spark):
    df = spark.createDataFrame([("1",), ("1",), (None,), ("",), (" ",)], "Order_ID string")
    got = {(r.column, r.rule): r.failed for r in rule_failures(df, "orders", SHIPPED_RULES["orders"]).collect()}
    assert got == {("Order_ID", "not_null"): 1, ("Order_ID", "not_empty"): 2, ("duplicate_key", "duplicate_key"): 1}


def test_dedup_with_a_key_holding_a_third_of_rows(spark):
    rows = [("HOT" if i % 3 == 0 else f"K{i}", f"v{(i * 7) % 101:03d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v string, n int").repartition(6)
    out = {r.k: (r.v, r.n) for r in dedup(df, ["k"]).collect()}
    hot = min((v, n) for k, v, n in rows if k == "HOT")
    assert out["HOT"] == hot
    assert len(out) == 1 + sum(1 for k, _, _ in rows if k != "HOT")
    plan = dedup(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    # survivors are reduced per map task before the shuffle
    assert "Partial" in plan and "WindowGroupLimit" in plan
