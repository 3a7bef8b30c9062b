from strata.plans import sales


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_broadcasts_both_small_dimensions(spark, sf001):
    plan = _plan(sales.enriched_job(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2


def test_no_python_in_silver_and_gold(spark, sf001):
    plan = _plan(sales.kpi_report_job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scans_are_pruned(spark, sf001):
    plan = sales.profit_by_year_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # orders are read with only the five silver columns; no landed_at / ship_mode
    assert "landed_at" not in plan and "ship_mode" not in plan


def test_dedup_reduces_before_shuffle(spark, sf001):
    plan = _plan(sales.cleanse_orders_job(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_snapshot_partial_aggregation(spark, sf001):
    plan = _plan(sales.snapshot_job(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_no_single_partition_steps(spark, sf001):
    for df in (sales.kpi_report_job(spark, sf001), sales.enriched_job(spark, sf001),
               sales.top_customers_by_year_job(spark, sf001), sales.yearly_profit_growth_job(spark, sf001)):
        assert "SinglePartition" not in _plan(df)


def test_clustered_rows_are_kept_while_they_are_written(spark, monkeypatch):
    from strata.plans import pipeline
    from strata.session import run_folder

    bronze = {
        "customer": spark.createDataFrame([("C1", "Ann Lee", "France")], "Customer_ID string, Customer_Name string, Country string"),
        "products": spark.createDataFrame([("P1", "Office", "Paper")], "Product_ID string, Category string, Sub_Category string"),
        "orders": spark.createDataFrame([("O1", "2023/5/1", "C1", "P1", 2.5), ("O2", "2024/5/1", "C1", "P1", 1.0)],
                                        "Order_ID string, Order_Date string, Customer_ID string, Product_ID string, Profit double"),
    }
    kept, zorder = [], pipeline.zorder

    def clustered(df, *args, **kwargs):
        kept.append(df.storageLevel.useDisk)
        return zorder(df, *args, **kwargs)

    monkeypatch.setattr(pipeline, "zorder", clustered)
    layout = pipeline.Layout(run_folder(spark, "t-layers"))
    snapshot = pipeline.gold_build(pipeline.silver_build(bronze, layout), layout)
    assert sorted((r.Order_Year, r.Total_Profit) for r in snapshot.collect()) == [(2023, 2.5), (2024, 1.0)]
    assert kept == [True, True]
