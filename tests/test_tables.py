import pytest
from pyspark.sql import functions as F

from strata.operators.layout import zorder
from strata.session import run_folder
from strata.sources.tables import (
    current_version,
    read_current,
    replace_table,
    upsert,
    upsert_table,
    write_partitioned,
)

SCHEMA = "Customer_Name string, Customer_ID string, Country string"


def test_first_load_then_upsert(spark):
    loc = run_folder(spark, "t-upsert")
    assert current_version(spark, loc) is None
    first = spark.createDataFrame([("Ann", "1", "US"), ("Bob", "2", "IN"), ("Cy", "3", "UK")], SCHEMA)
    upsert_table(first, loc, ["Customer_ID"])
    files = [f for f in __import__("os").listdir(current_version(spark, loc)) if f.endswith(".parquet")]
    assert len(files) <= 5
    delivery = spark.createDataFrame([("Ann B", "1", None), ("Dee", "4", "US"), ("Nil", None, "US")], SCHEMA)
    upsert_table(delivery, loc, ["Customer_ID"], validate=False)
    got = sorted(read_current(spark, loc).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted([
        ("Ann B", "1", None), ("Bob", "2", "IN"), ("Cy", "3", "UK"), ("Dee", "4", "US"), ("Nil", None, "US"),
    ], key=str)
    # rerun: matched rows replaced by the same rows, NULL key inserted again (never matches)
    before = read_current(spark, loc).filter(F.col("Customer_ID").isNotNull()).collect()
    upsert_table(delivery.filter(F.col("Customer_ID").isNotNull()), loc, ["Customer_ID"])
    after = read_current(spark, loc).filter(F.col("Customer_ID").isNotNull()).collect()
    assert sorted(before) == sorted(after)


def test_duplicate_source_keys_fail(spark):
    loc = run_folder(spark, "t-dup")
    src = spark.createDataFrame([("A", "1", "US"), ("B", "1", "US")], SCHEMA)
    with pytest.raises(ValueError):
        upsert_table(src, loc, ["Customer_ID"])
    assert current_version(spark, loc) is None


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame([("A", "1", "US"), ("B", "2", "US")], SCHEMA)
    s = spark.createDataFrame([("A2", "1", None), ("C", "3", "UK")], SCHEMA)
    once = upsert(t, s, ["Customer_ID"])
    assert sorted(upsert(once, s, ["Customer_ID"]).collect(), key=str) == sorted(once.collect(), key=str)
    assert once.columns == t.columns


def test_replace_keeps_previous_until_done(spark):
    loc = run_folder(spark, "t-replace")
    replace_table(spark.range(3), loc)
    v1 = current_version(spark, loc)
    with pytest.raises(Exception):
        # the new contents fail while being computed: the old version stays live
        replace_table(spark.range(3).select(F.raise_error(F.lit("boom")).alias("id")), loc)
    assert current_version(spark, loc) == v1
    assert read_current(spark, loc).count() == 3
    # reading the live version while writing the next one is safe
    replace_table(read_current(spark, loc).union(spark.range(1)), loc)
    assert read_current(spark, loc).count() == 4


def test_write_partitioned_null_partition_and_pruning(spark):
    loc = run_folder(spark, "t-part")
    df = spark.createDataFrame([(1, 2020), (2, None), (3, 2021)], "id int, Order_year int")
    write_partitioned(df, loc, "Order_year")
    write_partitioned(df.filter("id < 3"), loc, "Order_year")
    back = read_current(spark, loc)
    assert sorted((r.id, r.Order_year) for r in back.collect()) == [(1, 2020), (2, None)]
    one = back.filter(F.col("Order_year") == 2020)
    assert "PartitionFilters: [isnotnull(Order_year" in one._jdf.queryExecution().executedPlan().toString()
    assert [r.id for r in one.collect()] == [1]


def test_zorder_keeps_rows_and_clusters(spark):
    rows = [(f"CU-{i % 400:05d}", ["Furniture", "Office Supplies", "Technology"][i % 3], i) for i in range(6000)]
    df = spark.createDataFrame(rows, "Customer_ID string, Category string, n int")
    z = zorder(df, ["Customer_ID", "Category"], num_files=8)
    assert sorted(z.collect()) == sorted(df.collect())
    # each output partition covers a narrow customer range
    spans = (z.withColumn("p", F.spark_partition_id()).groupBy("p")
             .agg(F.countDistinct("Customer_ID").alias("c")).collect())
    assert max(r.c for r in spans) < 400


def test_zorder_splits_a_hot_value_over_files(spark):
    # one customer holds half of the rows
    rows = [("CU-HOT" if i % 2 else f"CU-{i:05d}", "Furniture", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "Customer_ID string, Category string, n int")
    z = zorder(df, ["Customer_ID", "Category"], num_files=8)
    sizes = [r.c for r in z.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("c")).collect()]
    assert max(sizes) < 2000
    assert sorted(z.collect()) == sorted(df.collect())


def test_zorder_lets_lookups_skip_files(spark):
    import glob

    import pyarrow.parquet as pq

    cats = ["Furniture", "Office Supplies", "Technology", "Toys"]
    rows = [(f"CU-{(i * 7919) % 1000:05d}", cats[(i * 31) % 4], i) for i in range(20000)]
    df = spark.createDataFrame(rows, "Customer_ID string, Category string, n int")
    loc = run_folder(spark, "t-zskip")
    zorder(df, ["Customer_ID", "Category"], num_files=16).write.parquet(loc)
    files = glob.glob(f"{loc}/*.parquet")
    assert len(files) == 16

    def touched(col, value):
        n = 0
        for f in files:
            meta = pq.ParquetFile(f).metadata
            idx = meta.schema.names.index(col)
            for g in range(meta.num_row_groups):
                st = meta.row_group(g).column(idx).statistics
                if st.min <= value <= st.max:
                    n += 1
                    break
        return n

    # a plain unordered layout would touch all 16 files for either lookup
    assert touched("Customer_ID", "CU-00500") <= 4
    assert touched("Category", "Technology") <= 10


def test_rebuild_replaces_only_years_in_the_new_rows(spark):
    from strata.plans.pipeline import rebuild_year_partitions

    loc = run_folder(spark, "t-rebuild")
    old = spark.createDataFrame([(1, 2020), (2, 2021), (3, None), (4, 2022)], "id int, Order_year int")
    write_partitioned(old, loc, "Order_year")
    new = spark.createDataFrame([(10, 2021), (11, None), (12, 2021)], "id int, Order_year int")
    rebuild_year_partitions(new, loc)
    rebuild_year_partitions(new, loc)
    got = sorted(((r.id, r.Order_year) for r in read_current(spark, loc).collect()), key=str)
    assert got == sorted([(1, 2020), (4, 2022), (10, 2021), (12, 2021), (11, None)], key=str)
