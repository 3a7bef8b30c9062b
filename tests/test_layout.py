from pyspark.sql import functions as F

from strata.operators.layout import range_boundaries


def test_cut_points_span_a_table_sorted_by_key(spark, tmp_path):
    keys = spark.range(200_000).select(F.format_string("K%06d", "id").alias("k"))
    keys.repartitionByRange(6, "k").sortWithinPartitions("k").write.parquet(str(tmp_path / "t"))
    cuts = range_boundaries(spark.read.parquet(str(tmp_path / "t")), "k", 16, sample_rows=4000)
    assert len(cuts) == 15
    assert cuts[0] < "K030000" and cuts[-1] > "K170000"


def test_files_stay_small_enough_for_one_task_to_sort(spark, monkeypatch):
    from strata.operators import layout

    # an input of 1 GB, as its files' sizes would tell
    monkeypatch.setattr(layout, "input_bytes", lambda df: 1 << 30)
    rows = spark.range(1000).selectExpr("id", "id % 7 AS kind")
    assert layout.zorder(rows, ["id", "kind"]).rdd.getNumPartitions() == 32
