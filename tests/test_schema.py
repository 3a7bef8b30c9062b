import pytest
from pyspark.sql.types import StringType

from strata.config import PRODUCT_HEADERS
from strata.operators.schema import align_columns, clean_column_names

SIX = PRODUCT_HEADERS


def _one_row(spark, cols):
    return spark.createDataFrame([tuple(f"v{i}" for i in range(len(cols)))], [*cols])


def test_all_headers_in_another_order(spark):
    df = align_columns(_one_row(spark, SIX[::-1]), SIX)
    assert df.columns == SIX
    assert [*df.first()] == ["v5", "v4", "v3", "v2", "v1", "v0"]


def test_supplier_columns_come_last_and_lose_their_values(spark):
    delivery = _one_row(spark, ["Supplier Code", *SIX[:3], "Batch", *SIX[3:]])
    assert align_columns(delivery, SIX).columns == [*SIX, "Supplier Code", "Batch"]
    assert [*align_columns(delivery, SIX).first()][-2:] == [None, None]
    assert [*align_columns(delivery, SIX, extra="keep").first()][-2:] == ["v0", "v4"]


def test_delivery_with_one_known_column(spark):
    df = align_columns(_one_row(spark, ["Category", "category "]), SIX)
    assert df.columns == [*SIX, "category "]
    assert df.first().asDict() == dict.fromkeys([*SIX, "category "]) | {"Category": "v0"}
    assert {f.dataType for f in df.schema if f.name in SIX} == {StringType()}


def test_case_matters(spark):
    cols = [c if c != "State" else "state" for c in SIX]
    df = align_columns(_one_row(spark, cols), SIX)
    assert df.columns == SIX + ["state"]


def test_align_twice_is_align_once(spark):
    df = _one_row(spark, SIX[::-1] + ["extra col"])
    once = align_columns(df, SIX)
    assert align_columns(once, SIX).collect() == once.collect()


def test_clean_names(spark):
    df = clean_column_names(_one_row(spark, SIX))
    assert df.columns == ["Product_ID", "Category", "Sub_Category", "Product_Name", "State", "Price_per_product"]
    assert clean_column_names(df).columns == df.columns
    assert clean_column_names(_one_row(spark, ["a b-c", "x.y"])).columns == ["a_b_c", "x.y"]


def test_clean_names_collision_fails(spark):
    with pytest.raises(ValueError):
        clean_column_names(_one_row(spark, ["a b", "a-b"]))
