import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.dates import ambiguous_day_month, date_layout, parse_mixed_date

D = dt.date
CASES = [
    ("2025/01/01", D(2025, 1, 1)),
    ("01/2/2025", D(2025, 1, 2)),
    ("1/1/2024", D(2024, 1, 1)),
    ("5/6/2023", D(2023, 5, 6)),
    ("05.06.2023", D(2023, 5, 6)),
    ("17/5/2023", D(2023, 5, 17)),
    ("21/8/2016", D(2016, 8, 21)),
    ("21.8.2016", D(2016, 8, 21)),
    ("20160821", D(2016, 8, 21)),
    ("Aug 21, 2016", D(2016, 8, 21)),
    ("21-Aug-2016", D(2016, 8, 21)),
    ("2016-08-21 10:11:12", D(2016, 8, 21)),
    ("2016-08-21", D(2016, 8, 21)),
    ("  2016/8/21  ", D(2016, 8, 21)),
    ("May 17, 2023", D(2023, 5, 17)),
    ("17-May-2023", D(2023, 5, 17)),
    (None, None),
    ("", None),
    (" ", None),
    ("n/a", None),
    ("TBD", None),
    ("yesterday", None),
    ("31/2/2016", None),
    ("00/00/0000", None),
    ("2/30/2023", None),
    ("13/13/2023", None),
]


def test_parse_mixed_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    assert got == [e for _, e in CASES]


def test_day_first_switch(spark):
    df = spark.createDataFrame([("5/6/2023",), ("17/5/2023",)], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t", day_first=True).alias("d")).collect()]
    assert got == [D(2023, 6, 5), D(2023, 5, 17)]


def test_parse_stays_in_codegen(spark):
    df = spark.range(10).select(F.lit("17/5/2023").alias("t")).select(parse_mixed_date("t").alias("d"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("text,layout,amb", [
    (None, "null", False), ("", "null", False), (" ", "other", False),
    ("2023/5/17", "ymd_slash", False), ("5/6/2023", "numeric_slash", True),
    ("17/5/2023", "numeric_slash", False), ("05.06.2023", "numeric_dot", True),
    ("2023-05-17", "iso", False), ("2023-05-17 10:11:12", "iso_time", False),
    ("20230517", "compact", False), ("May 17, 2023", "month_name", False),
    ("17-May-2023", "month_name", False), ("TBD", "other", False),
])
def test_date_layout(spark, text, layout, amb):
    r = spark.createDataFrame([(text,)], "t string").select(
        date_layout("t").alias("l"), ambiguous_day_month("t").alias("a")).first()
    assert (r.l, r.a) == (layout, amb)


def test_time_after_any_layout_is_ignored(spark):
    texts = ["20230517 10:11", "May 17, 2023 10:11", "17-May-2023 08:00:00", "2023-05-17T10:11:12Z", "17.5.2023 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {str(r[0]) for r in df.select(parse_mixed_date("t")).collect()} == {"2023-05-17"}
    assert df.filter("t LIKE '%Z'").select(date_layout("t")).first()[0] == "iso_time"
