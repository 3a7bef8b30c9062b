import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions.dates import parse_mixed_date
from strata.operators.schema import align_columns
from strata.sources.tables import upsert

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def layouts(d: dt.date) -> list[str]:
    out = [f"{d.year}/{d.month}/{d.day}", d.isoformat(), f"{d.isoformat()} 10:11:12", d.strftime("%Y%m%d"),
           f"{MONTHS[d.month - 1]} {d.day}, {d.year}", f"{d.day:02d}-{MONTHS[d.month - 1]}-{d.year}"]
    if d.day > 12:
        out += [f"{d.day}/{d.month}/{d.year}", f"{d.day:02d}.{d.month:02d}.{d.year}"]
    out.append(f"{d.month}/{d.day}/{d.year}")
    return out


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2199, 12, 31)), min_size=1, max_size=20))
def test_every_layout_round_trips(spark, dates):
    rows = [(d, t) for d in dates for t in layouts(d)]
    df = spark.createDataFrame(rows, "d date, t string")
    bad = df.filter(~parse_mixed_date("t").eqNullSafe(df.d)).collect()
    assert bad == []


keys = st.text(alphabet="ab ", min_size=0, max_size=2)
vals = st.one_of(st.none(), st.text(alphabet="xyz", max_size=2))


@SETTINGS
@given(st.lists(st.tuples(keys, vals), max_size=8, unique_by=lambda r: r[0]),
       st.lists(st.tuples(keys, vals), max_size=8, unique_by=lambda r: r[0]))
def test_upsert_matches_brute_force_and_is_idempotent(spark, target, source):
    t = spark.createDataFrame(target, "k string, v string")
    s = spark.createDataFrame(source, "k string, v string")
    once = upsert(t, s, ["k"])
    want = dict(target)
    want.update(dict(source))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want.items(), key=str)
    assert sorted(upsert(once, s, ["k"]).collect(), key=str) == sorted(once.collect(), key=str)


@SETTINGS
@given(st.permutations(["a", "b c", "d-e", "f"]), st.lists(st.sampled_from(["a", "b c", "x", "d-e"]), unique=True))
def test_align_is_idempotent(spark, present, expected):
    df = spark.createDataFrame([tuple(range(len(present)))], list(present))
    once = align_columns(df, expected)
    twice = align_columns(once, expected)
    assert once.columns == twice.columns and once.collect() == twice.collect()
    assert once.columns[: len(expected)] == list(expected)


junk = st.text(alphabet="0123456789/.-: ,TAPMaymJanDec", max_size=24)


@SETTINGS
@given(st.lists(junk, min_size=1, max_size=40))
def test_parse_never_raises_on_arbitrary_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mixed_date("t").alias("d")).collect()]
    assert len(got) == len(texts)
    assert all(d is None or 1 <= d.year <= 9999 for d in got)
