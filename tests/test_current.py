"""Tables kept up to date, customers as of a date, dates by file, and people with several IDs."""

import duckdb
import pytest

from strata.operators.groups import connected_groups
from strata.plans import current, current_sql, identities
from strata.session import run_folder

TABLES = ["raw_orders", "raw_orders_drift", "raw_customers", "raw_customer_updates", "raw_products", "raw_product_updates",
          "raw_customer_sheets", "raw_partner_orders"]


def norm(rows):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (current.snapshot_kept_current_job, current_sql.SNAPSHOT_KEPT_CURRENT_SQL),
    (current.orders_with_customer_as_of_job, current_sql.ORDERS_WITH_CUSTOMER_AS_OF_SQL),
    (current.partner_order_dates_job, current_sql.PARTNER_ORDER_DATES_SQL)])
def test_jobs_equal_their_sql(spark, data_root, folder, job, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
    found = job(spark, f"{data_root}/{folder}").collect()
    assert found and norm(found) == norm(con.execute(sql).fetchall())


def test_snapshot_follows_changes_in_any_order(spark):
    """Made up: a product changes its category, a customer and a product come late, an order is sent again."""
    orders = lambda rows: spark.createDataFrame(rows, "Order_ID string, Order_Date string, Customer_ID string, Product_ID string, Profit double")
    customers = lambda rows: spark.createDataFrame(rows, "Customer_Name string, Customer_ID string, Country string")
    products = lambda rows: spark.createDataFrame(rows, "Product_ID string, Category string, Sub_Category string")
    deliveries = {"customers": customers([("Bo", "b", None)]), "products": products([("p", "New", "x"), ("q", None, None)]),
                  "orders": orders([("1", "2023/1/1", "a", "p", 5.0), ("4", "2024/1/1", "b", "q", None)])}
    want = [("New", "x", "a", 2023, 5.0), ("New", "x", "b", 2023, 2.0), (None, None, "a", 2023, 3.0), (None, None, "b", 2024, None)]
    for order in (["customers", "products", "orders"], ["orders", "products", "customers", "orders", "products"]):
        location = run_folder(spark, "t-current")
        current.start_snapshot(orders([("1", "2023/1/2", "a", "p", 1.0), ("2", "2023/1/2", "b", "p", 2.0), ("3", "2023/1/2", "a", "q", 3.0)]),
                               customers([("Ann", "a", None)]), products([("p", "Old", "x")]), location)
        assert norm(current.stored_snapshot(spark, location).collect()) == [("Old", "x", "a", 2023, 1.0)]
        for table in order:
            current.update_snapshot(deliveries[table], table, location)
        assert norm(current.stored_snapshot(spark, location).collect()) == norm(want)


def test_long_chains_form_one_group(spark):
    links = [(f"n{i:04}", f"n{i + 1:04}") for i in range(300)] + [("x", "x"), ("y", None), ("n0007", "n0007")]
    groups = dict(map(tuple, connected_groups(spark.createDataFrame(links, "a string, b string")).collect()))
    assert groups == {f"n{i:04}": "n0000" for i in range(301)} | {"x": "x"}


def alike(a, b):
    """Whether one inserted, deleted or replaced character makes two texts equal."""
    a, b = sorted((a, b), key=len)
    i = next((i for i, c in enumerate(a) if c != b[i]), len(a))
    return a[i:] == b[i + 1:] or a[i + 1:] == b[i + 1:] and len(a) == len(b)


def tried_out(rows):
    """Persons by comparing all pairs of rows."""
    clean = lambda t: " ".join(t.lower().strip().split(" ")).strip() if t else ""
    people = [(i, clean(e), " ".join(p for p in clean(n).split(" ") if p), (z or "").strip() and z[:5]) for i, n, e, z in rows if i]
    person = {p[0]: p[0] for p in people}
    for k, (i, email, name, area) in enumerate(people):
        for j, email2, name2, area2 in people[:k]:
            if person[i] != person[j] and (email and email == email2 or name and name2 and area and area == area2 and alike(name, name2)):
                low, high = sorted((person[i], person[j]))
                person = {p: low if q == high else q for p, q in person.items()}
    counts = {}
    for q in person.values():
        counts[q] = counts.get(q, 0) + 1
    return sorted((p, q, counts[q]) for p, q in person.items())


SIGNUP = "customer_id string, customer_name string, email string, postal_code string"


def test_people_with_several_ids(spark):
    """Made-up people: names one letter apart, in other areas, chained, blank or of one letter."""
    rows = [("1", "Ann Lee", None, "12345"), ("2", "Anne  lee ", None, "12345-6789"), ("3", "Anne Lea", "", "12345"), ("4", "Ann Lee", None, "99999"),
            ("5", None, " A@x.org", None), ("6", "Bo", "a@X.ORG ", "1"), ("7", " ", " ", "12345"), ("8", "", None, "12345"), (None, "Ann Lee", None, "12345"),
            ("", "Ann Lee", None, "12345"), ("9", "a", None, "5"), ("10", "é", None, "5"), ("11", "ab", None, "5"), ("12", "cd", None, "5"),
            ("13", "abcd", None, "7"), ("14", "abdc", None, "7"), ("1", "Zed", None, "7"), ("15", "Zedd", None, "7"), ("16", "aab", None, "8"), ("17", "aaab", None, "8")]
    found = identities.customer_identities(spark.createDataFrame(rows, SIGNUP)).collect()
    assert sorted(map(tuple, found)) == tried_out(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_signups_equal_trying_all_pairs(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/raw_signups.parquet").select("customer_id", "customer_name", "email", "postal_code").collect()
    found = identities.customer_identities_job(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, found)) == tried_out(rows) and any(r.ids > 1 for r in found)
