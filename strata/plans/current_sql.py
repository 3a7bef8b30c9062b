"""Reference SQL (DuckDB dialect) for :mod:`strata.plans.current`, used by the test suite."""

from strata.plans.reports_sql import LATEST_LINE_VERSION_SQL, NAME_RULE, UPSERT_CUSTOMERS_SQL, UPSERT_PRODUCTS_SQL
from strata.plans.sales_sql import _T, _XYY, CLEANSED_CTES, PARSED_ORDER_DATE, ROUNDED_PROFIT, _g, _mk

_LINES = "order_id, order_date, customer_id, product_id, profit"

#: A full rebuild from all deliveries.
SNAPSHOT_KEPT_CURRENT_SQL = CLEANSED_CTES.replace(
    "FROM raw_orders WHERE", f"FROM (SELECT {_LINES} FROM raw_orders UNION ALL SELECT {_LINES} FROM raw_orders_drift) WHERE") + f"""
, cust_now AS ({UPSERT_CUSTOMERS_SQL}), prod_now AS ({UPSERT_PRODUCTS_SQL})
SELECT Category, Sub_Category, o.Customer_ID, CAST(year(o.Order_Date) AS INTEGER) AS Order_Year,
       CAST(sum({ROUNDED_PROFIT}) AS DOUBLE) AS Total_Profit
FROM ord o JOIN cust_now c ON o.Customer_ID = c.Customer_ID JOIN prod_now p ON o.Product_ID = p.Product_ID GROUP BY 1, 2, 3, 4"""

ORDERS_WITH_CUSTOMER_AS_OF_SQL = f"""
WITH line AS ({LATEST_LINE_VERSION_SQL}), version AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY landed_at, customer_id
                                              ORDER BY customer_name ASC NULLS LAST, country ASC NULLS LAST) AS place
                 FROM raw_customer_sheets WHERE {NAME_RULE.format(c="customer_name")} AND customer_id <> '') WHERE place = 1)
SELECT l.row_id, l.order_id, l.customer_id, v.customer_name, v.country, CAST({ROUNDED_PROFIT} AS DOUBLE) AS profit,
       l.landed_at, v.landed_at AS valid_from
FROM line l ASOF JOIN version v ON l.customer_id = v.customer_id AND l.landed_at >= v.landed_at"""

_TEXT = _T.format(c="order_date")
_A, _B, _YEAR = (_g(_TEXT, _XYY, i) for i in (1, 2, 3))

PARTNER_ORDER_DATES_SQL = f"""
WITH line AS (SELECT *, {PARSED_ORDER_DATE} AS month_first, regexp_matches({_TEXT}, '{_XYY}') AS number, {_A} AS a, {_B} AS b, {_YEAR} AS y
              FROM raw_partner_orders),
file AS (SELECT source_file, count(*) FILTER (number AND month_first IS NOT NULL AND a > 12 AND b <= 12) AS d,
                count(*) FILTER (number AND month_first IS NOT NULL AND a <= 12 AND b > 12) AS m FROM line GROUP BY 1)
SELECT source_file, row_id, order_date AS order_date_text,
       CASE WHEN d > m AND number AND a <= 12 AND b <= 12 THEN {_mk("y", "b", "a")} ELSE month_first END AS order_date,
       d > m AS day_first, d AS day_first_votes, m AS month_first_votes
FROM line JOIN file USING (source_file)"""
