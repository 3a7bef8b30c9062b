"""Reference SQL (DuckDB dialect) for :mod:`strata.plans.what_if`, used by the test suite."""

from strata.plans.reports_sql import _OTHER_LINE_ORDER
from strata.plans.sales_sql import CLEANSED_CTES, PARSED_ORDER_DATE, ROUNDED_PROFIT

RULE_CHANGE_IMPACT_SQL = CLEANSED_CTES + f"""
, after AS (SELECT DISTINCT customer_id AS id FROM raw_customers WHERE customer_name <> '' AND customer_id <> '')
SELECT CAST(year(Order_Date) AS INTEGER) AS Order_year, count(c.Customer_ID) AS orders_before, count(*) AS orders_after,
       CAST(sum({ROUNDED_PROFIT}) FILTER (c.Customer_ID IS NOT NULL) AS DOUBLE), CAST(sum({ROUNDED_PROFIT}) AS DOUBLE)
FROM ord o JOIN after ON o.Customer_ID = id JOIN prod p ON o.Product_ID = p.Product_ID LEFT JOIN cust c ON o.Customer_ID = c.Customer_ID
GROUP BY 1"""

#: Every report from all lines landed until then.
PROFIT_RESTATEMENTS_SQL = f"""
WITH report AS (SELECT month, row_number() OVER (ORDER BY month) AS n FROM (
                SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS month FROM raw_orders WHERE row_id IS NOT NULL)),
line AS (SELECT n, month, raw_orders.*, row_number() OVER (PARTITION BY n, row_id ORDER BY landed_at DESC, {_OTHER_LINE_ORDER}) AS place
         FROM raw_orders JOIN report ON landed_at < month + INTERVAL 1 MONTH WHERE row_id IS NOT NULL),
total AS (SELECT n, month, CAST(year({PARSED_ORDER_DATE}) AS INTEGER) AS y, count(*) AS lines, sum({ROUNDED_PROFIT}) AS profit
          FROM line WHERE place = 1 GROUP BY 1, 2, 3)
SELECT t.month, t.y, t.lines, CAST(t.profit AS DOUBLE), CAST(coalesce(t.profit, 0) - coalesce(b.profit, 0) AS DOUBLE)
FROM total t LEFT JOIN total b ON b.n = t.n - 1 AND b.y IS NOT DISTINCT FROM t.y"""
