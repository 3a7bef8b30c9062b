"""Reference SQL (DuckDB dialect) for the report, dimension, storage and stream queries.

Views are the landed tables under their own names. Stored and streamed
queries are stated by the rows they must end with, so the same SQL checks
the batch job and its storage or streaming round trip.
"""

from strata.config import CUSTOMER_HEADERS, ORDER_HEADERS, PRODUCT_HEADERS, landed_names
from strata.plans.sales_sql import CLEANSED_CTES, ENRICH_ORDERS_SQL, KPI_REPORT_SQL, PARSED_ORDER_DATE

NAME_RULE = r"regexp_matches({c}, '^[\p{{L}}]+( [\p{{L}}]+)*\n?$')"

ORDER_COLS = "customer_id, discount, order_date, order_id, price, product_id, profit, quantity, row_id, ship_date, ship_mode"
BRONZE_ORDER_COLS = ("customer_id AS Customer_ID, discount AS Discount, order_date AS Order_Date, order_id AS Order_ID, "
                     "price AS Price, product_id AS Product_ID, profit AS Profit, quantity AS Quantity, row_id AS Row_ID, "
                     "ship_date AS Ship_Date, ship_mode AS Ship_Mode")
_OTHER_LINE_ORDER = ("customer_id ASC NULLS LAST, discount ASC NULLS LAST, order_date ASC NULLS LAST, "
                     "order_id ASC NULLS LAST, price ASC NULLS LAST, product_id ASC NULLS LAST, "
                     "profit ASC NULLS LAST, quantity ASC NULLS LAST, ship_date ASC NULLS LAST, "
                     "ship_mode ASC NULLS LAST, source_file ASC NULLS LAST")

RULE_NOT_NULL_SQL = "SELECT * FROM raw_products WHERE product_id IS NOT NULL"
RULE_NOT_EMPTY_SQL = "SELECT * FROM raw_products WHERE CAST(product_id AS VARCHAR) <> ''"
RULE_REGEX_SQL = "SELECT * FROM raw_customers WHERE " + NAME_RULE.format(c="customer_name")

DEDUP_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS LAST,
    email ASC NULLS LAST, phone ASC NULLS LAST, address ASC NULLS LAST, segment ASC NULLS LAST,
    country ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST, postal_code ASC NULLS LAST,
    region ASC NULLS LAST) AS rn
  FROM raw_customers) WHERE rn = 1"""

DATE_FORMAT_PROFILE_SQL = r"""
SELECT layout, count(*) AS lines,
       sum(CASE WHEN layout IN ('numeric_slash', 'numeric_dot')
                 AND CAST(regexp_extract(order_date, '^(\d+)', 1) AS INTEGER) <= 12
                 AND CAST(regexp_extract(order_date, '^\d+[/.](\d+)', 1) AS INTEGER) <= 12 THEN 1 ELSE 0 END) AS ambiguous
FROM (SELECT order_date, CASE
        WHEN order_date IS NULL OR order_date = '' THEN 'null'
        WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$') THEN 'iso_time'
        WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}$') THEN 'iso'
        WHEN regexp_matches(order_date, '^\d{4}/\d{1,2}/\d{1,2}$') THEN 'ymd_slash'
        WHEN regexp_matches(order_date, '^\d{1,2}/\d{1,2}/\d{4}$') THEN 'numeric_slash'
        WHEN regexp_matches(order_date, '^\d{1,2}\.\d{1,2}\.\d{4}$') THEN 'numeric_dot'
        WHEN regexp_matches(order_date, '^\d{8}$') THEN 'compact'
        WHEN regexp_matches(order_date, '^([A-Za-z]{3,9})\.? (\d{1,2}),? (\d{4})$')
          OR regexp_matches(order_date, '^(\d{1,2})[ \-]([A-Za-z]{3,9})\.?[ \-](\d{4})$') THEN 'month_name'
        ELSE 'other' END AS layout
      FROM raw_orders)
GROUP BY layout"""

UNPARSEABLE_DATES_SQL = f"""
SELECT order_date AS order_date_text, count(*) AS lines FROM raw_orders
WHERE order_date IS NOT NULL AND order_date <> '' AND ({PARSED_ORDER_DATE}) IS NULL
GROUP BY 1"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT CAST(date_trunc('month', landed_at) AS DATE) AS landed_month, count(*) AS lines,
       sum(CASE WHEN datediff('day', d, CAST(landed_at AS DATE)) > 30 THEN 1 ELSE 0 END) AS late_lines,
       CAST(max(datediff('day', d, CAST(landed_at AS DATE))) AS INTEGER) AS max_delay_days
FROM (SELECT landed_at, {PARSED_ORDER_DATE} AS d FROM raw_orders) WHERE d IS NOT NULL
GROUP BY 1"""

CONFLICTING_DUPLICATE_KEYS_SQL = """
SELECT product_id, sum(n) AS rows, count(*) AS variants, count(DISTINCT category) AS categories
FROM (SELECT product_id, category, sub_category, product_name, state, price_per_product, count(*) AS n
      FROM raw_products WHERE product_id IS NOT NULL AND product_id <> '' GROUP BY ALL)
GROUP BY product_id HAVING count(*) >= 2"""

ALIGN_EXTRA_SQL = f"""
SELECT {ORDER_COLS}, CAST(NULL AS VARCHAR) AS source_file, CAST(NULL AS TIMESTAMP) AS landed_at FROM raw_orders"""

ALIGN_MISSING_SQL = """
SELECT customer_id, discount, order_date, order_id, price, product_id, profit, CAST(NULL AS VARCHAR) AS quantity,
       row_id, CAST(NULL AS VARCHAR) AS ship_date, ship_mode, CAST(NULL AS BIGINT) AS quantaty,
       CAST(NULL AS VARCHAR) AS order_channel, CAST(NULL AS VARCHAR) AS source_file,
       CAST(NULL AS TIMESTAMP) AS landed_at
FROM raw_orders_drift"""

ALIGN_DRIFTED_ORDERS_SQL = f"""
SELECT {ORDER_COLS} FROM raw_orders
UNION ALL
SELECT customer_id, discount, order_date, order_id, price, product_id, profit, CAST(NULL AS BIGINT), row_id,
       CAST(NULL AS VARCHAR), ship_mode FROM raw_orders_drift"""

CLEANSE_TABLES_SQL = CLEANSED_CTES + """
SELECT 'customers' AS table_name, (SELECT count(*) FROM raw_customers) AS rows_in, (SELECT count(*) FROM cust) AS rows_out
UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM prod)
UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM ord)
UNION ALL SELECT 'orders_drift', (SELECT count(*) FROM raw_orders_drift), (SELECT count(*) FROM raw_orders_drift)"""

_NAME_OK = NAME_RULE.format(c="customer_name")
RULE_FAILURE_COUNTS_SQL = CLEANSED_CTES + f"""
SELECT 'customers' AS table_name, 'Customer_Name' AS "column", 'regex' AS rule,
       sum(CASE WHEN coalesce({_NAME_OK}, false) THEN 0 ELSE 1 END) AS failed FROM raw_customers
UNION ALL SELECT 'customers', 'Customer_Name', 'not_empty',
       sum(CASE WHEN coalesce(customer_name <> '', false) THEN 0 ELSE 1 END) FROM raw_customers
UNION ALL SELECT 'customers', 'Customer_Name', 'not_null', sum(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) FROM raw_customers
UNION ALL SELECT 'customers', 'Customer_ID', 'not_null', sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM raw_customers
UNION ALL SELECT 'customers', 'Customer_ID', 'not_empty',
       sum(CASE WHEN coalesce(customer_id <> '', false) THEN 0 ELSE 1 END) FROM raw_customers
UNION ALL SELECT 'customers', 'duplicate_key', 'duplicate_key',
       (SELECT count(*) FROM raw_customers WHERE coalesce({_NAME_OK}, false) AND customer_name <> ''
          AND customer_id <> '') - (SELECT count(*) FROM cust)
UNION ALL SELECT 'products', 'Product_ID', 'not_null', sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) FROM raw_products
UNION ALL SELECT 'products', 'Product_ID', 'not_empty',
       sum(CASE WHEN coalesce(product_id <> '', false) THEN 0 ELSE 1 END) FROM raw_products
UNION ALL SELECT 'products', 'duplicate_key', 'duplicate_key',
       (SELECT count(*) FROM raw_products WHERE product_id <> '') - (SELECT count(*) FROM prod)
UNION ALL SELECT 'orders', 'Order_ID', 'not_null', sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM raw_orders
UNION ALL SELECT 'orders', 'Order_ID', 'not_empty',
       sum(CASE WHEN coalesce(order_id <> '', false) THEN 0 ELSE 1 END) FROM raw_orders
UNION ALL SELECT 'orders', 'duplicate_key', 'duplicate_key',
       (SELECT count(*) FROM raw_orders WHERE order_id <> '') - (SELECT count(*) FROM ord)"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH p AS (SELECT customer_name AS Customer_Name, customer_id AS Customer_ID, country AS Country FROM raw_customers),
tagged AS (
  SELECT *, CASE WHEN Customer_ID IS NULL THEN 'null_key' WHEN Customer_ID = '' THEN 'empty_key'
                 WHEN NOT coalesce({NAME_RULE.format(c="Customer_Name")}, false) THEN 'invalid_name' END AS reason
  FROM p)
SELECT Customer_Name, Customer_ID, Country, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT Customer_Name, Customer_ID, Country, 'duplicate_key' FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY Customer_Name ASC NULLS LAST, Country ASC NULLS LAST) AS rn
  FROM tagged WHERE reason IS NULL) WHERE rn > 1"""


def _cleansed_customers(table: str) -> str:
    return f"""SELECT customer_name AS Customer_Name, customer_id AS Customer_ID, country AS Country
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                  ORDER BY customer_name ASC NULLS LAST, country ASC NULLS LAST) AS rn
        FROM {table} WHERE {NAME_RULE.format(c="customer_name")} AND customer_id <> '') WHERE rn = 1"""


def _cleansed_products(table: str) -> str:
    return f"""SELECT product_id AS Product_ID, category AS Category, sub_category AS Sub_Category
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                  ORDER BY category ASC NULLS LAST, sub_category ASC NULLS LAST) AS rn
        FROM {table} WHERE product_id <> '') WHERE rn = 1"""


UPSERT_CUSTOMERS_SQL = f"""
WITH t AS ({_cleansed_customers("raw_customers")}), s AS ({_cleansed_customers("raw_customer_updates")})
SELECT * FROM s UNION ALL SELECT * FROM t WHERE Customer_ID NOT IN (SELECT Customer_ID FROM s)"""

UPSERT_PRODUCTS_SQL = f"""
WITH t AS ({_cleansed_products("raw_products")}), s AS ({_cleansed_products("raw_product_updates")})
SELECT * FROM s UNION ALL SELECT * FROM t WHERE Product_ID NOT IN (SELECT Product_ID FROM s)"""

UPSERT_FIRST_LOAD_SQL = _cleansed_products("raw_products")

UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH t AS ({_cleansed_customers("raw_customers")}), s AS ({_cleansed_customers("raw_customer_updates")})
SELECT CASE WHEN t.Customer_ID IS NULL THEN 'inserted' WHEN s.Customer_ID IS NULL THEN 'kept'
            WHEN t.Customer_Name IS NOT DISTINCT FROM s.Customer_Name AND t.Country IS NOT DISTINCT FROM s.Country
            THEN 'unchanged' ELSE 'updated' END AS change, count(*) AS keys
FROM t FULL OUTER JOIN s ON t.Customer_ID = s.Customer_ID GROUP BY 1"""

ORPHAN_ORDER_LINES_SQL = CLEANSED_CTES + """
, tagged AS (
  SELECT CASE WHEN o.Customer_ID IS NULL THEN 'null_customer'
              WHEN o.Customer_ID NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer'
              WHEN o.Customer_ID NOT IN (SELECT Customer_ID FROM cust) THEN 'rejected_customer'
              WHEN o.Product_ID IS NULL THEN 'null_product'
              WHEN o.Product_ID NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL) THEN 'unknown_product'
              WHEN o.Product_ID NOT IN (SELECT Product_ID FROM prod) THEN 'rejected_product' END AS reason,
         round(CAST(CAST(o.Profit AS VARCHAR) AS DECIMAL(38, 24)), 2) AS p
  FROM ord o)
SELECT reason, count(*) AS orders, CAST(sum(p) AS DOUBLE) AS profit FROM tagged WHERE reason IS NOT NULL GROUP BY 1"""

LAYER_RECONCILIATION_SQL = CLEANSED_CTES + """
SELECT 'raw' AS stage, count(*) AS rows, CAST(sum(CAST(profit AS DECIMAL(38, 10))) AS DOUBLE) AS profit FROM raw_orders
UNION ALL SELECT 'cleansed', count(*), CAST(sum(CAST(Profit AS DECIMAL(38, 10))) AS DOUBLE) FROM ord
UNION ALL SELECT 'enriched', count(*), CAST(sum(Profit) AS DOUBLE) FROM enriched
UNION ALL SELECT 'snapshot', count(*), CAST(sum(Total_Profit) AS DOUBLE) FROM snapshot
UNION ALL SELECT 'kpi_year', count(*), CAST(sum(t) AS DOUBLE)
  FROM (SELECT round(sum(Total_Profit), 2) AS t FROM snapshot GROUP BY Order_Year)"""

LATEST_LINE_VERSION_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at DESC NULLS LAST, {_OTHER_LINE_ORDER}) AS rn
  FROM raw_orders WHERE row_id IS NOT NULL) WHERE rn = 1"""

STREAM_DEDUP_LINES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY landed_at ASC NULLS LAST, {_OTHER_LINE_ORDER}) AS rn
  FROM raw_orders WHERE row_id IS NOT NULL) WHERE rn = 1"""

STREAM_PROFIT_BY_YEAR_SQL = f"""
WITH cur AS ({LATEST_LINE_VERSION_SQL})
SELECT CAST(year({PARSED_ORDER_DATE}) AS INTEGER) AS order_year, count(*) AS lines,
       CAST(round(sum(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 24)), 2)), 2) AS DOUBLE) AS total_profit
FROM cur GROUP BY 1"""

STREAM_ORDERS_BRONZE_SQL = f"SELECT {BRONZE_ORDER_COLS}, source_file, landed_at FROM raw_orders"

SALES_SNAPSHOT_LINE_GRAIN_SQL = CLEANSED_CTES.replace(
    "PARTITION BY order_id\n", "PARTITION BY order_id, row_id\n") + """
SELECT Category, Sub_Category, Customer_ID, Order_Year, CAST(Total_Profit AS DOUBLE) AS Total_Profit FROM snapshot"""

SCAN_TABLE_PATH_SQL = "SELECT * FROM raw_orders"
SCAN_TABLE_NAME_SQL = "SELECT * FROM raw_customers"
WRITE_TABLE_SQL = "SELECT * FROM raw_products"

# The drifted delivery lacks ship_date and misspells quantity; neither is used by the
# enrichment, so its cleansed and enriched rows come from the same statement over it.
_ENRICHED_DRIFT = ENRICH_ORDERS_SQL.replace(
    "FROM raw_orders WHERE order_id IS NOT NULL", "FROM raw_orders_drift WHERE order_id IS NOT NULL")
REBUILD_YEAR_PARTITION_SQL = f"""
WITH n AS ({_ENRICHED_DRIFT}),
o AS ({ENRICH_ORDERS_SQL})
SELECT * FROM n
UNION ALL
SELECT * FROM o WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.Order_year IS NOT DISTINCT FROM o.Order_year)"""

KPI_CONSISTENCY_CHECK_SQL = KPI_REPORT_SQL.replace(
    "\nSELECT 'year' AS kpi", "\n, k AS (SELECT 'year' AS kpi", 1) + """)
, t AS (SELECT sum(Total_Profit) AS s FROM snapshot)
SELECT kpi, count(*) AS groups, CAST(sum(TOTAL_PROFIT) AS DOUBLE) AS total, CAST((SELECT s FROM t) AS DOUBLE) AS snapshot_total,
       abs(sum(TOTAL_PROFIT) - (SELECT s FROM t)) <= 0.005 * count(*) AS consistent
FROM k GROUP BY kpi"""


def _expected_columns() -> str:
    by_table = {"raw_orders": ORDER_HEADERS, "raw_orders_drift": ORDER_HEADERS,
                "raw_customers": CUSTOMER_HEADERS, "raw_customer_updates": CUSTOMER_HEADERS,
                "raw_products": PRODUCT_HEADERS, "raw_product_updates": PRODUCT_HEADERS}
    return ", ".join(f"('{t}', '{c}')" for t, hs in by_table.items() for c in landed_names(hs))


# DuckDB type names and the Spark names the report uses for them.
_SPARK_TYPE = ("CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
               "WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'DATE' THEN 'date' "
               "WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END")

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH expected(table_name, column_name) AS (VALUES {_expected_columns()}),
actual AS (SELECT table_name, column_name, {_SPARK_TYPE} AS t FROM information_schema.columns
           WHERE table_name IN (SELECT DISTINCT table_name FROM expected))
SELECT e.table_name, e.column_name AS "column", 'missing' AS change, CAST(NULL AS VARCHAR) AS detail
FROM expected e LEFT JOIN actual a USING (table_name, column_name) WHERE a.column_name IS NULL
UNION ALL
SELECT a.table_name, a.column_name, 'extra', a.t
FROM actual a LEFT JOIN expected e USING (table_name, column_name) WHERE e.column_name IS NULL
UNION ALL
SELECT d.table_name, d.column_name, 'type_changed', d.t
FROM actual d JOIN actual r ON r.table_name = 'raw_orders' AND r.column_name = d.column_name
JOIN expected e ON e.table_name = 'raw_orders' AND e.column_name = d.column_name
WHERE d.table_name = 'raw_orders_drift' AND d.t <> r.t"""

_ORDER_JSON_SHAPE = ('[{"Customer ID":"VARCHAR","Discount":"VARCHAR","Order Date":"VARCHAR","Order ID":"VARCHAR",'
                     '"Price":"DOUBLE","Product ID":"VARCHAR","Profit":"DOUBLE","Quantity":"BIGINT","Row ID":"BIGINT",'
                     '"Ship Date":"VARCHAR","Ship Mode":"VARCHAR"}]')
BRONZE_LOAD_ORDERS_SQL = f"""
WITH docs AS (SELECT decode(content) AS t FROM landing_files
              WHERE lower(path) LIKE '%.json' AND json_valid(decode(content))),
objs AS (SELECT unnest(json_transform(t, '{_ORDER_JSON_SHAPE}')) AS r FROM docs)
SELECT r."Customer ID" AS Customer_ID, r."Discount" AS Discount, r."Order Date" AS Order_Date,
       r."Order ID" AS Order_ID, r."Price" AS Price, r."Product ID" AS Product_ID, r."Profit" AS Profit,
       r."Quantity" AS Quantity, r."Row ID" AS Row_ID, r."Ship Date" AS Ship_Date, r."Ship Mode" AS Ship_Mode
FROM objs"""
