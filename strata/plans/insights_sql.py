"""What the analyses of order lines return, as DuckDB SQL over the landed tables."""

from strata.plans.reports_sql import LATEST_LINE_VERSION_SQL
from strata.plans.sales_sql import PARSED_ORDER_DATE

FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM raw_orders WHERE product_id IS NOT NULL AND trim(order_id, ' ') <> ''),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
sold AS (SELECT product_id, count(*) AS baskets FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, CAST(orders AS DOUBLE) * n / (CAST(x.baskets AS DOUBLE) * y.baskets) AS lift
FROM pairs, total, sold x, sold y
WHERE x.product_id = product_a AND y.product_id = product_b AND orders * 10000 >= n"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', {PARSED_ORDER_DATE}) AS active_month FROM raw_orders
                WHERE customer_id <> '' AND {PARSED_ORDER_DATE} IS NOT NULL),
cohorts AS (SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT CAST(cohort_month AS DATE), CAST(date_diff('month', cohort_month, active_month) AS INTEGER), count(*), cohort_size,
       count(*) / CAST(cohort_size AS DOUBLE)
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, cohort_size"""

PRICE_AUDIT_SQL = f"""
WITH lines AS ({LATEST_LINE_VERSION_SQL}),
expected AS (SELECT row_id, order_id, l.product_id, price, price_per_product * quantity * (1 - discount) AS expected
             FROM lines l JOIN (SELECT DISTINCT product_id, price_per_product FROM raw_products WHERE price_per_product > 0) p
             ON l.product_id = p.product_id AND l.product_id <> ''
             WHERE price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL),
nearest AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY abs(price - expected), expected) AS place FROM expected)
SELECT row_id, order_id, product_id, price, expected, price - expected FROM nearest
WHERE place = 1 AND abs(price - expected) > 0.01"""

ONE_LINE_PER_ORDER_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS LAST, discount NULLS LAST, order_date NULLS LAST,
    price NULLS LAST, product_id NULLS LAST, profit NULLS LAST, quantity NULLS LAST, row_id NULLS LAST, ship_date NULLS LAST,
    ship_mode NULLS LAST, source_file NULLS LAST, landed_at NULLS LAST) AS place
  FROM raw_marketplace_orders WHERE order_id <> '') WHERE place = 1"""
