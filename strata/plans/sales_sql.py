"""Reference SQL (DuckDB dialect) for the sales chain, used by the test suite.

Each constant states, independently of the Spark code, what one query returns
over the landed tables registered as views under their own names
(``raw_orders``, ``raw_customers``, ``raw_products``...). Dates are parsed with
an explicit CASE over the same layouts; money is rounded on the shortest
decimal text of each double and summed as DECIMAL, so the results are exact.
"""

_T = r"regexp_replace(CAST({c} AS VARCHAR), '^\s+|\s+$', '', 'g')"
_TIME = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?(?: ?[AaPp][Mm])?(?:Z|[+-]\d{2}:?\d{2})?)?"
_YMD = r"^(\d{4})[/.\-](\d{1,2})[/.\-](\d{1,2})" + _TIME + "$"
_XYY = r"^(\d{1,2})[/.\-](\d{1,2})[/.\-](\d{4})" + _TIME + "$"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})$"
_MF = r"^([A-Za-z]{3,9})\.? (\d{1,2}),? (\d{4})$"
_DF = r"^(\d{1,2})[ \-]([A-Za-z]{3,9})\.?[ \-](\d{4})$"
_MONTH = (
    "CASE lower({m}) WHEN 'jan' THEN 1 WHEN 'january' THEN 1 WHEN 'feb' THEN 2 WHEN 'february' THEN 2 "
    "WHEN 'mar' THEN 3 WHEN 'march' THEN 3 WHEN 'apr' THEN 4 WHEN 'april' THEN 4 WHEN 'may' THEN 5 "
    "WHEN 'jun' THEN 6 WHEN 'june' THEN 6 WHEN 'jul' THEN 7 WHEN 'july' THEN 7 WHEN 'aug' THEN 8 "
    "WHEN 'august' THEN 8 WHEN 'sep' THEN 9 WHEN 'september' THEN 9 "
    "WHEN 'oct' THEN 10 WHEN 'october' THEN 10 WHEN 'nov' THEN 11 WHEN 'november' THEN 11 "
    "WHEN 'dec' THEN 12 WHEN 'december' THEN 12 END"
)


def _g(t: str, pat: str, i: int) -> str:
    return f"TRY_CAST(regexp_extract({t}, '{pat}', {i}) AS INTEGER)"


def _mk(y: str, m: str, d: str) -> str:
    return (f"CASE WHEN {y} >= 1 AND {m} >= 1 AND {d} >= 1 THEN TRY_CAST("
            f"lpad(CAST({y} AS VARCHAR), 4, '0') || '-' || lpad(CAST({m} AS VARCHAR), 2, '0') || '-' || "
            f"lpad(CAST({d} AS VARCHAR), 2, '0') AS DATE) END")


def _parse(c: str) -> str:
    t = _T.format(c=c)
    a, b, y = _g(t, _XYY, 1), _g(t, _XYY, 2), _g(t, _XYY, 3)
    return (
        f"CASE WHEN regexp_matches({t}, '{_YMD}') THEN {_mk(_g(t, _YMD, 1), _g(t, _YMD, 2), _g(t, _YMD, 3))} "
        f"WHEN regexp_matches({t}, '{_XYY}') THEN CASE WHEN {a} > 12 THEN {_mk(y, b, a)} ELSE {_mk(y, a, b)} END "
        f"WHEN regexp_matches({t}, '{_COMPACT}') THEN {_mk(_g(t, _COMPACT, 1), _g(t, _COMPACT, 2), _g(t, _COMPACT, 3))} "
        f"WHEN regexp_matches({t}, '{_MF}') THEN "
        f"{_mk(_g(t, _MF, 3), _MONTH.format(m=f'regexp_extract({t}, {chr(39) + _MF + chr(39)}, 1)'), _g(t, _MF, 2))} "
        f"WHEN regexp_matches({t}, '{_DF}') THEN "
        f"{_mk(_g(t, _DF, 3), _MONTH.format(m=f'regexp_extract({t}, {chr(39) + _DF + chr(39)}, 2)'), _g(t, _DF, 1))} "
        "END"
    )


PARSED_ORDER_DATE = _parse("order_date")
ROUNDED_PROFIT = "round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38, 24)), 2)"

CLEANSED_CTES = f"""
WITH cust AS (
  SELECT customer_name AS Customer_Name, customer_id AS Customer_ID, country AS Country
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                  ORDER BY customer_name ASC NULLS LAST, country ASC NULLS LAST) AS rn
        FROM raw_customers
        WHERE regexp_matches(customer_name, '^[\\p{{L}}]+( [\\p{{L}}]+)*\\n?$')
          AND customer_id IS NOT NULL AND customer_id <> '')
  WHERE rn = 1
), prod AS (
  SELECT product_id AS Product_ID, category AS Category, sub_category AS Sub_Category
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                  ORDER BY category ASC NULLS LAST, sub_category ASC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL AND product_id <> '')
  WHERE rn = 1
), ord AS (
  SELECT order_id AS Order_ID, {PARSED_ORDER_DATE} AS Order_Date, customer_id AS Customer_ID,
         product_id AS Product_ID, profit AS Profit
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                  ORDER BY order_date ASC NULLS LAST, customer_id ASC NULLS LAST,
                           product_id ASC NULLS LAST, profit ASC NULLS LAST) AS rn
        FROM raw_orders WHERE order_id IS NOT NULL AND order_id <> '')
  WHERE rn = 1
), enriched AS (
  SELECT c.Customer_Name, o.Customer_ID, c.Country, o.Order_ID, o.Order_Date,
         round(CAST(CAST(o.Profit AS VARCHAR) AS DECIMAL(38, 24)), 2) AS Profit,
         o.Product_ID, p.Category, p.Sub_Category, CAST(year(o.Order_Date) AS INTEGER) AS Order_year
  FROM ord o JOIN cust c ON o.Customer_ID = c.Customer_ID JOIN prod p ON o.Product_ID = p.Product_ID
), snapshot AS (
  SELECT Category, Sub_Category, Customer_ID, Order_year AS Order_Year, sum(Profit) AS Total_Profit
  FROM enriched GROUP BY ALL
)
"""

CLEANSE_CUSTOMERS_SQL = CLEANSED_CTES + "SELECT * FROM cust"
CLEANSE_PRODUCTS_SQL = CLEANSED_CTES + "SELECT * FROM prod"
CLEANSE_ORDERS_SQL = CLEANSED_CTES + "SELECT * FROM ord"
ORDER_YEAR_SQL = CLEANSED_CTES + "SELECT Order_ID, CAST(year(Order_Date) AS INTEGER) AS Order_year FROM ord"
JOIN_CUSTOMERS_SQL = CLEANSED_CTES + """
SELECT o.Order_ID, o.Order_Date, o.Customer_ID, c.Customer_Name, c.Country, o.Product_ID,
       CAST(round(CAST(CAST(o.Profit AS VARCHAR) AS DECIMAL(38, 24)), 2) AS DOUBLE) AS Profit
FROM ord o JOIN cust c ON o.Customer_ID = c.Customer_ID"""
ENRICH_ORDERS_SQL = CLEANSED_CTES + """
SELECT Customer_Name, Customer_ID, Country, Order_ID, Order_Date, CAST(Profit AS DOUBLE) AS Profit,
       Product_ID, Category, Sub_Category, Order_year FROM enriched"""
SALES_SNAPSHOT_SQL = CLEANSED_CTES + """
SELECT Category, Sub_Category, Customer_ID, Order_Year, CAST(Total_Profit AS DOUBLE) AS Total_Profit FROM snapshot"""
PROFIT_BY_YEAR_SQL = CLEANSED_CTES + """
SELECT Order_Year AS ORDER_YEAR, CAST(round(sum(Total_Profit), 2) AS DOUBLE) AS TOTAL_PROFIT
FROM snapshot GROUP BY 1"""
PROFIT_BY_CATEGORY_YEAR_SQL = CLEANSED_CTES + """
SELECT Category AS CATEGORY, Order_Year AS ORDER_YEAR, CAST(round(sum(Total_Profit), 2) AS DOUBLE) AS TOTAL_PROFIT
FROM snapshot GROUP BY 1, 2"""
PROFIT_BY_CUSTOMER_SQL = CLEANSED_CTES + """
SELECT Customer_ID AS CUSTOMER_ID, CAST(round(sum(Total_Profit), 2) AS DOUBLE) AS TOTAL_PROFIT
FROM snapshot GROUP BY 1"""
PROFIT_BY_CUSTOMER_YEAR_SQL = CLEANSED_CTES + """
SELECT Customer_ID AS CUSTOMER_ID, Order_Year AS ORDER_YEAR, CAST(round(sum(Total_Profit), 2) AS DOUBLE) AS TOTAL_PROFIT
FROM snapshot GROUP BY 1, 2"""
PROFIT_BY_SUBCATEGORY_YEAR_SQL = CLEANSED_CTES + """
SELECT Category AS CATEGORY, Sub_Category AS SUB_CATEGORY, Order_Year AS ORDER_YEAR,
       count(DISTINCT Customer_ID) AS CUSTOMERS, CAST(round(sum(Total_Profit), 2) AS DOUBLE) AS TOTAL_PROFIT
FROM snapshot GROUP BY 1, 2, 3"""
PROFIT_BY_COUNTRY_YEAR_SQL = CLEANSED_CTES + """
SELECT Country, Order_year, count(*) AS orders, CAST(round(sum(Profit), 2) AS DOUBLE) AS total_profit
FROM enriched GROUP BY 1, 2"""
LOSS_MAKING_PRODUCTS_SQL = CLEANSED_CTES + """
SELECT Product_ID, Category, Sub_Category, count(*) AS orders, CAST(round(sum(Profit), 2) AS DOUBLE) AS total_profit
FROM enriched GROUP BY 1, 2, 3 HAVING round(sum(Profit), 2) < 0"""
TOP_CUSTOMERS_BY_YEAR_SQL = CLEANSED_CTES + """
, cy AS (SELECT Customer_ID AS CUSTOMER_ID, Order_Year AS ORDER_YEAR, round(sum(Total_Profit), 2) AS TOTAL_PROFIT
         FROM snapshot GROUP BY 1, 2)
SELECT ORDER_YEAR, CAST(rank AS INTEGER) AS rank, CUSTOMER_ID, CAST(TOTAL_PROFIT AS DOUBLE) AS TOTAL_PROFIT
FROM (SELECT *, row_number() OVER (PARTITION BY ORDER_YEAR ORDER BY TOTAL_PROFIT DESC, CUSTOMER_ID ASC) AS rank
      FROM cy WHERE ORDER_YEAR IS NOT NULL AND TOTAL_PROFIT IS NOT NULL)
WHERE rank <= 10"""
YEARLY_PROFIT_GROWTH_SQL = CLEANSED_CTES + """
, y AS (SELECT Order_Year AS ORDER_YEAR, round(sum(Total_Profit), 2) AS TOTAL_PROFIT
        FROM snapshot WHERE Order_Year IS NOT NULL GROUP BY 1)
SELECT a.ORDER_YEAR, CAST(a.TOTAL_PROFIT AS DOUBLE) AS TOTAL_PROFIT, CAST(b.TOTAL_PROFIT AS DOUBLE) AS PREV_PROFIT,
       CASE WHEN b.TOTAL_PROFIT IS NOT NULL AND b.TOTAL_PROFIT <> 0 AND a.TOTAL_PROFIT IS NOT NULL
            THEN CAST(a.TOTAL_PROFIT - b.TOTAL_PROFIT AS DOUBLE) / abs(CAST(b.TOTAL_PROFIT AS DOUBLE)) END AS GROWTH
FROM y a LEFT JOIN y b ON b.ORDER_YEAR = a.ORDER_YEAR - 1"""
KPI_REPORT_SQL = CLEANSED_CTES + """
SELECT 'year' AS kpi, NULL AS CATEGORY, NULL AS CUSTOMER_ID, Order_Year AS ORDER_YEAR,
       CAST(round(sum(Total_Profit), 2) AS DOUBLE) AS TOTAL_PROFIT FROM snapshot GROUP BY Order_Year
UNION ALL
SELECT 'category_year', Category, NULL, Order_Year, CAST(round(sum(Total_Profit), 2) AS DOUBLE)
FROM snapshot GROUP BY Category, Order_Year
UNION ALL
SELECT 'customer', NULL, Customer_ID, NULL, CAST(round(sum(Total_Profit), 2) AS DOUBLE)
FROM snapshot GROUP BY Customer_ID
UNION ALL
SELECT 'customer_year', NULL, Customer_ID, Order_Year, CAST(round(sum(Total_Profit), 2) AS DOUBLE)
FROM snapshot GROUP BY Customer_ID, Order_Year"""
ROUND_PROFIT_SQL = f"""
SELECT row_id AS Row_ID, profit AS Profit, CAST({ROUNDED_PROFIT} AS DOUBLE) AS Profit_rounded FROM raw_orders"""
PARSE_MIXED_DATES_SQL = f"""
SELECT row_id AS Row_ID, order_date AS Order_Date_text, {PARSED_ORDER_DATE} AS Order_Date FROM raw_orders"""
PROJECT_COLUMNS_SQL = """
SELECT order_id AS Order_ID, order_date AS Order_Date, customer_id AS Customer_ID, product_id AS Product_ID,
       profit AS Profit FROM raw_orders"""
