"""Reference SQL (DuckDB dialect) stating what the warehouse queries return.

Each constant is one self-contained statement over the raw tables, registered
as views under their own names. The tests run these beside the Spark plans and
compare the results; they are a specification, not an execution path.
"""

from __future__ import annotations

from orderstar.functions.text import EXPANSIONS, fold_table

_WS = r"[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_FOLD_SRC, _FOLD_DST = fold_table()


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def norm(expr: str) -> str:
    """NORM in SQL: lowercase, fold accents and quotes, expand ß æ œ, collapse spaces."""
    out = f"strip_accents(lower({expr}))"
    out = f"translate({out}, {_q(_FOLD_SRC)}, {_q(_FOLD_DST)})"
    for ch, rep in EXPANSIONS.items():
        out = f"replace({out}, {_q(ch)}, {_q(rep.lower())})"
    out = f"regexp_replace({out}, '\\p{{M}}+', '', 'g')"
    out = f"regexp_replace({out}, '{_WS}+', ' ', 'g')"
    out = f"regexp_replace({out}, '^ | $', '', 'g')"
    return f"coalesce({out}, '')"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def clean(expr: str) -> str:
    """CLEAN in SQL: number text → truncated integer digits; other text trimmed; null → ''."""
    t = trim_ws(expr)
    return (f"CASE WHEN {expr} IS NULL THEN '' "
            f"WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST(CAST(trunc(CAST({t} AS DECIMAL(38,10))) AS DECIMAL(38,0)) AS VARCHAR) "
            f"ELSE {t} END")


def money(expr: str) -> str:
    t = trim_ws(expr)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST(TRY_CAST({t} AS DECIMAL(38,10)) AS DECIMAL(19,4)) END)")


def money0(expr: str) -> str:
    return f"coalesce({money(expr)}, CAST(0 AS DECIMAL(19,4)))"


def pdate(expr: str) -> str:
    t = trim_ws(expr)
    return (f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$') "
            f"THEN coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d')) "
            f"WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN try_strptime({t}, '%d/%m/%Y') END)")


def title(expr: str) -> str:
    """TITLE in SQL: capitalize each letter at the start or after a non-letter."""
    return (f"(CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"string_split(regexp_replace(lower({expr}), '([^\\p{{L}}])', '\\1' || chr(1), 'g'), chr(1)), "
            f"lambda p: upper(substr(p, 1, 1)) || substr(p, 2)), '') END)")


_PRIO = "CASE source WHEN 'sql' THEN 0 WHEN 'access' THEN 1 ELSE 2 END"

WAREHOUSE_CTES = f"""
WITH
cust AS (
  SELECT 'sql' AS source, CAST(customer_id AS VARCHAR) AS customerid, company_name AS companyname,
         country, city, region, {norm('company_name')} AS company_norm FROM erp_customers
  UNION ALL
  SELECT 'access', {clean('id')}, company, country_region, city, state_province, {norm('company')}
  FROM acc_customers),
dim_customers AS (
  SELECT row_number() OVER (ORDER BY company_norm) AS customer_key, customerid, companyname, country, city,
         region, source, company_norm
  FROM (SELECT *, row_number() OVER (PARTITION BY company_norm ORDER BY {_PRIO}, customerid,
               companyname NULLS FIRST, country NULLS FIRST, city NULLS FIRST, region NULLS FIRST) AS rn
        FROM cust) WHERE rn = 1),
emp AS (
  SELECT 'sql' AS source, CAST(employee_id AS VARCHAR) AS employeeid, first_name || ' ' || last_name AS name,
         title, country, {norm("first_name || ' ' || last_name")} AS emp_norm FROM erp_employees
  UNION ALL
  SELECT 'access', {clean('id')}, first_name || ' ' || last_name, job_title, country_region,
         {norm("first_name || ' ' || last_name")} FROM acc_employees),
dim_employees AS (
  SELECT row_number() OVER (ORDER BY emp_norm) AS employee_key, employeeid, name, title, country, source, emp_norm
  FROM (SELECT *, row_number() OVER (PARTITION BY emp_norm ORDER BY {_PRIO}, employeeid,
               name NULLS FIRST, title NULLS FIRST, country NULLS FIRST) AS rn FROM emp) WHERE rn = 1),
erp_cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_modified DESC) AS rn
                 FROM erp_orders) WHERE rn = 1),
acc_st AS (
  SELECT {clean('order_id')} AS orderid, {clean('customer_id')} AS c_ref, {clean('employee_id')} AS e_ref,
         {pdate('order_date')} AS date, {pdate('shipped_date')} AS shipped, ship_country_region AS ship_country,
         {money0('shipping_fee')} AS freight, order_id AS raw_order_id, order_date AS raw_order_date,
         {trim_ws('status_id')} AS status_id
  FROM acc_orders),
acc_cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY raw_order_id) AS rn FROM acc_st)
  WHERE rn = 1),
ord AS (
  SELECT 'sql' AS source, CAST(order_id AS VARCHAR) AS orderid, order_date AS date, shipped_date AS shipped,
         CASE WHEN shipped_date IS NULL THEN 0 ELSE 1 END AS delivered, customer_id AS c_ref,
         CAST(employee_id AS VARCHAR) AS e_ref, coalesce(CAST(freight AS DECIMAL(19,4)), 0) AS freight,
         ship_country, CAST(order_date AS VARCHAR) AS raw_order_date, CAST(NULL AS VARCHAR) AS status_id
  FROM erp_cur
  UNION ALL
  SELECT 'access', orderid, date, shipped, CASE WHEN shipped IS NULL THEN 0 ELSE 1 END, c_ref, e_ref, freight,
         ship_country, raw_order_date, status_id FROM acc_cur),
lines AS (
  SELECT 'sql' AS source, CAST(order_id AS VARCHAR) AS orderid, CAST(product_id AS BIGINT) AS product_id,
         coalesce(CAST(unit_price AS DECIMAL(19,4)), 0) AS price, CAST(quantity AS DECIMAL(19,4)) AS quantity,
         coalesce(CAST(discount AS DOUBLE), 0) AS discount
  FROM erp_order_details
  UNION ALL
  SELECT 'access', {clean('order_id')},
         CASE WHEN regexp_matches({clean('product_id')}, '^-?[0-9]{{1,18}}$') THEN CAST({clean('product_id')} AS BIGINT) END,
         {money0('unit_price')}, {money0('quantity')}, coalesce(CAST({money('discount')} AS DOUBLE), 0)
  FROM acc_order_details),
rev AS (SELECT source, orderid, CAST(sum(price * quantity) AS DECIMAL(38,4)) AS revenue FROM lines GROUP BY 1, 2),
orev AS (SELECT o.*, coalesce(r.revenue, CAST(0 AS DECIMAL(38,4))) AS revenue
         FROM ord o LEFT JOIN rev r USING (source, orderid)),
cx AS (SELECT p.source, p.customerid, max(d.customer_key) AS customer_key,
              arg_max(p.company_norm, d.customer_key) AS company_norm
       FROM (SELECT DISTINCT source, customerid, company_norm FROM cust) p
       JOIN dim_customers d ON d.company_norm = p.company_norm GROUP BY 1, 2),
ex AS (SELECT p.source, p.employeeid, max(d.employee_key) AS employee_key,
              arg_max(p.emp_norm, d.employee_key) AS emp_norm
       FROM (SELECT DISTINCT source, employeeid, emp_norm FROM emp) p
       JOIN dim_employees d ON d.emp_norm = p.emp_norm GROUP BY 1, 2),
resolved AS (
  SELECT orev.*, cx.customer_key, ex.employee_key FROM orev
  LEFT JOIN cx ON cx.source = orev.source AND cx.customerid = orev.c_ref
  LEFT JOIN ex ON ex.source = orev.source AND ex.employeeid = orev.e_ref),
fact_orders AS (
  SELECT row_number() OVER (ORDER BY {_PRIO}, TRY_CAST(orderid AS DECIMAL(38,0)) NULLS LAST, orderid NULLS LAST)
           AS fact_key, orderid, date, shipped, delivered, source, c_ref, e_ref, revenue, customer_key, employee_key
  FROM resolved WHERE customer_key IS NOT NULL AND employee_key IS NOT NULL),
star AS (
  SELECT f.*, c.country, c.companyname, c.company_norm, e.country AS employee_country, e.emp_norm
  FROM fact_orders f JOIN dim_customers c ON c.customer_key = f.customer_key
  JOIN dim_employees e ON e.employee_key = f.employee_key),
dview AS (
  SELECT source, orderid, date, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN delivered = 1 THEN 'Delivered' ELSE 'Not Delivered' END AS status, revenue, country,
         employee_country, {title('company_norm')} AS Client, {title('emp_norm')} AS Employee
  FROM star)
"""

_MEASURES = """count(*)::BIGINT AS total_orders, sum(delivered)::BIGINT AS delivered,
  CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, (count(*) - sum(delivered))::BIGINT AS not_delivered"""

KPI_BY_COUNTRY_SQL = WAREHOUSE_CTES + f"""
SELECT country, {_MEASURES} FROM star WHERE country IS NOT NULL AND country <> ''
GROUP BY country ORDER BY total_orders DESC, country"""

KPI_BY_EMPLOYEE_SQL = WAREHOUSE_CTES + f"""
SELECT emp_norm, {_MEASURES} FROM star WHERE emp_norm <> '' GROUP BY emp_norm ORDER BY total_orders DESC, emp_norm"""

KPI_BY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT strftime(date, '%Y-%m') AS month, {_MEASURES} FROM fact_orders WHERE date IS NOT NULL
GROUP BY 1 ORDER BY 1"""

KPI_GLOBAL_SQL = WAREHOUSE_CTES + """
SELECT count(*)::BIGINT AS total_orders, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
  coalesce(sum(delivered), 0)::BIGINT AS delivered, (count(*) - coalesce(sum(delivered), 0))::BIGINT AS not_delivered,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE 100.0 * sum(delivered) / count(*) END::DOUBLE AS delivery_rate
FROM fact_orders"""

KPI_BY_COUNTRY_MONTH_SQL = WAREHOUSE_CTES + f"""
SELECT country, strftime(date, '%Y-%m') AS month, {_MEASURES} FROM star
WHERE country IS NOT NULL AND country <> '' AND date IS NOT NULL GROUP BY 1, 2"""

DIM_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customers"
DIM_EMPLOYEES_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_employees"
FACT_ORDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_orders"
ORDER_REVENUE_SQL = WAREHOUSE_CTES + "SELECT * FROM rev"
CUSTOMER_CROSSWALK_SQL = WAREHOUSE_CTES + "SELECT source, customerid, company_norm, customer_key FROM cx"
EMPLOYEE_CROSSWALK_SQL = WAREHOUSE_CTES + "SELECT source, employeeid, emp_norm, employee_key FROM ex"

DASHBOARD_VIEW_SQL = WAREHOUSE_CTES + "SELECT * FROM dview"

REVENUE_BY_YEAR_SQL = WAREHOUSE_CTES + """
SELECT year, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM dview WHERE year IS NOT NULL
GROUP BY year ORDER BY year"""

TOP_COUNTRIES_BY_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY order_count DESC, country) AS INTEGER) AS rank, country, order_count
FROM (SELECT country, count(*)::BIGINT AS order_count FROM dview WHERE country IS NOT NULL AND country <> ''
      GROUP BY country) ORDER BY order_count DESC, country LIMIT 15"""

TOP_EMPLOYEES_BY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, Employee) AS INTEGER) AS rank, Employee, total_revenue
FROM (SELECT Employee, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM dview
      WHERE Employee IS NOT NULL AND Employee <> '' GROUP BY Employee)
ORDER BY total_revenue DESC, Employee LIMIT 10"""

DELIVERY_STATUS_SHARE_SQL = WAREHOUSE_CTES + """
SELECT status, order_count,
  CAST(round(CAST(order_count AS DECIMAL(38,6)) * 100 / sum(order_count) OVER (), 1) AS DOUBLE) AS percentage
FROM (SELECT status, count(*)::BIGINT AS order_count FROM dview GROUP BY status)
ORDER BY order_count DESC, status"""

SALES_BY_YEAR_EMPLOYEE_SQL = WAREHOUSE_CTES + """
SELECT year, Employee, status, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM dview
WHERE year IS NOT NULL AND Employee IS NOT NULL AND Employee <> '' GROUP BY 1, 2, 3"""

SALES_BY_YEAR_CLIENT_EMPLOYEE_SQL = WAREHOUSE_CTES + """,
g AS (SELECT year, Client, Employee, status, source, count(*) AS c, CAST(sum(revenue) AS DECIMAL(38,4)) AS r
      FROM dview WHERE year IS NOT NULL AND Client IS NOT NULL AND Client <> '' AND Employee IS NOT NULL
        AND Employee <> '' GROUP BY ALL),
m AS (SELECT year, Client, Employee, status, source,
             row_number() OVER (PARTITION BY year, Client, Employee, status
                                ORDER BY source IS NULL, c DESC, source) AS rn FROM g)
SELECT g.year, g.Client, g.Employee, g.status, CAST(sum(g.r) AS DECIMAL(38,4)) AS total_revenue,
  sum(g.c)::BIGINT AS order_count, coalesce(any_value(m.source), 'mixed') AS source
FROM g JOIN m ON m.rn = 1 AND m.year = g.year AND m.Client = g.Client AND m.Employee = g.Employee
  AND m.status = g.status
GROUP BY 1, 2, 3, 4"""

_PRESENT_COUNTRY = "country IS NOT NULL AND country <> ''"

DELIVERY_RATE_BY_COUNTRY_YEAR_SQL = WAREHOUSE_CTES + f"""
SELECT country, CAST(year(date) AS INTEGER) AS year, count(*)::BIGINT AS total_orders,
  sum(delivered)::BIGINT AS delivered, (100.0 * sum(delivered) / count(*))::DOUBLE AS delivery_rate
FROM star WHERE {_PRESENT_COUNTRY} AND date IS NOT NULL GROUP BY 1, 2"""

KPI_ROLLUP_COUNTRY_YEAR_SQL = WAREHOUSE_CTES + f""",
r AS (SELECT country, CAST(year(date) AS INTEGER) AS year, delivered, revenue FROM star
      WHERE {_PRESENT_COUNTRY} AND date IS NOT NULL)
SELECT 'country_year' AS level, country, year, count(*)::BIGINT AS total_orders, sum(delivered)::BIGINT AS delivered,
  CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM r GROUP BY country, year
UNION ALL
SELECT 'country', country, CAST(NULL AS INTEGER), count(*)::BIGINT, sum(delivered)::BIGINT,
  CAST(sum(revenue) AS DECIMAL(38,4)) FROM r GROUP BY country
UNION ALL
SELECT 'all', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), count(*)::BIGINT, sum(delivered)::BIGINT,
  CAST(sum(revenue) AS DECIMAL(38,4)) FROM r"""

REVENUE_PIVOT_COUNTRY_BY_YEAR_SQL = WAREHOUSE_CTES + f"""
SELECT country, {", ".join(f"CAST(coalesce(sum(CASE WHEN year(date) = {y} THEN revenue END), 0) AS DECIMAL(38,4)) AS y{y}"
                           for y in range(2019, 2027))},
  CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
FROM star WHERE {_PRESENT_COUNTRY} GROUP BY country"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = WAREHOUSE_CTES + """,
m AS (SELECT strftime(date, '%Y-%m') AS month, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
      FROM fact_orders WHERE date IS NOT NULL GROUP BY 1)
SELECT month, total_revenue,
  CAST(sum(total_revenue) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month) AS DECIMAL(38,4)) AS ytd_revenue,
  CAST(sum(total_revenue) OVER (ORDER BY month) AS DECIMAL(38,4)) AS cumulative_revenue
FROM m"""

REVENUE_GROWTH_BY_YEAR_SQL = WAREHOUSE_CTES + """,
y AS (SELECT year, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM dview WHERE year IS NOT NULL GROUP BY 1)
SELECT a.year, a.total_revenue, b.total_revenue AS previous_revenue,
  CASE WHEN b.total_revenue IS NULL OR b.total_revenue = 0 THEN NULL
       ELSE (CAST(a.total_revenue AS DOUBLE) - CAST(b.total_revenue AS DOUBLE)) * 100.0 / CAST(b.total_revenue AS DOUBLE)
  END AS growth_pct
FROM y a LEFT JOIN y b ON b.year = a.year - 1"""

REVENUE_CUBE_SOURCE_YEAR_STATUS_SQL = WAREHOUSE_CTES + """
SELECT concat_ws(',', CASE WHEN grouping(source) = 1 THEN 'source' END, CASE WHEN grouping(year) = 1 THEN 'year' END,
                 CASE WHEN grouping(status) = 1 THEN 'status' END) AS rolled_up,
  source, year, status, count(*)::BIGINT AS order_count, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
FROM dview WHERE year IS NOT NULL GROUP BY CUBE (source, year, status)"""

NORMALIZE_COMPANY_NAMES_SQL = WAREHOUSE_CTES + "SELECT source, customerid, companyname, company_norm FROM cust"
NORMALIZE_EMPLOYEE_NAMES_SQL = WAREHOUSE_CTES + "SELECT source, employeeid, name, emp_norm FROM emp"

STAGE_ACCESS_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT orderid AS order_source_id, c_ref AS customer_id_ref, e_ref AS employee_id_ref, date AS orderdate,
  shipped AS shippeddate, ship_country AS shipcountry, freight, CASE WHEN shipped IS NULL THEN 0 ELSE 1 END AS delivered
FROM acc_st"""

STAGE_ACCESS_CUSTOMERS_SQL = f"""
SELECT {clean('id')} AS customer_source_id, company AS companyname, first_name || ' ' || last_name AS contactname,
  address, city, state_province AS region, zip_postal_code AS postalcode, country_region AS country,
  business_phone AS phone, fax_number AS fax, {norm('company')} AS company_norm
FROM acc_customers"""

STAGE_ACCESS_EMPLOYEES_SQL = f"""
SELECT {clean('id')} AS employee_source_id, first_name AS firstname, last_name AS lastname, job_title AS title,
  address, city, state_province AS region, zip_postal_code AS postalcode, country_region AS country, notes,
  {norm("first_name || ' ' || last_name")} AS emp_norm
FROM acc_employees"""

CLEAN_ACCESS_IDS_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'acc_customers' AS table_name, 'id' AS column_name, id AS raw FROM acc_customers
  UNION SELECT DISTINCT 'acc_employees', 'id', id FROM acc_employees
  UNION SELECT DISTINCT 'acc_orders', 'order_id', order_id FROM acc_orders
  UNION SELECT DISTINCT 'acc_orders', 'customer_id', customer_id FROM acc_orders
  UNION SELECT DISTINCT 'acc_orders', 'employee_id', employee_id FROM acc_orders
  UNION SELECT DISTINCT 'acc_order_details', 'order_id', order_id FROM acc_order_details
  UNION SELECT DISTINCT 'acc_order_details', 'product_id', product_id FROM acc_order_details)
SELECT table_name, column_name, raw, {clean('raw')} AS clean FROM v"""

PARSE_ACCESS_DATES_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'order_date' AS column_name, order_date AS raw FROM acc_orders
  UNION SELECT DISTINCT 'shipped_date', shipped_date FROM acc_orders
  UNION SELECT DISTINCT 'paid_date', paid_date FROM acc_orders)
SELECT column_name, raw, {pdate('raw')} AS parsed FROM v WHERE raw IS NOT NULL"""

PARSE_MONEY_TEXT_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'acc_orders' AS table_name, 'shipping_fee' AS column_name, shipping_fee AS raw FROM acc_orders
  UNION SELECT DISTINCT 'acc_order_details', 'unit_price', unit_price FROM acc_order_details
  UNION SELECT DISTINCT 'acc_order_details', 'quantity', quantity FROM acc_order_details
  UNION SELECT DISTINCT 'acc_order_details', 'discount', discount FROM acc_order_details)
SELECT table_name, column_name, raw, {money0('raw')} AS value, {money('raw')} IS NOT NULL AS usable FROM v"""

FREIGHT_BY_SHIP_COUNTRY_SQL = WAREHOUSE_CTES + """
SELECT ship_country, count(*)::BIGINT AS orders, CAST(sum(freight) AS DECIMAL(38,4)) AS total_freight,
  (CAST(sum(freight) AS DOUBLE) / count(*))::DOUBLE AS avg_freight
FROM ord WHERE ship_country IS NOT NULL AND ship_country <> '' GROUP BY 1"""

ORDER_STATUS_RECONCILIATION_SQL = WAREHOUSE_CTES + """
SELECT status_id, CAST(CASE WHEN shipped IS NULL THEN 0 ELSE 1 END AS INTEGER) AS delivered, count(*)::BIGINT AS orders
FROM acc_cur GROUP BY 1, 2"""

DUPLICATE_ORDER_VERSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM erp_orders)
SELECT order_id, count(*)::BIGINT AS versions, min(last_modified) AS first_modified, max(last_modified) AS last_modified,
  (arg_min_null(shipped_date, last_modified) IS DISTINCT FROM arg_max_null(shipped_date, last_modified)) AS shipped_changed,
  arg_max_null(shipped_date, last_modified) AS shipped_date
FROM d GROUP BY order_id HAVING count(*) >= 2"""

LATE_ARRIVING_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT order_id, order_date, coalesce(shipped_date, order_date) AS event, last_modified,
  CAST(floor(date_diff('second', coalesce(shipped_date, order_date), last_modified) / 86400.0) AS INTEGER) AS delay_days
FROM erp_cur
WHERE floor(date_diff('second', coalesce(shipped_date, order_date), last_modified) / 86400.0) > 30"""

LATE_SHIPMENT_RATE_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(order_date, '%Y-%m') AS month, count(*)::BIGINT AS shipped_orders,
  count(*) FILTER (WHERE shipped_date > required_date)::BIGINT AS late_orders,
  (count(*) FILTER (WHERE shipped_date > required_date) / count(*))::DOUBLE AS late_rate
FROM erp_cur WHERE shipped_date IS NOT NULL GROUP BY 1"""

ORDER_SIZE_DISTRIBUTION_SQL = WAREHOUSE_CTES + """,
c AS (SELECT source, orderid, count(*) AS n FROM lines GROUP BY 1, 2)
SELECT o.source, coalesce(c.n, 0)::BIGINT AS line_count, count(*)::BIGINT AS orders
FROM ord o LEFT JOIN c ON c.source = o.source AND c.orderid = o.orderid GROUP BY 1, 2"""

CUSTOMER_ORDER_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT customer_key, count(*)::BIGINT AS total_orders, sum(delivered)::BIGINT AS delivered,
  CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue, min(date) AS first_order, max(date) AS last_order,
  CAST(date_diff('day', CAST(min(date) AS DATE), CAST(max(date) AS DATE)) AS INTEGER) AS active_days
FROM fact_orders GROUP BY 1"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = WAREHOUSE_CTES + f""",
p AS (SELECT country, customer_key, any_value(companyname) AS companyname,
             CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue
      FROM star WHERE {_PRESENT_COUNTRY} GROUP BY 1, 2)
SELECT country, rank, customer_key, companyname, total_revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY total_revenue DESC, customer_key) AS INTEGER) AS rank
  FROM p) WHERE rank <= 5"""

REPEAT_CUSTOMER_RATE_BY_YEAR_SQL = WAREHOUSE_CTES + """,
p AS (SELECT CAST(year(date) AS INTEGER) AS year, customer_key, count(*) AS n FROM fact_orders
      WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT year, count(*)::BIGINT AS active_customers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_customers,
  (count(*) FILTER (WHERE n >= 2) / count(*))::DOUBLE AS repeat_rate FROM p GROUP BY 1"""

CUSTOMER_COHORT_RETENTION_SQL = WAREHOUSE_CTES + """,
m AS (SELECT DISTINCT customer_key, date_trunc('month', date) AS m FROM fact_orders WHERE date IS NOT NULL),
f AS (SELECT customer_key, min(m) AS cm FROM m GROUP BY 1),
s AS (SELECT strftime(cm, '%Y-%m') AS cohort, count(*)::BIGINT AS cohort_size FROM f GROUP BY 1)
SELECT strftime(f.cm, '%Y-%m') AS cohort,
  CAST((year(m.m) * 12 + month(m.m)) - (year(f.cm) * 12 + month(f.cm)) AS INTEGER) AS months_since,
  count(*)::BIGINT AS active_customers, any_value(s.cohort_size) AS cohort_size,
  (count(*) / any_value(s.cohort_size))::DOUBLE AS retention
FROM m JOIN f USING (customer_key) JOIN s ON s.cohort = strftime(f.cm, '%Y-%m') GROUP BY 1, 2"""

PRODUCT_REVENUE_RANKING_SQL = WAREHOUSE_CTES + """,
p AS (SELECT product_id, CAST(sum(quantity) AS DECIMAL(38,4)) AS units,
             CAST(sum(price * quantity) AS DECIMAL(38,4)) AS total_revenue,
             count(DISTINCT (source, orderid))::BIGINT AS orders
      FROM lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT p.product_id, e.product_name, e.category_name, units, total_revenue, orders,
  CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank
FROM p LEFT JOIN erp_products e ON e.product_id = p.product_id"""

CATEGORY_REVENUE_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT e.category_name, strftime(f.date, '%Y-%m') AS month, CAST(sum(l.price * l.quantity) AS DECIMAL(38,4)) AS total_revenue,
  count(*)::BIGINT AS lines
FROM lines l JOIN fact_orders f ON f.source = l.source AND f.orderid = l.orderid
JOIN erp_products e ON e.product_id = l.product_id
WHERE f.date IS NOT NULL AND e.category_name IS NOT NULL GROUP BY 1, 2"""

PRODUCT_PAIRS_IN_ORDERS_SQL = WAREHOUSE_CTES + """,
i AS (SELECT DISTINCT source, orderid, product_id FROM lines WHERE product_id IS NOT NULL),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders
      FROM i a JOIN i b ON a.source = b.source AND a.orderid = b.orderid AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_a, product_b) AS INTEGER) AS rank, product_a, product_b, orders
FROM p ORDER BY orders DESC, product_a, product_b LIMIT 100"""

EMPLOYEE_REVENUE_RANK_BY_YEAR_SQL = WAREHOUSE_CTES + """,
p AS (SELECT CAST(year(date) AS INTEGER) AS year, emp_norm, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue,
             count(*)::BIGINT AS total_orders FROM star WHERE date IS NOT NULL AND emp_norm <> '' GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM p"""

EMPLOYEE_REVENUE_SHARE_BY_COUNTRY_SQL = WAREHOUSE_CTES + f""",
p AS (SELECT country, emp_norm, CAST(sum(revenue) AS DECIMAL(38,4)) AS total_revenue FROM star
      WHERE {_PRESENT_COUNTRY} AND emp_norm <> '' GROUP BY 1, 2)
SELECT country, emp_norm, total_revenue,
  CASE WHEN sum(total_revenue) OVER (PARTITION BY country) = 0 THEN NULL
       ELSE CAST(total_revenue AS DOUBLE) * 100.0 / CAST(sum(total_revenue) OVER (PARTITION BY country) AS DOUBLE)
  END AS share_pct FROM p"""

MERGED_CUSTOMER_GROUPS_SQL = WAREHOUSE_CTES + """,
i AS (SELECT DISTINCT source, customerid, company_norm FROM cust),
g AS (SELECT company_norm, count(*)::BIGINT AS source_rows, count(*) FILTER (WHERE source = 'sql')::BIGINT AS sql_rows,
             count(*) FILTER (WHERE source = 'access')::BIGINT AS access_rows FROM i GROUP BY 1 HAVING count(*) >= 2)
SELECT g.company_norm, d.customer_key, source_rows, sql_rows, access_rows, d.source AS survivor_source,
  d.customerid AS survivor_id FROM g JOIN dim_customers d ON d.company_norm = g.company_norm"""

CUSTOMER_SOURCE_OVERLAP_SQL = WAREHOUSE_CTES + """,
m AS (SELECT customer_key, max(CASE WHEN source = 'sql' THEN 1 ELSE 0 END) AS s,
             max(CASE WHEN source = 'access' THEN 1 ELSE 0 END) AS a FROM cx GROUP BY 1)
SELECT d.country, count(*)::BIGINT AS members, count(*) FILTER (WHERE s = 1 AND a = 1)::BIGINT AS both_sources,
  count(*) FILTER (WHERE s = 1 AND a = 0)::BIGINT AS sql_only, count(*) FILTER (WHERE s = 0 AND a = 1)::BIGINT AS access_only
FROM m JOIN dim_customers d USING (customer_key) WHERE d.country IS NOT NULL AND d.country <> '' GROUP BY 1"""

ORPHAN_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT source, orderid, c_ref, e_ref,
  CASE WHEN customer_key IS NULL AND employee_key IS NULL THEN 'both' WHEN customer_key IS NULL THEN 'customer'
       ELSE 'employee' END AS missing
FROM resolved WHERE customer_key IS NULL OR employee_key IS NULL"""

BUILD_DIM_DATE_SQL = WAREHOUSE_CTES + """
SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(min(date) AS DATE) AS lo, CAST(max(date) AS DATE) AS hi FROM fact_orders) b,
     LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) WHERE b.lo IS NOT NULL"""

CUSTOMER_ORDER_GAPS_SQL = WAREHOUSE_CTES + """,
d AS (SELECT customer_key, CAST(date AS DATE) AS day FROM fact_orders WHERE date IS NOT NULL),
g AS (SELECT customer_key, day, date_diff('day', lag(day) OVER (PARTITION BY customer_key ORDER BY day), day) AS gap FROM d)
SELECT customer_key, (count(*) - 1)::BIGINT AS gaps,
  (date_diff('day', min(day), max(day)) / (count(*) - 1))::DOUBLE AS mean_gap_days,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2"""

SHIPPING_LAG_BY_COUNTRY_SQL = WAREHOUSE_CTES + f""",
l AS (SELECT country, date_diff('day', CAST(date AS DATE), CAST(shipped AS DATE)) AS lag FROM star
      WHERE date IS NOT NULL AND shipped IS NOT NULL AND shipped >= date AND {_PRESENT_COUNTRY}),
c AS (SELECT country, lag, count(*) AS n FROM l GROUP BY 1, 2),
k AS (SELECT *, sum(n) OVER (PARTITION BY country ORDER BY lag) AS cum, sum(n) OVER (PARTITION BY country) AS total
      FROM c)
SELECT country, sum(n)::BIGINT AS shipped_orders, (sum(lag * n) / sum(n))::DOUBLE AS mean_lag,
  CAST(min(lag) FILTER (WHERE cum * 2 >= total) AS INTEGER) AS median_lag,
  CAST(min(lag) FILTER (WHERE cum * 10 >= total * 9) AS INTEGER) AS p90_lag,
  CAST(max(lag) AS INTEGER) AS max_lag FROM k GROUP BY 1"""

BARE_ID_CTES = WAREHOUSE_CTES + """,
bare_c AS (SELECT customerid AS c_ref, max(customer_key) AS customer_key FROM dim_customers GROUP BY 1),
bare_e AS (SELECT employeeid AS e_ref, max(employee_key) AS employee_key FROM dim_employees GROUP BY 1),
fact_bare AS (
  SELECT row_number() OVER (ORDER BY """ + _PRIO + """, TRY_CAST(orderid AS DECIMAL(38,0)) NULLS LAST,
                            orderid NULLS LAST) AS fact_key,
         o.orderid, o.date, o.shipped, o.delivered, o.source, o.c_ref, o.e_ref, o.revenue, c.customer_key, e.employee_key
  FROM orev o JOIN bare_c c ON c.c_ref = o.c_ref JOIN bare_e e ON e.e_ref = o.e_ref)
"""

FACT_ORDERS_BARE_ID_SQL = BARE_ID_CTES + "SELECT * FROM fact_bare"

KPI_BY_EMPLOYEE_BARE_ID_SQL = BARE_ID_CTES + f"""
SELECT d.emp_norm, {_MEASURES} FROM fact_bare f JOIN dim_employees d ON d.employee_key = f.employee_key
JOIN dim_customers c ON c.customer_key = f.customer_key
WHERE d.emp_norm <> '' GROUP BY d.emp_norm ORDER BY total_orders DESC, d.emp_norm"""
