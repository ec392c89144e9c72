"""The engine's results stated as DuckDB SQL over the input tables.

Each constant is a self-contained query over views named like the input
tables (order_lines, category_lookup, ...).  They state what the Spark jobs
compute in a second engine, written independently of the Spark plans (for
example the dashboard series group lines by order date directly instead of
going through the date keys), and the test suite compares the two.
"""

from __future__ import annotations

from starfreight.functions.calendar import FORECAST_LABELS
from starfreight.functions.parsing import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_US = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?"
_ISO = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?"
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_LABELS = "[" + ", ".join(f"'{x}'" for x in FORECAST_LABELS) + "]"


def _txt(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{_NUM}') THEN CAST({c} AS DOUBLE) END"


def _ts(c: str) -> str:
    p = f"string_split_regex({c}, '[-/ :]')"

    def part(i: int, default: bool = False) -> str:
        v = f"TRY_CAST({p}[{i}] AS BIGINT)"
        return f"COALESCE({v}, 0)" if default else v

    us = (f"try(make_timestamp({part(3)}, {part(1)}, {part(2)}, {part(4, True)}, "
          f"{part(5, True)}, CAST({part(6, True)} AS DOUBLE)))")
    iso = (f"try(make_timestamp({part(1)}, {part(2)}, {part(3)}, {part(4, True)}, "
           f"{part(5, True)}, CAST({part(6, True)} AS DOUBLE)))")
    return (f"CASE WHEN regexp_full_match({c}, '{_US}') THEN {us} "
            f"WHEN regexp_full_match({c}, '{_ISO}') THEN {iso} END")


CLEANED_LINES = f"""
cleaned0 AS (
  SELECT line_no, ingest_ts, order_id,
    {_ts('order_ts')} AS order_ts, {_ts('ship_ts')} AS ship_ts,
    {_num('days_real')} AS days_real, {_num('days_scheduled')} AS days_scheduled,
    {_num('sales')} AS sales, {_num('profit')} AS profit,
    customer_id, {_txt('segment')} AS segment, {_txt('city')} AS city,
    {_txt('state')} AS state, {_txt('country')} AS country,
    {_txt('category_name')} AS category_name, product_id,
    {_txt('department')} AS department, price,
    {_txt('shipping_mode')} AS shipping_mode, {_txt('region')} AS region,
    {_txt('order_status')} AS order_status, {_txt('payment_type')} AS payment_type,
    quantity, discount_rate
  FROM order_lines
),
cleaned AS (
  SELECT *, days_real - days_scheduled AS shipping_delay,
    COALESCE(days_real - days_scheduled > 0, false) AS is_late,
    strftime(order_ts, '%Y-%m') AS order_month
  FROM cleaned0
),
alive AS (SELECT * FROM cleaned WHERE order_ts IS NOT NULL AND ship_ts IS NOT NULL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _first_seen(name: str, key: str, grain: list[str], rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    cols = ", ".join(f"{g} AS {rename.get(g, g)}" for g in grain)
    return f"""{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY _first) AS BIGINT) AS {key}, {cols}
  FROM (SELECT {', '.join(grain)}, min(line_no) AS _first FROM alive GROUP BY ALL)
)"""


_CUSTOMER = ["customer_id", "segment", "city", "state", "country"]
_PRODUCT = ["category_name", "product_id", "department", "price"]
_GEO = ["region", "country", "state"]

DIMENSIONS = ",\n".join([
    _first_seen("dim_date0", "date_id", ["order_ts"], {"order_ts": "date_time"}),
    """dim_date AS (
  SELECT date_id, date_time, CAST(date_time AS DATE) AS full_date,
    CAST(day(date_time) AS INTEGER) AS day, CAST(month(date_time) AS INTEGER) AS month,
    CAST(year(date_time) AS INTEGER) AS year
  FROM dim_date0
)""",
    _first_seen("dim_customer", "customer_key", _CUSTOMER),
    _first_seen("dim_product", "product_key", _PRODUCT),
    _first_seen("dim_shipping_mode", "shipping_mode_id", ["shipping_mode"],
                {"shipping_mode": "shipping_mode_name"}),
    _first_seen("dim_geography", "geography_id", _GEO),
    """dim_category AS (SELECT category_name_id, category_name FROM category_lookup)""",
    """dim_order_region AS (SELECT order_region_id, order_region_name FROM region_lookup)""",
])


def _nse(a: str, b: str, cols: list[str]) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in cols)


KEYED = f"""keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY a.line_no) AS BIGINT) AS fact_id, a.line_no,
    d.date_id, a.customer_id, c.customer_key, a.product_id, p.product_key,
    m.shipping_mode_id, r.order_region_id, k.category_name_id,
    a.sales, a.profit, a.shipping_delay, a.is_late
  FROM alive a
  LEFT JOIN dim_date d ON a.order_ts = d.date_time
  LEFT JOIN dim_customer c ON {_nse('a', 'c', _CUSTOMER)}
  LEFT JOIN dim_product p ON {_nse('a', 'p', _PRODUCT)}
  LEFT JOIN dim_shipping_mode m ON a.shipping_mode IS NOT DISTINCT FROM m.shipping_mode_name
  LEFT JOIN region_lookup r ON a.region = r.order_region_name
  LEFT JOIN category_lookup k ON a.category_name = k.category_name
)"""

_KEYS = ("date_id, customer_id, customer_key, product_id, product_key, "
         "shipping_mode_id, order_region_id")
FACTS = f"""{KEYED},
fact_sales AS (SELECT fact_id AS sales_fact_id, {_KEYS}, category_name_id,
  sales AS sales_value FROM keyed),
fact_profit AS (SELECT fact_id AS profit_fact_id, {_KEYS}, category_name_id,
  profit AS profit_value FROM keyed),
fact_shipping AS (SELECT fact_id AS shipping_fact_id, {_KEYS}, shipping_delay, is_late
  FROM keyed)"""

STAR = _with(CLEANED_LINES, DIMENSIONS, FACTS)

EXTRACT_ORDER_LINES = _with(CLEANED_LINES) + "SELECT * FROM cleaned"

DIM_DATE = STAR + "SELECT * FROM dim_date"
DIM_CUSTOMER = STAR + "SELECT * FROM dim_customer"
DIM_PRODUCT = STAR + "SELECT * FROM dim_product"
DIM_SHIPPING_MODE = STAR + "SELECT * FROM dim_shipping_mode"
DIM_GEOGRAPHY = STAR + "SELECT * FROM dim_geography"
DIM_CATEGORY = "SELECT category_name_id, category_name FROM category_lookup"
DIM_ORDER_REGION = "SELECT order_region_id, order_region_name FROM region_lookup"
FACT_SALES = STAR + "SELECT * FROM fact_sales"
FACT_PROFIT = STAR + "SELECT * FROM fact_profit"
FACT_SHIPPING = STAR + "SELECT * FROM fact_shipping"

_STAR_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_shipping_mode",
                "dim_geography", "dim_category", "dim_order_region",
                "fact_sales", "fact_profit", "fact_shipping")

STAR_ROW_COUNTS = STAR + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in _STAR_TABLES
)

# Dashboard series, stated directly over surviving lines by order date.
DASHBOARD_SERIES = """
daily_sales AS (SELECT CAST(order_ts AS DATE) AS full_date, sum(sales) AS total_sales
  FROM alive GROUP BY 1 HAVING count(sales) > 0),
daily_profit AS (SELECT CAST(order_ts AS DATE) AS full_date, sum(profit) AS total_profit
  FROM alive GROUP BY 1 HAVING count(profit) > 0),
daily_delay AS (SELECT CAST(order_ts AS DATE) AS full_date, avg(shipping_delay) AS avg_delay
  FROM alive GROUP BY 1 HAVING count(shipping_delay) > 0),
positioned AS (
  SELECT 'sales' AS metric, full_date, total_sales AS value,
    row_number() OVER (ORDER BY full_date) - 1 AS step FROM daily_sales
  UNION ALL
  SELECT 'profit', full_date, total_profit,
    row_number() OVER (ORDER BY full_date) - 1 FROM daily_profit
  UNION ALL
  SELECT 'delay', full_date, avg_delay,
    row_number() OVER (ORDER BY full_date) - 1 FROM daily_delay
),
trend AS (
  SELECT metric, CAST(count(*) AS BIGINT) AS n,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, step) END AS slope,
    CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, step) END AS intercept
  FROM positioned GROUP BY metric
),
predicted AS (
  SELECT metric, CAST(n + i AS BIGINT) AS step, """ + _LABELS + """[i + 1] AS label,
    intercept + slope * (n + i) AS value
  FROM trend, range(8) AS r(i)
)"""

_DASH = _with(CLEANED_LINES, DASHBOARD_SERIES)

DAILY_SALES = _DASH + "SELECT full_date, total_sales FROM daily_sales"
DAILY_PROFIT = _DASH + "SELECT full_date, total_profit FROM daily_profit"
DAILY_DELAY = _DASH + "SELECT full_date, avg_delay FROM daily_delay"
TREND_MODELS = _DASH + "SELECT metric, n, slope, intercept FROM trend"
SALES_FORECAST = _DASH + (
    "SELECT step, label, value AS predicted_sales FROM predicted WHERE metric = 'sales'")
PROFIT_FORECAST = _DASH + (
    "SELECT step, label, value AS predicted_profit FROM predicted WHERE metric = 'profit'")
DELAY_FORECAST = _DASH + (
    "SELECT step, label, value AS predicted_delay FROM predicted WHERE metric = 'delay'")

SUMMARY_KPIS = _DASH + """SELECT
  CAST(COALESCE((SELECT sum(sales) FROM alive), 0) AS DOUBLE) AS total_sales,
  CAST(COALESCE((SELECT sum(profit) FROM alive), 0) AS DOUBLE) AS total_profit,
  CAST(COALESCE((SELECT avg(shipping_delay) FROM alive), 0) AS DOUBLE) AS avg_delay,
  (SELECT CAST(count(*) AS BIGINT) FROM alive) AS total_shipments,
  CAST(COALESCE((SELECT sum(value) FROM predicted WHERE metric = 'sales'), 0) AS DOUBLE)
    AS total_sales_prediction,
  CAST(COALESCE((SELECT sum(value) FROM predicted WHERE metric = 'profit'), 0) AS DOUBLE)
    AS total_profit_prediction,
  CAST(COALESCE((SELECT sum(value) FROM predicted WHERE metric = 'delay'), 0) AS DOUBLE)
    AS total_delay_prediction"""

ACTUAL_VS_PREDICTED = _DASH + """
SELECT metric, 'actual' AS kind, CAST(step AS BIGINT) AS step,
  strftime(full_date, '%b %Y') AS label, value FROM positioned
UNION ALL
SELECT metric, 'predicted', step, label, value FROM predicted"""

FORECAST_BACKTEST = _DASH + """,
s AS (SELECT step, value FROM positioned WHERE metric = 'sales'),
n AS (SELECT count(*) AS n FROM s),
origins AS (SELECT s.step AS origin FROM s, n WHERE s.step >= 2 AND s.step <= n.n - 8),
fits AS (
  SELECT o.origin, regr_slope(h.value, h.step) AS slope, regr_intercept(h.value, h.step) AS b
  FROM origins o JOIN s h ON h.step < o.origin GROUP BY o.origin
)
SELECT CAST(f.origin AS BIGINT) AS origin, avg(abs(f.b + f.slope * a.step - a.value)) AS mae
FROM fits f JOIN s a ON a.step >= f.origin AND a.step < f.origin + 8
GROUP BY f.origin"""

def _sales_forecasts_by(key: str) -> str:
    return _with(CLEANED_LINES, DIMENSIONS, FACTS) + """,
per_day AS (
  SELECT f.{key}, d.full_date, sum(f.sales_value) AS value
  FROM fact_sales f JOIN dim_date d USING (date_id)
  WHERE f.{key} IS NOT NULL
  GROUP BY ALL HAVING count(f.sales_value) > 0
),
pos AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY full_date) - 1
  AS step FROM per_day),
fit AS (
  SELECT {key}, count(*) AS n,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, step) END AS slope,
    CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, step) END AS b
  FROM pos GROUP BY {key}
)
SELECT {key}, CAST(n + i AS BIGINT) AS step, b + slope * (n + i) AS predicted_sales
FROM fit, range(8) AS r(i)""".format(key=key)


CATEGORY_SALES_FORECASTS = _sales_forecasts_by("category_name_id")

REGION_SALES_FORECASTS = _sales_forecasts_by("order_region_id")

SHIPPING_DELAY_BY_MODE_MONTH = _with(CLEANED_LINES) + """SELECT shipping_mode, order_month,
  CAST(count(*) AS BIGINT) AS lines, CAST(count_if(is_late) AS BIGINT) AS late_lines,
  count_if(is_late) / count(*) AS late_rate, avg(shipping_delay) AS avg_delay
FROM alive GROUP BY ALL"""

MONTHLY_SALES = _with(CLEANED_LINES) + """SELECT order_month,
  CAST(count(*) AS BIGINT) AS lines, sum(sales) AS total_sales FROM alive GROUP BY order_month"""

MONTHLY_SALES_FORECAST = _with(CLEANED_LINES) + """,
m AS (SELECT order_month, sum(sales) AS total_sales FROM alive GROUP BY order_month
  HAVING sum(sales) IS NOT NULL),
p AS (SELECT total_sales AS value, row_number() OVER (ORDER BY order_month) - 1 AS step FROM m),
fit AS (
  SELECT count(*) AS n,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, step) END AS slope,
    CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, step) END AS b
  FROM p HAVING count(*) > 0
)
SELECT CAST(n + i AS BIGINT) AS step, """ + _LABELS + """[i + 1] AS label,
  b + slope * (n + i) AS predicted_sales
FROM fit, range(8) AS r(i)"""

_LINES = _with(CLEANED_LINES)

SALES_BY_CATEGORY_MONTH = _LINES + """SELECT category_name, order_month,
  CAST(count(*) AS BIGINT) AS lines, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM alive GROUP BY ALL"""

DELAY_BY_REGION = _LINES + """SELECT region, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(shipping_delay) AS BIGINT) AS delay_lines, avg(shipping_delay) AS avg_delay,
  count_if(is_late) / count(*) AS late_rate
FROM alive GROUP BY region"""

LOSS_MAKING_PRODUCTS = _LINES + """SELECT product_id, CAST(count(*) AS BIGINT) AS lines,
  sum(sales) AS total_sales, sum(profit) AS total_profit
FROM alive GROUP BY product_id HAVING sum(profit) < 0"""

TOP_CUSTOMERS_BY_SALES = _LINES + """,
c AS (SELECT customer_id, CAST(count(*) AS BIGINT) AS lines, sum(sales) AS total_sales
  FROM alive GROUP BY customer_id HAVING sum(sales) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, customer_id) AS INTEGER) AS sales_rank,
  customer_id, lines, total_sales, total_sales / (SELECT sum(total_sales) FROM c) AS share
FROM c ORDER BY total_sales DESC, customer_id LIMIT 10"""

SALES_BY_GEOGRAPHY = STAR + f"""SELECT g.geography_id, g.region, g.country, g.state,
  CAST(count(*) AS BIGINT) AS lines, sum(a.sales) AS total_sales
FROM alive a JOIN dim_geography g ON {_nse('a', 'g', _GEO)}
GROUP BY ALL"""

CUSTOMER_STATE_DRIFT = STAR + """,
l AS (SELECT customer_id, count(DISTINCT state) AS states, count(*) AS lines
  FROM alive GROUP BY customer_id),
d AS (SELECT customer_id, count(*) AS dim_rows FROM dim_customer GROUP BY customer_id)
SELECT l.customer_id, CAST(l.states AS BIGINT) AS states, CAST(l.lines AS BIGINT) AS lines,
  CAST(d.dim_rows AS BIGINT) AS dim_rows
FROM l JOIN d USING (customer_id) WHERE l.states > 1"""

PRODUCT_PRICE_CHANGES = _LINES + """,
multi AS (SELECT product_id FROM alive GROUP BY product_id HAVING count(DISTINCT price) > 1)
SELECT product_id, price, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts,
  CAST(count(*) AS BIGINT) AS lines
FROM alive WHERE product_id IN (SELECT product_id FROM multi) AND price IS NOT NULL
GROUP BY product_id, price"""

LATE_ARRIVAL_REPORT = _LINES + """SELECT order_month, CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(epoch_us(ingest_ts) - epoch_us(ship_ts) > 7 * 86400000000) AS BIGINT)
    AS late_arrivals,
  CAST(max(floor((epoch_us(ingest_ts) - epoch_us(ship_ts)) / 86400000000.0)) AS BIGINT)
    AS max_lag_days
FROM alive GROUP BY order_month"""

DUPLICATE_LINE_REPORT = """SELECT order_item_id, CAST(count(*) AS BIGINT) AS copies,
  min(line_no) AS first_line_no, max(line_no) AS last_line_no,
  min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM order_lines GROUP BY order_item_id HAVING count(*) > 1"""

LOOKUP_COVERAGE_REPORT = "\nUNION ALL\n".join(
    f"""SELECT '{dim}' AS dimension, COALESCE(d.name, k.name) AS name,
  d.name IS NOT NULL AS in_data, k.name IS NOT NULL AS in_lookup,
  CAST(COALESCE(d.lines, 0) AS BIGINT) AS lines
FROM (SELECT {col} AS name, count(*) AS lines FROM order_lines WHERE {col} IS NOT NULL GROUP BY 1) d
FULL OUTER JOIN (SELECT {lcol} AS name FROM {table}) k ON d.name = k.name
WHERE (d.name IS NULL) <> (k.name IS NULL)"""
    for dim, col, table, lcol in [
        ("category", "category_name", "category_lookup", "category_name"),
        ("region", "region", "region_lookup", "order_region_name"),
        ("shipping_mode", "shipping_mode", "ship_mode_lookup", "shipping_mode_name"),
    ]
)


def _quality(col: str, parsed: str) -> str:
    missing = f"({col} IS NULL OR {col} IN ({_TOKENS}))"
    return f"""SELECT '{col}' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count_if({missing}) AS BIGINT) AS missing,
  CAST(count_if(NOT {missing} AND ({parsed}) IS NULL) AS BIGINT) AS invalid
FROM order_lines"""


RAW_QUALITY_REPORT = "\nUNION ALL\n".join(
    [_quality(c, _ts(c)) for c in ("order_ts", "ship_ts")]
    + [_quality(c, _num(c)) for c in ("days_real", "days_scheduled", "sales", "profit")]
)

QUARANTINE_BAD_LINES = f"""SELECT line_no,
  CASE WHEN o IS NULL AND s IS NULL THEN 'both' WHEN o IS NULL THEN 'order_ts'
    ELSE 'ship_ts' END AS reason,
  order_ts AS raw_order_ts, ship_ts AS raw_ship_ts
FROM (SELECT *, {_ts('order_ts')} AS o, {_ts('ship_ts')} AS s FROM order_lines)
WHERE o IS NULL OR s IS NULL"""

LATE_RATE_BY_SHIPPING_MODE = STAR + """SELECT m.shipping_mode_name,
  CAST(count(*) AS BIGINT) AS lines, CAST(count_if(f.is_late) AS BIGINT) AS late_lines,
  count_if(f.is_late) / count(*) AS late_rate, avg(f.shipping_delay) AS avg_delay
FROM fact_shipping f JOIN dim_shipping_mode m USING (shipping_mode_id)
GROUP BY m.shipping_mode_name"""

PROFIT_BY_REGION_MONTH = STAR + """SELECT p.order_region_id, d.year, d.month,
  sum(s.sales_value) AS total_sales, sum(p.profit_value) AS total_profit,
  CAST(count_if(p.profit_value < 0) AS BIGINT) AS loss_lines
FROM fact_profit p JOIN fact_sales s ON s.sales_fact_id = p.profit_fact_id
JOIN dim_date d ON d.date_id = p.date_id
GROUP BY ALL"""

_LOAD_IDS = [("load_date", "id_date"), ("load_sales", "id_sales"),
             ("load_profit", "id_profit"), ("load_shipping", "id_shipping")]

CHECK_UNIQUE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} GROUP BY {c}
    HAVING count(*) > 1)), 0) AS BIGINT) AS violations"""
    for t, c in _LOAD_IDS
)

CHECK_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'id_date' AS column_name,
  CAST(count(*) AS BIGINT) AS violations
FROM {t} WHERE id_date IS NOT NULL AND id_date NOT IN (SELECT id_date FROM load_date
  WHERE id_date IS NOT NULL)"""
    for t in ("load_sales", "load_profit", "load_shipping")
)

CHECK_MAX_LENGTH = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CAST(count_if(length({c}) > 255) AS BIGINT) AS violations,
  CAST(max(length({c})) AS INTEGER) AS max_length
FROM {t}"""
    for t, c in [("category_lookup", "category_name"), ("region_lookup", "order_region_name"),
                 ("ship_mode_lookup", "shipping_mode_name")]
)

_STAR_COLUMNS = {
    "dim_date": ["date_id", "date_time", "full_date", "day", "month", "year"],
    "dim_customer": ["customer_key", *_CUSTOMER],
    "dim_product": ["product_key", *_PRODUCT],
    "dim_shipping_mode": ["shipping_mode_id", "shipping_mode_name"],
    "dim_geography": ["geography_id", *_GEO],
    "dim_category": ["category_name_id", "category_name"],
    "dim_order_region": ["order_region_id", "order_region_name"],
    "fact_sales": ["sales_fact_id", *_KEYS.split(", "), "category_name_id", "sales_value"],
    "fact_profit": ["profit_fact_id", *_KEYS.split(", "), "category_name_id", "profit_value"],
    "fact_shipping": ["shipping_fact_id", *_KEYS.split(", "), "shipping_delay", "is_late"],
}

CHECK_NOT_NULL = STAR + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls FROM {t}"
    for t, cols in _STAR_COLUMNS.items() for c in cols
)

CASCADE_DELETE_CATEGORY = STAR + """,
gone AS (SELECT category_name_id FROM dim_category WHERE category_name = 'Tents & Shelters')
SELECT 'dim_category' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM dim_category)
  AS rows_before,
  (SELECT CAST(count(*) AS BIGINT) FROM dim_category
    WHERE category_name_id NOT IN (SELECT category_name_id FROM gone)) AS rows_after
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM fact_sales),
  (SELECT count(*) FROM fact_sales WHERE category_name_id IS NULL
    OR category_name_id NOT IN (SELECT category_name_id FROM gone))
UNION ALL
SELECT 'fact_profit', (SELECT count(*) FROM fact_profit),
  (SELECT count(*) FROM fact_profit WHERE category_name_id IS NULL
    OR category_name_id NOT IN (SELECT category_name_id FROM gone))
UNION ALL
SELECT 'fact_shipping', (SELECT count(*) FROM fact_shipping),
  (SELECT count(*) FROM fact_shipping)"""

EXPORT_LOADER_FILES = STAR + """SELECT 'dim_date.csv' AS file_name,
  CAST(count(*) AS BIGINT) AS rows FROM dim_date
UNION ALL SELECT 'fact_sales.csv', count(*) FROM fact_sales
UNION ALL SELECT 'fact_profit.csv', count(*) FROM fact_profit
UNION ALL SELECT 'fact_shipping.csv', count(*) FROM fact_shipping"""

_LOADER_DATE = r"""strptime(full_date, '%Y-%m-%d')"""

LOAD_DIM_DATE = f"""SELECT id_date AS date_id, CAST(CAST({_LOADER_DATE} AS DATE) AS TIMESTAMP)
  AS date_time, CAST({_LOADER_DATE} AS DATE) AS full_date,
  CAST(day({_LOADER_DATE}) AS INTEGER) AS day, CAST(month({_LOADER_DATE}) AS INTEGER) AS month,
  CAST(year({_LOADER_DATE}) AS INTEGER) AS year
FROM load_date"""

LOAD_FACT_SALES = """SELECT id_sales AS sales_fact_id, id_date AS date_id,
  CAST(NULL AS BIGINT) AS shipping_mode_id, CAST(NULL AS BIGINT) AS order_region_id,
  CAST(NULL AS BIGINT) AS category_name_id, sales_value FROM load_sales"""
LOAD_FACT_PROFIT = """SELECT id_profit AS profit_fact_id, id_date AS date_id,
  CAST(NULL AS BIGINT) AS shipping_mode_id, CAST(NULL AS BIGINT) AS order_region_id,
  CAST(NULL AS BIGINT) AS category_name_id, profit_value FROM load_profit"""
LOAD_FACT_SHIPPING = """SELECT id_shipping AS shipping_fact_id, id_date AS date_id,
  CAST(NULL AS BIGINT) AS shipping_mode_id, CAST(NULL AS BIGINT) AS order_region_id,
  shipping_delay, COALESCE(shipping_delay > 0, false) AS is_late FROM load_shipping"""


def _fact_violations(t: str, idc: str, value: str) -> str:
    return f"""(SELECT count_if(r.n > 1 OR f.{value} IS NULL
    OR f.id_date NOT IN (SELECT id_date FROM load_date))
  FROM {t} f JOIN (SELECT {idc}, count(*) AS n FROM {t} GROUP BY {idc}) r USING ({idc}))"""


_WAREHOUSE_PLAN = f"""plan AS (
  SELECT 'dim_date' AS table_name, (SELECT count(*) FROM load_date) AS n,
    COALESCE((SELECT sum(c) FROM (SELECT count(*) AS c FROM load_date GROUP BY id_date
      HAVING count(*) > 1)), 0) AS violations
  UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM load_sales),
    {_fact_violations('load_sales', 'id_sales', 'sales_value')}
  UNION ALL SELECT 'fact_profit', (SELECT count(*) FROM load_profit),
    {_fact_violations('load_profit', 'id_profit', 'profit_value')}
  UNION ALL SELECT 'fact_shipping', (SELECT count(*) FROM load_shipping),
    {_fact_violations('load_shipping', 'id_shipping', 'shipping_delay')}
)"""

LOAD_WAREHOUSE_IF_EMPTY = _with(_WAREHOUSE_PLAN) + """SELECT table_name,
  CASE WHEN violations = 0 THEN 'loaded' ELSE 'refused' END AS action,
  CAST(CASE WHEN violations = 0 THEN n ELSE 0 END AS BIGINT) AS rows_written,
  CAST(violations AS BIGINT) AS violations
FROM plan"""

WAREHOUSE_DAILY_SERIES = """WITH d AS (SELECT id_date, CAST(strptime(full_date, '%Y-%m-%d')
  AS DATE) AS full_date FROM load_date),
u AS (
  SELECT id_date, sales_value AS s, NULL::DOUBLE AS p, NULL::DOUBLE AS x FROM load_sales
  UNION ALL SELECT id_date, NULL, profit_value, NULL FROM load_profit
  UNION ALL SELECT id_date, NULL, NULL, shipping_delay FROM load_shipping
)
SELECT d.full_date, sum(s) AS total_sales, sum(p) AS total_profit, avg(x) AS avg_delay
FROM u JOIN d USING (id_date) GROUP BY d.full_date"""

WAREHOUSE_DASHBOARD_KPIS = _with(_WAREHOUSE_PLAN) + """,
d AS (SELECT id_date, CAST(strptime(full_date, '%Y-%m-%d') AS DATE) AS full_date FROM load_date
  WHERE (SELECT violations FROM plan WHERE table_name = 'dim_date') = 0),
fs AS (SELECT * FROM load_sales
  WHERE (SELECT violations FROM plan WHERE table_name = 'fact_sales') = 0),
fp AS (SELECT * FROM load_profit
  WHERE (SELECT violations FROM plan WHERE table_name = 'fact_profit') = 0),
fh AS (SELECT * FROM load_shipping
  WHERE (SELECT violations FROM plan WHERE table_name = 'fact_shipping') = 0),
series AS (
  SELECT 'sales' AS metric, d.full_date, sum(fs.sales_value) AS value
    FROM fs JOIN d USING (id_date) GROUP BY ALL HAVING count(fs.sales_value) > 0
  UNION ALL SELECT 'profit', d.full_date, sum(fp.profit_value)
    FROM fp JOIN d USING (id_date) GROUP BY ALL HAVING count(fp.profit_value) > 0
  UNION ALL SELECT 'delay', d.full_date, avg(fh.shipping_delay)
    FROM fh JOIN d USING (id_date) GROUP BY ALL HAVING count(fh.shipping_delay) > 0
),
pos AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY full_date) - 1 AS step
  FROM series),
fit AS (SELECT metric, count(*) AS n,
  CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, step) END AS slope,
  CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, step) END AS b
  FROM pos GROUP BY metric),
pred AS (SELECT metric, sum(b + slope * (n + i)) AS total FROM fit, range(8) AS r(i)
  GROUP BY metric)
SELECT
  CAST(COALESCE((SELECT sum(sales_value) FROM fs), 0) AS DOUBLE) AS total_sales,
  CAST(COALESCE((SELECT sum(profit_value) FROM fp), 0) AS DOUBLE) AS total_profit,
  CAST(COALESCE((SELECT avg(shipping_delay) FROM fh), 0) AS DOUBLE) AS avg_delay,
  (SELECT CAST(count(*) AS BIGINT) FROM fh) AS total_shipments,
  CAST(COALESCE((SELECT total FROM pred WHERE metric = 'sales'), 0) AS DOUBLE)
    AS total_sales_prediction,
  CAST(COALESCE((SELECT total FROM pred WHERE metric = 'profit'), 0) AS DOUBLE)
    AS total_profit_prediction,
  CAST(COALESCE((SELECT total FROM pred WHERE metric = 'delay'), 0) AS DOUBLE)
    AS total_delay_prediction"""

STREAMING_DAILY_SALES = _LINES + """SELECT CAST(order_ts AS DATE) AS full_date,
  CAST(count(*) AS BIGINT) AS lines, sum(sales) AS total_sales
FROM alive GROUP BY 1 HAVING count(sales) > 0"""

STREAMING_DAILY_SALES_WITH_LATENESS = _LINES + """,
m AS (SELECT *, epoch_us(ingest_ts) - epoch_us(order_ts) <= 30 * 86400000000 AS ok FROM alive)
SELECT CAST(order_ts AS DATE) AS full_date, CAST(count_if(ok) AS BIGINT) AS lines,
  sum(CASE WHEN ok THEN sales END) AS total_sales,
  CAST(count_if(NOT ok) AS BIGINT) AS dropped_late
FROM m GROUP BY 1"""

STREAMING_STAGING_INGEST = _LINES + """SELECT line_no, ingest_ts, order_ts, ship_ts, sales,
  profit, customer_id, product_id, shipping_delay, is_late, order_month FROM cleaned"""

EXPORT_STAR_CSV = STAR + "\nUNION ALL\n".join(
    f"SELECT '{t}.csv' AS file_name, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in _STAR_TABLES
)

_STAR_KEY_COLUMNS = {
    "dim_date": "date_id", "dim_customer": "customer_key", "dim_product": "product_key",
    "dim_shipping_mode": "shipping_mode_id", "dim_geography": "geography_id",
    "dim_category": "category_name_id", "dim_order_region": "order_region_id",
    "fact_sales": "sales_fact_id", "fact_profit": "profit_fact_id",
    "fact_shipping": "shipping_fact_id",
}

CHECK_STAR_KEYS = STAR + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CAST(COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} GROUP BY {c}
    HAVING count(*) > 1)), 0) AS BIGINT) AS violations"""
    for t, c in _STAR_KEY_COLUMNS.items()
)

_REFERENCES = [("date_id", "dim_date"), ("customer_key", "dim_customer"),
               ("product_key", "dim_product"), ("shipping_mode_id", "dim_shipping_mode"),
               ("order_region_id", "dim_order_region"), ("category_name_id", "dim_category")]

CHECK_STAR_REFERENCES = STAR + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS violations
FROM {f} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL)"""
    for f in ("fact_sales", "fact_profit", "fact_shipping") for c, d in _REFERENCES
    if not (f == "fact_shipping" and c == "category_name_id")
)

DELAY_FORECAST_BY_MODE = _LINES + """,
per_day AS (
  SELECT shipping_mode, CAST(order_ts AS DATE) AS full_date, avg(shipping_delay) AS value
  FROM alive GROUP BY ALL HAVING count(shipping_delay) > 0
),
pos AS (SELECT *, row_number() OVER (PARTITION BY shipping_mode ORDER BY full_date) - 1 AS step FROM per_day),
fit AS (
  SELECT shipping_mode, count(*) AS n,
    CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(value, step) END AS slope,
    CASE WHEN count(*) = 1 THEN avg(value) ELSE regr_intercept(value, step) END AS b
  FROM pos GROUP BY shipping_mode
)
SELECT shipping_mode AS shipping_mode_name, CAST(n + i AS BIGINT) AS step, b + slope * (n + i) AS predicted_delay
FROM fit, range(8) AS r(i)"""

CUSTOMER_RETENTION = _LINES + """,
first AS (SELECT customer_id, date_trunc('month', min(order_ts)) AS cohort FROM alive
  WHERE customer_id IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
  CAST(date_diff('month', cohort, date_trunc('month', order_ts)) AS INTEGER) AS months_since,
  CAST(any_value(cohort_size) AS BIGINT) AS cohort_size,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
  count(DISTINCT customer_id) / any_value(cohort_size) AS retention, sum(sales) AS total_sales
FROM alive JOIN first USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, 1, 2"""

PRODUCTS_BOUGHT_TOGETHER = _LINES + """,
items AS (SELECT DISTINCT order_id, product_id FROM alive WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
single AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, CAST(p.n AS BIGINT) AS orders_together, CAST(a.n AS BIGINT) AS orders_a,
  CAST(b.n AS BIGINT) AS orders_b,
  p.n * (SELECT count(DISTINCT order_id) FROM alive) / (a.n * b.n) AS lift
FROM pairs p JOIN single a ON a.product_id = product_a JOIN single b ON b.product_id = product_b"""

STOCK_CLASSES = _with(CLEANED_LINES) + """, weeks AS (
  SELECT datediff('day', date_trunc('week', min(order_ts)), date_trunc('week', max(order_ts))) // 7 + 1 AS n FROM alive
),
per_week AS (
  SELECT product_id, date_trunc('week', order_ts) AS week, sum(quantity) AS units FROM alive GROUP BY ALL
),
demand AS (
  SELECT product_id, coalesce(sum(units), 0) AS units, coalesce(sum(units), 0) / any_value(n) AS mean,
    any_value(n) AS n, coalesce(sum(units * units), 0) AS squares
  FROM per_week, weeks GROUP BY product_id
),
sold AS (SELECT product_id, coalesce(sum(sales), 0) AS total_sales FROM alive GROUP BY product_id),
ranked AS (
  SELECT *, coalesce(sum(total_sales) OVER (ORDER BY total_sales DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above,
    sum(total_sales) OVER () AS everything
  FROM sold
),
measured AS (
  SELECT r.product_id, total_sales, above, everything, units, mean,
    CASE WHEN mean <> 0 THEN sqrt(greatest(squares / n - mean * mean, 0)) / mean END AS variation
  FROM ranked r JOIN demand d ON r.product_id IS NOT DISTINCT FROM d.product_id
)
SELECT product_id, total_sales,
  CASE WHEN above < 0.8 * everything THEN 'A' WHEN above < 0.95 * everything THEN 'B' ELSE 'C' END AS abc,
  CAST(units AS BIGINT) AS units, mean AS weekly_units, variation,
  CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM measured"""

SALES_CUBE = _with(CLEANED_LINES) + """
SELECT grouping(order_month) = 0 AS by_month, grouping(region) = 0 AS by_region, grouping(category_name) = 0 AS by_category,
  grouping(shipping_mode) = 0 AS by_mode, order_month, region, category_name, shipping_mode, count(*) AS lines,
  count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, sum(sales) AS total_sales,
  sum(profit) AS total_profit, avg(CAST(is_late AS INTEGER)) AS late_rate
FROM alive GROUP BY CUBE (order_month, region, category_name, shipping_mode) HAVING count(*) > 0"""


def _loaded(table: str, measure: str, keys: list[str]) -> str:
    lacking = " || ".join(f"CASE WHEN {c} IS NULL THEN ',{c}' ELSE '' END" for c in sorted([measure, *keys]))
    return f"""SELECT '{table}' AS table_name, substr({lacking}, 2) AS missing, count(*) AS rows, sum({measure}) AS total_value
  FROM (SELECT f.* REPLACE (m.shipping_mode_id AS shipping_mode_id) FROM {table} f
    LEFT JOIN dim_shipping_mode m ON f.shipping_mode_id = m.shipping_mode_id AND m.shipping_mode_name IS NOT NULL) GROUP BY ALL"""


_NEEDED = ["date_id", "shipping_mode_id", "order_region_id"]
LOAD_STAR_INTO_WAREHOUSE = STAR + " UNION ALL ".join([
    _loaded("fact_sales", "sales_value", [*_NEEDED, "category_name_id"]),
    _loaded("fact_profit", "profit_value", [*_NEEDED, "category_name_id"]),
    _loaded("fact_shipping", "shipping_delay", _NEEDED)])

BACKFILL_STAR = STAR + """SELECT d.date_time, c.customer_id, c.segment, c.city, c.state, c.country, p.category_name, p.product_id,
  p.department, p.price, m.shipping_mode_name, r.order_region_name, k.sales AS sales_value, k.profit AS profit_value,
  k.shipping_delay, k.is_late
FROM keyed k JOIN dim_date d USING (date_id) JOIN dim_customer c USING (customer_key) JOIN dim_product p USING (product_key)
  JOIN dim_shipping_mode m USING (shipping_mode_id) LEFT JOIN dim_order_region r USING (order_region_id)"""


QUERIES = {
    "delay_forecast_by_mode": DELAY_FORECAST_BY_MODE,
    "customer_retention": CUSTOMER_RETENTION,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "extract_order_lines": EXTRACT_ORDER_LINES,
    "refresh_star_schema": STAR_ROW_COUNTS,
    "transform_star_schema": STAR_ROW_COUNTS,
    "incremental_refresh": STAR_ROW_COUNTS,
    "backfill_star": BACKFILL_STAR,
    "stock_classes": STOCK_CLASSES,
    "sales_cube": SALES_CUBE,
    "load_star_into_warehouse": LOAD_STAR_INTO_WAREHOUSE,
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_shipping_mode": DIM_SHIPPING_MODE,
    "dim_geography": DIM_GEOGRAPHY,
    "dim_category": DIM_CATEGORY,
    "dim_order_region": DIM_ORDER_REGION,
    "fact_sales": FACT_SALES,
    "fact_profit": FACT_PROFIT,
    "fact_shipping": FACT_SHIPPING,
    "daily_sales": DAILY_SALES,
    "daily_profit": DAILY_PROFIT,
    "daily_delay": DAILY_DELAY,
    "trend_models": TREND_MODELS,
    "sales_forecast": SALES_FORECAST,
    "profit_forecast": PROFIT_FORECAST,
    "delay_forecast": DELAY_FORECAST,
    "summary_kpis": SUMMARY_KPIS,
    "actual_vs_predicted": ACTUAL_VS_PREDICTED,
    "forecast_backtest": FORECAST_BACKTEST,
    "category_sales_forecasts": CATEGORY_SALES_FORECASTS,
    "region_sales_forecasts": REGION_SALES_FORECASTS,
    "shipping_delay_by_mode_month": SHIPPING_DELAY_BY_MODE_MONTH,
    "monthly_sales": MONTHLY_SALES,
    "monthly_sales_forecast": MONTHLY_SALES_FORECAST,
    "sales_by_category_month": SALES_BY_CATEGORY_MONTH,
    "profit_by_region_month": PROFIT_BY_REGION_MONTH,
    "late_rate_by_shipping_mode": LATE_RATE_BY_SHIPPING_MODE,
    "delay_by_region": DELAY_BY_REGION,
    "loss_making_products": LOSS_MAKING_PRODUCTS,
    "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES,
    "sales_by_geography": SALES_BY_GEOGRAPHY,
    "customer_state_drift": CUSTOMER_STATE_DRIFT,
    "product_price_changes": PRODUCT_PRICE_CHANGES,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "duplicate_line_report": DUPLICATE_LINE_REPORT,
    "lookup_coverage_report": LOOKUP_COVERAGE_REPORT,
    "raw_quality_report": RAW_QUALITY_REPORT,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "check_unique": CHECK_UNIQUE,
    "check_not_null": CHECK_NOT_NULL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS,
    "check_max_length": CHECK_MAX_LENGTH,
    "cascade_delete_category": CASCADE_DELETE_CATEGORY,
    "export_loader_files": EXPORT_LOADER_FILES,
    "export_star_csv": EXPORT_STAR_CSV,
    "check_star_keys": CHECK_STAR_KEYS,
    "check_star_references": CHECK_STAR_REFERENCES,
    "load_dim_date": LOAD_DIM_DATE,
    "load_fact_sales": LOAD_FACT_SALES,
    "load_fact_profit": LOAD_FACT_PROFIT,
    "load_fact_shipping": LOAD_FACT_SHIPPING,
    "load_warehouse_if_empty": LOAD_WAREHOUSE_IF_EMPTY,
    "warehouse_daily_series": WAREHOUSE_DAILY_SERIES,
    "warehouse_dashboard_kpis": WAREHOUSE_DASHBOARD_KPIS,
    "streaming_daily_sales": STREAMING_DAILY_SALES,
    "streaming_daily_sales_with_lateness": STREAMING_DAILY_SALES_WITH_LATENESS,
    "streaming_staging_ingest": STREAMING_STAGING_INGEST,
}
