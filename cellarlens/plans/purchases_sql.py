"""Reference SQL for the purchase jobs, in DuckDB's dialect.

Each constant states what one job returns, over views named after the tables
(`purchase_lines`, `exports`, `category_codes`, `filter_requests`). The tests run them
in DuckDB and compare with the Spark jobs, so the two are written independently: the
SQL spells out the cleaning rules row by row instead of reusing the Spark expressions.
"""

from __future__ import annotations

from cellarlens.schemas import BAND_LABELS, NULL_TOKENS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in NULL_TOKENS)
_FIELDS = ["product_name", "product_code", "purchase_date", "purchase_price", "drink_date"]
_PRICE_RE = r"^\s*([+-]?)([0-9]*)(?:\.([0-9]*))?\s*$"


def _price(col: str) -> str:
    whole = f"regexp_extract({col}, '{_PRICE_RE}', 2)"
    frac = f"regexp_extract({col}, '{_PRICE_RE}', 3)"
    sign = f"regexp_extract({col}, '{_PRICE_RE}', 1)"
    text = f"{sign} || coalesce(nullif({whole}, ''), '0') || '.' || rpad(substr({frac}, 1, 3), 3, '0')"
    return (f"CASE WHEN regexp_matches({col}, '{_PRICE_RE}') AND length({whole}) + length({frac}) > 0 "
            f"AND length(ltrim({whole}, '0')) <= 16 THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END")


def _date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END")


_BAND = (
    "CASE WHEN purchase_price > 0 AND purchase_price <= 10 THEN " + _quote(BAND_LABELS[0])
    + " WHEN purchase_price > 10 AND purchase_price <= 20 THEN " + _quote(BAND_LABELS[1])
    + " WHEN purchase_price > 20 AND purchase_price <= 50 THEN " + _quote(BAND_LABELS[2])
    + " WHEN purchase_price > 50 AND purchase_price <= 100 THEN " + _quote(BAND_LABELS[3])
    + " WHEN purchase_price > 100 THEN " + _quote(BAND_LABELS[4]) + " END"
)

BANDS_VALUES = ", ".join(f"({_quote(label)}, {i + 1})" for i, label in enumerate(BAND_LABELS))

# Data lines: banner and header removed by content, tokens as NULL, one row per key.
DATA_LINES_SQL = f"""
SELECT DISTINCT ON (export_id, line_no) export_id, line_no,
  {", ".join(f"CASE WHEN {f} IN ({_TOKENS}) THEN NULL ELSE {f} END AS {f}" for f in _FIELDS)}
FROM purchase_lines
WHERE NOT coalesce(starts_with(regexp_replace(product_name, '^' || chr(65279), ''), '#Download date:')
        AND product_code IS NULL AND purchase_date IS NULL AND purchase_price IS NULL AND drink_date IS NULL, false)
  AND NOT coalesce(product_name = 'Product name' AND product_code = 'Product code' AND purchase_date = 'Purchase date'
        AND purchase_price = 'Purchase price' AND drink_date = 'Drink date', false)
"""

READ_PURCHASE_EXPORTS_SQL = DATA_LINES_SQL


def _cleaned_from(data_sql: str, extra_select: str = "", join: str = "") -> str:
    return f"""
SELECT {extra_select} t.*, {_BAND} AS price_category,
  CAST(year(purchase_date) AS INT) AS purchase_year, CAST(month(purchase_date) AS INT) AS purchase_month,
  CAST(quarter(purchase_date) AS INT) AS purchase_quarter,
  CASE WHEN len(regexp_extract_all(drink_date, '[0-9]{{4}}')) >= 2
       THEN CAST(regexp_extract_all(drink_date, '[0-9]{{4}}')[1] AS INT) END AS drink_start_year,
  CAST(year(purchase_date) AS INT) - vintage AS wine_age_at_purchase
FROM (
  SELECT d.export_id, d.line_no, d.product_name, d.product_code,
    {_date("d.purchase_date")} AS purchase_date,
    {_price("d.purchase_price")} AS purchase_price,
    d.drink_date,
    TRY_CAST(nullif(regexp_extract(d.product_name, '([0-9]{{4}})', 1), '') AS INT) AS vintage,
    substr(d.product_code, 1, 2) AS region_code,
    coalesce(c.label, substr(d.product_code, 1, 2), 'Other') AS wine_type
    {join and ", n.member_id AS _member"}
  FROM ({data_sql}) d {join}
  LEFT JOIN category_codes c ON c.prefix = substr(d.product_code, 1, 2)
  WHERE d.product_name IS NOT NULL AND d.product_name <> ''
) t
"""


CLEAN_PURCHASE_EXPORTS_SQL = _cleaned_from(DATA_LINES_SQL)

NEWEST_EXPORTS_SQL = """
SELECT member_id, export_id FROM (
  SELECT member_id, export_id,
    row_number() OVER (PARTITION BY member_id ORDER BY downloaded_at DESC, export_id DESC) AS rn
  FROM exports) WHERE rn = 1
"""

_CP_COLUMNS = ("member_id, export_id, line_no, product_name, product_code, purchase_date, purchase_price, drink_date, "
               "vintage, region_code, wine_type, price_category, purchase_year, purchase_month, purchase_quarter, "
               "drink_start_year, wine_age_at_purchase")


def _current_sql(exports_filter: str = "") -> str:
    newest = NEWEST_EXPORTS_SQL.replace("FROM exports)", f"FROM exports {exports_filter})")
    inner = _cleaned_from(DATA_LINES_SQL, join=f"JOIN ({newest}) n ON n.export_id = d.export_id")
    return f"SELECT {_CP_COLUMNS.replace('member_id', '_member AS member_id', 1)} FROM ({inner})"


CURRENT_PURCHASES_SQL = _current_sql()

PURCHASES_AS_OF_SQL = f"""
SELECT member_id, export_id, line_no, product_name, product_code, purchase_date, purchase_price, wine_type,
  price_category, vintage
FROM ({_current_sql("WHERE landed_at <= TIMESTAMP '2025-01-01 00:00:00'")})
"""


def over_current(body: str) -> str:
    """`body` with the current purchase table available as `cp`."""
    return f"WITH cp AS ({CURRENT_PURCHASES_SQL})\n{body}"


PURCHASE_SUMMARY_SQL = over_current("""
SELECT count(*) AS total_purchases, coalesce(sum(purchase_price), 0) AS total_spent,
  CAST(sum(purchase_price) AS DOUBLE) / count(purchase_price) AS avg_price,
  min(purchase_price) AS min_price, max(purchase_price) AS max_price,
  min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
  min(vintage) AS min_vintage, max(vintage) AS max_vintage
FROM cp
""")

COUNT_BY_TYPE_SQL = over_current("""
SELECT wine_type, count(*) AS purchases,
  CAST(row_number() OVER (ORDER BY count(*) DESC, wine_type) AS INT) AS rank
FROM cp GROUP BY wine_type
""")

COUNT_BY_PRICE_BAND_SQL = over_current(f"""
SELECT b.price_category, b.band_order, count(cp.price_category) AS purchases
FROM (VALUES {BANDS_VALUES}) b(price_category, band_order)
LEFT JOIN cp ON cp.price_category = b.price_category
GROUP BY b.price_category, b.band_order
""")

DAILY_SPEND_SQL = over_current("""
SELECT purchase_date, coalesce(sum(purchase_price), 0) AS spent FROM cp
WHERE purchase_date IS NOT NULL GROUP BY purchase_date
""")

SPEND_BY_MONTH_SQL = over_current("""
SELECT purchase_month, coalesce(sum(purchase_price), 0) AS spent FROM cp
WHERE purchase_month IS NOT NULL GROUP BY purchase_month
""")

AVG_PRICE_BY_VINTAGE_SQL = over_current("""
SELECT vintage, CAST(sum(purchase_price) AS DOUBLE) / count(purchase_price) AS avg_price, count(*) AS purchases
FROM cp WHERE vintage IS NOT NULL GROUP BY vintage
""")

PRICE_HISTOGRAM_SQL = over_current("""
, p AS (SELECT CAST(purchase_price * 100 AS BIGINT) AS c FROM cp WHERE purchase_price IS NOT NULL)
, b AS (SELECT min(c) AS lo, max(c) AS hi FROM p)
SELECT bin, CAST((lo + bin * (hi - lo) / 20.0) / 100 AS DOUBLE) AS bin_low,
  CAST((lo + (bin + 1) * (hi - lo) / 20.0) / 100 AS DOUBLE) AS bin_high, count(*) AS purchases
FROM (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least(19, floor((c - lo) * 20 / (hi - lo))) END AS INT) AS bin, lo, hi
      FROM p, b)
GROUP BY bin, lo, hi
""")

_FILTER_OPTIONS_BODY = """
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INT) AS position FROM (
  SELECT DISTINCT 'wine_type' AS kind, wine_type AS value FROM cp
  UNION SELECT DISTINCT 'price_band', price_category FROM cp WHERE price_category IS NOT NULL)
"""
FILTER_OPTIONS_SQL = over_current(_FILTER_OPTIONS_BODY)

_YEAR_BOUNDS_BODY = """
SELECT CAST(m AS INT) AS mark_year, CAST(lo AS INT) AS first_year, CAST(hi AS INT) AS last_year
FROM (SELECT min(purchase_year) AS lo, max(purchase_year) AS hi FROM cp) b,
     LATERAL (SELECT unnest(range(lo, hi + 1, 2)) AS m)
WHERE lo IS NOT NULL
"""
YEAR_BOUNDS_SQL = over_current(_YEAR_BOUNDS_BODY)

TOP_REGIONS_SQL = over_current("""
SELECT * FROM (
  SELECT region_code, count(*) AS purchases,
    CAST(row_number() OVER (ORDER BY count(*) DESC, region_code) AS INT) AS rank
  FROM cp WHERE region_code IS NOT NULL GROUP BY region_code) WHERE rank <= 10
""")

LABEL_CATEGORY_SQL = over_current("""
SELECT cp.region_code, coalesce(c.label, cp.region_code, 'Other') AS wine_type, c.prefix IS NOT NULL AS known,
  count(*) AS purchases
FROM cp LEFT JOIN category_codes c ON c.prefix = cp.region_code
GROUP BY cp.region_code, c.label, c.prefix
""")

SPEND_BY_TYPE_SQL = over_current("""
SELECT wine_type, count(*) AS purchases, coalesce(sum(purchase_price), 0) AS spent,
  CAST(sum(purchase_price) AS DOUBLE) / count(purchase_price) AS avg_price, count(DISTINCT member_id) AS members
FROM cp GROUP BY wine_type
""")

TYPE_SHARE_BY_YEAR_SQL = over_current("""
SELECT purchase_year, wine_type, count(*) AS purchases,
  count(*) / sum(count(*)) OVER (PARTITION BY purchase_year) AS share
FROM cp WHERE purchase_year IS NOT NULL GROUP BY purchase_year, wine_type
""")

SPEND_ROLLUP_SQL = over_current("""
SELECT CASE grouping(purchase_year, purchase_quarter, purchase_month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
         WHEN 3 THEN 'year' ELSE 'total' END AS level,
  purchase_year, purchase_quarter, purchase_month, count(*) AS purchases, coalesce(sum(purchase_price), 0) AS spent
FROM cp WHERE purchase_date IS NOT NULL
GROUP BY ROLLUP (purchase_year, purchase_quarter, purchase_month)
""")

VINTAGE_AGE_PROFILE_SQL = over_current("""
SELECT wine_type, wine_age_at_purchase AS age, count(*) AS purchases,
  CAST(sum(purchase_price) AS DOUBLE) / count(purchase_price) AS avg_price
FROM cp WHERE wine_age_at_purchase IS NOT NULL GROUP BY wine_type, wine_age_at_purchase
""")

PRICE_AGE_TREND_SQL = over_current("""
SELECT wine_type, count(*) AS n,
  CASE WHEN var_pop(x) = 0 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept,
  CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
  CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_r2(y, x) END AS r2
FROM (SELECT wine_type, CAST(purchase_price AS DOUBLE) AS y, CAST(wine_age_at_purchase AS DOUBLE) AS x FROM cp
      WHERE purchase_price IS NOT NULL AND wine_age_at_purchase IS NOT NULL)
GROUP BY wine_type HAVING count(*) >= 30
""")

MEMBER_SPEND_SUMMARY_SQL = over_current("""
SELECT member_id, count(*) AS purchases, coalesce(sum(purchase_price), 0) AS total_spent,
  CAST(sum(purchase_price) AS DOUBLE) / count(purchase_price) AS avg_price,
  min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
  count(DISTINCT product_code) AS distinct_products
FROM cp GROUP BY member_id
""")

APPROX_DISTINCT_PRODUCTS_PER_MEMBER_SQL = over_current("""
SELECT member_id, CAST(count(DISTINCT product_code) AS DOUBLE) AS distinct_products_est
FROM cp WHERE product_code IS NOT NULL GROUP BY member_id
""")

MEMBER_MONTHLY_SPEND_SQL = over_current("""
SELECT member_id, purchase_year, purchase_month, count(*) AS purchases, coalesce(sum(purchase_price), 0) AS spent
FROM cp WHERE purchase_date IS NOT NULL GROUP BY member_id, purchase_year, purchase_month
""")

MEMBER_TOP_REGIONS_SQL = over_current("""
SELECT member_id, rank, region_code, purchases FROM (
  SELECT member_id, region_code, count(*) AS purchases,
    CAST(row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, region_code) AS INT) AS rank
  FROM cp WHERE region_code IS NOT NULL GROUP BY member_id, region_code) WHERE rank <= 3
""")

BAND_MIX_BY_MEMBER_SQL = over_current(f"""
SELECT m.member_id, b.price_category, b.band_order, count(cp.member_id) AS purchases
FROM (SELECT DISTINCT member_id FROM cp) m CROSS JOIN (VALUES {BANDS_VALUES}) b(price_category, band_order)
LEFT JOIN cp ON cp.member_id = m.member_id AND cp.price_category = b.price_category
GROUP BY m.member_id, b.price_category, b.band_order
""")

CUMULATIVE_SPEND_SQL = over_current("""
SELECT member_id, purchase_date, day_spent,
  sum(day_spent) OVER (PARTITION BY member_id ORDER BY purchase_date) AS cumulative_spent
FROM (SELECT member_id, purchase_date, coalesce(sum(purchase_price), 0) AS day_spent FROM cp
      WHERE purchase_date IS NOT NULL GROUP BY member_id, purchase_date)
""")

REPEAT_PRODUCTS_SQL = over_current("""
SELECT member_id, product_code, count(DISTINCT purchase_date) AS purchase_days, count(*) AS lines,
  min(purchase_date) AS first_date, max(purchase_date) AS last_date, coalesce(sum(purchase_price), 0) AS spent
FROM cp WHERE product_code IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY member_id, product_code HAVING count(DISTINCT purchase_date) >= 2
""")

DRINK_WINDOW_STATUS_SQL = over_current("""
SELECT member_id, CASE WHEN drink_start_year IS NULL THEN 'unknown' WHEN drink_start_year <= 2026 THEN 'ready'
  ELSE 'waiting' END AS status, count(*) AS bottles, coalesce(sum(purchase_price), 0) AS spent
FROM cp GROUP BY ALL
""")

PRODUCT_PRICE_HISTORY_SQL = over_current("""
SELECT product_code, count(*) AS lines, count(DISTINCT member_id) AS members, min(purchase_price) AS min_price,
  max(purchase_price) AS max_price, count(DISTINCT purchase_price) AS distinct_prices,
  min(purchase_date) AS first_date, max(purchase_date) AS last_date
FROM cp WHERE product_code IS NOT NULL GROUP BY product_code
""")

APPROX_TOP_PRODUCTS_SQL = over_current("""
SELECT product_code, CAST(count(*) AS DOUBLE) AS est_lines FROM cp WHERE product_code IS NOT NULL
GROUP BY product_code HAVING count(*) >= 0.01 * (SELECT count(*) FROM cp WHERE product_code IS NOT NULL)
""")

MEMBER_EXPORT_HISTORY_SQL = """
SELECT e.export_id, e.member_id,
  CAST(row_number() OVER (PARTITION BY e.member_id ORDER BY e.downloaded_at, e.export_id) AS INT) AS seq,
  CAST(row_number() OVER (PARTITION BY e.member_id ORDER BY e.landed_at, e.export_id) AS INT) AS landed_seq,
  (SELECT o.export_id FROM exports o WHERE o.member_id = e.member_id AND o.landed_at <= e.landed_at
   ORDER BY o.downloaded_at DESC, o.export_id DESC LIMIT 1) AS current_after,
  (SELECT o.export_id FROM exports o WHERE o.member_id = e.member_id AND o.landed_at <= e.landed_at
   ORDER BY o.downloaded_at DESC, o.export_id DESC LIMIT 1) <> e.export_id AS superseded_on_arrival
FROM exports e
"""

EXPORT_CHANGES_SQL = f"""
WITH ranked AS (
  SELECT member_id, export_id, downloaded_at,
    row_number() OVER (PARTITION BY member_id ORDER BY downloaded_at DESC, export_id DESC) AS rk FROM exports),
pairs AS (
  SELECT n.member_id, o.export_id AS old_export_id, n.export_id AS new_export_id, o.downloaded_at AS old_dl
  FROM ranked n JOIN ranked o ON n.member_id = o.member_id AND n.rk = 1 AND o.rk = 2),
d AS ({DATA_LINES_SQL}),
cnt AS (
  SELECT p.member_id, d.product_name, d.product_code, d.purchase_date, d.purchase_price, d.drink_date,
    sum(CASE WHEN d.export_id = p.new_export_id THEN 1 ELSE 0 END) AS n_new,
    sum(CASE WHEN d.export_id = p.old_export_id THEN 1 ELSE 0 END) AS n_old, any_value(p.old_dl) AS old_dl
  FROM pairs p JOIN d ON d.export_id IN (p.new_export_id, p.old_export_id)
  GROUP BY p.member_id, d.product_name, d.product_code, d.purchase_date, d.purchase_price, d.drink_date)
SELECT p.member_id, p.old_export_id, p.new_export_id,
  coalesce(sum(greatest(n_new - n_old, 0)), 0) AS added, coalesce(sum(greatest(n_old - n_new, 0)), 0) AS dropped,
  coalesce(sum(CASE WHEN {_date("cnt.purchase_date")} <= CAST(cnt.old_dl AS DATE) THEN greatest(n_new - n_old, 0) ELSE 0 END), 0)
    AS backdated
FROM pairs p LEFT JOIN cnt ON cnt.member_id = p.member_id
GROUP BY p.member_id, p.old_export_id, p.new_export_id
"""

QUARANTINE_PURCHASE_LINES_SQL = f"""
WITH d AS ({DATA_LINES_SQL})
SELECT export_id, line_no, reason, purchase_date AS raw_date, purchase_price AS raw_price FROM (
  SELECT *, 'no_name' AS reason FROM d WHERE product_name IS NULL OR product_name = ''
  UNION ALL SELECT *, 'bad_date' FROM d WHERE purchase_date IS NOT NULL AND ({_date("purchase_date")}) IS NULL
  UNION ALL SELECT *, 'bad_price' FROM d WHERE purchase_price IS NOT NULL AND ({_price("purchase_price")}) IS NULL
  UNION ALL SELECT *, 'no_date' FROM d WHERE purchase_date IS NULL
  UNION ALL SELECT *, 'no_price' FROM d WHERE purchase_price IS NULL
  UNION ALL SELECT *, 'no_code' FROM d WHERE product_code IS NULL)
"""

EXPORT_QUALITY_REPORT_SQL = f"""
WITH d AS ({DATA_LINES_SQL}),
c AS ({CLEAN_PURCHASE_EXPORTS_SQL}),
raw_c AS (SELECT d.export_id, d.purchase_date AS raw_date, d.purchase_price AS raw_price, c.* EXCLUDE (export_id)
          FROM d JOIN c ON c.export_id = d.export_id AND c.line_no = d.line_no),
banners AS (SELECT DISTINCT export_id,
              try_strptime(trim(substr(regexp_replace(product_name, '^' || chr(65279), ''), 16)), '%m/%d/%Y')::DATE AS bd
            FROM purchase_lines
            WHERE starts_with(regexp_replace(product_name, '^' || chr(65279), ''), '#Download date:')
              AND product_code IS NULL AND purchase_date IS NULL AND purchase_price IS NULL AND drink_date IS NULL)
SELECT e.export_id, e.member_id,
  (SELECT count(*) FROM d WHERE d.export_id = e.export_id) AS data_lines,
  (SELECT count(*) FROM d WHERE d.export_id = e.export_id AND (product_name IS NULL OR product_name = '')) AS unnamed,
  (SELECT count(*) FROM raw_c r WHERE r.export_id = e.export_id AND raw_date IS NOT NULL AND purchase_date IS NULL) AS bad_dates,
  (SELECT count(*) FROM raw_c r WHERE r.export_id = e.export_id AND raw_price IS NOT NULL AND purchase_price IS NULL) AS bad_prices,
  (SELECT count(*) FROM raw_c r WHERE r.export_id = e.export_id AND purchase_price <= 0) AS non_positive,
  (SELECT count(*) FROM raw_c r WHERE r.export_id = e.export_id AND region_code IS NOT NULL
     AND region_code NOT IN (SELECT prefix FROM category_codes)) AS unknown_prefix,
  EXISTS (SELECT 1 FROM banners b WHERE b.export_id = e.export_id) AS has_banner,
  EXISTS (SELECT 1 FROM banners b WHERE b.export_id = e.export_id AND b.bd = CAST(e.downloaded_at AS DATE)) AS banner_matches,
  EXISTS (SELECT 1 FROM purchase_lines l WHERE l.export_id = e.export_id GROUP BY l.line_no HAVING count(*) > 1) AS redelivered
FROM exports e
"""

_MATCHED = """
, m AS (
  SELECT r.request_id, cp.* FROM filter_requests r JOIN cp
    ON (r.wine_type = 'All' OR cp.wine_type = r.wine_type)
   AND (r.price_band = 'All' OR cp.price_category = r.price_band)
   AND cp.purchase_year IS NOT NULL
   AND (r.year_from IS NULL OR cp.purchase_year >= r.year_from)
   AND (r.year_to IS NULL OR cp.purchase_year <= r.year_to))
"""

DASHBOARD_REFRESH_SQL = over_current(_MATCHED + """
, pb AS (SELECT request_id, CAST(purchase_price * 100 AS BIGINT) AS c FROM m WHERE purchase_price IS NOT NULL)
, bb AS (SELECT request_id, min(c) AS lo, max(c) AS hi FROM pb GROUP BY request_id)
SELECT request_id, 'daily_spend' AS panel, CAST(purchase_date AS VARCHAR) AS key,
  CAST(coalesce(sum(purchase_price), 0) AS DOUBLE) AS value FROM m GROUP BY request_id, purchase_date
UNION ALL SELECT request_id, 'wine_type', wine_type, count(*) FROM m GROUP BY request_id, wine_type
UNION ALL SELECT request_id, 'price_bin', CAST(CAST(bin AS BIGINT) AS VARCHAR), count(*) FROM (
  SELECT pb.request_id, CASE WHEN hi = lo THEN 0 ELSE least(19, floor((c - lo) * 20 / (hi - lo))) END AS bin
  FROM pb JOIN bb USING (request_id)) GROUP BY request_id, bin
UNION ALL SELECT request_id, 'region', region_code, n FROM (
  SELECT request_id, region_code, count(*) AS n,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, region_code) AS rk
  FROM m WHERE region_code IS NOT NULL GROUP BY request_id, region_code) WHERE rk <= 10
UNION ALL SELECT request_id, 'vintage_avg', CAST(vintage AS VARCHAR),
  CAST(sum(purchase_price) AS DOUBLE) / count(purchase_price) FROM m WHERE vintage IS NOT NULL GROUP BY request_id, vintage
UNION ALL SELECT request_id, 'month_spend', CAST(purchase_month AS VARCHAR),
  CAST(coalesce(sum(purchase_price), 0) AS DOUBLE) FROM m GROUP BY request_id, purchase_month
""")

_DETAIL_ORDER = ("purchase_date NULLS LAST, product_name NULLS LAST, product_code NULLS LAST, purchase_price NULLS LAST, "
                 "wine_type NULLS LAST, vintage NULLS LAST, region_code NULLS LAST, export_id, line_no")

PURCHASE_DETAILS_SQL = over_current(_MATCHED + f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY {_DETAIL_ORDER}) AS row_number,
  product_name, product_code, purchase_date, purchase_price, wine_type, vintage, region_code
FROM m
""")

DETAIL_PAGE_SQL = over_current(f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_DETAIL_ORDER}) AS row_number,
    product_name, product_code, purchase_date, purchase_price, wine_type, vintage, region_code FROM cp)
WHERE row_number BETWEEN 1 AND 10
""")

DASHBOARD_STARTUP_SQL = over_current(f"""
, s AS (SELECT count(*) AS n, sum(purchase_price) AS t, count(purchase_price) AS c,
               count(DISTINCT wine_type) AS k FROM cp)
SELECT 'card' AS widget, 'total_purchases' AS item, CAST(n AS VARCHAR) AS value, 1 AS position FROM s
UNION ALL SELECT 'card', 'total_spent', CAST(CAST(coalesce(t, 0) AS DECIMAL(28,2)) AS VARCHAR), 1 FROM s
UNION ALL SELECT 'card', 'avg_price', CAST(CAST(round(t / CAST(c AS DECIMAL(20,0)), 2) AS DECIMAL(28,2)) AS VARCHAR), 1 FROM s
UNION ALL SELECT 'card', 'distinct_types', CASE WHEN n > 0 THEN CAST(k AS VARCHAR) END, 1 FROM s
UNION ALL SELECT CASE kind WHEN 'wine_type' THEN 'type_option' ELSE 'band_option' END, value, value, position
  FROM ({_FILTER_OPTIONS_BODY})
UNION ALL SELECT 'year_mark', CAST(mark_year AS VARCHAR), CAST(mark_year AS VARCHAR),
  CAST(row_number() OVER (ORDER BY mark_year) AS INT)
  FROM ({_YEAR_BOUNDS_BODY})
""")

PURCHASE_REPORT_SQL = over_current(f"""
SELECT 'summary' AS section, item, value, 1 AS rank FROM (
  SELECT count(*) AS n, sum(purchase_price) AS t, count(purchase_price) AS c, min(purchase_price) AS lo,
    max(purchase_price) AS hi, min(purchase_date) AS d0, max(purchase_date) AS d1, min(vintage) AS v0,
    max(vintage) AS v1 FROM cp) s,
  LATERAL (VALUES ('total_purchases', CAST(n AS VARCHAR)),
    ('total_spent', CAST(CAST(coalesce(t, 0) AS DECIMAL(28,2)) AS VARCHAR)),
    ('avg_price', CAST(round(t / CAST(c AS DECIMAL(20,0)), 6) AS VARCHAR)),
    ('min_price', CAST(lo AS VARCHAR)), ('max_price', CAST(hi AS VARCHAR)),
    ('first_purchase_date', CAST(d0 AS VARCHAR)), ('last_purchase_date', CAST(d1 AS VARCHAR)),
    ('min_vintage', CAST(v0 AS VARCHAR)), ('max_vintage', CAST(v1 AS VARCHAR))) v(item, value)
UNION ALL SELECT 'wine_type', wine_type, CAST(count(*) AS VARCHAR),
  CAST(row_number() OVER (ORDER BY count(*) DESC, wine_type) AS INT) FROM cp GROUP BY wine_type
UNION ALL SELECT 'price_band', b.price_category, CAST(count(cp.price_category) AS VARCHAR), b.band_order
  FROM (VALUES {BANDS_VALUES}) b(price_category, band_order)
  LEFT JOIN cp ON cp.price_category = b.price_category GROUP BY b.price_category, b.band_order
UNION ALL SELECT 'region', region_code, CAST(n AS VARCHAR), rk FROM (
  SELECT region_code, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, region_code) AS INT) AS rk
  FROM cp WHERE region_code IS NOT NULL GROUP BY region_code) WHERE rk <= 10
""")

SPEND_BY_REGION_YEAR_SQL = over_current("""
SELECT region_code, purchase_year, count(*) AS purchases, coalesce(sum(purchase_price), 0) AS spent
FROM cp WHERE purchase_year IS NOT NULL AND region_code IS NOT NULL GROUP BY region_code, purchase_year
""")

MEMBER_TYPE_LOYALTY_SQL = over_current("""
SELECT member_id, top_type, top_purchases, purchases, top_purchases / purchases AS share FROM (
  SELECT member_id, wine_type AS top_type, count(*) AS top_purchases,
    sum(count(*)) OVER (PARTITION BY member_id) AS purchases,
    row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, wine_type) AS rk
  FROM cp GROUP BY member_id, wine_type) WHERE rk = 1
""")

DASHBOARD_CUBE_SQL = over_current("""
SELECT t.v AS wine_type, b.v AS price_band, purchase_year, p.panel, p.key, count(*) AS purchases, count(purchase_price) AS priced,
  CAST(coalesce(sum(purchase_price), 0) AS DECIMAL(28,2)) AS spent
FROM cp, LATERAL (SELECT unnest([wine_type, 'All']) AS v) t, LATERAL (SELECT unnest([price_category, 'All']) AS v) b,
  LATERAL (VALUES ('date', strftime(purchase_date, '%Y-%m-%d')), ('wine_type', cp.wine_type), ('region', region_code),
                  ('vintage', CAST(vintage AS VARCHAR)), ('price', CAST(CAST(purchase_price AS DECIMAL(18,2)) AS VARCHAR))) p(panel, key)
WHERE purchase_year IS NOT NULL AND p.key IS NOT NULL AND b.v IS NOT NULL
GROUP BY ALL
""")

PURCHASE_QUANTITIES_SQL = f"""
WITH lines AS (
  SELECT n.member_id, d.* FROM ({DATA_LINES_SQL}) d JOIN ({NEWEST_EXPORTS_SQL}) n USING (export_id)
  WHERE d.product_name IS NOT NULL AND d.product_name <> ''),
marked AS (
  SELECT a.*, b.line_no IS NULL AS starts FROM lines a LEFT JOIN lines b ON a.export_id = b.export_id AND a.line_no = b.line_no + 1
    AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _FIELDS)}),
runs AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY export_id ORDER BY line_no) AS run FROM marked),
bought AS (
  SELECT member_id, export_id, min(line_no) AS first_line_no, any_value(product_name) AS product_name, any_value(product_code) AS product_code,
    any_value({_date("purchase_date")}) AS purchase_date, any_value({_price("purchase_price")}) AS purchase_price, count(*) AS bottles
  FROM runs GROUP BY member_id, export_id, run)
SELECT *, bottles * purchase_price AS line_total,
  CASE WHEN purchase_date IS NOT NULL THEN coalesce(sum(bottles * purchase_price) OVER (PARTITION BY member_id, purchase_date), 0) END AS day_total
FROM bought
"""

MEMBER_RETENTION_SQL = over_current("""
, firsts AS (SELECT member_id, min(purchase_year) AS cohort_year FROM cp WHERE purchase_year IS NOT NULL GROUP BY 1),
ends AS (SELECT member_id, max(downloaded_at) AS downloaded_at FROM exports GROUP BY 1),
years AS (SELECT unnest(range(1900, 2101)) AS y),
seen AS (SELECT member_id, cohort_year, y FROM firsts JOIN ends USING (member_id) JOIN years
           ON y >= cohort_year AND downloaded_at >= make_date(CAST(y + 1 AS INT), 1, 1)),
paid AS (SELECT member_id, purchase_year AS y, coalesce(sum(purchase_price), 0) AS spent FROM cp GROUP BY 1, 2)
SELECT cohort_year, y - cohort_year AS years_since, count(*) AS observed, count(spent) AS active,
  count(spent) / count(*) AS retention, coalesce(sum(spent), 0) AS spent
FROM seen LEFT JOIN paid USING (member_id, y) GROUP BY ALL
""")

WINE_VERTICALS_SQL = over_current(r"""
, named AS (
  SELECT *, array_to_string(list_sort(list_distinct(list_filter(regexp_extract_all(lower(product_name), '[\p{L}\p{M}\p{Nd}]+'),
    lambda w: NOT regexp_full_match(w, '[0-9]{4}')))), ' ') AS wine
  FROM cp WHERE vintage IS NOT NULL AND purchase_price > 0),
vintages AS (
  SELECT wine, vintage, count(DISTINCT product_code) AS product_codes, count(*) AS purchases, count(DISTINCT member_id) AS members,
    CAST(sum(purchase_price) AS DOUBLE) / count(*) AS avg_price
  FROM named WHERE wine <> '' GROUP BY wine, vintage)
SELECT *, lag(vintage) OVER w AS previous_vintage, avg_price / lag(avg_price) OVER w - 1 AS price_change
FROM vintages WINDOW w AS (PARTITION BY wine ORDER BY vintage) QUALIFY count(*) OVER (PARTITION BY wine) > 1
""")

PURCHASE_LINE_VERSIONS_SQL = f"""
WITH ordered AS (
  SELECT member_id, export_id, row_number() OVER (PARTITION BY member_id ORDER BY downloaded_at, export_id) AS place,
    count(*) OVER (PARTITION BY member_id) AS places FROM exports),
held AS (
  SELECT member_id, place, places, {", ".join(_FIELDS)}, count(*) AS copies
  FROM ({DATA_LINES_SQL}) JOIN ordered USING (export_id) GROUP BY ALL),
runs AS (SELECT *, place - row_number() OVER (PARTITION BY member_id, {", ".join(_FIELDS)}, copies ORDER BY place) AS run FROM held),
versions AS (SELECT member_id, {", ".join(_FIELDS)}, copies, run, places, min(place) AS low, max(place) AS high FROM runs GROUP BY ALL)
SELECT v.*, a.export_id AS first_export_id, b.export_id AS last_export_id, high = v.places AS is_current FROM versions v
JOIN ordered a ON a.member_id = v.member_id AND a.place = low JOIN ordered b ON b.member_id = v.member_id AND b.place = high
"""
