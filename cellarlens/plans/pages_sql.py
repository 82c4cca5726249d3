"""Reference SQL for the page and document jobs that need no HTML parsing, in DuckDB's dialect.

Views are named after the tables (`site_pages`, `landed_files`, `exports`,
`purchase_lines`). The tests compare these with the Spark jobs.
"""

from __future__ import annotations

from cellarlens.plans.purchases_sql import DATA_LINES_SQL

READ_PAGES_SQL = """
SELECT url, page_id, fetched_at, html, fetches FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
    count(*) OVER (PARTITION BY url) AS fetches
  FROM site_pages) WHERE rn = 1
"""

LIST_DOCUMENTS_SQL = """
SELECT path, file_name,
  CASE WHEN regexp_matches(path, '(^|/)receipts/') THEN 'receipt'
       WHEN regexp_matches(path, '(^|/)wine_notes/') THEN 'notes' END AS kind,
  regexp_extract(file_name, '^TWSWEB-([0-9]*)', 1) AS order_id, modification_time, length
FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM landed_files)
WHERE starts_with(file_name, 'TWSWEB-') AND ends_with(file_name, '.pdf')
"""

SUPERSEDED_DOCUMENTS_SQL = f"""
WITH d AS ({LIST_DOCUMENTS_SQL}),
g AS (SELECT *, row_number() OVER (PARTITION BY kind, order_id ORDER BY modification_time DESC, path DESC) AS rn
      FROM d WHERE kind IS NOT NULL AND order_id <> '')
SELECT l.path, l.kind, l.order_id, w.path AS winner_path
FROM g l JOIN g w ON w.kind = l.kind AND w.order_id = l.order_id AND w.rn = 1
WHERE l.rn > 1
"""

EXPORT_ARRIVALS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (export_id) * FROM exports),
n AS (SELECT export_id, count(*) AS k FROM ({DATA_LINES_SQL}) GROUP BY export_id)
SELECT CAST(e.landed_at AS DATE) AS landed_date, count(*) AS exports,
  sum(CASE WHEN e.landed_at > e.downloaded_at + INTERVAL 24 HOURS THEN 1 ELSE 0 END) AS late_exports,
  count(DISTINCT e.member_id) AS members, coalesce(sum(n.k), 0) AS data_lines
FROM e LEFT JOIN n ON n.export_id = e.export_id
GROUP BY CAST(e.landed_at AS DATE)
"""
