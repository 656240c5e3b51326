"""Checking SQL (DuckDB dialect) stating what the catalog jobs return.

It uses the same regular expressions as the Spark jobs, which avoid
look-arounds and back-references so both engines accept them.
"""

from hostlens.functions.html import ANCHOR, CELL, NOISE, ROW, TABLE


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _decode(x: str) -> str:
    out = x
    for ent, ch in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'"),
                    ("&nbsp;", "\u00a0"), ("&amp;", "&")]:
        out = f"replace({out}, {_q(ent)}, {_q(ch)})"
    return out


def _attr(element: str, name: str) -> str:
    tag = f"regexp_extract({element}, {_q('(?is)^<[a-z]+\\b[^>]*>')}, 0)"
    dq = f"nullif(regexp_extract({tag}, {_q(f'(?is)\\s{name}\\s*=\\s*\"([^\"]*)\"')}, 1), '')"
    sq = f"nullif(regexp_extract({tag}, {_q(f'(?is)\\s{name}\\s*=\\s*' + chr(39) + '([^' + chr(39) + ']*)' + chr(39))}, 1), '')"
    bare = f"regexp_extract({tag}, {_q(f'(?is)\\s{name}\\s*=\\s*([^\\s\"' + chr(39) + '>]+)')}, 1)"
    has = f"regexp_matches({tag}, {_q(f'(?is)\\s{name}\\s*=')})"
    return f"CASE WHEN {has} THEN {_decode(f'coalesce({dq}, {sq}, {bare})')} END"


_TABLES = f"regexp_extract_all(regexp_replace(html, {_q(NOISE)}, '', 'g'), {_q(TABLE)})"

CATALOG_TABLE_ROWS_SQL = f"""
WITH t AS (SELECT page_id, {_TABLES}[2] AS tbl FROM catalog_pages WHERE len({_TABLES}) >= 2),
r AS (SELECT page_id, unnest(regexp_extract_all(tbl, {_q(ROW)})) AS row,
             generate_subscripts(regexp_extract_all(tbl, {_q(ROW)}), 1) - 1 AS row_pos FROM t)
SELECT page_id, CAST(row_pos AS INTEGER) AS row_pos,
       list_transform(regexp_extract_all(row, {_q(CELL)}, 1),
                      lambda x: {_decode(f"regexp_replace(x, '<[^>]*>', '', 'g')")}) AS cells
FROM r
"""

_REGION_TABLES = f"""
WITH p AS (SELECT page_id, fetched_at, {_TABLES} AS tables FROM catalog_pages),
t AS (SELECT page_id, fetched_at, unnest(tables) AS tbl, generate_subscripts(tables, 1) - 1 AS table_pos FROM p),
tk AS (SELECT *, string_split_regex(coalesce({_attr('tbl', 'class')}, ''), '\\s+') AS toks FROM t),
m AS (SELECT tk.*, c.region FROM tk JOIN cities c ON len(list_filter(toks, lambda x: starts_with(x, c.region))) > 0),
f AS (SELECT *, row_number() OVER (PARTITION BY page_id, region ORDER BY table_pos) AS rn FROM m)
SELECT page_id, fetched_at, region, table_pos, tbl,
       list_filter(list_transform(regexp_extract_all(tbl, {_q(ANCHOR)}), lambda a: {_attr('a', 'href')}),
                   lambda h: starts_with(h, 'http')) AS hrefs
FROM f WHERE rn = 1
"""

CATALOG_REGION_TABLES_SQL = f"""
SELECT page_id, region, CAST(table_pos AS INTEGER) AS table_pos,
       CAST(len(regexp_extract_all(tbl, {_q(ROW)})) AS INTEGER) AS rows, CAST(len(hrefs) AS INTEGER) AS links
FROM ({_REGION_TABLES}) x
"""

_LINKS = f"""
SELECT page_id, fetched_at, region, CAST(generate_subscripts(hrefs, 1) - 1 AS INTEGER) AS link_pos, unnest(hrefs) AS href
FROM ({_REGION_TABLES}) x
"""

_NAMED = f"""
SELECT *, regexp_extract(href, '([^/]*)$', 1) AS base_name, regexp_extract(href, '^(.*)/[^/]*$', 1) AS dir_name,
       region || replace(regexp_extract(href, '([^/]*/[^/]*/[^/]*)$', 1), '/', '-') AS file_name
FROM ({_LINKS}) l
"""

CATALOG_MANIFEST_SQL = f"SELECT page_id, region, link_pos, href, base_name, dir_name, file_name FROM ({_NAMED}) n"

NEW_MANIFEST_FILES_SQL = f"""
SELECT file_name, region, href, page_id AS first_page_id, fetched_at AS first_seen FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, page_id, link_pos) AS rn FROM ({_NAMED}) n
) WHERE rn = 1
"""

LATEST_EXPORT_PER_CITY_SQL = f"""
WITH d AS (
  SELECT region, base_name, href, string_split(href, '/') AS segs FROM ({_NAMED}) n
), dated AS (
  SELECT region, base_name, href,
         CASE WHEN regexp_full_match(segs[len(segs) - 2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(segs[len(segs) - 2] AS DATE) END AS snapshot_date
  FROM d WHERE len(segs) >= 3
)
SELECT region, base_name, snapshot_date, href FROM (
  SELECT *, row_number() OVER (PARTITION BY region, base_name ORDER BY snapshot_date DESC, href) AS rn
  FROM dated WHERE snapshot_date IS NOT NULL
) WHERE rn = 1
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH listed AS (
  SELECT region, snapshot_date, base_name, count(DISTINCT page_id) AS pages FROM (
    SELECT *, TRY_CAST(regexp_extract(href, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*/[^/]*$', 1) AS DATE) AS snapshot_date
    FROM ({CATALOG_MANIFEST_SQL}) m
  ) WHERE snapshot_date IS NOT NULL AND base_name IN ('listings.csv.gz', 'reviews.csv.gz')
  GROUP BY region, snapshot_date, base_name
), loaded AS (
  SELECT split_part(source_file, '/', 1) AS region, CAST(split_part(source_file, '/', 2) AS DATE) AS snapshot_date,
         split_part(source_file, '/', 3) AS base_name, count(*) AS n
  FROM (SELECT source_file FROM raw_listings UNION ALL SELECT source_file FROM raw_reviews) GROUP BY ALL
)
SELECT region, snapshot_date, base_name, coalesce(pages, 0) AS pages, coalesce(n, 0) AS "rows",
       CASE WHEN n IS NULL THEN 'missing' WHEN pages IS NULL THEN 'unlisted' ELSE 'loaded' END AS status
FROM listed FULL JOIN loaded USING (region, snapshot_date, base_name)
"""
