"""Reference SQL (DuckDB dialect) for the reports, over views named after the tables.

The two estimated reports (quantiles and distinct keys) have no exact SQL
equal to them; tests compare them with exact values within their error bounds.
"""

# Distinct calls with an unknown or NULL code, in both goods logs.
INVALID_OP_CALLS = """
SELECT 'goods_changes' AS source, _seq, _op, id, shop_id
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes) WHERE _op IS NULL OR _op NOT IN (0, 1, 2, 3)
UNION ALL
SELECT 'inbound_feed', _seq, _op, id, shop_id
FROM (SELECT DISTINCT ON (_seq) * FROM inbound_feed) WHERE _op IS NULL OR _op NOT IN (0, 1, 2, 3)"""

# What each table description supports.
SPEC_USABILITY = """
WITH cs AS (SELECT DISTINCT ON (table_name, col_pos) *, coalesce(flags, '') AS f FROM column_specs),
g AS (
  SELECT table_name,
    CAST(count(*) FILTER (WHERE contains(f, 'K')) AS INTEGER) AS key_count,
    coalesce(bool_or(contains(f, 'S')), FALSE) AS can_select,
    coalesce(bool_or(contains(f, 'I')), FALSE) AS can_insert,
    coalesce(bool_or(contains(f, 'U')), FALSE) AS any_u,
    coalesce(bool_or(lower(col_name) = 'state'), FALSE) AS has_state,
    coalesce(bool_or(lower(col_name) = 'moddt'), FALSE) AS has_moddt,
    max(coalesce(domain_name, '')) FILTER (WHERE contains(f, 'K')) AS key_domain,
    CAST(count(*) FILTER (WHERE NOT contains(f, 'K') AND contains(f, 'N') AND contains(f, 'P')) AS INTEGER) AS editable
  FROM cs GROUP BY table_name
)
SELECT table_name, key_count, can_select, can_insert, key_count >= 1 AND any_u AS can_update,
  key_count >= 1 AS can_delete, key_count = 1 AND has_state AND has_moddt AS can_audit,
  CASE WHEN key_count = 1 THEN CASE WHEN key_domain = 'DGUID_NN' THEN 'uuid' ELSE 'sequence' END END AS key_kind,
  editable
FROM g"""

# Inbound images older than the stored row.
STALE_IMAGE_REPORT = """
SELECT f._seq, f.shop_id, f.id, f.moddt AS sent_moddt, g.moddt AS stored_moddt,
  CAST(floor(date_diff('microsecond', f.moddt, g.moddt) / 1000000) AS BIGINT) AS behind_seconds
FROM (SELECT DISTINCT ON (_seq) * FROM inbound_feed) f JOIN goods g USING (id)
WHERE f._op = 3 AND f.moddt IS NOT NULL AND g.moddt IS NOT NULL AND f.moddt < g.moddt"""

# Per shop and day: distinct calls by code and repeats.
SHOP_EXCHANGE_SUMMARY = """
WITH d AS (
  SELECT shop_id, CAST(sent_at AS DATE) AS day, _seq, count(*) AS copies, any_value(_op) AS _op
  FROM inbound_feed GROUP BY ALL
)
SELECT d.shop_id, d.day, upper(trim(s.shop_code)) AS shop_code, count(*) AS rows,
  CAST(sum(copies - 1) AS BIGINT) AS repeats,
  count(*) FILTER (WHERE _op = 0) AS inserts, count(*) FILTER (WHERE _op = 1) AS patches,
  count(*) FILTER (WHERE _op = 2) AS deletes, count(*) FILTER (WHERE _op = 3) AS images,
  count(*) FILTER (WHERE _op IS NULL OR _op NOT IN (0, 1, 2, 3)) AS invalid
FROM d LEFT JOIN shops s USING (shop_id)
GROUP BY d.shop_id, d.day, s.shop_code"""

# The hundred most addressed keys.
HOT_KEY_REPORT = """
WITH c AS (SELECT DISTINCT ON (_seq) * FROM goods_changes),
k AS (SELECT id, count(*) AS calls FROM c WHERE id IS NOT NULL GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY calls DESC, id) AS INTEGER) AS rank, id, calls,
  calls / (SELECT count(*) FROM c)::DOUBLE AS share
FROM k ORDER BY calls DESC, id LIMIT 100"""

# Calls held by more than one row.
REDELIVERED_CALLS = """
SELECT 'goods_changes' AS source, _seq, count(*) AS copies FROM goods_changes GROUP BY _seq HAVING count(*) >= 2
UNION ALL SELECT 'inbound_feed', _seq, count(*) FROM inbound_feed GROUP BY _seq HAVING count(*) >= 2
UNION ALL SELECT 'stock_ops', _seq, count(*) FROM stock_ops GROUP BY _seq HAVING count(*) >= 2
UNION ALL SELECT 'doc_changes', _seq, count(*) FROM doc_changes GROUP BY _seq HAVING count(*) >= 2"""

# Stock rows with an unknown shop, a missing good or a soft-deleted good.
ORPHAN_STOCK = """
SELECT s.shop_id, s.good_id, s.qty, s.note,
  CASE WHEN h.shop_id IS NULL THEN 'unknown_shop'
       WHEN g.id IS NULL THEN 'no_good'
       ELSE 'deleted_good' END AS problem
FROM stock s LEFT JOIN shops h ON h.shop_id = s.shop_id LEFT JOIN goods g ON g.id = s.good_id
WHERE h.shop_id IS NULL OR g.id IS NULL OR coalesce((g.state & 1) = 1, FALSE)"""

# The checked intake log.
CHANGE_LOG_INTAKE = """
SELECT *, CAST(arrived AS DATE) AS day,
  CASE WHEN _op IS NULL OR _op NOT IN (0, 1, 2, 3) OR (_op = 3 AND channel = 'desk') THEN 'invalid_op'
       WHEN _op = 3 AND id IS NULL THEN 'null_key' ELSE 'ok' END AS "check"
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes)"""

# Exact values for the estimated reports, for tests with error bounds.
EXACT_TOUCHED_KEYS = """
SELECT shop_id, CAST(date_trunc('month', sent_at) AS DATE) AS month, count(*) AS rows, count(DISTINCT id) AS keys
FROM inbound_feed GROUP BY ALL"""
EXACT_LAG_DELAYS = """
SELECT shop_id, date_diff('microsecond', moddt, sent_at) / 1000000.0 AS delay
FROM (SELECT DISTINCT ON (_seq) * FROM inbound_feed) WHERE moddt IS NOT NULL"""
