"""Reference SQL (DuckDB dialect) for the stock jobs, over views named after the tables."""

_ACT = r"lower(regexp_replace(action, '^\s+|\s+$', '', 'g'))"

# Every stock row, select-flagged columns only.
STOCK_SELECT = "SELECT shop_id, good_id, qty FROM stock"

# Stock rows whose pair some call names.
STOCK_KEY_MATCH = """
SELECT s.* FROM stock s
WHERE EXISTS (SELECT 1 FROM stock_ops o WHERE o.shop_id = s.shop_id AND o.good_id = s.good_id)"""

# Stock after removing the pairs of delete calls.
STOCK_DELETE = f"""
SELECT s.* FROM stock s
WHERE NOT EXISTS (
  SELECT 1 FROM stock_ops o
  WHERE {_ACT.replace('action', 'o.action')} = 'delete' AND o.shop_id = s.shop_id AND o.good_id = s.good_id)"""

# Stock with update calls applied: the last call per pair overwrites qty, NULL too.
STOCK_UPDATE = f"""
WITH u AS (
  SELECT shop_id, good_id, arg_max_null(qty, _seq) AS qty, max(_seq) AS m
  FROM (SELECT DISTINCT ON (_seq) * FROM stock_ops)
  WHERE {_ACT} = 'update' AND shop_id IS NOT NULL AND good_id IS NOT NULL
  GROUP BY shop_id, good_id
)
SELECT s.shop_id, s.good_id, CASE WHEN u.m IS NOT NULL THEN u.qty ELSE s.qty END AS qty, s.note
FROM stock s LEFT JOIN u ON s.shop_id = u.shop_id AND s.good_id = u.good_id"""

# Stock with accepted insert calls appended; note takes its declared default.
STOCK_INSERT = f"""
WITH c AS (
  SELECT * FROM (SELECT DISTINCT ON (_seq) * FROM stock_ops)
  WHERE {_ACT} = 'insert' AND shop_id IS NOT NULL AND good_id IS NOT NULL
),
first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shop_id, good_id ORDER BY _seq) AS rn FROM c)
  WHERE rn = 1
)
SELECT shop_id, good_id, qty, note FROM stock
UNION ALL
SELECT f.shop_id, f.good_id, f.qty,
  (SELECT default_value FROM column_specs WHERE table_name = 'stock' AND col_name = 'note')
FROM first f
WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE s.shop_id = f.shop_id AND s.good_id = f.good_id)"""

# Pairs with a NULL part, and pairs held by more than one row.
STOCK_KEY_VIOLATIONS = """
SELECT shop_id, good_id,
  CASE WHEN shop_id IS NULL OR good_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem,
  count(*) AS rows
FROM stock GROUP BY shop_id, good_id
HAVING shop_id IS NULL OR good_id IS NULL OR count(*) > 1"""


def _replay_ctes() -> str:
    """CTEs of the plain replay: calls, cls (reason), ex (existed before), outc (outcome)."""
    return f"""
WITH calls AS (SELECT DISTINCT ON (_seq) *, {_ACT} AS act FROM stock_ops),
cls AS (
  SELECT *, CASE WHEN act IS NULL OR act NOT IN ('insert', 'update', 'delete') THEN 'invalid_action'
                 WHEN act = 'insert' AND (shop_id IS NULL OR good_id IS NULL) THEN 'null_key' END AS reason
  FROM calls
),
live AS (SELECT * FROM cls WHERE reason IS NULL AND shop_id IS NOT NULL AND good_id IS NOT NULL),
hist AS (
  SELECT l.*,
    EXISTS (SELECT 1 FROM stock s WHERE s.shop_id = l.shop_id AND s.good_id = l.good_id) AS stored,
    list(act) OVER (PARTITION BY shop_id, good_id ORDER BY _seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM live l
),
ex AS (
  SELECT *,
    -- the pair exists if the last insert or delete before the call was an insert,
    -- or if there was none and the pair is stored
    coalesce(list_filter(before, lambda a: a <> 'update')[-1] = 'insert', stored) AS existed
  FROM hist
),
outc AS (
  SELECT *, CASE WHEN act = 'insert' THEN CASE WHEN existed THEN 'duplicate_key' ELSE 'inserted' END
                 WHEN act = 'update' THEN CASE WHEN existed THEN 'updated' ELSE 'no_match' END
                 ELSE CASE WHEN existed THEN 'deleted' ELSE 'no_match' END END AS outcome
  FROM ex
),
summ AS (
  SELECT shop_id, good_id,
    max(_seq) FILTER (WHERE act = 'delete') AS d,
    max(_seq) FILTER (WHERE outcome = 'inserted') AS e,
    arg_max_null(qty, _seq) FILTER (WHERE outcome = 'inserted') AS e_qty,
    max(_seq) FILTER (WHERE act = 'update') AS u,
    arg_max_null(qty, _seq) FILTER (WHERE act = 'update') AS u_qty
  FROM outc GROUP BY shop_id, good_id
),
result AS (
  SELECT s.shop_id, s.good_id, s.qty, s.note FROM stock s
  WHERE NOT EXISTS (SELECT 1 FROM summ m WHERE m.shop_id = s.shop_id AND m.good_id = s.good_id)
  UNION ALL
  SELECT s.shop_id, s.good_id, CASE WHEN m.u IS NOT NULL THEN m.u_qty ELSE s.qty END, s.note
  FROM stock s JOIN summ m ON m.shop_id = s.shop_id AND m.good_id = s.good_id
  WHERE m.d IS NULL
  UNION ALL
  SELECT shop_id, good_id, CASE WHEN u > e THEN u_qty ELSE e_qty END,
    (SELECT default_value FROM column_specs WHERE table_name = 'stock' AND col_name = 'note')
  FROM summ WHERE e IS NOT NULL AND (d IS NULL OR e > d)
)
"""


# Stock after replaying every plain call in order.
STOCK_OPS_APPLY = _replay_ctes() + "SELECT * FROM result"

# Calls the replay refuses, with the reason.
STOCK_OPS_REJECTS = _replay_ctes() + """
SELECT c._seq, c.action, c.shop_id, c.good_id, c.qty, c.note, c.logged_at, c.reason FROM cls c
WHERE c.reason IS NOT NULL
UNION ALL
SELECT o._seq, o.action, o.shop_id, o.good_id, o.qty, o.note, o.logged_at, o.outcome FROM outc o
WHERE o.outcome = 'duplicate_key'"""

# Per distinct call: the outcome of the plain replay or the reject reason.
STOCK_OPS_OUTCOMES = _replay_ctes() + """
SELECT c._seq, c.action, c.shop_id, c.good_id,
  coalesce(c.reason, o.outcome, 'no_match') AS outcome
FROM cls c LEFT JOIN outc o USING (_seq)"""
