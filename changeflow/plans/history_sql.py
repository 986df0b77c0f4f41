"""Reference SQL (DuckDB dialect) for the jobs on the past of goods."""

from .goods_sql import GOODS_COLS, GOODS_VERSION_HISTORY, replay_ctes
from .history import TRACED
from .params import CUTOFF

_TO_SEQ = f"(SELECT max(_seq) FROM goods_changes WHERE arrived < TIMESTAMP '{CUTOFF:%Y-%m-%d %H:%M:%S}')"
_COLS = GOODS_COLS.split(", ")
# Calls that undo everything after the last call before the cutoff.
GOODS_ROLLBACK_CALLS = f"""
WITH now AS ({replay_ctes()} SELECT * FROM result),
before AS ({replay_ctes(log=f"(SELECT * FROM goods_changes WHERE _seq <= {_TO_SEQ})")} SELECT * FROM result)
SELECT CASE WHEN b.id IS NULL THEN 'delete' ELSE 'image' END AS action,
  CASE WHEN b.id IS NOT NULL THEN 3 END AS _op, n.id, {", ".join(f"b.{c}" for c in _COLS[1:])}
FROM now n LEFT JOIN before b USING (id)
WHERE b.id IS NULL OR {" OR ".join(f"n.{c} IS DISTINCT FROM b.{c}" for c in _COLS[1:])}"""

# The last call that wrote each value; NULL for stored values.
GOODS_VALUE_ORIGINS = replay_ctes() + f""",
written AS ({" UNION ALL ".join(
    f"SELECT k, '{c}' AS column_name, max(_seq) AS _seq FROM eff WHERE _op IN (0, 3) OR (_op = 1 AND {c} IS NOT NULL) GROUP BY k"
    for c in TRACED)})
SELECT r.id, n.column_name, c._seq, c._op, c.shop_id, c.arrived
FROM result r CROSS JOIN (SELECT unnest({list(TRACED)}) AS column_name) n
LEFT JOIN written w ON w.k = r.id AND w.column_name = n.column_name LEFT JOIN calls c ON c._seq = w._seq"""

# Price changes whose old price came back within 24 hours.
REVERTED_PRICE_CHANGES = f"""
WITH versions AS (
  SELECT v.id, v._seq, v.price, c.arrived
  FROM ({GOODS_VERSION_HISTORY}) v JOIN (SELECT DISTINCT _seq, arrived FROM goods_changes) c USING (_seq)
  UNION ALL SELECT id, -1, price, NULL FROM goods
),
steps AS (
  SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS place FROM versions WINDOW w AS (PARTITION BY id ORDER BY _seq)
),
changes AS (SELECT * FROM steps WHERE place > 1 AND price IS DISTINCT FROM old_price),
back AS (
  SELECT c._seq, min(v._seq) AS reverted_seq FROM changes c
  JOIN versions v ON v.id = c.id AND v._seq > c._seq AND v.price IS NOT DISTINCT FROM c.old_price GROUP BY c._seq
)
SELECT c.id, c._seq AS changed_seq, b.reverted_seq, c.arrived AS changed_at, v.arrived AS reverted_at,
  c.old_price, c.price AS new_price
FROM changes c JOIN back b USING (_seq) JOIN versions v ON v._seq = b.reverted_seq AND v.id = c.id
WHERE v.arrived <= c.arrived + INTERVAL 24 HOURS"""
