"""Reference SQL (DuckDB dialect) for the audits of the exchange."""

from .goods_sql import GOODS_VERSION_HISTORY, replay_ctes

_COMPARED = ("name", "unit", "price", "qty", "state", "moddt", "log_user", "moduser")

# Ids on which the shop's copy and goods disagree.
GOODS_COPY_RECONCILE = f"""
WITH counted AS (SELECT id, count(*) AS copies FROM goods_copy GROUP BY id),
single AS (SELECT * FROM goods_copy WHERE id IN (SELECT id FROM counted WHERE copies = 1)),
judged AS (
  SELECT coalesce(n.id, g.id) AS id, coalesce(n.copies, 0) AS copies,
    concat_ws(',', {", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM g.{x} THEN '{x}' END" for x in _COMPARED)}) AS names,
    CASE WHEN n.copies IS NOT NULL AND n.id IS NULL THEN 'null_key' WHEN n.copies > 1 THEN 'duplicate_key'
         WHEN n.copies IS NULL THEN 'missing' WHEN g.id IS NULL THEN 'extra' END AS broken
  FROM counted n FULL JOIN goods g ON n.id = g.id LEFT JOIN single c ON c.id = n.id
)
SELECT id, coalesce(broken, 'differs') AS problem, copies, CASE WHEN broken IS NULL THEN names END AS differing
FROM judged WHERE broken IS NOT NULL OR names <> ''"""

_ROW = "_op, id, name, unit, price, qty, state, moddt, log_user, moduser, shop_id"
# Inbound images and local calls in one order of time; call_seq is the _seq of the log.
MERGED_CALLS = f"""(
  SELECT row_number() OVER (ORDER BY ts, src, call_seq) AS _seq, * FROM (
    (SELECT DISTINCT ON (_seq) 0 AS src, _seq AS call_seq, {_ROW}, CAST(NULL AS VARCHAR) AS channel, sent_at AS ts
     FROM inbound_feed)
    UNION ALL
    (SELECT DISTINCT ON (_seq) 1 AS src, _seq AS call_seq, {_ROW}, channel, arrived AS ts FROM goods_changes)))"""

# Local edits whose next image was made before they arrived.
LOST_LOCAL_EDITS = replay_ctes(log=MERGED_CALLS) + """,
done AS (SELECT c.src, c.call_seq, c.shop_id, c.ts, c.moddt, o.* FROM calls c JOIN outcomes o USING (_seq)),
edits AS (
  SELECT * FROM done
  WHERE src = 1 AND ((_op = 0 AND outcome = 'inserted') OR outcome IN ('patched', 'soft_deleted'))
),
images AS (SELECT * FROM done WHERE _op = 3 AND outcome IN ('inserted', 'replaced'))
SELECT e.call_seq AS _seq, e._op, e.out_id AS id, e.ts AS arrived,
  CASE i.src WHEN 0 THEN 'inbound_feed' ELSE 'goods_changes' END AS image_source,
  i.call_seq AS image_seq, i.shop_id AS image_shop_id, i.moddt AS image_moddt
FROM edits e ASOF JOIN images i ON e.out_id = i.out_id AND e._seq < i._seq
WHERE i.moddt < e.ts"""

# Stock calls with the price of the good's version in force.
STOCK_OPS_PRICED = f"""
WITH versions AS (
  SELECT v._seq, v.id, v.price, v.state, c.arrived
  FROM ({GOODS_VERSION_HISTORY}) v JOIN (SELECT DISTINCT _seq, arrived FROM goods_changes) c USING (_seq)
),
ops AS (SELECT DISTINCT ON (_seq) * FROM stock_ops),
latest AS (
  SELECT o._seq, max(v._seq) AS version_seq
  FROM ops o JOIN versions v ON v.id = o.good_id AND v.arrived <= o.logged_at GROUP BY o._seq
)
SELECT o._seq, o.shop_id, o.good_id, o.qty, o.logged_at,
  CASE WHEN v._seq IS NOT NULL THEN 'changed' WHEN g.id IS NOT NULL THEN 'stored' ELSE 'unknown' END AS version,
  l.version_seq, CASE WHEN v._seq IS NOT NULL THEN v.price ELSE g.price END AS price,
  CASE WHEN v._seq IS NOT NULL THEN coalesce(v.state & 1, 0) = 1
       WHEN g.id IS NOT NULL THEN coalesce(g.state & 1, 0) = 1 END AS deleted
FROM ops o LEFT JOIN latest l USING (_seq) LEFT JOIN versions v ON v._seq = l.version_seq
  LEFT JOIN goods g ON g.id = o.good_id"""
