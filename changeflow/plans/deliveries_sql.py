"""Reference SQL (DuckDB dialect) for the shops' deliveries."""

from .audits_sql import MERGED_CALLS
from .goods_sql import GOODS_COLS, replay_ctes

# Images of the goods that other sites changed since a shop's last contact.
SHOP_DELIVERIES = replay_ctes(log=MERGED_CALLS) + f""",
changes AS (
  SELECT o.out_id AS id, c.shop_id, c.ts FROM outcomes o JOIN calls c USING (_seq)
  WHERE o._op < 3 AND o.outcome IN ('inserted', 'patched', 'soft_deleted')
),
receivers AS (
  SELECT s.shop_id, max(f.sent_at) AS contact FROM shops s LEFT JOIN inbound_feed f USING (shop_id)
  WHERE NOT s.closed AND NOT s.is_central GROUP BY s.shop_id
),
due AS (
  SELECT DISTINCT v.shop_id, c.id FROM receivers v JOIN changes c ON c.shop_id <> v.shop_id AND c.ts > v.contact
  UNION ALL SELECT v.shop_id, r.id FROM receivers v, result r WHERE v.contact IS NULL
)
SELECT d.shop_id, 3 AS _op, {", ".join(f"r.{c}" for c in GOODS_COLS.split(", "))} FROM due d JOIN result r USING (id)"""
