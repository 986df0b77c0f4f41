"""Reference SQL (DuckDB dialect) for the jobs on a shop's copy of goods."""

from .copies import MERGED, RANGE_IDS
from .goods_sql import replay_ctes

_STAMPS = ("moddt", "log_user", "moduser")


def _merged(c: str) -> str:
    return (
        f"CASE WHEN r.id IS NULL THEN s.{c} WHEN s.id IS NULL THEN r.{c} "
        f"WHEN g.id IS NOT NULL AND r.{c} IS NOT DISTINCT FROM g.{c} THEN s.{c} ELSE r.{c} END AS {c}"
    )


def _conflict(c: str) -> str:
    return (
        f"CASE WHEN r.id IS NOT NULL AND s.id IS NOT NULL AND r.{c} IS DISTINCT FROM s.{c} AND (g.id IS NULL "
        f"OR (r.{c} IS DISTINCT FROM g.{c} AND s.{c} IS DISTINCT FROM g.{c})) THEN '{c}' END"
    )


# The central table and the copy merged column by column from their common older table.
GOODS_THREE_WAY_MERGE = replay_ctes() + f""",
single AS (SELECT * FROM goods_copy WHERE id IN (SELECT id FROM goods_copy GROUP BY id HAVING count(*) = 1))
SELECT coalesce(r.id, s.id) AS id, {", ".join(map(_merged, MERGED))},
  {", ".join(f"CASE WHEN r.id IS NULL THEN s.{c} ELSE r.{c} END AS {c}" for c in _STAMPS)},
  nullif(concat_ws(',', {", ".join(map(_conflict, MERGED))}), '') AS conflicts
FROM result r FULL JOIN single s ON r.id = s.id LEFT JOIN goods g ON g.id = coalesce(r.id, s.id)"""

_ROW = "id, name, unit, price, qty, state, moddt, log_user, moduser"
_RANGE = f"CAST(floor(id / {RANGE_IDS}.0) AS BIGINT) * {RANGE_IDS}"
# Ranges of ids in which the two tables don't hold the same rows equally often.
GOODS_RANGE_DIFFERENCES = f"""
WITH counted AS (
  SELECT {_ROW}, sum(ours) AS ours, sum(theirs) AS theirs FROM (
    SELECT {_ROW}, 1 AS ours, 0 AS theirs FROM goods UNION ALL SELECT {_ROW}, 0, 1 FROM goods_copy)
  GROUP BY {_ROW}
)
SELECT {_RANGE} AS from_id, {_RANGE} + {RANGE_IDS - 1} AS to_id,
  CAST(sum(ours) AS BIGINT) AS goods_rows, CAST(sum(theirs) AS BIGINT) AS copy_rows
FROM counted GROUP BY ALL HAVING bool_or(ours <> theirs)"""
