"""Reference SQL (DuckDB dialect) for the goods jobs, over views named after the tables.

These statements say what the jobs return in a second, independent way: the
replay here walks each key's history with windows (was the key there before
this call?), finds the last creating call and aggregates the calls after it,
where the Spark job uses a closed-form fold.  Tests run both and compare.
The run parameters are those of :mod:`changeflow.plans.params`.
"""

from .params import AUTHOR, CUTOFF, LOGIN, NOW

_NOW = f"TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}'"
_CUTOFF = f"TIMESTAMP '{CUTOFF:%Y-%m-%d %H:%M:%S}'"
_LOGIN = f"'{LOGIN}'"
_AUTHOR = f"CAST({AUTHOR} AS BIGINT)"

PAYLOAD = ("name", "unit", "price", "qty")
# Whether goods.log_user is a login column (domain DUSERNAME); otherwise it is payload.
_IS_LOGIN = (
    "coalesce((SELECT bool_or(domain_name = 'DUSERNAME') FROM column_specs "
    "WHERE table_name = 'goods' AND lower(col_name) = 'log_user'), FALSE)"
)
# The replays stamp the login whatever the described domain.
_LOG_USER = f"CASE WHEN logloc THEN {_LOGIN} ELSE a_log_user END"


def replay_ctes(log: str = "goods_changes", desk_rule: bool = True, target: str = "goods") -> str:
    """CTEs of a replay of ``log`` onto ``target``: cls, gen, live, ex, final."""
    desk = " OR (_op = 3 AND channel = 'desk')" if desk_rule else ""
    payload = ",\n    ".join(
        f"arg_max({c}, _seq) FILTER (WHERE _op <> 2 AND {c} IS NOT NULL) AS {c}" for c in PAYLOAD
    )
    return f"""
WITH calls AS (SELECT DISTINCT ON (_seq) * FROM {log}),
cls AS (
  SELECT *,
    CASE WHEN _op IS NULL OR _op NOT IN (0, 1, 2, 3){desk} THEN 'invalid_op'
         WHEN _op = 3 AND id IS NULL THEN 'null_key' END AS reason
  FROM calls
),
gen AS (
  SELECT _seq, (SELECT coalesce(max(id), 0) FROM {target}) + row_number() OVER (ORDER BY _seq) AS gen
  FROM cls WHERE reason IS NULL AND _op = 0 AND id IS NULL
),
live AS (
  SELECT c._seq, c._op, coalesce(c.id, g.gen) AS k, c.name, c.unit, c.price, c.qty, c.state,
         c.moddt, c.log_user, c.moduser, FALSE AS is_stored
  FROM cls c LEFT JOIN gen g USING (_seq)
  WHERE c.reason IS NULL AND coalesce(c.id, g.gen) IS NOT NULL
),
hist AS (
  SELECT CAST(-1 AS BIGINT) AS _seq, 3 AS _op, t.id AS k, t.name, t.unit, t.price, t.qty, t.state,
         t.moddt, t.log_user, t.moduser, TRUE AS is_stored
  FROM {target} t WHERE t.id IN (SELECT k FROM live)
  UNION ALL SELECT * FROM live
),
ex AS (
  SELECT *, coalesce(bool_or(_op IN (0, 3)) OVER (
      PARTITION BY k ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS existed
  FROM hist
),
eff AS (
  SELECT * FROM ex WHERE _op = 3 OR (_op = 0 AND NOT existed) OR (_op IN (1, 2) AND existed)
),
anch AS (
  SELECT *, max(CASE WHEN _op IN (0, 3) THEN _seq END) OVER (PARTITION BY k) AS a_seq FROM eff
),
tail AS (
  SELECT * REPLACE (CASE WHEN _op = 0 THEN coalesce(state, 0) ELSE state END AS state)
  FROM anch WHERE _seq >= a_seq
),
agg AS (
  SELECT k,
    {payload},
    arg_max(state, _seq) FILTER (WHERE _op <> 2 AND state IS NOT NULL) AS sv,
    max(_seq) FILTER (WHERE _op <> 2 AND state IS NOT NULL) AS sp,
    max(_seq) FILTER (WHERE _op = 2) AS d2,
    coalesce(bool_or(_op IN (0, 1, 2)), FALSE) AS loc,
    coalesce(bool_or(_op IN (0, 1)), FALSE) AS logloc,
    first(moddt) FILTER (WHERE _seq = a_seq) AS a_moddt,
    first(log_user) FILTER (WHERE _seq = a_seq) AS a_log_user,
    first(moduser) FILTER (WHERE _seq = a_seq) AS a_moduser
  FROM tail GROUP BY k
),
final AS (
  SELECT k AS id, name, unit, price, qty,
    CAST(CASE WHEN sv IS NULL THEN NULL
         ELSE (CASE WHEN d2 > sp THEN sv | 1 ELSE sv END) & (CASE WHEN loc THEN ~4 ELSE ~0 END) END AS INTEGER) AS state,
    CASE WHEN loc THEN {_NOW} ELSE a_moddt END AS moddt,
    {_LOG_USER} AS log_user,
    CASE WHEN loc THEN {_AUTHOR} ELSE a_moduser END AS moduser
  FROM agg
),
outcomes AS (
  SELECT c._seq, c._op, coalesce(c.id, g.gen) AS out_id,
    CASE WHEN c.reason IS NOT NULL THEN c.reason
         WHEN c._op IN (1, 2) AND c.id IS NULL THEN 'no_match'
         WHEN c._op = 0 THEN CASE WHEN e.existed THEN 'duplicate_key' ELSE 'inserted' END
         WHEN c._op = 3 THEN CASE WHEN e.existed THEN 'replaced' ELSE 'inserted' END
         WHEN c._op = 1 THEN CASE WHEN e.existed THEN 'patched' ELSE 'no_match' END
         ELSE CASE WHEN e.existed THEN 'soft_deleted' ELSE 'no_match' END END AS outcome
  FROM cls c LEFT JOIN gen g USING (_seq) LEFT JOIN (SELECT * FROM ex WHERE NOT is_stored) e USING (_seq)
),
result AS (
  SELECT * FROM final
  UNION ALL SELECT * FROM {target} WHERE id NOT IN (SELECT k FROM live)
)
"""


GOODS_COLS = "id, name, unit, price, qty, state, moddt, log_user, moduser"

# The goods table after replaying the whole change log.
GOODS_CHANGE_REPLAY = replay_ctes() + f"SELECT {GOODS_COLS} FROM result"

# Per distinct call: the key addressed or generated, and what the replay did.
GOODS_CHANGE_OUTCOMES = replay_ctes() + "SELECT _seq, _op, out_id, outcome FROM outcomes"

# Rejected calls with all their columns and the reason.
GOODS_CHANGE_QUARANTINE = replay_ctes() + """
SELECT c.*, o.outcome AS reason
FROM calls c JOIN outcomes o USING (_seq)
WHERE o.outcome IN ('invalid_op', 'null_key', 'duplicate_key')"""

# Outbound messages for accepted local calls of op 0 to 2.
GOODS_OUTBOX = replay_ctes() + """
SELECT 'goods' AS table_name, _seq, _op, out_id FROM outcomes
WHERE _op IN (0, 1, 2) AND outcome IN ('inserted', 'patched', 'soft_deleted', 'no_match')"""

# Images, as op 3, of the keys the replay changed.
GOODS_DELTA_IMAGES = replay_ctes() + f"""
SELECT CAST(3 AS INTEGER) AS _op, l.last_seq, r.*
FROM result r JOIN (
  SELECT out_id AS id, max(_seq) AS last_seq FROM outcomes
  WHERE outcome IN ('inserted', 'patched', 'soft_deleted', 'replaced') GROUP BY out_id
) l USING (id)"""

# Per key of the result: added / changed / unchanged and newly deleted.
SNAPSHOT_DIFF = replay_ctes() + """
SELECT r.id,
  CASE WHEN g.id IS NULL THEN 'added'
       WHEN r.name IS NOT DISTINCT FROM g.name AND r.unit IS NOT DISTINCT FROM g.unit
        AND r.price IS NOT DISTINCT FROM g.price AND r.qty IS NOT DISTINCT FROM g.qty
        AND r.state IS NOT DISTINCT FROM g.state AND r.moddt IS NOT DISTINCT FROM g.moddt
        AND r.log_user IS NOT DISTINCT FROM g.log_user AND r.moduser IS NOT DISTINCT FROM g.moduser
       THEN 'unchanged' ELSE 'changed' END AS change,
  coalesce((r.state & 1) = 1, FALSE) AND NOT coalesce((g.state & 1) = 1, FALSE) AS deleted_now
FROM result r LEFT JOIN goods g USING (id)"""

# The sequence value reached after the log.
GOODS_LAST_KEY = """
SELECT CAST((SELECT coalesce(max(id), 0) FROM goods)
  + (SELECT count(DISTINCT _seq) FROM goods_changes WHERE _op = 0 AND id IS NULL) AS BIGINT) AS last_key"""

# Consecutive keys for keyless inserts in call order.
GOODS_KEY_ASSIGNMENT = """
SELECT _seq, CAST((SELECT coalesce(max(id), 0) FROM goods) + row_number() OVER (ORDER BY _seq) AS BIGINT) AS id
FROM (SELECT DISTINCT _seq FROM goods_changes WHERE _op = 0 AND id IS NULL)"""

# The whole table and its live / deleted parts.
GOODS_VIEW = f"SELECT {GOODS_COLS} FROM goods"
LIVE_GOODS = f"SELECT {GOODS_COLS} FROM goods WHERE state IS NULL OR (state & 1) = 0"
SOFT_DELETED_GOODS = "SELECT id, name, state, moddt, moduser FROM goods WHERE (state & 1) = 1"
PURGE_SOFT_DELETED = f"""
SELECT {GOODS_COLS} FROM goods
WHERE NOT coalesce((state & 1) = 1 AND moddt IS NOT NULL AND moddt < {_CUTOFF}, FALSE)"""

# Stamps each valid call writes.
CHANGE_TIME_STAMP = f"""
SELECT _seq, _op, CASE WHEN _op IN (0, 1, 2) THEN {_NOW} ELSE moddt END AS moddt
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes) WHERE _op IN (0, 1, 2, 3)"""
CHANGE_LOGIN_STAMP = f"""
SELECT _seq, _op, CASE WHEN _op IN (0, 1) AND {_IS_LOGIN} THEN {_LOGIN} ELSE log_user END AS log_user
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes) WHERE _op IN (0, 1, 3)"""
CHANGE_AUTHOR_STAMP = f"""
SELECT _seq, _op, CASE WHEN _op IN (0, 1, 2) THEN {_AUTHOR} ELSE moduser END AS moduser
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes) WHERE _op IN (0, 1, 2, 3)"""

# The state mask of each valid call alone against the stored row.
STATE_BIT_UPDATE = """
SELECT c._seq, c._op, CAST(CASE
    WHEN c._op = 0 THEN coalesce(c.state, 0) & ~4
    WHEN c._op = 1 THEN coalesce(c.state, g.state) & ~4
    WHEN c._op = 2 THEN (g.state | 1) & ~4
    ELSE c.state END AS INTEGER) AS state
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes) c LEFT JOIN goods g USING (id)
WHERE c._op IN (0, 3) OR (c._op IN (1, 2) AND g.id IS NOT NULL)"""

# Values a patch call would write, alone against the stored row.
PATCH_FALLBACK_VALUES = """
SELECT c._seq, c.id, coalesce(c.name, g.name) AS name, coalesce(c.unit, g.unit) AS unit,
  coalesce(c.price, g.price) AS price, coalesce(c.qty, g.qty) AS qty, coalesce(c.state, g.state) AS state
FROM (SELECT DISTINCT ON (_seq) * FROM goods_changes) c JOIN goods g USING (id)
WHERE c._op = 1"""

# Inserts of op 0 calls only.
GOODS_AUDITED_INSERT = replay_ctes(log="(SELECT * FROM goods_changes WHERE _op = 0)") + f"SELECT {GOODS_COLS} FROM result"
# Patches of op 1 calls only.
GOODS_PATCH = replay_ctes(log="(SELECT * FROM goods_changes WHERE _op = 1)") + f"SELECT {GOODS_COLS} FROM result"
# Soft deletes of op 2 calls only.
GOODS_SOFT_DELETE = replay_ctes(log="(SELECT * FROM goods_changes WHERE _op = 2)") + f"SELECT {GOODS_COLS} FROM result"
# Op 3 images of the inbound feed with a key.
GOODS_EXCHANGE_UPSERT = replay_ctes(
    log="(SELECT * FROM inbound_feed WHERE _op = 3 AND id IS NOT NULL)", desk_rule=False
) + f"SELECT {GOODS_COLS} FROM result"
# Every inbound row as an op 3 image.
SHOP_IMAGE_REPLICATION = replay_ctes(
    log="(SELECT * REPLACE (3 AS _op) FROM inbound_feed)", desk_rule=False
) + f"SELECT {GOODS_COLS} FROM result"
# The inbound feed applied with each row's own code.
INBOUND_FEED_RECEIVE = replay_ctes(log="inbound_feed", desk_rule=False) + f"SELECT {GOODS_COLS} FROM result"
INBOUND_QUARANTINE = replay_ctes(log="inbound_feed", desk_rule=False) + """
SELECT c.*, o.outcome AS reason
FROM calls c JOIN outcomes o USING (_seq)
WHERE o.outcome IN ('invalid_op', 'null_key', 'duplicate_key')"""
INBOUND_ACKNOWLEDGEMENTS = replay_ctes(log="inbound_feed", desk_rule=False) + """
SELECT c.shop_id, c.batch_no, o._seq, o.out_id, o.outcome
FROM calls c JOIN outcomes o USING (_seq)"""
# Users' edits: desk calls, editable columns only, ops 0-2.
DESK_EDIT_APPLY = replay_ctes(
    log="""(SELECT _seq, CASE WHEN _op = 3 THEN -1 ELSE _op END AS _op, id, name, CAST(NULL AS VARCHAR) AS unit,
       price, qty, state, CAST(NULL AS TIMESTAMP) AS moddt, CAST(NULL AS VARCHAR) AS log_user,
       CAST(NULL AS BIGINT) AS moduser, shop_id, channel, arrived
     FROM goods_changes WHERE channel = 'desk')"""
) + f"SELECT {GOODS_COLS} FROM result"

# Combined-call inserts and updates writing only their flagged columns, unstamped.
GOODS_MASKED_WRITE = """
WITH calls AS (SELECT DISTINCT ON (_seq) * FROM goods_changes),
f0 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _seq) AS rn FROM calls WHERE _op = 0 AND id IS NOT NULL)
  WHERE rn = 1 AND id NOT IN (SELECT id FROM goods)
),
base AS (
  SELECT id, name, unit, price, qty, state, moddt, log_user, moduser, CAST(-1 AS BIGINT) AS p FROM goods
  UNION ALL
  SELECT id, name, (SELECT default_value FROM column_specs WHERE table_name = 'goods' AND col_name = 'unit'),
    price, qty, state, moddt, log_user, moduser, _seq FROM f0
),
l1 AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _seq DESC) AS rn FROM calls WHERE _op = 1 AND id IS NOT NULL)
  WHERE rn = 1
)
SELECT b.id,
  CASE WHEN l._seq > b.p THEN l.name ELSE b.name END AS name, b.unit,
  CASE WHEN l._seq > b.p THEN l.price ELSE b.price END AS price,
  CASE WHEN l._seq > b.p THEN l.qty ELSE b.qty END AS qty,
  CASE WHEN l._seq > b.p THEN l.state ELSE b.state END AS state,
  CASE WHEN l._seq > b.p THEN l.moddt ELSE b.moddt END AS moddt,
  CASE WHEN l._seq > b.p THEN l.log_user ELSE b.log_user END AS log_user,
  CASE WHEN l._seq > b.p THEN l.moduser ELSE b.moduser END AS moduser
FROM base b LEFT JOIN l1 l USING (id)"""

# Both logs merged by time (inbound first on ties, then _seq) and replayed as one;
# the merged position stands in for _seq, so keyless inserts share one numbering.
_ROW = "_op, id, name, unit, price, qty, state, moddt, log_user, moduser"
_MERGED = f"""(
  SELECT row_number() OVER (ORDER BY _ts, _src, _seq) AS _seq, {_ROW}, channel FROM (
    (SELECT DISTINCT ON (_seq) 0 AS _src, _seq, {_ROW}, CAST(NULL AS VARCHAR) AS channel, sent_at AS _ts
     FROM inbound_feed)
    UNION ALL
    (SELECT DISTINCT ON (_seq) 1 AS _src, _seq, {_ROW}, channel, arrived AS _ts FROM goods_changes)))"""
EXCHANGE_CYCLE = replay_ctes(log=_MERGED) + f"SELECT {GOODS_COLS} FROM result"

# The row of each key right after every effective call: the calls from the last
# insert or image up to that call, aggregated like the final table.
GOODS_VERSION_HISTORY = replay_ctes() + f""",
va AS (
  SELECT *, max(CASE WHEN _op IN (0, 3) THEN _seq END) OVER (
      PARTITION BY k ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_anchor
  FROM eff
),
pairs AS (
  SELECT v._seq AS vseq, v.v_anchor,
    t.* REPLACE (CASE WHEN t._op = 0 THEN coalesce(t.state, 0) ELSE t.state END AS state)
  FROM va v JOIN eff t ON t.k = v.k AND t._seq <= v._seq AND t._seq >= v.v_anchor
  WHERE NOT v.is_stored
),
vagg AS (
  SELECT vseq, k,
    {", ".join(f"arg_max({c}, _seq) FILTER (WHERE _op <> 2 AND {c} IS NOT NULL) AS {c}" for c in PAYLOAD)},
    arg_max(state, _seq) FILTER (WHERE _op <> 2 AND state IS NOT NULL) AS sv,
    max(_seq) FILTER (WHERE _op <> 2 AND state IS NOT NULL) AS sp,
    max(_seq) FILTER (WHERE _op = 2) AS d2,
    coalesce(bool_or(_op IN (0, 1, 2)), FALSE) AS loc,
    coalesce(bool_or(_op IN (0, 1)), FALSE) AS logloc,
    first(moddt) FILTER (WHERE _seq = v_anchor) AS a_moddt,
    first(log_user) FILTER (WHERE _seq = v_anchor) AS a_log_user,
    first(moduser) FILTER (WHERE _seq = v_anchor) AS a_moduser
  FROM pairs GROUP BY vseq, k
)
SELECT vseq AS _seq, k AS id, name, unit, price, qty,
  CAST(CASE WHEN sv IS NULL THEN NULL
       ELSE (CASE WHEN d2 > sp THEN sv | 1 ELSE sv END) & (CASE WHEN loc THEN ~4 ELSE ~0 END) END AS INTEGER) AS state,
  CASE WHEN loc THEN {_NOW} ELSE a_moddt END AS moddt,
  {_LOG_USER} AS log_user,
  CASE WHEN loc THEN {_AUTHOR} ELSE a_moduser END AS moduser
FROM vagg"""

# Key values of goods that are NULL or repeated.
GOODS_KEY_VIOLATIONS = """
SELECT id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem, count(*) AS rows
FROM goods GROUP BY id HAVING id IS NULL OR count(*) > 1"""
