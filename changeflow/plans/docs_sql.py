"""Reference SQL (DuckDB dialect) for the doc_register jobs.

Keys arrive as text; :func:`key_bin` parses them the way the jobs do, and
``_GEN_KEY`` is the same repeatable UUID the jobs generate for keyless inserts:
SHA-256 of ``namespace:_seq``, cut to 16 bytes, with version nibble 8 and the
RFC variant bits.  The replay walks each key's history with windows, as in
:mod:`changeflow.plans.goods_sql`.
"""

from .params import NOW

_NOW = f"TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}'"
_UUID = r"^(?:\{([0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})\}|([0-9a-f]{32}|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}))$"


def _norm(col: str) -> str:
    return rf"lower(regexp_replace({col}, '^\s+|\s+$', '', 'g'))"


def key_bin(col: str) -> str:
    """16 bytes spelled by the key text in ``col``, or NULL."""
    n = _norm(col)
    inner = f"coalesce(nullif(regexp_extract({n}, '{_UUID}', 1), ''), nullif(regexp_extract({n}, '{_UUID}', 2), ''))"
    return f"CASE WHEN regexp_full_match({n}, '{_UUID}') THEN unhex(replace({inner}, '-', '')) END"


def key_valid(col: str) -> str:
    """True when the key text in ``col`` spells 16 bytes in an accepted form."""
    return f"regexp_full_match({_norm(col)}, '{_UUID}')"


_NS = "(SELECT key_namespace FROM shops WHERE is_central ORDER BY shop_id LIMIT 1)"
_H = f"lower(substr(sha256({_NS} || ':' || CAST(_seq AS VARCHAR)), 1, 32))"
_GEN_KEY = (
    f"unhex(substr({_H}, 1, 12) || '8' || substr({_H}, 14, 3) || "
    f"substr('89ab', CAST(('0x' || substr({_H}, 17, 1)) AS INTEGER) % 4 + 1, 1) || substr({_H}, 18, 15))"
)


def replay_ctes() -> str:
    """CTEs of the doc replay: calls, cls, gen, live, ex, final, outcomes, result."""
    payload = ",\n    ".join(
        f"arg_max({c}, _seq) FILTER (WHERE _op <> 2 AND {c} IS NOT NULL) AS {c}" for c in ("doc_no", "title", "shop_id")
    )
    return f"""
WITH calls AS (SELECT DISTINCT ON (_seq) * FROM doc_changes),
cls AS (
  SELECT *, {key_bin('doc_key')} AS kb,
    CASE WHEN _op IS NULL OR _op NOT IN (0, 1, 2, 3) THEN 'invalid_op'
         WHEN doc_key IS NOT NULL AND NOT {key_valid('doc_key')} THEN 'invalid_key'
         WHEN _op = 3 AND doc_key IS NULL THEN 'null_key' END AS reason
  FROM calls
),
gen AS (SELECT _seq, {_GEN_KEY} AS gen FROM cls WHERE reason IS NULL AND _op = 0 AND doc_key IS NULL),
live AS (
  SELECT c._seq, c._op, coalesce(c.kb, g.gen) AS k, c.doc_no, c.title, c.shop_id, c.state, c.moddt, FALSE AS is_stored
  FROM cls c LEFT JOIN gen g USING (_seq)
  WHERE c.reason IS NULL AND coalesce(c.kb, g.gen) IS NOT NULL
),
hist AS (
  SELECT CAST(-1 AS BIGINT) AS _seq, 3 AS _op, t.doc_key AS k, t.doc_no, t.title, t.shop_id, t.state, t.moddt,
         TRUE AS is_stored
  FROM doc_register t WHERE t.doc_key IN (SELECT k FROM live)
  UNION ALL SELECT * FROM live
),
ex AS (
  SELECT *, coalesce(bool_or(_op IN (0, 3)) OVER (
      PARTITION BY k ORDER BY _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS existed
  FROM hist
),
eff AS (SELECT * FROM ex WHERE _op = 3 OR (_op = 0 AND NOT existed) OR (_op IN (1, 2) AND existed)),
anch AS (SELECT *, max(CASE WHEN _op IN (0, 3) THEN _seq END) OVER (PARTITION BY k) AS a_seq FROM eff),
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
    first(moddt) FILTER (WHERE _seq = a_seq) AS a_moddt
  FROM tail GROUP BY k
),
final AS (
  SELECT k AS doc_key, doc_no, title, shop_id,
    CAST(CASE WHEN sv IS NULL THEN NULL
         ELSE (CASE WHEN d2 > sp THEN sv | 1 ELSE sv END) & (CASE WHEN loc THEN ~4 ELSE ~0 END) END AS SMALLINT) AS state,
    CASE WHEN loc THEN {_NOW} ELSE a_moddt END AS moddt
  FROM agg
),
outcomes AS (
  SELECT c._seq, c._op, coalesce(c.kb, g.gen) AS out_key,
    CASE WHEN c.reason IS NOT NULL THEN c.reason
         WHEN c._op IN (1, 2) AND c.doc_key IS NULL THEN 'no_match'
         WHEN c._op = 0 THEN CASE WHEN e.existed THEN 'duplicate_key' ELSE 'inserted' END
         WHEN c._op = 3 THEN CASE WHEN e.existed THEN 'replaced' ELSE 'inserted' END
         WHEN c._op = 1 THEN CASE WHEN e.existed THEN 'patched' ELSE 'no_match' END
         ELSE CASE WHEN e.existed THEN 'soft_deleted' ELSE 'no_match' END END AS outcome
  FROM cls c LEFT JOIN gen g USING (_seq) LEFT JOIN (SELECT * FROM ex WHERE NOT is_stored) e USING (_seq)
),
result AS (
  SELECT * FROM final
  UNION ALL SELECT * FROM doc_register WHERE doc_key NOT IN (SELECT k FROM live)
)
"""


DOC_COLS = "doc_key, doc_no, title, shop_id, state, moddt"

# The register after replaying the whole doc log.
DOC_CHANGE_REPLAY = replay_ctes() + f"SELECT {DOC_COLS} FROM result"

# Per distinct call: the key addressed or generated and the outcome.
DOC_CHANGE_OUTCOMES = replay_ctes() + "SELECT _seq, _op, out_key, outcome FROM outcomes"

# Rejected calls with their original columns and the reason.
DOC_CHANGE_QUARANTINE = replay_ctes() + """
SELECT c.*, o.outcome AS reason FROM calls c JOIN outcomes o USING (_seq)
WHERE o.outcome IN ('invalid_op', 'invalid_key', 'null_key', 'duplicate_key')"""

# Outbound messages for accepted local calls.
DOC_OUTBOX = replay_ctes() + """
SELECT 'doc_register' AS table_name, _seq, _op, out_key FROM outcomes
WHERE _op IN (0, 1, 2) AND outcome IN ('inserted', 'patched', 'soft_deleted', 'no_match')"""

# Repeatable keys for keyless inserts.
DOC_KEY_ASSIGNMENT = f"""
SELECT _seq, {_GEN_KEY} AS doc_key
FROM (SELECT DISTINCT ON (_seq) * FROM doc_changes) WHERE _op = 0 AND doc_key IS NULL"""

# Key text beside its bytes.
DOC_KEY_TO_BINARY = f"""
SELECT _seq, doc_key, {key_bin('doc_key')} AS key_bin FROM (SELECT DISTINCT ON (_seq) * FROM doc_changes)"""

# The register with canonical key text.
DOC_KEY_TO_TEXT = """
SELECT doc_key,
  upper(substr(hex(doc_key), 1, 8) || '-' || substr(hex(doc_key), 9, 4) || '-' || substr(hex(doc_key), 13, 4)
        || '-' || substr(hex(doc_key), 17, 4) || '-' || substr(hex(doc_key), 21, 12)) AS key_text,
  doc_no, title, shop_id, state, moddt
FROM doc_register"""
