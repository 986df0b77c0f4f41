"""Reference SQL (DuckDB dialect) for the partners jobs: the goods replay with the columns in their roles."""

from .goods_sql import replay_ctes

_ROLES = (
    "ID AS id, TITLE AS name, CITY AS unit, CREDIT_LIMIT AS price, CAST(NULL AS INTEGER) AS qty, "
    "STATE AS state, MODDT AS moddt, AUSER AS log_user, MODUSER AS moduser"
)

# The partners table after its change calls.
PARTNER_RECEIVE = replay_ctes(
    log=f"(SELECT _seq, _op, {_ROLES} FROM partner_changes)", desk_rule=False, target=f"(SELECT {_ROLES} FROM partners)"
) + """
SELECT id AS "ID", name AS "TITLE", unit AS "CITY", price AS "CREDIT_LIMIT", state AS "STATE", moddt AS "MODDT",
  log_user AS "AUSER", moduser AS "MODUSER" FROM result"""
