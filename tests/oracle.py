"""Run reference SQL in DuckDB over the table set and compare with Spark rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "shops column_specs goods goods_changes inbound_feed stock stock_ops doc_register doc_changes "
    "goods_copy partners partner_changes "
    "customer orders lineitem events conversations nation region part supplier"
).split()


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v).hex())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if v is None:
        return ("", "")
    if isinstance(v, bool):
        return ("B", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_df, base: str, sql: str, limit: int = 5) -> str | None:
    """None when the multisets of rows agree, else a short description."""
    cols, drows = duck_rows(base, sql)
    srows = [tuple(r) for r in spark_df.collect()]
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a, b = normalise(srows), normalise(drows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:limit]
    only_d = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; spark only {only_s}; sql only {only_d}"
