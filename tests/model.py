"""Row-at-a-time models of the replays, used only to check the set-based jobs.

Each model applies the calls one by one, in order, to a dictionary, exactly as
the single-call rules say; the jobs must leave the same table and report the
same outcome for every call.
"""

from __future__ import annotations

PAYLOAD = ("NAME", "QTY")
DELETED, SYNCED = 1, 4


def _clear_synced(v):
    return None if v is None else v & ~SYNCED


def audited_model(stored, calls, ctx, last_key, allowed=(0, 1, 2, 3)):
    """Replay audited calls (dicts with _seq, _op, ID, NAME, QTY, STATE, MODDT, LOG_USER, MODUSER).

    Returns (table by key, {_seq: (key, outcome)}, last_key).  Calls sharing a
    ``_seq`` are copies and count once.
    """
    table = {r["ID"]: dict(r) for r in stored}
    out = {}
    seen = set()
    for c in sorted(calls, key=lambda c: c["_seq"]):
        if c["_seq"] in seen:
            continue
        seen.add(c["_seq"])
        op, k = c["_op"], c["ID"]
        if op is None or op not in allowed:
            out[c["_seq"]] = (k, "invalid_op")
            continue
        if op == 3 and k is None:
            out[c["_seq"]] = (k, "null_key")
            continue
        if op == 0:
            if k is None:
                last_key += 1
                k = last_key
            if k in table:
                out[c["_seq"]] = (k, "duplicate_key")
                continue
            row = {"ID": k, **{p: c[p] for p in PAYLOAD}}
            row["STATE"] = _clear_synced(0 if c["STATE"] is None else c["STATE"])
            row.update(MODDT=ctx.now, LOG_USER=ctx.login, MODUSER=ctx.author)
            table[k] = row
            out[c["_seq"]] = (k, "inserted")
        elif op == 3:
            out[c["_seq"]] = (k, "replaced" if k in table else "inserted")
            table[k] = {f: c[f] for f in ("ID", *PAYLOAD, "STATE", "MODDT", "LOG_USER", "MODUSER")}
        elif k is None or k not in table:
            out[c["_seq"]] = (k, "no_match")
        elif op == 1:
            row = table[k]
            for p in (*PAYLOAD, "STATE"):
                if c[p] is not None:
                    row[p] = c[p]
            row["STATE"] = _clear_synced(row["STATE"])
            row.update(MODDT=ctx.now, LOG_USER=ctx.login, MODUSER=ctx.author)
            out[c["_seq"]] = (k, "patched")
        else:
            row = table[k]
            s = row["STATE"]
            row["STATE"] = None if s is None else (s | DELETED) & ~SYNCED
            row.update(MODDT=ctx.now, MODUSER=ctx.author)
            out[c["_seq"]] = (k, "soft_deleted")
    return table, out, last_key


def plain_model(stored, calls, default_note="none"):
    """Replay plain insert/update/delete calls on rows keyed by (S, G) that may repeat.

    Returns (list of rows, {_seq: outcome}).
    """
    rows = [dict(r) for r in stored]
    out = {}
    seen = set()
    for c in sorted(calls, key=lambda c: c["_seq"]):
        if c["_seq"] in seen:
            continue
        seen.add(c["_seq"])
        act = None if c["action"] is None else c["action"].strip().lower()
        key = (c["S"], c["G"])
        if act not in ("insert", "update", "delete"):
            out[c["_seq"]] = "invalid_action"
            continue
        if None in key:
            out[c["_seq"]] = "null_key" if act == "insert" else "no_match"
            continue
        hits = [r for r in rows if (r["S"], r["G"]) == key]
        if act == "insert":
            if hits:
                out[c["_seq"]] = "duplicate_key"
            else:
                rows.append({"S": key[0], "G": key[1], "Q": c["Q"], "NOTE": default_note})
                out[c["_seq"]] = "inserted"
        elif act == "update":
            for r in hits:
                r["Q"] = c["Q"]
            out[c["_seq"]] = "updated" if hits else "no_match"
        else:
            rows = [r for r in rows if (r["S"], r["G"]) != key]
            out[c["_seq"]] = "deleted" if hits else "no_match"
    return rows, out
