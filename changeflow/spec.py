"""Table descriptions and the audit context of a batch.

A table description says, per column, whether it is part of the key and which
kinds of call may read or write it.  The flag letters are:

    K  key                  S  returned by select
    I  written by insert     U  overwritten by update
    N  written by the combined insert
    P  overwritten by the combined update

A non-key column is editable by a user only when it carries both N and P.
Domains switch behaviour: ``DUSERNAME`` marks a login column and ``DGUID_NN``
a UUID key.  Everything here is plain driver-side metadata; building a spec
starts no Spark job except the one that reads the description table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Domain names with a built-in meaning.
LOGIN_DOMAIN = "DUSERNAME"
UUID_DOMAIN = "DGUID_NN"
# Column names that receive the login when their domain is LOGIN_DOMAIN.
LOGIN_COLUMN_NAMES = ("log_user", "auser")


@dataclass(frozen=True)
class ColumnSpec:
    """One column of a table description: name, position, declared type, domain, flags and default."""
    name: str
    pos: int
    sql_type: str = ""
    domain: str | None = None
    flags: str = ""
    default: str | None = None

    def has(self, flag: str) -> bool:
        return flag in (self.flags or "")


@dataclass(frozen=True)
class TableSpec:
    """One table's description plus the names of its audit columns."""

    name: str
    columns: tuple[ColumnSpec, ...]
    state_col: str = "state"
    moddt_col: str = "moddt"
    author_col: str = "moduser"
    deleted_bit: int = 0
    synced_bit: int = 2
    #: Columns that take the login; None leaves it to the column domains.
    login_columns: tuple[str, ...] | None = None

    # ---- column sets -------------------------------------------------
    def _names(self, pred) -> list[str]:
        return [c.name for c in sorted(self.columns, key=lambda c: c.pos) if pred(c)]

    @property
    def all_cols(self) -> list[str]:
        return self._names(lambda c: True)

    @property
    def key_cols(self) -> list[str]:
        return self._names(lambda c: c.has("K"))

    @property
    def select_cols(self) -> list[str]:
        return self._names(lambda c: c.has("S"))

    @property
    def insert_cols(self) -> list[str]:
        return self._names(lambda c: c.has("I"))

    @property
    def update_cols(self) -> list[str]:
        return self._names(lambda c: c.has("U") and not c.has("K"))

    @property
    def combined_insert_cols(self) -> list[str]:
        """Key plus the N columns: what a combined-call insert writes."""
        return self._names(lambda c: c.has("K") or c.has("N"))

    @property
    def combined_update_cols(self) -> list[str]:
        """Non-key P columns: what a combined-call update overwrites."""
        return self._names(lambda c: c.has("P") and not c.has("K"))

    @property
    def editable_cols(self) -> list[str]:
        """Non-key columns a user may edit (both N and P)."""
        return self._names(lambda c: c.has("N") and c.has("P") and not c.has("K"))

    def column(self, name: str) -> ColumnSpec | None:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        return None

    def has_column(self, name: str) -> bool:
        return self.column(name) is not None

    @property
    def login_cols(self) -> list[str]:
        if self.login_columns is not None:
            named = {n.lower() for n in self.login_columns}
            return self._names(lambda c: c.name.lower() in named)
        return self._names(
            lambda c: c.name.lower() in LOGIN_COLUMN_NAMES and c.domain == LOGIN_DOMAIN
        )

    @property
    def has_author(self) -> bool:
        return self.has_column(self.author_col)

    @property
    def audit_cols(self) -> list[str]:
        """Columns the audited calls stamp: time, login and author."""
        cols = [self.moddt_col] + self.login_cols
        if self.has_author:
            cols.append(self.author_col)
        return [c for c in cols if self.has_column(c)]

    @property
    def payload_cols(self) -> list[str]:
        skip = set(self.key_cols) | {self.state_col} | set(self.audit_cols)
        return [c for c in self.all_cols if c not in skip]

    @property
    def key_kind(self) -> str | None:
        keys = [c for c in self.columns if c.has("K")]
        if len(keys) != 1:
            return None
        return "uuid" if keys[0].domain == UUID_DOMAIN else "sequence"

    def default_of(self, name: str) -> str | None:
        c = self.column(name)
        return None if c is None else c.default

    # ---- usability checks -------------------------------------------
    def require_select(self) -> None:
        if not self.select_cols:
            raise ValueError(f"table {self.name}: no column is flagged for select")

    def require_insert(self) -> None:
        if not self.insert_cols:
            raise ValueError(f"table {self.name}: no column is flagged for insert")

    def require_key(self) -> None:
        if not self.key_cols:
            raise ValueError(f"table {self.name}: no primary key")

    def require_update(self) -> None:
        self.require_key()
        if not self.update_cols:
            raise ValueError(f"table {self.name}: no column is flagged for update")

    def require_audited(self) -> None:
        self.require_key()
        if len(self.key_cols) != 1:
            raise ValueError(
                f"table {self.name}: audited calls need exactly one key column, "
                f"found {len(self.key_cols)}"
            )
        for needed in (self.state_col, self.moddt_col):
            if not self.has_column(needed):
                raise ValueError(f"table {self.name}: audited calls need column {needed}")

    @property
    def key(self) -> str:
        self.require_key()
        if len(self.key_cols) != 1:
            raise ValueError(f"table {self.name}: expected one key column")
        return self.key_cols[0]


@dataclass(frozen=True)
class AuditContext:
    """Clock, login and version author, fixed once per batch so reruns repeat."""

    now: _dt.datetime = field(default_factory=lambda: _dt.datetime(2025, 1, 1))
    login: str = "clerk"
    author: int | None = 7


def load_spec(column_specs: DataFrame, table_name: str, **overrides) -> TableSpec:
    """Build one table's spec from a column description table.

    The description table holds one row per column (``table_name``, ``col_pos``,
    ``col_name``, ``col_type``, ``domain_name``, ``flags``, ``default_value``).
    Only that table's rows are brought to the driver: a handful of metadata rows.
    Audit columns are found whatever the case of their names.
    """
    rows = (
        column_specs.filter(F.col("table_name") == table_name)
        .dropDuplicates(["table_name", "col_pos"])
        .orderBy("col_pos")
        .collect()
    )
    if not rows:
        raise ValueError(f"no description for table {table_name}")
    cols = tuple(
        ColumnSpec(
            name=r["col_name"],
            pos=int(r["col_pos"]),
            sql_type=r["col_type"] or "",
            domain=r["domain_name"],
            flags=r["flags"] or "",
            default=r["default_value"],
        )
        for r in rows
    )
    return TableSpec(name=table_name, columns=cols, **(_audit_names(cols) | overrides))


def _audit_names(cols: tuple[ColumnSpec, ...]) -> dict[str, str]:
    """The audit columns' names as the description writes them."""
    written = {c.name.lower(): c.name for c in cols}
    defaults = {"state_col": "state", "moddt_col": "moddt", "author_col": "moduser"}
    return {field: written[name] for field, name in defaults.items() if name in written}


def spec_from_flags(name: str, cols: list[tuple], **overrides) -> TableSpec:
    """Build a spec from ``(name, flags[, domain[, default]])`` tuples, in order.

    Audit columns are found whatever the case of their names.
    """
    out = []
    for i, c in enumerate(cols):
        c = tuple(c) + (None,) * (4 - len(c))
        out.append(ColumnSpec(name=c[0], pos=i, flags=c[1] or "", domain=c[2], default=c[3]))
    return TableSpec(name=name, columns=tuple(out), **(_audit_names(tuple(out)) | overrides))
