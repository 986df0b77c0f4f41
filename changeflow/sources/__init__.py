"""Table readers with declared schemas, and snapshot / feed writers."""

from .snapshots import (
    Snapshot,
    append_batch,
    current_snapshot,
    new_run_dir,
    publish_snapshot,
    read_meta,
    refuse_same_path,
    work_root,
    write_snapshot,
    write_table,
)
from .tables import DECLARED, check_schema, declared_schema, read_path, read_table, table_path

__all__ = [
    "DECLARED",
    "Snapshot",
    "append_batch",
    "check_schema",
    "current_snapshot",
    "declared_schema",
    "new_run_dir",
    "publish_snapshot",
    "read_meta",
    "read_path",
    "read_table",
    "refuse_same_path",
    "table_path",
    "work_root",
    "write_snapshot",
    "write_table",
]
