"""Default run parameters of the jobs.

The audit context is fixed once per batch so that a rerun gives the same rows.
Jobs take these as keyword arguments; the defaults below are what the
registered queries use.
"""

import datetime as _dt

from ..spec import AuditContext

# Clock, login and version author written by local calls.
NOW = _dt.datetime(2025, 1, 1, 0, 0, 0)
LOGIN = "clerk"
AUTHOR = 7
# Soft-deleted rows last changed before this time are purged.
CUTOFF = _dt.datetime(2024, 7, 1, 0, 0, 0)


def context(now=None, login=None, author=None) -> AuditContext:
    """The audit context of a batch, with the defaults above for what is not given."""
    return AuditContext(
        now=NOW if now is None else now,
        login=LOGIN if login is None else login,
        author=AUTHOR if author is None else author,
    )
