"""UUID keys as 16-byte binary values and as text.

Text is accepted after removing surrounding white space, one pair of enclosing
braces and letter case, when it is 32 hex digits, either plain or hyphenated
8-4-4-4-12.  Anything else parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted spellings of a UUID, after trimming and lower-casing.
_HEX32 = "[0-9a-f]{32}"
_HYPHENATED = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID_TEXT = f"^(?:\\{{({_HEX32}|{_HYPHENATED})\\}}|({_HEX32}|{_HYPHENATED}))$"


def _normalised(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def uuid_text_is_valid(text: Column) -> Column:
    """True for parseable text, false for malformed text, NULL for NULL."""
    return _normalised(text).rlike(_UUID_TEXT)


def uuid_text_to_binary(text: Column) -> Column:
    """The 16 bytes written in the text, in written order, or NULL."""
    t = _normalised(text)
    inner = F.coalesce(
        F.nullif(F.regexp_extract(t, _UUID_TEXT, 1), F.lit("")),
        F.nullif(F.regexp_extract(t, _UUID_TEXT, 2), F.lit("")),
    )
    return F.when(t.rlike(_UUID_TEXT), F.unhex(F.regexp_replace(inner, "-", "")))


def uuid_binary_to_text(key: Column) -> Column:
    """Canonical upper-case 8-4-4-4-12 text of a 16-byte key."""
    h = F.hex(key)
    return F.when(
        F.length(key) == 16,
        F.concat_ws(
            "-",
            F.substring(h, 1, 8),
            F.substring(h, 9, 4),
            F.substring(h, 13, 4),
            F.substring(h, 17, 4),
            F.substring(h, 21, 12),
        ),
    )


def uuid_from_name(namespace: str | Column, name: Column) -> Column:
    """A repeatable 16-byte key for ``name`` within ``namespace``.

    SHA-256 over ``namespace:name``, cut to 16 bytes, with the version nibble set
    to 8 and the variant bits to 10 (a custom UUID in the sense of RFC 9562).
    The same namespace and name give the same key on any run and partitioning.
    """
    ns = F.lit(namespace) if isinstance(namespace, str) else namespace
    h = F.lower(F.substring(F.sha2(F.concat_ws(":", ns, name.cast("string")), 256), 1, 32))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.unhex(
        F.concat(
            F.substring(h, 1, 12),
            F.lit("8"),
            F.substring(h, 14, 3),
            variant,
            F.substring(h, 18, 15),
        )
    )


def convert_uuid_columns(df, cols, to: str):
    """Convert a frame's UUID columns between 16-byte binary and text.

    ``to="binary"`` parses each text column in place (malformed text becomes
    NULL) and keeps the raw text beside it as ``<col>_text``; ``to="text"``
    adds ``<col>_text`` with the canonical upper-case form and keeps the bytes.
    """
    if to not in ("binary", "text"):
        raise ValueError("to must be 'binary' or 'text'")
    out = []
    for c in df.columns:
        if c not in cols:
            out.append(F.col(c))
        elif to == "binary":
            out += [uuid_text_to_binary(F.col(c)).alias(c), F.col(c).alias(f"{c}_text")]
        else:
            out += [F.col(c), uuid_binary_to_text(F.col(c)).alias(f"{c}_text")]
    return df.select(*out)
