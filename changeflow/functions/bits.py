"""Bit-mask rules for the state column, as JVM-side column expressions.

Bits are numbered from 0 (value 1).  A NULL mask stays NULL.  Results are cast
back to the input column's type, because a bitwise operation with an integer
literal widens SMALLINT to INT.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType


def set_bit(value: Column, position: int, on: bool | Column = True, dtype: DataType | None = None) -> Column:
    """Return ``value`` with bit ``position`` turned on or off; NULL in, NULL out.

    ``on`` may be a boolean column, in which case the bit is set where it is true
    and left alone where it is false.
    """
    dtype = dtype or IntegerType()
    mask = 1 << position
    v = value.cast("long")
    if isinstance(on, bool):
        out = v.bitwiseOR(F.lit(mask)) if on else v.bitwiseAND(F.lit(~mask))
    else:
        out = F.when(on, v.bitwiseOR(F.lit(mask))).otherwise(v)
    return out.cast(dtype)


def clear_bit_when(value: Column, position: int, cond: Column, dtype: DataType | None = None) -> Column:
    """Clear bit ``position`` where ``cond`` holds; leave the mask alone elsewhere."""
    dtype = dtype or IntegerType()
    v = value.cast("long")
    return F.when(cond, v.bitwiseAND(F.lit(~(1 << position)))).otherwise(v).cast(dtype)


def has_bit(value: Column, position: int) -> Column:
    """True when bit ``position`` is set; NULL for a NULL mask."""
    return value.cast("long").bitwiseAND(F.lit(1 << position)) != 0
