"""Helpers that turn an ordering of calls into sortable and bucketable columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


#: Rows in a piece of an ordered log.
PIECE_ROWS = 1 << 17


def position(order: Sequence[str]) -> Column:
    """One orderable column for a call's place in the log: the column or a struct."""
    if len(order) == 1:
        return F.col(order[0])
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])


def cut_in_order(rows: DataFrame, order: Sequence[str], stage, size: int = PIECE_ROWS) -> DataFrame:
    """``rows`` staged with ``_chunk``, the number of a piece of their order.

    The number never decreases along ``order``, and a piece holds about ``size`` rows
    however unevenly they are spread over time, so no key has more than that in one
    piece.  Rows that tie on all of ``order`` share a piece.  Range boundaries are
    sampled anew each time a plan runs, hence ``stage`` must write the rows down.
    """
    pieces = max(1, -(-rows.count() // size))
    return stage(rows.repartitionByRange(pieces, *order).withColumn("_chunk", F.spark_partition_id()))


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp without time zone.

    Built from the date and time-of-day fields, which a zone-free timestamp
    holds as written, so no session or machine time zone (and no daylight
    saving shift) enters the value.
    """
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def as_long(df: DataFrame, name: str) -> Column:
    """A monotone 64-bit value of an ordering column, for bucketing.

    Timestamps without time zone become microseconds since 1970 independently of
    the session time zone, so bucket order always follows time order.
    """
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, TimestampNTZType):
        return ntz_micros(c)
    if isinstance(dt, TimestampType):
        return F.unix_micros(c)
    if isinstance(dt, DateType):
        return F.unix_date(c).cast("long")
    return c.cast("long")
