"""Loading the exchange tables and their descriptions for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..spec import TableSpec, load_spec


def table(spark: SparkSession, base: str, name: str, *, check: bool = False) -> DataFrame:
    """Table ``name`` of the set in ``base``, read with its declared schema (checked when ``check``)."""
    return read_table(spark, base, name, check=check)


def spec(spark: SparkSession, base: str, name: str) -> TableSpec:
    """The description of ``name`` from the set's ``column_specs`` table."""
    return load_spec(read_table(spark, base, "column_specs"), name)


def central_namespace(spark: SparkSession, base: str) -> str:
    """Key namespace of the central site, for repeatable UUID keys."""
    row = table(spark, base, "shops").filter(F.col("is_central")).orderBy("shop_id").select("key_namespace").first()
    if row is None:
        raise ValueError("no central site in shops")
    return row[0]


def distinct_calls(df: DataFrame, call_cols=("_seq",)) -> DataFrame:
    """One row per call: repeated deliveries of a call are identical rows.

    Because copies are identical, filtering before or after this gives the same
    rows; filter first, so that the filter reaches the Parquet scan and only
    matching rows are shuffled on the call key.
    """
    return df.dropDuplicates(list(call_cols))
