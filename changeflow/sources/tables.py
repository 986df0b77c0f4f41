"""Declared schemas of the exchange tables and schema-checked readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_GOODS_ROW = (
    "id BIGINT, name STRING, unit STRING, price DECIMAL(12,2), qty INT, state INT, "
    "moddt TIMESTAMP_NTZ, log_user STRING, moduser BIGINT"
)
_GOODS_PAYLOAD = (
    "name STRING, unit STRING, price DECIMAL(12,2), qty INT, state INT, "
    "moddt TIMESTAMP_NTZ, log_user STRING, moduser BIGINT"
)

_PARTNER = (
    "TITLE STRING, CITY STRING, CREDIT_LIMIT DECIMAL(12,2), STATE INT, MODDT TIMESTAMP_NTZ, "
    "AUSER STRING, MODUSER BIGINT"
)

# Declared schema of each table, in file column order.
DECLARED = {
    "shops": "shop_id BIGINT, shop_code STRING, shop_name STRING, city STRING, opened_on DATE, "
    "is_central BOOLEAN, key_namespace STRING, closed BOOLEAN",
    "column_specs": "table_name STRING, col_pos INT, col_name STRING, col_type STRING, "
    "domain_name STRING, flags STRING, default_value STRING",
    "goods": _GOODS_ROW,
    "goods_changes": f"_seq BIGINT, _op INT, id BIGINT, {_GOODS_PAYLOAD}, shop_id BIGINT, "
    "channel STRING, arrived TIMESTAMP_NTZ",
    "inbound_feed": f"_seq BIGINT, shop_id BIGINT, batch_no BIGINT, _op INT, id BIGINT, {_GOODS_PAYLOAD}, "
    "sent_at TIMESTAMP_NTZ",
    "stock": "shop_id BIGINT, good_id BIGINT, qty INT, note STRING",
    "stock_ops": "_seq BIGINT, action STRING, shop_id BIGINT, good_id BIGINT, qty INT, note STRING, "
    "logged_at TIMESTAMP_NTZ",
    "doc_register": "doc_key BINARY, doc_no STRING, title STRING, shop_id BIGINT, state SMALLINT, "
    "moddt TIMESTAMP_NTZ",
    "doc_changes": "_seq BIGINT, _op INT, doc_key STRING, doc_no STRING, title STRING, shop_id BIGINT, "
    "state SMALLINT, moddt TIMESTAMP_NTZ, arrived TIMESTAMP_NTZ",
    "goods_copy": f"line_no BIGINT, {_GOODS_ROW}",
    "partners": f"ID BIGINT, {_PARTNER}",
    "partner_changes": f"_seq BIGINT, _op INT, ID BIGINT, {_PARTNER}, arrived TIMESTAMP_NTZ",
}


def declared_schema(name: str) -> StructType:
    """The declared schema of table ``name``."""
    return StructType.fromDDL(DECLARED[name])


def table_path(base: str, name: str) -> str:
    """Where table ``name`` of the set in ``base`` is stored."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _same(actual: StructType, declared: StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return sorted(a, key=str) == sorted(d, key=str)


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Refuse files whose columns or types differ from the declared schema.

    Footers of all files are merged, so one mismatching file fails the read
    before any row is processed.
    """
    actual = spark.read.option("mergeSchema", "true").parquet(path).schema
    if not _same(actual, declared):
        raise ValueError(
            f"{path}: schema {actual.simpleString()} does not match the declared "
            f"{declared.simpleString()}"
        )


def read_table(spark: SparkSession, base: str, name: str, *, check: bool = False) -> DataFrame:
    """Read one table of the set in ``base`` with its declared schema."""
    path = table_path(base, name)
    if name not in DECLARED:
        return spark.read.parquet(path)
    schema = declared_schema(name)
    if check:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_path(spark: SparkSession, path: str, name: str, *, check: bool = True) -> DataFrame:
    """Read files of a known table from any folder, with its declared schema."""
    schema = declared_schema(name)
    if check:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
