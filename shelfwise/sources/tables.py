"""Declared schemas of the replenishment inputs and a loader for a folder of them.

Every input is read with its declared schema, never inferred. Keys (codes,
barcodes, labels) are strings from the start, so a barcode never becomes a
floating-point number and a missing key stays null.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import settings

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "sale_records": _schema(
        ("line_id", _L), ("sale_date", T.DateType()), ("warehouse", _S), ("code", _S),
        ("sku", _S), ("quantity", _D), ("cogs", _MONEY), ("loaded_at", T.TimestampType()),
    ),
    "stock_lines": _schema(
        ("row_pos", _L), ("export_id", _L), ("warehouse", _S), ("code", _S), ("sku", _S),
        ("product_name", _S), ("category", _S), ("type", _S), ("cogs", _MONEY),
        ("quantity", _D),
    ),
    "stock_history": _schema(
        ("year", _I), ("month", _I), ("warehouse", _S), ("sku", _S), ("cogs", _MONEY),
    ),
    "evaluation_scores": _schema(
        ("code", _S), ("abc", _S), ("xyz", _S), ("dsi", _D), ("doh", _D), ("margin", _D),
    ),
    "pack_sizes": _schema(("code", _S), ("box_qty", _D)),
    "reserve_lines": _schema(
        ("sku", _S), ("code", _S), ("system_balance", _D), ("balance", _D),
        ("in_transit", _D), ("reserved", _D),
    ),
    "delisted_codes": _schema(("code", _S)),
    "order_requests": _schema(
        ("request_id", _L), ("branch_id", _S), ("code", _S), ("requested_qty", _D),
        ("entered_at", T.TimestampType()),
    ),
    "locations": _schema(
        ("warehouse", _S), ("branch_id", _S), ("member_pos", _I), ("kind", _S),
    ),
    "category_keep": _schema(("category", _S)),
    "capacity_rules": _schema(("rule_pos", _I), ("pattern", _S), ("min_value", _MONEY)),
}

# Configuration tables and the row bound checked before they are broadcast.
_CONFIG_BOUNDS = {
    "locations": settings.MAX_LOCATIONS,
    "category_keep": settings.MAX_CATEGORIES,
    "capacity_rules": settings.MAX_CAPACITY_RULES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in ``base_dir``: ``name.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class ConfigTooLarge(ValueError):
    """A configuration table is larger than the bound that makes it broadcastable."""


class Inputs:
    """Lazy accessors for the input tables of one folder.

    Configuration tables (locations, categories, capacity rules) are counted
    once on first use; a table over its bound raises, because the plan
    broadcasts them and derives per-branch tables from them.
    """

    def __init__(self, spark: SparkSession, base_dir: str, sales_before: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.sales_before = sales_before

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def _config(self, name: str) -> DataFrame:
        df = self._read(name)
        bound = _CONFIG_BOUNDS[name]
        n = df.count()
        if n > bound:
            raise ConfigTooLarge(f"{name} has {n} rows, more than the bound {bound}")
        return df

    @cached_property
    def sale_records(self) -> DataFrame:
        sales = self._read("sale_records")
        if self.sales_before is None:
            return sales
        return sales.where(F.col("loaded_at") < F.to_timestamp(F.lit(self.sales_before)))

    @cached_property
    def stock_lines(self) -> DataFrame:
        return self._read("stock_lines")

    @cached_property
    def stock_history(self) -> DataFrame:
        return self._read("stock_history")

    @cached_property
    def evaluation_scores(self) -> DataFrame:
        return self._read("evaluation_scores")

    @cached_property
    def pack_sizes(self) -> DataFrame:
        return self._read("pack_sizes")

    @cached_property
    def reserve_lines(self) -> DataFrame:
        return self._read("reserve_lines")

    @cached_property
    def delisted_codes(self) -> DataFrame:
        return self._read("delisted_codes")

    @cached_property
    def order_requests(self) -> DataFrame:
        return self._read("order_requests")

    @cached_property
    def locations(self) -> DataFrame:
        return self._config("locations")

    @cached_property
    def category_keep(self) -> DataFrame:
        return self._config("category_keep")

    @cached_property
    def capacity_rules(self) -> DataFrame:
        return self._config("capacity_rules")
