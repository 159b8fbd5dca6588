"""Partition layout of the full-refresh tables in the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.schema import FACT, SALE_MONTH, SILVER
from tillhouse.sources.warehouse import Warehouse

# The sale date column of each table that has one row per sale.
SALE_DATE_COLUMNS = {SILVER: "transaction_date", FACT: "date_key"}


def store_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Atomically replace all `tables` and return them with their original columns.

    Silver and the fact table are partitioned by `sale_month`. Records are loaded roughly in time
    order, so each task writes to only a few partitions and no shuffle is needed.
    """
    partitioned_tables = {
        name: df.withColumn(
            SALE_MONTH,
            F.expr(month_start(f"try_cast({SALE_DATE_COLUMNS[name]} AS date)")),
        )
        for name, df in tables.items()
        if SALE_DATE_COLUMNS.get(name) in df.columns
    }
    stored = warehouse.replace_all({**tables, **partitioned_tables}, SALE_MONTH)
    return {name: df.drop(SALE_MONTH) for name, df in stored.items()}


def read_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a warehouse table and drop its partition column."""
    return warehouse.read(name).drop(SALE_MONTH)
