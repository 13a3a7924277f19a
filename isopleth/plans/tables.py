"""Queries that read, modify and migrate warehouse tables."""

from contextlib import suppress
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from isopleth.datasets import FORECAST_COLUMNS, HOURLY, SEASONAL
from isopleth.functions import quoted
from isopleth.functions.readings import finite_or_null
from isopleth.jobs.migrations import backfill_lead_months, migrate_lineage
from isopleth.jobs.retention import expire_cycles
from isopleth.operators.selection import CYCLE_KEY, MEMBER_COLUMN
from isopleth.plans.inputs import build_warehouse
from isopleth.session import run_concurrently
from isopleth.sources.frames import from_local, to_local
from isopleth.sources.tables import read_table
from isopleth.sources.warehouse import UnknownTableError


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the US rows of the seasonal table with a parameterised SQL query."""
    warehouse = build_warehouse(spark, data_dir, SEASONAL.table)
    return warehouse.query(f"SELECT * FROM {SEASONAL.table} WHERE region = ?", ["us48"])


def sql_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use SQL to convert hourly °C rows to kelvin and archive old and seasonal rows, then return all stored rows."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table, SEASONAL.table)
    seasonal_columns = ", ".join(map(quoted, warehouse.columns(SEASONAL.table)))
    cutoff_params = {"cutoff": 20260301}
    warehouse.query(
        f"UPDATE {HOURLY.table} SET value = value + ?, units = ? WHERE units = ?",
        [273.15, "K", "°C"],
    )
    warehouse.query(
        f"CREATE TABLE archive AS SELECT * FROM {HOURLY.table} WHERE datadate < :cutoff",
        cutoff_params,
    )
    warehouse.query(
        f"DELETE FROM {HOURLY.table} WHERE datadate < :cutoff", cutoff_params
    )
    warehouse.query(
        f"INSERT INTO archive ({seasonal_columns}) SELECT {seasonal_columns} FROM {SEASONAL.table}"
    )
    warehouse.query(f"DROP TABLE {SEASONAL.table}")
    table_dfs = (
        warehouse.read(name).withColumn("table_name", lit(name))
        for name in warehouse.tables()
    )
    return reduce(DataFrame.unionByName, table_dfs).select(
        "table_name", *FORECAST_COLUMNS
    )


def units_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null units with a MERGE where the source object has one distinct unit, and return the hourly table."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    warehouse.query(f"""MERGE INTO {HOURLY.table} stored USING (
            SELECT db_path, min(units) AS units FROM {HOURLY.table} GROUP BY db_path
            HAVING min({HOURLY.table}.units) = max({HOURLY.table}.units)
        ) agreed ON stored.db_path = agreed.db_path AND stored.units IS NULL
        WHEN MATCHED THEN UPDATE SET units = agreed.units""")
    return warehouse.read(HOURLY.table)


def ledger_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete orphaned ledger entries with a MERGE so their objects get reloaded, and return the hourly ledger."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table, HOURLY.ledger)
    warehouse.query(
        f"""MERGE INTO {HOURLY.ledger} entry USING (SELECT DISTINCT db_path FROM {HOURLY.table}) stored
        ON entry.db_path = stored.db_path WHEN NOT MATCHED BY SOURCE THEN DELETE"""
    )
    return warehouse.read(HOURLY.ledger)


def compacted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly table by run date and source object to keep reloads cheap, and return it."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    warehouse.compact(HOURLY.table)
    return warehouse.read(HOURLY.table)


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing columns to the seasonal table without rewriting any files, and return it."""
    warehouse = build_warehouse(spark, data_dir, SEASONAL.table)
    warehouse.ensure_table(SEASONAL.table, FORECAST_COLUMNS)
    return warehouse.read(SEASONAL.table).select(*FORECAST_COLUMNS)


def lineage_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the seasonal table to per-region paths and return its rows with their checksums from the new ledger."""
    warehouse = build_warehouse(spark, data_dir, SEASONAL.table, SEASONAL.ledger)
    migrate_lineage(warehouse, SEASONAL)
    forecasts = warehouse.read(SEASONAL.table)
    ledger = warehouse.read(SEASONAL.ledger)
    return forecasts.join(ledger, "db_path", "left").selectExpr(
        *forecasts.columns, "checksum AS ledger_checksum"
    )


def fcmonth_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing lead months from the lineage paths and return the seasonal table."""
    warehouse = build_warehouse(spark, data_dir, SEASONAL.table)
    backfill_lead_months(warehouse, SEASONAL.table)
    return warehouse.read(SEASONAL.table)


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete Europe's cycles from before March 2026 and return the hourly table."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    warehouse.delete_where(
        HOURLY.table, "region = ? AND datadate < ?", ["europe", 20260301]
    )
    return warehouse.read(HOURLY.table)


def cycle_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire rows from cycles before 15 March 2026 whose valid times a newer cycle covers, and return the hourly table."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    expire_cycles(warehouse, HOURLY.table, before=20260315)
    return warehouse.read(HOURLY.table)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the standard region and unit on rows labelled ``US48`` or ``conus``, and return the hourly table."""
    warehouse = build_warehouse(spark, data_dir, HOURLY.table)
    warehouse.update_where(
        HOURLY.table,
        {"region": "us48", "units": "K"},
        "region IN (?, ?)",
        ["US48", "conus"],
    )
    return warehouse.read(HOURLY.table)


def list_drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining tables and their sizes after one rejected and one successful drop request."""
    warehouse = build_warehouse(spark, data_dir)
    table_names = (HOURLY.table, HOURLY.ledger, SEASONAL.table, SEASONAL.ledger)
    run_concurrently(
        spark,
        *(
            partial(warehouse.replace, name, read_table(spark, data_dir, name))
            for name in table_names
        ),
    )
    view_name = f"cycles_{uuid4().hex}"
    warehouse.read(HOURLY.table).select(*CYCLE_KEY).distinct().createTempView(view_name)
    try:
        with suppress(UnknownTableError):
            warehouse.drop_tables([HOURLY.ledger, "no_such_table"])
        warehouse.drop_tables([SEASONAL.table, SEASONAL.table])
        return warehouse.listing()
    finally:
        spark.catalog.dropTempView(view_name)


def frame_interchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by region, cycle and member, then round-trip the result through pandas unchanged."""
    grouped = read_table(spark, data_dir, HOURLY.table).groupBy(
        "region", *CYCLE_KEY, MEMBER_COLUMN
    )
    summary = grouped.agg(
        count("*").alias("row_count"), F.max(finite_or_null("value")).alias("max_value")
    )
    return from_local(to_local(summary, "pandas"), spark)
