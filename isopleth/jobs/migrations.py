"""Migrate tables and ledgers written by earlier loader versions. Every step is idempotent.

A ``source_uri`` column in the ledger marks the migration to per-region paths as pending, so it is re-keyed last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from isopleth.datasets import LEDGER_COLUMNS, Dataset
from isopleth.functions import quoted
from isopleth.functions.objects import db_path, lead_month
from isopleth.sources.warehouse import Update, Warehouse

# Ledgers keyed by source URI date from when this was the only region.
LEGACY_REGION = "us48"


def prepare_tables(warehouse: Warehouse, dataset: Dataset) -> None:
    """Create a dataset's table and ledger, or add missing columns to an existing table. No rows are written.

    If the table was dropped, its ledger is stale and is reset. This must happen before the table is recreated;
    otherwise a failure between the two steps would leave a stale ledger that looks valid.
    """
    if not warehouse.exists(dataset.table) and warehouse.exists(dataset.ledger):
        warehouse.drop_tables([dataset.ledger])
    warehouse.ensure_table(dataset.table, dataset.layout)
    if not warehouse.exists(dataset.ledger):
        warehouse.ensure_table(dataset.ledger, LEDGER_COLUMNS)


def pending_updates(warehouse: Warehouse, dataset: Dataset) -> list[Update]:
    """Return the backfill updates for legacy rows. A load applies them as it writes, then re-keys the ledger."""
    updates = (
        [_lineage_update()] if ledger_key(warehouse, dataset) == "source_uri" else []
    )
    lead_column = dataset.stored_names.get("fcmonth")
    return (
        [*updates, _lead_month_update(lead_column)]
        if dataset.monthly and lead_column
        else updates
    )


def migrate(warehouse: Warehouse, dataset: Dataset) -> None:
    """Apply all ``pending_updates`` in a single write, without loading new data."""
    warehouse.merge(dataset.table, updates=pending_updates(warehouse, dataset))
    rekey_ledger(warehouse, dataset)


def migrate_lineage(warehouse: Warehouse, dataset: Dataset) -> None:
    """Backfill ``region`` and ``db_path`` on legacy rows, then re-key the ledger from source URI to per-region path."""
    if ledger_key(warehouse, dataset) == "source_uri":
        warehouse.merge(dataset.table, updates=[_lineage_update()])
        rekey_ledger(warehouse, dataset)


def backfill_lead_months(warehouse: Warehouse, table: str) -> None:
    """Backfill null ``fcmonth`` values from ``source_uri``, falling back to ``db_path``."""
    warehouse.merge(table, updates=[_lead_month_update("fcmonth")])


def ledger_key(warehouse: Warehouse, dataset: Dataset) -> str:
    """Return the name of the key column of a dataset's ledger."""
    return (
        "source_uri" if "source_uri" in warehouse.columns(dataset.ledger) else "db_path"
    )


def current_ledger(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read a dataset's ledger keyed by ``db_path``, converting from the legacy schema if needed."""
    ledger = warehouse.read(dataset.ledger)
    if "source_uri" not in ledger.columns:
        return ledger
    return ledger.select(
        db_path("source_uri", lit(LEGACY_REGION)).alias("db_path"), "checksum"
    )


def rekey_ledger(warehouse: Warehouse, dataset: Dataset) -> None:
    """Rewrite a legacy ledger with ``db_path`` as its key. The table's ``db_path`` must already be backfilled."""
    if ledger_key(warehouse, dataset) == "source_uri":
        warehouse.replace(dataset.ledger, current_ledger(warehouse, dataset))


def _lineage_update() -> Update:
    assignments = {
        "region": LEGACY_REGION,
        "db_path": db_path("source_uri", lit(LEGACY_REGION)),
    }
    return Update(assignments, expr("source_uri IS NOT NULL AND db_path IS NULL"))


def _lead_month_update(column: str) -> Update:
    parsed_month = coalesce(lead_month("source_uri"), lead_month("db_path"))
    return Update(
        {column: parsed_month}, col(quoted(column)).isNull() & parsed_month.isNotNull()
    )
