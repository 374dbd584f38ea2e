"""Register all warehouse tables in the catalog and list superseded folders for cleanup."""

from skyledger.audits import coverage, deployment, rules
from skyledger.layers import bronze, landing, silver
from skyledger.plans import batches, publishing, rollback, steps, tree_runs
from skyledger.sources.folders import Folder
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import monitors

_AUXILIARY_TABLES = (
    landing.store,
    landing.quarantine,
    bronze.quarantine,
    silver.quarantine,
    steps.run_log,
    batches.load_log,
    batches.stored_silver,
    batches.merge_quarantine,
    rollback.withdrawn_rows,
    tree_runs.load_tallies,
    tree_runs.city_outcomes,
    deployment.stored_dictionary,
    coverage.stored_sketches,
    rules.stored_report,
    monitors.hourly_counts,
    monitors.load_sessions,
    monitors.announcements,
)


def register_all(warehouse: Warehouse) -> list[Table]:
    """Register the silver view and every table in the session catalog."""
    silver.published(warehouse)
    return [
        warehouse.bronze,
        warehouse.gold,
        *(get_table(warehouse) for get_table in _AUXILIARY_TABLES),
    ]


def list_superseded_folders(warehouse: Warehouse) -> list[Folder]:
    """List the folders whose files are no longer visible to new readers.

    The files can be deleted once running queries have finished. The folders themselves must be
    kept, because their names record which batches have been applied.
    """
    versions_folder = publishing.export_versions_folder(
        publishing.report_folder(warehouse)
    )
    superseded_exports = [
        versions_folder / version for version in versions_folder.names()
    ]
    return superseded_exports + [
        folder for table in register_all(warehouse) for folder in table.superseded()
    ]
