"""Reading the raw tables and turning them into clean inputs."""

from prodtrack.sources.tables import read_table, read_inputs
from prodtrack.sources.products import ingest_products, master_duplicate_codes
from prodtrack.sources.schedules import ingest_schedules, schedule_files_matching
from prodtrack.sources.actuals import load_actuals, actuals_key_conflicts

__all__ = [
    "read_table", "read_inputs", "ingest_products", "master_duplicate_codes",
    "ingest_schedules", "schedule_files_matching", "load_actuals", "actuals_key_conflicts",
]
