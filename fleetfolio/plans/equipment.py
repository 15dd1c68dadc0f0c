"""Equipment pipeline: build the asset and maintenance views from report files and four operational feeds."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from fleetfolio.operators.fleet.views import FleetViews
from fleetfolio.plans.documents import CERTIFICATE_JOB, DocumentJob
from fleetfolio.session import run_concurrently
from fleetfolio.sources.files import FileSource
from fleetfolio.sources.warehouse import Warehouse
from fleetfolio.streaming.ingest import ingest_feeds


def refresh_equipment(
    warehouse: Warehouse,
    reports: FileSource,
    feeds: Mapping[str, str],
    as_of: date,
    job: DocumentJob = CERTIFICATE_JOB,
) -> dict[str, DataFrame]:
    """Process all available input, then stop. Return all output tables by name.

    ``feeds`` maps each operational feed to its Parquet directory. Only new files are ingested and
    parsed. The views are fully rebuilt because their statuses depend on ``as_of``.
    """
    ingested = run_concurrently(
        warehouse.spark,
        {
            "documents": partial(job.append_new, warehouse, reports),
            "feeds": partial(ingest_feeds, warehouse, feeds),
        },
    )
    tables = {
        name: table.read() for name, table in ingested["feeds"].items()
    } | ingested["documents"]
    parsed_reports = tables[job.readable_table]
    views = FleetViews(tables.__getitem__, parsed_reports, as_of)
    tables |= warehouse.replace_all(
        job.derived_tables(parsed_reports) | {"asset_view": views.asset_view()}
    )
    return tables | warehouse.replace_all(
        {"maintenance_view": views.maintenance_view(tables["asset_view"])}
    )


def load_fleet_views(
    warehouse: Warehouse, as_of: date, job: DocumentJob = CERTIFICATE_JOB
) -> FleetViews:
    """Load the metric models' source views from the tables written by ``refresh_equipment``."""
    return FleetViews(warehouse.read, warehouse.read(job.catalog_table), as_of)
