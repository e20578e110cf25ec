"""Load teams and their repositories from saved listings."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.ingest.quarantine import Quarantine
from shipmeter.sources.listings import Listings
from shipmeter.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TeamImportReport:
    """The timestamp of the loaded listing, if any, and summary rows for the failed listings."""

    loaded: datetime | None
    failed_listings: DataFrame


def import_teams(pages: DataFrame, table: Table) -> TeamImportReport:
    """Overwrite `table` with the latest valid listing, or leave it unchanged if there is none."""
    listings = Listings(pages)
    failed_listings = listings.summary().filter(F.col("invalid_pages") > 0)
    if failure_count := failed_listings.count():
        log.warning(
            "%d team listings failed; see %s_quarantine", failure_count, table.name
        )
    latest = listings.latest_good()
    load_id = f"{latest:%Y%m%dT%H%M%S}" if latest else "none"
    Quarantine(table).record_invalid_pages(listings.pages, load_id)
    if latest:
        table.replace(listings.teams_at(latest))
    return TeamImportReport(latest, failed_listings)
