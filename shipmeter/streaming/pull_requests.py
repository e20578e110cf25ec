"""Streaming ingestion of search pages into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shipmeter.ingest.quarantine import Quarantine
from shipmeter.ingest.screening import (
    FETCH_ORDER,
    is_usable,
    get_latest_versions,
    screen_pages,
)
from shipmeter.session import checkpoint
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.key_index import FILE_ROWS
from shipmeter.sources.pages import is_valid
from shipmeter.sources.tables import internal_column_name
from shipmeter.streaming.batches import run_available

_ORIGIN = {name: internal_column_name(name) for name in FETCH_ORDER}


def stream_pull_requests(
    pages_df: DataFrame,
    table: FactTable,
    checkpoint_folder: str,
    file_rows: int = FILE_ROWS,
) -> None:
    """Upsert a stream of search pages into `table` by id, and quarantine invalid records.

    Each row's fetch time and position are stored in internal columns, so a late-arriving page
    cannot overwrite a more recently fetched version. Imported rows have no fetch metadata, so any
    streamed version overwrites them. `file_rows` sets the rows per file in the id index.
    """
    quarantine = Quarantine(table)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.record(batch_df.filter(~is_valid()), f"batch-{batch_id}")
        updates_df = get_latest_versions(
            batch_df.filter(is_usable())
        ).withColumnsRenamed(_ORIGIN)
        table.upsert_latest(checkpoint(updates_df), list(_ORIGIN.values()), file_rows)

    run_available(screen_pages(pages_df), upsert_batch, table, checkpoint_folder)
