"""Quarantine pages and nodes that cannot be loaded, so they can be inspected later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.sources.pages import is_valid
from shipmeter.sources.tables import PartitionedTable, Table


class Quarantine(PartitionedTable):
    """The `<target>_quarantine` table, partitioned by `load`.

    Each row has the `page_id`, the node's `position` (null if the whole page is invalid), a
    `status` with the rejection reason, and the `body` of the page or node.
    """

    def __init__(self, target: Table) -> None:
        super().__init__(target.spark, f"{target.name}_quarantine", "load")

    def record(self, invalid_entries: DataFrame, load: str) -> None:
        """Write invalid entries to the `load` partition, overwriting any earlier attempt."""
        rows = invalid_entries.select(
            "page_id", "position", "status", "body", F.lit(load).alias("load")
        )
        self.replace_partitions(rows, [load])

    def record_invalid_pages(self, parsed_pages: DataFrame, load: str) -> None:
        """Quarantine the parsed pages that are not valid responses."""
        invalid_pages = parsed_pages.filter(~is_valid())
        self.record(invalid_pages.withColumn("position", F.lit(None).cast("int")), load)
