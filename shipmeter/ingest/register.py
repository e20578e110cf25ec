"""A registry of saved search pages, so import cost scales with the date range, not archive size.

Each archive unit, usually a file, is indexed once, the first time an import encounters it. The
registry stores the merge dates of its nodes, which may differ from the requested dates, and the
outcome of each request. Later imports read the unit only if it has merges in their range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions.instants import parse_instant, utc_date
from shipmeter.ingest import screening
from shipmeter.ingest.quarantine import Quarantine
from shipmeter.operators.joins import SparseLookup
from shipmeter.operators.nested import with_column_evaluated_once
from shipmeter.operators.versions import union_all
from shipmeter.periods import Period
from shipmeter.session import checkpoint
from shipmeter.sources.archives import UNIT, Archive
from shipmeter.sources.pages import is_valid, parse_search_pages
from shipmeter.sources.tables import PartitionedTable, Table

COUNTS = ("valid_pages", "invalid_pages", "unusable_nodes")
_REQUEST_COLUMNS = ("search_id", "after_cursor", "merged_from", "merged_to")
_RESPONSE_COLUMNS = (*_REQUEST_COLUMNS, "pageInfo")

# A period that predates every merge, so scanning it reads only the new units.
_EMPTY_PERIOD = Period.of("1970-01-02", "1970-01-02")


@dataclass(frozen=True)
class ArchiveScan:
    """The result of scanning an archive for one period.

    `entries` are validated and include every node merged on the period's dates, plus all invalid
    entries from units flagged `is_new`. `units` has the `COUNTS` for every unit, and `requests` has
    them for at least every request of each search that overlaps the period. `news` holds the rows
    that are not yet in the registry.
    """

    entries: DataFrame
    units: DataFrame
    requests: DataFrame
    news: DataFrame


class PageRegister(PartitionedTable):
    """The `<target>_pages` table, partitioned by `level`: a row per unit and per request in a unit.

    This is only an optimization: the data an import loads depends solely on its input archive.
    """

    def __init__(self, target: Table) -> None:
        super().__init__(target.spark, f"{target.name}_pages", "level")
        self._quarantine = Quarantine(target)

    def survey(self, archive: Archive, period: Period) -> ArchiveScan:
        """Scan the units that are new or have merges on the dates of `period`, parsing each once."""
        if not self.exists():
            return _scan_pages(
                archive.read_all().withColumn("is_new", F.lit(True)), period
            )
        is_new = F.col("level").isNull()
        all_units = checkpoint(
            archive.units().join(self.read_partitions(["unit"]), UNIT, "left")
        )
        units_to_read = all_units.filter(
            is_new | F.exists("merge_days", lambda day: _is_in_period(day, period))
        )
        scan = _scan_pages(
            archive.read(units_to_read.withColumn("is_new", is_new)), period
        )
        known_units = all_units.filter(~is_new)
        requests = union_all(
            scan.requests, self._requests(known_units, scan.requests, period)
        )
        return ArchiveScan(
            scan.entries, union_all(scan.units, known_units), requests, scan.news
        )

    def enter(self, scan: ArchiveScan) -> None:
        """Quarantine invalid entries from the new units, then register those units.

        Quarantined rows are keyed by the registry version, so a retry overwrites them.
        """
        new_entries = scan.entries.filter("is_new")
        if not new_entries.isEmpty():
            version = self.version()
            load_id = f"after-{version.number if version else 0}"
            self._quarantine.record(new_entries.filter(~is_valid()), load_id)
            self.append(scan.news, change_id=load_id)

    def overview(self, archive: Archive, period: Period) -> tuple[DataFrame, DataFrame]:
        """Register new units, then return all units and the requests of the period's searches.

        Registered units are not read again. A request has one row per distinct `pageInfo` received.
        """
        all_units = checkpoint(archive.units())
        scan = self.survey(archive, _EMPTY_PERIOD)
        self.enter(scan)
        if not self.exists():
            return all_units.join(scan.units, UNIT), scan.requests
        units = checkpoint(all_units.join(self.read_partitions(["unit"]), UNIT))
        return units, self._requests(units, scan.requests.limit(0), period)

    def inventory(self, archive: Archive) -> DataFrame:
        """Register new units, then return a summary row for each unit in the archive listing.

        Each row has the `COUNTS`, the first and last merge date, and the number of distinct merge
        dates of the unit's pull requests. A unit is read again only if one of its dates is reloaded.
        """
        all_units = archive.units()
        scan = self.survey(archive, _EMPTY_PERIOD)
        self.enter(scan)
        known_units = self.read_partitions(["unit"]) if self.exists() else scan.units
        summary = all_units.join(known_units, UNIT, "left").select(
            *all_units.drop(UNIT).columns,
            *COUNTS,
            F.array_min("merge_days").alias("first_merge_day"),
            F.array_max("merge_days").alias("last_merge_day"),
            F.array_size("merge_days").cast("long").alias("merge_day_count"),
        )
        return summary.fillna(0, [*COUNTS, "merge_day_count"])

    def _requests(
        self, known_units: DataFrame, new_requests: DataFrame, period: Period
    ) -> DataFrame:
        """Return the registered requests of the period's searches without shuffling any others."""
        stored = union_all(self.read_partitions(["request"]), new_requests.limit(0))
        overlapping = stored.unionByName(new_requests).filter(
            period.overlaps(*_REQUEST_COLUMNS[2:])
        )
        searches = SparseLookup(
            checkpoint(overlapping.select("search_id").distinct()), ["search_id"]
        )
        return checkpoint(
            searches.join(stored).join(known_units.select(UNIT), UNIT, "left_semi")
        )


def _scan_pages(pages: DataFrame, period: Period) -> ArchiveScan:
    """Parse and validate pages, and aggregate registry rows for the new units.

    Outside `period`, only the first node per page and merge date is kept, to record that date.
    """
    days = F.transform(
        "nodes",
        lambda node: F.when(
            node.id.isNotNull(), utc_date(parse_instant(node.mergedAt))
        ),
    )
    parsed = with_column_evaluated_once(parse_search_pages(pages), "days", days)
    validated = screening.screen_parsed_pages(
        parsed, UNIT, "is_new", *_RESPONSE_COLUMNS, "days"
    )
    day = F.get("days", "position")
    is_first_of_day = F.array_position("days", day) == F.col("position") + 1
    filtered = validated.filter(
        day.isNull() | is_first_of_day | _is_in_period(day, period)
    )
    entries = checkpoint(filtered.withColumn("day", day).drop("days"))

    new_rows = (
        entries.filter("is_new")
        .groupingSets([[UNIT], [UNIT, *_RESPONSE_COLUMNS]], UNIT, *_RESPONSE_COLUMNS)
        .agg(
            F.count_if(screening.is_first_entry_of_valid_page()).alias("valid_pages"),
            F.count_if(~screening.is_node() & ~is_valid()).alias("invalid_pages"),
            F.count_if(screening.is_node() & ~is_valid()).alias("unusable_nodes"),
            F.collect_set("day").alias("merge_days"),
            F.when(F.grouping("search_id") == 1, "unit")
            .otherwise("request")
            .alias("level"),
        )
    )
    return ArchiveScan(
        entries,
        new_rows.filter("level = 'unit'"),
        new_rows.filter("level = 'request'"),
        new_rows,
    )


def _is_in_period(day: Column, period: Period) -> Column:
    return day.between(period.start.date(), period.end.date())
