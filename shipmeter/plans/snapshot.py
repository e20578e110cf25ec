"""A read-only snapshot of source tables, and a sandbox where jobs write without modifying it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter import schemas
from shipmeter.functions.instants import utc_date
from shipmeter.operators.pull_requests import filter_merged_between
from shipmeter.operators.teams import get_shown_owners, teams_repositories_relation
from shipmeter.periods import Period
from shipmeter.session import new_shared_path, qualified_path
from shipmeter.sources import ndjson, pages
from shipmeter.sources.archives import PageFiles
from shipmeter.sources.catalog import define_view
from shipmeter.sources.fact_table import FactTable, Grain
from shipmeter.sources.listings import Listings
from shipmeter.sources.tables import Table, create_database
from shipmeter.streaming.batches import stream_parquet_files

# Schemas of the snapshot tables. Each table is stored as `<name>.parquet`.
TABLES: dict[str, StructType] = {
    "pull_requests": schemas.PULL_REQUESTS,
    "pull_requests_reindex": schemas.PULL_REQUESTS,
    "teams": schemas.TEAMS,
    "teams_to_show": schemas.TEAMS_TO_SHOW,
    "import_runs": schemas.IMPORT_RUNS,
    "pr_search_pages": schemas.SEARCH_PAGES,
    "team_pages": schemas.TEAM_PAGES,
    "pr_load_lines": schemas.LOAD_LINES,
    "incidents": schemas.INCIDENTS,
}

# Pass `catalog:<database>` instead of a folder to read the tables from that database.
CATALOG_PREFIX = "catalog:"

# JSON compresses so well that a file Spark considers small can take one core minutes to parse.
# Repartition these tables by key when Spark would read them with fewer tasks than cores.
_JSON_TABLE_KEYS = {
    "pr_search_pages": ["page_id"],
    "pr_load_lines": ["file_id", "line_no"],
}

# Months are assigned to streaming deliveries round-robin so that most rows arrive late.
_NUM_DELIVERIES = 3
_TIME_COLUMNS = {
    "pull_requests": "mergedAt",
    "pr_search_pages": "fetched_at",
    "incidents": "opened_at",
}


class Snapshot:
    """Read-only access to the tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._database = (
            self.folder[len(CATALOG_PREFIX) :]
            if self.folder.startswith(CATALOG_PREFIX)
            else None
        )

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if self._database:
            df = Table(self.spark, f"{self._database}.{name}").read().to(TABLES[name])
        else:
            df = self.spark.read.schema(TABLES[name]).parquet(self.path(name))
        parallelism = self.spark.sparkContext.defaultParallelism
        if name in _JSON_TABLE_KEYS and df.rdd.getNumPartitions() < parallelism:
            return df.repartition(parallelism, *_JSON_TABLE_KEYS[name])
        return df

    @cached_property
    def pull_requests(self) -> DataFrame:
        """The pull request fact table."""
        return self.read("pull_requests")

    def merges_in(self, period: Period) -> DataFrame:
        """Return pull requests merged in `period`, with partition pruning for catalog tables."""
        if not self._database:
            return filter_merged_between(self.pull_requests, period)
        fact_table = FactTable(self.spark, f"{self._database}.pull_requests")
        return fact_table.between(period).to(schemas.PULL_REQUESTS)

    @cached_property
    def relation(self) -> DataFrame:
        """The team-repository bridge used by the marts, including duplicates."""
        return teams_repositories_relation(
            self.read("teams"), self.read("teams_to_show")
        )

    @cached_property
    def owners(self) -> DataFrame:
        """The distinct (team, repository) pairs for teams in `teams_to_show`."""
        return get_shown_owners(self.read("teams"), self.read("teams_to_show"))

    @cached_property
    def listings(self) -> Listings:
        """The archived team listings."""
        return Listings(self.read("team_pages"))


class Sandbox(Snapshot):
    """A snapshot with its own scratch database and directory, both under the shared folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.home = new_shared_path(spark, "sandbox")
        self.database = self.home.rpartition("/")[2].replace("-", "_")
        self.stream_checkpoint = f"{self.home}/stream_checkpoint"
        create_database(spark, self.database, f"{self.home}/tables")

    def name(self, table_name: str) -> str:
        """Return the qualified name of a sandbox table."""
        return f"{self.database}.{table_name}"

    def table(self, name: str, df: DataFrame | None = None) -> Table:
        """Return a sandbox table handle, writing the table only if `df` is given."""
        table = Table(self.spark, self.name(name))
        if df is not None:
            table.replace(df)
        return table

    def fact_table(
        self, grain: Grain, name: str = "pull_requests", copied: bool = True
    ) -> FactTable:
        """Return a fact table handle, creating the table from the snapshot only if `copied`."""
        table = FactTable(self.spark, self.name(name), grain)
        if copied:
            df = self.read(name)
            table.replace(df, spread=len(table.partitions_of(df)))
        return table

    def attach(self, *names: str) -> None:
        """Register snapshot tables in the sandbox database for jobs that only read them."""
        for name in names:
            if self._database:
                define_view(
                    self.spark,
                    self.name(name),
                    f"SELECT * FROM {self._database}.{name}",
                )
            else:
                location = qualified_path(self.spark, self.path(name))
                self.spark.catalog.createTable(
                    self.name(name), location, "parquet", TABLES[name]
                )

    def page_files(self, name: str) -> DataFrame:
        """Write a table of pages as JSON files in the fetcher's format and read them back."""
        folder = f"{self.home}/{name}"
        pages.write_page_files(self.read(name), folder)
        return pages.read_page_files(self.spark, folder, TABLES[name])

    def growing_archive(self, cutoffs: Iterable[datetime]) -> Iterator[PageFiles]:
        """For each cutoff, yield a file archive of all search pages fetched before it."""
        pending_df = self.read("pr_search_pages")
        folder = f"{self.home}/archive"
        for cutoff in cutoffs:
            is_due = F.col("fetched_at") < F.lit(cutoff)
            pages.write_page_files(
                pending_df.filter(is_due).repartitionByRange("fetched_at"), folder
            )
            pending_df = pending_df.filter(~is_due)
            yield PageFiles(self.spark, folder)

    def load_files(self) -> DataFrame:
        """Write the load lines as NDJSON files and read them back."""
        folder = f"{self.home}/load_files"
        ndjson.write_load_files(self.read("pr_load_lines"), folder)
        return ndjson.read_load_files(self.spark, folder)

    def deliveries(self, name: str, batch_bytes: int) -> Iterator[DataFrame]:
        """Write a table to a landing directory in batches, yielding a stream over it after each."""
        df = self.read(name)
        landing_dir = f"{self.home}/arriving_{name}"
        month_bucket = (
            F.coalesce(F.month(utc_date(_TIME_COLUMNS[name])), F.lit(0))
            % _NUM_DELIVERIES
        )
        for batch_index in range(_NUM_DELIVERIES):
            batch_df = df.filter(month_bucket == batch_index)
            if name == "pr_search_pages":
                pages.write_page_files(batch_df, landing_dir)
                yield pages.stream_page_files(
                    self.spark, landing_dir, TABLES[name], batch_bytes
                )
            else:
                batch_df.write.mode("append").parquet(landing_dir)
                yield stream_parquet_files(
                    self.spark, landing_dir, TABLES[name], batch_bytes
                )
