"""Archives of search pages that support incremental reads.

A unit is the smallest item that can be read independently: a file, a delivery (batch of files), or
a page in a table. Units are immutable, and `units` lists them without reading any response bodies.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.operators.joins import SparseLookup, lookup_join
from shipmeter.schemas import SEARCH_PAGES
from shipmeter.session import (
    get_modification_time,
    list_folders,
    qualified_path,
    shuffle_partitions,
    write_file,
)
from shipmeter.sources.catalog import quoted
from shipmeter.sources.pages import (
    Folders,
    read_bare_responses,
    read_page_files,
    write_page_files,
)

log = logging.getLogger(__name__)

UNIT = "unit"
DELIVERY = "delivery"

# Empty marker file that the fetcher, like a Spark job, writes once a directory is complete.
_SUCCESS_MARKER = "_SUCCESS"

_SCHEME_AND_HOST = r"^[^/]*(//[^/]*)?"


class PageFiles:
    """An archive of all page files under `folder`. With `bare`, files contain only raw responses.

    Files are identified by path, size and modification time, so a rewritten file counts as new.
    """

    def __init__(self, spark: SparkSession, folder: str, bare: bool = False) -> None:
        self.spark = spark
        self._folder = folder
        self._bare = bare

    def units(self) -> DataFrame:
        """Return each file's `unit` ID, using only file metadata."""
        files_df = self.spark.read.load(
            self._folder, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(_file_fingerprint()).coalesce(
            shuffle_partitions(self.spark)
        )

    def read_all(self) -> DataFrame:
        """Read all pages with their `unit` IDs."""
        return _read_pages(self.spark, self._folder, self._bare).select(
            "*", _file_fingerprint()
        )

    def read(self, units_df: DataFrame) -> DataFrame:
        """Read the pages of the given units with their `is_new` flags, opening no other files.

        Spark prunes files only for literal predicates, so the units are collected to the driver,
        which already holds the full file listing.
        """
        unit_rows = units_df.select(UNIT, "is_new").collect()
        is_new = _is_in_units(unit for unit, is_new in unit_rows if is_new)
        pages_df = self.read_all().filter(_is_in_units(unit for unit, _ in unit_rows))
        return pages_df.withColumn("is_new", is_new)


class PageDeliveries:
    """An archive of page files with one subdirectory of `folder` per fetcher delivery.

    Use this when there are too many files to list nightly: it lists the delivery directories, then
    only the files of those an import needs. A delivery is complete once it has a `_SUCCESS` marker,
    and counts as new if the marker is rewritten. Files outside a delivery are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, bare: bool = False) -> None:
        self.spark = spark
        self._folder = qualified_path(spark, folder).rstrip("/")
        self._bare = bare

    @classmethod
    def create(
        cls, pages_df: DataFrame, folder: str, delivery: Column
    ) -> PageDeliveries:
        """Write pages to a new archive, partitioned into `delivery=<value>` subdirectories."""
        spark = pages_df.sparkSession
        if list_folders(spark, folder):
            raise ValueError(f"{folder} already holds deliveries")
        rebalanced_df = pages_df.withColumn(DELIVERY, delivery).hint(
            "rebalance", DELIVERY
        )
        write_page_files(rebalanced_df, folder, DELIVERY)
        for name in list_folders(spark, folder):
            write_file(spark, f"{folder}/{name}/{_SUCCESS_MARKER}", b"")
        return cls(spark, folder)

    def units(self) -> DataFrame:
        """Return the directory name (`delivery`) and `unit` ID of each completed delivery."""
        completed = {}
        for name in list_folders(self.spark, self._folder):
            path = f"{self._folder}/{name}"
            if (
                mtime := get_modification_time(self.spark, f"{path}/{_SUCCESS_MARKER}")
            ) is None:
                log.warning("%s has no %s yet, and is left out", path, _SUCCESS_MARKER)
            else:
                completed[name] = f"{path} {mtime}"
        entries = F.explode(
            F.from_json(F.lit(json.dumps(completed)), "map<string, string>")
        )
        deliveries_df = self.spark.range(0, 1, 1, 1).select(
            entries.alias(DELIVERY, UNIT)
        )
        return deliveries_df.withColumn(UNIT, F.md5(UNIT))

    def read_all(self) -> DataFrame:
        """Read all pages with their `unit` IDs."""
        return self._read(self.units())

    def read(self, units_df: DataFrame) -> DataFrame:
        """Read the given units' pages with their `is_new` flags, listing no other directories."""
        return self._read(units_df.select(DELIVERY, UNIT, "is_new"))

    def _read(self, deliveries_df: DataFrame) -> DataFrame:
        delivery_rows = deliveries_df.select(DELIVERY).collect()
        folders = [_escape_glob(f"{self._folder}/{name}") for (name,) in delivery_rows]
        depth = re.sub(_SCHEME_AND_HOST, "", self._folder).count("/") + 1
        path_segments = F.split(
            F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, ""), "/"
        )
        # Escape "+": it is literal in a path, but `url_decode` would turn it into a space.
        delivery_name = F.url_decode(
            F.replace(path_segments[depth], F.lit("+"), F.lit("%2B"))
        )
        pages_df = _read_pages(self.spark, folders, self._bare).withColumn(
            DELIVERY, delivery_name
        )
        return lookup_join(pages_df, deliveries_df, [DELIVERY])


class PageTable:
    """A DataFrame-backed archive. Pages are identified by a hash of all columns except `body`."""

    def __init__(self, pages_df: DataFrame) -> None:
        self.spark = pages_df.sparkSession
        json_options = {
            "timeZone": "UTC",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        }
        metadata_json = F.to_json(
            F.struct(*pages_df.drop("body").columns), json_options
        )
        self._pages = pages_df.withColumn(UNIT, F.md5(metadata_json))

    def units(self) -> DataFrame:
        """Return each page's `unit` ID and the `page_id` that `read` uses to prune older files."""
        return self._pages.select(UNIT, "page_id").distinct()

    def read_all(self) -> DataFrame:
        """Read all pages with their `unit` IDs."""
        return self._pages

    def read(self, units_df: DataFrame) -> DataFrame:
        """Read the pages of the given units with their `is_new` flags."""
        (min_page_id,) = units_df.agg(F.min("page_id")).first()
        recent_df = self._pages.filter(
            (F.col("page_id") >= min_page_id) | F.col("page_id").isNull()
        )
        return SparseLookup(units_df.select(UNIT, "is_new"), [UNIT]).join(recent_df)


Archive = PageFiles | PageDeliveries | PageTable


def as_archive(source: Archive | DataFrame) -> Archive:
    """Wrap a DataFrame of pages in a `PageTable`, or return an existing archive unchanged."""
    return PageTable(source) if isinstance(source, DataFrame) else source


def _read_pages(spark: SparkSession, folders: Folders, bare: bool) -> DataFrame:
    if bare:
        return read_bare_responses(spark, folders)
    return read_page_files(spark, folders, SEARCH_PAGES)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _file_fingerprint() -> Column:
    mtime = F.unix_micros("_metadata.file_modification_time")
    file_metadata = F.concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", mtime
    )
    return F.md5(file_metadata).alias(UNIT)


def _is_in_units(units: Iterable[str]) -> Column:
    """Build the IN predicate as one SQL string, since `isin` makes a JVM call per value."""
    return F.expr(f"{UNIT} IN ({', '.join(map(quoted, ['', *units]))})")
