"""Helpers for the Spark session and the shared storage used for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Performance and housekeeping settings. None of them affect results, including the time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("shipmeter")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as `10m`, in bytes."""
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


@contextmanager
def splits_of_at_most(spark: SparkSession, split_bytes: int) -> Iterator[None]:
    """Temporarily cap the input partition size of file scans at `split_bytes`."""
    key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(key)
    spark.conf.set(key, min(get_conf_bytes(spark, key), split_bytes))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so no tasks are launched for it."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run jobs concurrently. Once all finish, return their results or raise the first error."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder, which
    is removed when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shipmeter-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/shipmeter/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it when the context exits."""
    scratch_dir = new_shared_path(spark, label)
    fs, path = _hadoop_path(spark, scratch_dir)
    fs.mkdirs(path)
    try:
        yield scratch_dir
    finally:
        fs.delete(path, True)


def list_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the immediate subdirectory names of `parent` on any Hadoop-compatible file system."""
    fs, path = _hadoop_path(spark, parent)
    if not fs.exists(path):
        return []
    statuses = fs.listStatus(path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _hadoop_path(spark, location)
    fs.mkdirs(path)


def file_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _hadoop_path(spark, location)
    return fs.exists(path)


def get_modification_time(spark: SparkSession, location: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, path = _hadoop_path(spark, location)
    if not fs.exists(path):
        return None
    return fs.getFileStatus(path).getModificationTime()


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read a small file into driver memory."""
    fs, path = _hadoop_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file, raising `FileExistsError` if it already exists."""
    fs, path = _hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)


def qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, since the catalog resolves relative paths differently."""
    fs, path = _hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def _hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
