"""Migrate the history of renamed repositories to their current names.

Teams list current names only, so a repository's older pull requests drop out of the team marts when
it is renamed. A pull request keeps its id, and a later import shows it under the new name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.operators.joins import lookup_join
from shipmeter.session import checkpoint
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import PartitionedTable

_APPLIED_EVIDENCE_KEY = "shipmeter.renames.evidence"


def resolve_current_names(live: DataFrame, staged: DataFrame) -> DataFrame:
    """Map each renamed `old_name` in `live` to its `new_name` in `staged`, with a `rows_moved` count.

    Only distinct pull request ids present in both inputs are considered. A repository is renamed if
    exactly one name in `staged` holds more than half of its matched ids.
    """
    new_names = checkpoint(
        staged.select("id", pr.repository().alias("new_name")).distinct()
    )
    old_names = live.select("id", pr.repository().alias("old_name"))
    matches = checkpoint(lookup_join(old_names.distinct(), new_names, ["id"]))
    match_counts = matches.groupBy("old_name").agg(
        F.count_distinct("id").alias("witnesses")
    )
    renames = (
        lookup_join(
            matches.groupBy("old_name", "new_name").count(), match_counts, ["old_name"]
        )
        .filter(2 * F.col("count") > F.col("witnesses"))
        .groupBy("old_name")
        .agg(F.min("new_name").alias("new_name"), F.count("new_name").alias("winners"))
        .filter((F.col("winners") == 1) & (F.col("old_name") != F.col("new_name")))
    )
    row_counts = old_names.groupBy("old_name").agg(F.count("*").alias("rows_moved"))
    return renames.join(row_counts, "old_name").drop("winners")


def apply_repository_renames(table: FactTable, staged: DataFrame) -> DataFrame:
    """Update every row of `table` to its repository's current name, and return the renames.

    Renames are also logged in `<table>_renames`. They are applied simultaneously, so two names can
    swap. The new data and a fingerprint of `staged` are committed atomically, which makes the job
    idempotent: a rerun sees either the old table or that fingerprint.
    """
    rename_log = PartitionedTable(table.spark, f"{table.name}_renames", "evidence")
    pair_hashes = staged.select(
        F.xxhash64("id", "repository.nameWithOwner").alias("pair")
    ).distinct()
    fingerprint = f"staged{pair_hashes.agg(F.bit_xor('pair')).first()[0]}"
    if table.get_property(_APPLIED_EVIDENCE_KEY) != fingerprint:
        renames = checkpoint(resolve_current_names(table.read(), staged))
        rename_log.replace_partitions(
            renames.withColumn("evidence", F.lit(fingerprint))
        )
        if not renames.isEmpty():
            table.replace(
                _apply_renames(table.read_stored(), renames),
                {_APPLIED_EVIDENCE_KEY: fingerprint},
            )
    return rename_log.read_partitions([fingerprint]).drop("evidence")


def _apply_renames(df: DataFrame, renames: DataFrame) -> DataFrame:
    name_mapping = renames.select("old_name", "new_name").toDF("_old", "_new")
    joined = lookup_join(
        df.withColumn("_old", pr.repository()), name_mapping, ["_old"], "left"
    )
    renamed = F.col("repository").withField("nameWithOwner", F.col("_new"))
    repository = F.when(F.col("_new").isNotNull(), renamed).otherwise(
        F.col("repository")
    )
    return joined.withColumn("repository", repository).drop("_old", "_new")
