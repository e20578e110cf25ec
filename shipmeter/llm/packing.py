"""Packing pieces of documents into training sequences with as little padding as possible."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shipmeter.llm.bin_completion import pack
from shipmeter.llm.corpus import ship_library_to_executors
from shipmeter.operators.joins import deterministic_salt
from shipmeter.session import checkpoint


def pack_chunks(
    pieces: DataFrame,
    capacity: int = 4096,
    group_size: int = 32768,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Add a `sequence_id` and an `offset` to every row, whose `length` is from 1 to `capacity`.

    No piece is split, and a sequence is filled from 0 without gaps. The pieces are dealt evenly
    into groups of about `group_size`, each with the mix of lengths of the whole, and every group is
    packed by bin completion. Its search is limited by steps, not by time, so that a task which runs
    again packs alike; when they run out the best packing found stands, at worst that of best fit.

    Repeated rows are packed once each, and pieces of equal length may take each other's places. A
    row whose length is null or 0 takes no room and gets nulls.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    groups = max(math.ceil(pieces.count() / group_size), 1)
    names = [
        name if name == "length" else f"_carried_{at}"
        for at, name in enumerate(pieces.columns)
    ]
    rows = pieces.toDF(*names)
    schema = (
        StructType([*rows.schema])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    number = F.pmod(deterministic_salt(rows), F.lit(groups))
    place = partial(_pack_group, capacity, steps_per_piece)

    ship_library_to_executors(pieces.sparkSession)
    # Rows this small would be coalesced into a few tasks, although each group is a search.
    dealt = rows.withColumn("group", number).repartition(groups, "group")
    packed = dealt.groupBy("group").applyInArrow(lambda group: place(group), schema)
    return packed.toDF(*pieces.columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its `ids`, and the `doc_ids` and `offsets` of its pieces in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_group(capacity: int, steps_per_piece: int, group: pa.Table) -> pa.Table:
    lengths = group["length"].fill_null(0).to_numpy()
    if lengths.min() < 0 or lengths.max() > capacity:
        raise ValueError(f"a piece must have from 0 to {capacity} tokens")
    waiting = defaultdict(list)
    for row in _get_deterministic_order(group):
        waiting[lengths[row]].append(row)

    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    bins = pack(
        lengths[lengths > 0].tolist(),
        capacity,
        steps_per_piece * max(len(lengths), 1000),
    )
    for sequence, sizes in enumerate(bins, group["group"][0].as_py() << 32):
        offset = 0
        for size in sizes:
            row = waiting[size].pop()
            sequences[row], offsets[row] = sequence, offset
            offset += size
    placed = group.drop_columns("group")
    placed = placed.append_column("sequence_id", pa.array(sequences, mask=lengths == 0))
    return placed.append_column("offset", pa.array(offsets, mask=lengths == 0))


def _get_deterministic_order(group: pa.Table) -> list[int]:
    """Row numbers in an order that does not depend on how the shuffle delivered the rows."""
    plain = [field.name for field in group.schema if not pa.types.is_nested(field.type)]
    return pc.sort_indices(group, [(name, "ascending") for name in plain]).to_pylist()
