"""Apply loads, deletes and reloads to the fact table with exactly-once semantics.

Each change has a caller-supplied id that serves as an idempotency key. The id is committed
atomically with the rows, so an entire queue can safely be resubmitted after an interruption.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shipmeter.ingest import load_files
from shipmeter.periods import Period
from shipmeter.sources.fact_table import FactTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Load:
    """Append the load files that have no invalid lines. `new_fields` enables schema evolution."""

    lines: DataFrame
    new_fields: bool = False


@dataclass(frozen=True)
class Delete:
    """Delete the rows merged in a period."""

    period: Period


@dataclass(frozen=True)
class Reload:
    """Replace the rows merged in a period with those from a batch."""

    rows: DataFrame
    period: Period


@dataclass(frozen=True)
class Receipt:
    """Whether a change was `applied` or skipped, and the table `version` that committed its id.

    An applied load also reports its `rejected_files`.
    """

    change_id: str
    applied: bool
    version: int
    rejected_files: DataFrame | None = None

    def __str__(self) -> str:
        outcome = "applied" if self.applied else "skipped; it was applied"
        return f"change {self.change_id!r} {outcome} as version {self.version}"


def apply_change(
    change_id: str, change: Load | Delete | Reload, table: FactTable
) -> Receipt:
    """Apply `change` atomically, unless `change_id` has ever been applied to `table`.

    Changes are deduplicated by id only: the same content under a new id is applied again, and the
    input of a skipped change is never read.
    """
    is_new = table.version_of(change_id) is None
    rejected_files = None
    if is_new:
        match change:
            case Load(lines, new_fields=True):
                rejected_files = load_files.append_with_new_fields(
                    lines, table, change_id
                )
            case Load(lines):
                rejected_files = load_files.append_ndjson(lines, table, change_id)
            case Delete(period):
                table.delete_range(period, change_id)
            case Reload(rows, period):
                table.replace_range(rows, period, change_id)
            case _:
                raise TypeError(f"not a change: {change!r}")
    receipt = Receipt(
        change_id, is_new, table.version_of(change_id).number, rejected_files
    )
    log.info("%s: %s", table.name, receipt)
    return receipt
