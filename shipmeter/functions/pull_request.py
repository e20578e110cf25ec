"""Column expressions over pull request rows, defined once and shared by all metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipmeter.functions.instants import hours_between, seconds_between, utc_date
from shipmeter.schemas import REPOSITORY

BOT = "Bot"


def repository() -> Column:
    """Return the repository's `owner/name`, aliased to the column name used by the team tables."""
    return F.col("repository.nameWithOwner").alias(REPOSITORY)


def in_organisation(organisation: str | None) -> Column:
    """Return whether the repository owner is exactly `organisation`; always true for None."""
    if organisation is None:
        return F.lit(True)
    return F.col("repository.nameWithOwner").startswith(f"{organisation}/")


def is_human() -> Column:
    """Return whether the author is not a bot, or null for a deleted account."""
    return F.col("author.typename") != BOT


def is_bot() -> Column:
    """Return whether the author is a bot, or null for a deleted account."""
    return F.col("author.typename") == BOT


def merge_day() -> Column:
    """Return the UTC date of the merge."""
    return utc_date("mergedAt")


def merge_period(unit: str) -> Column:
    """Truncate the UTC merge date to the start of its `week` (Monday), `month` or `quarter`."""
    return F.trunc(merge_day(), unit).alias(f"{unit}_start")


def lead_seconds() -> Column:
    """Return whole seconds from first commit to merge. May be negative; null without a commit."""
    return seconds_between("firstCommittedAt", "mergedAt")


def lead_hours() -> Column:
    """Return whole hours from first commit to merge. May be negative; null without a commit."""
    return hours_between("firstCommittedAt", "mergedAt")


def waiting_share() -> Column:
    """Return the fraction of lead time for which the pull request was open, clamped to [0, 1].

    The result is null unless the lead time is positive.
    """
    merged_micros = F.unix_micros("mergedAt")
    wait_time, lead_time = (
        merged_micros - F.unix_micros(start)
        for start in ("createdAt", "firstCommittedAt")
    )
    return F.when(
        lead_time > 0,
        F.least(F.greatest(wait_time / lead_time, F.lit(0.0)), F.lit(1.0)),
    )


def changed_lines() -> Column:
    """Return the number of lines added plus lines removed."""
    return F.col("additions") + F.col("deletions")


def _identity(text: Column) -> Column:
    return text


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


TextNormalizer = Callable[[Column], Column]


@dataclass(frozen=True)
class ReleaseRule:
    """Classifies a merge as a deploy if it targets a trunk branch with a release title or label."""

    # Default branch names, title prefixes and labels, all compared as exact strings.
    branches: tuple[str, ...] = ("main", "master")
    title_prefixes: tuple[str, ...] = ("Release ", "【リリース】")
    labels: tuple[str, ...] = ("Release", "release")

    def on_trunk(self, branch_col: str = "baseRefName") -> Column:
        """Return whether `branch_col` holds one of the trunk branches."""
        return self._branch_fits(F.col(branch_col), _identity)

    def by_title(self) -> Column:
        """Return whether the title starts with a release prefix."""
        return self._title_fits(F.col("title"), _identity)

    def by_label(self) -> Column:
        """Return whether a release label is present. The result is never null."""
        release_labels = F.array(*map(F.lit, self.labels)).cast("array<string>")
        return F.arrays_overlap("labelNames", release_labels).eqNullSafe(True)

    def matches(self) -> Column:
        """Return whether the row is a release."""
        return self.on_trunk() & (self.by_title() | self.by_label())

    def matches_loosely(self) -> Column:
        """Return whether the row is a release, ignoring ASCII case and leading title spaces."""
        release_labels = [_ascii_lower(F.lit(label)) for label in self.labels]
        by_label = F.exists(
            "labelNames", lambda label: _ascii_lower(label).isin(release_labels)
        )
        by_title = self._title_fits(F.ltrim("title"), _ascii_lower)
        on_trunk = self._branch_fits(F.col("baseRefName"), _ascii_lower)
        return on_trunk & (by_title | by_label.eqNullSafe(True))

    def _branch_fits(self, branch: Column, normalize: TextNormalizer) -> Column:
        return normalize(branch).isin(
            [normalize(F.lit(name)) for name in self.branches]
        )

    def _title_fits(self, title: Column, normalize: TextNormalizer) -> Column:
        conditions = (
            normalize(title).startswith(normalize(F.lit(prefix)))
            for prefix in self.title_prefixes
        )
        return reduce(or_, conditions, F.lit(False))


DEFAULT_RULE = ReleaseRule()
