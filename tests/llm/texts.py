"""Small synthetic corpora and assertion helpers shared by the operator tests."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "_id",
    "_variant",
    "_carried_0",
    "_0",
    "runs",
    "numbers",
    "head",
    "odd.name",
)


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate `num_words` random words, some containing non-ASCII letters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(f"{'wé语'[word_id % 3]}{word_id}" for word_id in word_ids)


def make_corpus_with_duplicates(seed: int = 0) -> list[Document]:
    """Build a corpus of duplicate, overlapping, periodic, long, null, empty and blank texts."""
    rng = Random(seed)
    passages = [generate_text(rng, num_words) for num_words in (19, 20, 21, 45, 120)]
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "la " * 300,
        "tick tock " * 90 + "tick",
        "é" * 700,
    ]
    for _ in range(60):
        words = rng.choice(passages).split()
        excerpt_words = words[rng.choice([0, 0, 3, 11]) :][: rng.choice([200, 200, 30])]
        excerpt = rng.choice([" ", " ", "\n", " \t "]).join(excerpt_words)
        texts.append(
            f"{generate_text(rng, rng.randrange(40))} {excerpt} {generate_text(rng, 5)}"
        )
    texts += [texts[10]] * 3
    texts += [generate_text(rng, 400, vocabulary=2) for _ in range(4)]
    texts.append(f"{generate_text(rng, 30_000)} {passages[-1]} {passages[-1]}")
    ids = rng.sample(range(-50, 1000), len(texts))
    return list(zip(ids, texts))


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a DataFrame of documents with at most three partitions."""
    return spark.createDataFrame(list(documents), "doc_id long, text string").coalesce(
        3
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    """Collect the given columns into a dict keyed by `doc_id`, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CLASHING_COLUMNS` and `extra_columns`, each holding its own name as a literal."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def assert_carries_columns(df: DataFrame) -> None:
    """Assert that `CLASHING_COLUMNS` pass through unchanged and all column names are unique."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert set(collect_row_counts(df, *(f"`{name}`" for name in CLASHING_COLUMNS))) == {
        CLASHING_COLUMNS
    }


def assert_handles_empty_table(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame], column: str
) -> None:
    """Assert that empty input produces an empty result that still includes `column`."""
    assert operator(table(spark, [])).select(column).collect() == []
