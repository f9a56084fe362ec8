"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storemart.session import create_local_df

# Make Hypothesis runs reproducible regardless of machine load.
deterministic_settings = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)

_SYLLABLES = "an ber cho dal en fi gor ha ist jun ka lem mon nu or pel qui ras sto tu ve wen yl zo".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score size digest identity row leaks first ranges row_id row_hash removed_lines block node words lines host "
    "template fingerprint spans offset copy count"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of synthetic words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words of `text` with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and any columns in the DDL string `extra_schema`."""
    return create_local_df(
        spark,
        list(rows),
        f"doc_id long, text string{extra_schema and ', ' + extra_schema}",
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal ones, a column with a dotted name and an unhashable map."""
    extra_cols = {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return df.withColumns(extra_cols | {"meta": F.create_map(F.lit("k"), F.lit(1))})


LONG_TEXT = "\n".join(generate_text(9000 + line, 50) for line in range(1200))

# Null and duplicate IDs, a duplicate row, and texts that are null, empty, blank, unusual Unicode or very long.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, "a text without an id"),
    (None, None),
    (4, "this row comes twice"),
    (4, "this row comes twice"),
    (5, "one id"),
    (5, "with two texts"),
    (6, "\x00 İß 😀 漢字   ʼn"),
    (7, LONG_TEXT),
    (8, "x" * 100_000),
]
