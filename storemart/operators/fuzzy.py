"""Fuzzy string matching without an all-pairs comparison.

If a name is split into k + 1 segments, at least one is unchanged after k edits and shifts by at most k positions
(Li et al., "Pass-Join", 2011). An equi-join on segments therefore finds every pair within k edits, and edit
distance is computed only for those candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEGMENT_KEY = ["name_length", "segment_no", "segment"]


def _explode_segments(
    df: DataFrame, column: str, num_segments: int, slack: int
) -> DataFrame:
    """Generate the segments each string could share with a name whose length and offsets are within `slack`."""
    offsets = F.sequence(F.lit(-slack), F.lit(slack))
    length = F.col("name_length")
    segment_no = F.col("segment_no")
    start = F.floor(length * segment_no / num_segments).cast("int") + F.col("shift")
    end = F.floor(length * (segment_no + 1) / num_segments).cast("int") + F.col("shift")
    return (
        df.select(column)
        .distinct()
        .withColumn(
            "name_length",
            F.explode(F.transform(offsets, lambda delta: F.length(column) + delta)),
        )
        .withColumn(
            "segment_no", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 1)))
        )
        .withColumn("shift", F.explode(offsets))
        .filter((length >= 0) & (start >= 0) & (end <= F.length(column)))
        .select(
            column,
            length,
            segment_no,
            F.col(column).substr(start + 1, end - start).alias("segment"),
        )
    )


def find_fuzzy_matches(
    query_df: DataFrame,
    reference_df: DataFrame,
    query_col: str,
    reference_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct (`query_col`, `reference_col`) pairs within `max_distance` edits, with their `distance`."""
    num_segments = max_distance + 1
    query_segments = _explode_segments(
        query_df, query_col, num_segments, slack=max_distance
    )
    candidates = query_segments.join(
        _explode_segments(reference_df, reference_col, num_segments, slack=0),
        _SEGMENT_KEY,
    )
    distance = F.levenshtein(query_col, reference_col, max_distance).cast("long")
    return (
        candidates.select(query_col, reference_col, distance.alias("distance"))
        .filter(F.col("distance") >= 0)
        .distinct()
    )
