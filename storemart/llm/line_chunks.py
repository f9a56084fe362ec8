"""Deduplicate multi-line passages across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a line break where it is even becomes a chunk boundary.
A boundary depends on only two lines, so a passage is split the same way wherever it appears. A chunk starts at every
boundary and ends at the first boundary that meets the minimum size, so the size limit does not make it depend on
preceding text either. Chunks are grouped by hash across the corpus and compared byte for byte with the first
occurrence in their group.

When lines are whole paragraphs, a passage has too few line breaks to rely on hash-based boundaries. Long lines
therefore always get a boundary on both sides, and a single line of passage length can form a chunk on its own.

Passages rarely start and end exactly on a boundary. Each verified match is therefore extended line by line into
the adjacent chunks, so that the passage's leading and trailing lines are removed too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.frames import let, qualified_columns, row_hash
from storemart.operators.joins import prepare_for_skew_join
from storemart.session import materialize

PASSAGE_WORDS = 50


def _index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to `count` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _slice_lines(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _has_more_words(text: Column, threshold: int) -> Column:
    return text.rlike(rf"^\s*+(?:\S++\s++){{{threshold}}}+\S")


def find_chunk_boundaries(lines: Column, passage_words: int = PASSAGE_WORDS) -> Column:
    """Return the chunk boundaries: 0, the index of each line that follows a boundary, and the line count.

    The rolling hash at a line break is a cyclic polynomial over the two adjacent lines. It never places a boundary
    before a blank line. A line with more than half of `passage_words` words always gets a boundary on both sides.
    """

    def find_inner_boundaries(line_features: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            current_line = line_features[index]
            next_line = line_features[index + 1]
            rotated = F.shiftleft(current_line["hash"], 1).bitwiseOR(
                F.shiftrightunsigned(current_line["hash"], 63)
            )
            is_hash_boundary = (
                rotated.bitwiseXOR(next_line["hash"]) % 2 == 0
            ) & _is_non_blank(lines[index + 1])
            return current_line["long"] | next_line["long"] | is_hash_boundary

        return F.transform(
            F.filter(_index_range(F.size(line_features) - 1), is_boundary),
            lambda index: index + 1,
        )

    def extract_features(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            _has_more_words(line, passage_words // 2).alias("long"),
        )

    return F.concat(
        F.array(F.lit(0)),
        let(F.transform(lines, extract_features), find_inner_boundaries),
        F.array(F.size(lines)),
    )


def _chunks(
    lines: Column, min_lines: int, min_bytes: int, passage_words: int
) -> Column:
    """Return the hash, line range and match extension limits of the chunk starting at each boundary."""

    def split_at_boundaries(boundaries: Column) -> Column:
        def find_end_index(start_index: Column) -> Column:
            """Return the index of the first boundary that gives a chunk of the minimum size, or null if none does.

            Each boundary adds a non-blank line, except that blank lines may follow a long line.
            """

            def keep_first_valid_step(acc: Column, step: Column) -> Column:
                content = _slice_lines(
                    lines, boundaries[start_index], boundaries[start_index + step + 1]
                )
                has_min_bytes = F.octet_length(F.array_join(content, "")) >= min_bytes
                has_min_lines = F.size(F.filter(content, _is_non_blank)) >= min_lines
                is_passage = _has_more_words(F.array_join(content, " "), passage_words)
                return F.coalesce(
                    acc, F.when(has_min_bytes & (has_min_lines | is_passage), step)
                )

            steps = _index_range(
                F.least(
                    F.size(boundaries) - 1 - start_index,
                    F.lit(max(2 * min_lines, min_bytes) + 1),
                )
            )
            return (
                start_index
                + 1
                + F.aggregate(steps, F.lit(None).cast("int"), keep_first_valid_step)
            )

        def build_chunks(end_indices: Column) -> Column:
            def build_chunk(end_index: Column, start_index: Column) -> Column:
                start = boundaries[start_index]
                end = boundaries[end_index]
                floor = F.coalesce(F.get(boundaries, start_index - 1), F.lit(0))
                ceiling = F.coalesce(boundaries[end_indices[end_index]], F.size(lines))
                extent = [
                    start.alias("start"),
                    end.alias("end"),
                    floor.alias("floor"),
                    ceiling.alias("ceiling"),
                ]
                chunk_hash = F.xxhash64(_slice_lines(lines, start, end)).alias(
                    "chunk_hash"
                )
                return F.when(
                    end_index.isNotNull(),
                    F.struct(chunk_hash, F.struct(extent).alias("extent")),
                )

            return F.array_compact(F.transform(end_indices, build_chunk))

        return let(
            F.transform(_index_range(F.size(boundaries)), find_end_index), build_chunks
        )

    return let(find_chunk_boundaries(lines, passage_words), split_at_boundaries)


def _join_row_metadata(docs: DataFrame, metadata_df: DataFrame, how: str) -> DataFrame:
    """Join `docs` to per-row metadata. Every call partitions `docs` the same way, so Spark reuses the shuffle."""
    join_condition = docs["doc_id"].eqNullSafe(metadata_df["row_id"]) & row_hash(
        docs
    ).eqNullSafe(metadata_df["row_hash"])
    return docs.join(
        prepare_for_skew_join(metadata_df).hint("shuffle_hash"), join_condition, how
    )


def _narrow_candidates(candidates: Column, look_ahead: int) -> Column:
    """Narrow the extension limits so that a duplicate chunk is not extended into an adjacent duplicate.

    `candidates` must be in text order. Adjacent duplicates are verified independently, so only the two ends of a
    long passage need their surrounding lines.
    """

    def narrow_extent(candidate: Column, index: Column) -> Column:
        extent = candidate["extent"]
        neighbours = F.slice(candidates, F.greatest(index, F.lit(1)), look_ahead + 2)

        def is_duplicate_at(line: Column) -> Column:
            has_duplicate = F.exists(
                neighbours,
                lambda other: (other["extent"]["start"] == line) & ~other["is_first"],
            )
            return ~candidate["is_first"] & has_duplicate

        floor = F.when(is_duplicate_at(extent["floor"]), extent["start"]).otherwise(
            extent["floor"]
        )
        ceiling = F.when(is_duplicate_at(extent["end"]), extent["end"]).otherwise(
            extent["ceiling"]
        )
        return candidate.withField(
            "extent", extent.withField("floor", floor).withField("ceiling", ceiling)
        )

    return F.transform(candidates, narrow_extent)


def _find_candidate_chunks(
    docs: DataFrame, min_lines: int, min_bytes: int, passage_words: int
) -> DataFrame:
    """Return each row's chunks whose hash occurs more than once, flagging the first occurrence of each hash."""
    chunks = let(
        F.split("text", "\n"),
        lambda lines: _chunks(lines, min_lines, min_bytes, passage_words),
    )
    # Compute the row hash in a separate select; otherwise it would be recomputed for every chunk.
    keyed_df = docs.select(
        F.col("doc_id").alias("row_id"), row_hash(docs).alias("row_hash"), "text"
    )
    chunks_df = materialize(keyed_df.select("row_id", "row_hash", F.inline(chunks)))
    sort_key = F.struct(
        F.col("row_id").isNull().alias("unnamed"), "row_id", "row_hash", "extent.start"
    )
    duplicate_hashes_df = (
        chunks_df.groupBy("chunk_hash")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .filter(F.col("first") != F.col("last"))
    )
    candidate = F.struct(
        "extent", "chunk_hash", (sort_key == F.col("first")).alias("is_first")
    )
    return (
        chunks_df.join(prepare_for_skew_join(duplicate_hashes_df), "chunk_hash")
        .groupBy("row_id", "row_hash")
        .agg(F.collect_set(candidate).alias("suspects"))
        .withColumn(
            "suspects",
            let(
                F.sort_array("suspects"),
                lambda candidates: _narrow_candidates(candidates, min_lines),
            ),
        )
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays of lines."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _verify_duplicate_ranges(docs: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return each row's line ranges that match an earlier occurrence in the corpus byte for byte."""
    lines, extent = F.col("lines"), F.col("extent")
    start, end = extent["start"], extent["end"]
    row_columns = [
        candidates_df["row_id"],
        candidates_df["row_hash"],
        F.split(docs["text"], "\n").alias("lines"),
    ]
    occurrences_df = (
        _join_row_metadata(docs, candidates_df, "inner")
        .select(*row_columns, candidates_df["suspects"])
        .select("row_id", "row_hash", lines, F.inline_outer("suspects"))
        .withColumns(
            {
                "content": _slice_lines(lines, start, end),
                "before": F.reverse(_slice_lines(lines, extent["floor"], start)),
                "after": _slice_lines(lines, end, extent["ceiling"]),
            }
        )
    )
    first_struct = F.struct("row_hash", "extent", "content", "before", "after").alias(
        "first"
    )
    first_occurrences_df = (
        occurrences_df.filter("is_first").select("chunk_hash", first_struct).distinct()
    )
    first = F.col("first")

    # Within the same document, do not extend the range into the first occurrence, which must be kept.
    is_same_doc = first["row_hash"] == F.col("row_hash")
    min_start = F.when(is_same_doc, first["extent"]["end"])
    extended_range = F.struct(
        F.greatest(
            start - _common_prefix_length(F.col("before"), first["before"]), min_start
        ).alias("start"),
        (end + _common_prefix_length(F.col("after"), first["after"])).alias("end"),
    )
    return (
        occurrences_df.filter(~F.col("is_first"))
        .join(first_occurrences_df, "chunk_hash")
        .withColumn(
            "range", F.when(F.col("content") == first["content"], extended_range)
        )
        .groupBy("row_id", "row_hash")
        .agg(F.collect_set("range").alias("ranges"))
    )


def _deduplicate_chunks(
    docs: DataFrame, min_lines: int, min_bytes: int, passage_words: int
) -> tuple[DataFrame, Column]:
    """Return `docs` joined to its duplicate ranges, and a struct column of the remaining text and removed lines."""
    if min_lines < 2 or passage_words < 2:
        raise ValueError("min_lines and passage_words must be at least 2.")
    ranges_df = _verify_duplicate_ranges(
        docs, _find_candidate_chunks(docs, min_lines, min_bytes, passage_words)
    )
    line_numbers = F.flatten(
        F.transform(
            ranges_df["ranges"], lambda span: F.sequence(span["start"], span["end"] - 1)
        )
    )

    def make_result(text: Column, removed: Column) -> Column:
        return F.struct(text.alias("text"), removed.alias("removed_lines"))

    def drop_lines(lines: Column, removed: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(_index_range(F.size(lines)), removed),
            lambda index: lines[index],
        )
        return make_result(F.array_join(remaining_lines, "\n"), removed)

    removed_lines = F.sort_array(F.array_distinct(line_numbers))
    deduplicated = let(
        F.split(docs["text"], "\n"),
        lambda lines: let(removed_lines, lambda removed: drop_lines(lines, removed)),
    )
    unchanged = make_result(docs["text"], F.array().cast("array<int>"))
    return _join_row_metadata(docs, ranges_df, "left"), F.when(
        F.size(ranges_df["ranges"]) > 0, deduplicated
    ).otherwise(unchanged)


def find_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    min_bytes: int = 40,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text` and the 0-based indices of its `removed_lines` for every row.

    Lines are split on line feeds. A chunk needs at least `min_bytes` bytes, excluding line feeds, and either
    `min_lines` non-blank lines or more than `passage_words` words. Null and empty texts therefore never change, nor
    do single-line texts below that length. A duplicate passage is detected if it contains a complete chunk. With
    the defaults, this is guaranteed if it has one line of over 50 words or two of over 25. For passages of short
    lines surrounded by other lines, recall is 50% at five lines and 96% at ten.

    The first occurrence is kept, ordered by id (nulls last) and then by position in the text. Rows with the same
    id are ordered by row hash. Identical rows count as one document and get the same result. A fully duplicated
    text becomes empty. Empty input gives an empty result, and extra columns are ignored.
    """
    texts_df = docs.select("doc_id", "text")
    joined_df, result = _deduplicate_chunks(
        texts_df, min_lines, min_bytes, passage_words
    )
    return joined_df.select("doc_id", result.alias("outcome")).select(
        "doc_id", "outcome.*"
    )


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    min_bytes: int = 40,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Deduplicate the texts in `docs` as in `find_repeated_chunks`, dropping rows that become blank as a result.

    An integer `n_chars` column, if present, is recomputed for changed texts. All other columns are preserved.
    """
    joined_df, result = _deduplicate_chunks(docs, min_lines, min_bytes, passage_words)
    packed_df = joined_df.select(
        F.struct(qualified_columns(docs)).alias("row"), F.inline(F.array(result))
    )
    is_changed = F.size("removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return (
        packed_df.filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
