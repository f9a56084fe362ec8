"""Incremental document fingerprints using a lattice-based multiset hash (Bellare and Micciancio, 1997).

Each paragraph is hashed to a vector of 192 lanes, and a fingerprint is the sum of those vectors modulo 2^16.
It therefore depends on paragraph multiplicity but not on order, and a paragraph can be added or removed without
rehashing the rest of the text.

The first 64 lanes hold full-range hash values, making collisions between different multisets extremely unlikely.
The other 128 hold +1 or -1 per paragraph, so their sums form a random projection for estimating similarity. The
hash is not cryptographic: it detects accidental changes, not deliberate tampering.

A paragraph is a non-empty span between line breaks. Null and empty texts have an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.functions.columns import ColumnOrName, as_column
from storemart.llm.frames import let

IDENTITY_LANES = 64
SIGN_LANES = 128
LANES = IDENTITY_LANES + SIGN_LANES
MODULUS = 2**16

_HEX_DIGITS = 4


def _reduce_modulo(number: Column) -> Column:
    return number.bitwiseAND(MODULUS - 1).cast("int")


def split_paragraphs(text: ColumnOrName) -> Column:
    """Split text into an ordered array of non-empty paragraphs."""
    return F.array_remove(
        F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("\n")), "\n"),
        "",
    )


def multiset_hash(items: Column) -> Column:
    """Hash an array of strings to an order-independent fingerprint of `LANES` integers."""

    def hash_digests(digests: Column) -> Column:
        def sum_lanes(first: int, last: int, mask: int) -> Column:
            def sum_lane(lane: Column) -> Column:
                zero = F.lit(0).cast("long")
                return F.aggregate(
                    digests,
                    zero,
                    lambda acc, digest: acc + F.xxhash64(lane, digest).bitwiseAND(mask),
                )

            return F.transform(F.sequence(F.lit(first), F.lit(last)), sum_lane)

        identity = sum_lanes(0, IDENTITY_LANES - 1, MODULUS - 1)
        signs = F.transform(
            sum_lanes(IDENTITY_LANES, LANES - 1, 1),
            lambda set_bits: 2 * set_bits - F.size(digests),
        )
        return F.transform(F.concat(identity, signs), _reduce_modulo)

    return let(F.transform(items, lambda item: F.unhex(F.md5(item))), hash_digests)


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the multiset hash of a text's paragraphs."""
    return multiset_hash(split_paragraphs(text))


def add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two fingerprints to get the fingerprint of their combined paragraphs."""
    return F.zip_with(left, right, lambda a, b: _reduce_modulo(a + b))


def subtract_fingerprints(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fingerprint `left` with the paragraphs of `right` removed."""
    return F.zip_with(left, right, lambda a, b: _reduce_modulo(a - b))


def update_fingerprint(
    old_fingerprint: ColumnOrName, old_text: ColumnOrName, new_text: ColumnOrName
) -> Column:
    """Derive the fingerprint of `new_text` from that of `old_text`, hashing only the paragraphs that differ."""
    aligned = F.arrays_zip(
        split_paragraphs(old_text).alias("old"), split_paragraphs(new_text).alias("new")
    )

    def apply_changes(changes: Column) -> Column:
        unchanged = subtract_fingerprints(
            old_fingerprint, multiset_hash(F.array_compact(changes["old"]))
        )
        return add(unchanged, multiset_hash(F.array_compact(changes["new"])))

    return let(
        F.filter(aligned, lambda pair: ~pair["old"].eqNullSafe(pair["new"])),
        apply_changes,
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the cosine similarity of two paragraph multisets, from 0 to 1. Equal fingerprints score exactly 1.

    Without duplicate paragraphs, this is the shared paragraph count divided by the geometric mean of the two counts.
    The standard error is 0.09 for unrelated texts and decreases as similarity increases.
    """

    def to_signed_vector(lanes: ColumnOrName) -> Column:
        signs = F.slice(lanes, IDENTITY_LANES + 1, SIGN_LANES)
        return F.transform(
            signs,
            lambda lane: ((lane + MODULUS // 2) % MODULUS - MODULUS // 2).cast(
                "double"
            ),
        )

    def dot(u: Column, v: Column) -> Column:
        return F.aggregate(
            F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
        )

    def cosine(u: Column, v: Column) -> Column:
        return F.try_divide(dot(u, v), F.sqrt(dot(u, u) * dot(v, v)))

    estimate = let(
        to_signed_vector(left),
        lambda u: let(to_signed_vector(right), lambda v: cosine(u, v)),
    )
    clamped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
    return F.when(as_column(left) == as_column(right), 1.0).otherwise(clamped)


def to_hex(lanes: ColumnOrName) -> Column:
    """Encode a fingerprint as a hex string with four digits per lane."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(text: ColumnOrName) -> Column:
    """Decode the output of `to_hex` into a fingerprint that can be updated again."""
    digits = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(digits, lambda lane: F.conv(lane, 16, 10).cast("int"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including null and duplicate ids. Requires no shuffle.

    Null and empty texts hash to all zeros. Empty input returns an empty result, and extra columns are ignored.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint_groups(docs: DataFrame, group_col: str) -> DataFrame:
    """Compute one `fingerprint` over all paragraphs for each value of `group_col`, including null.

    The result is independent of how paragraphs are distributed across documents or files, so it can verify that a
    reshuffled or repacked copy of a source is complete.
    """
    lanes_df = docs.select(
        F.col(group_col).alias("key"),
        F.posexplode(fingerprint("text")).alias("lane", "value"),
    )
    sums_df = lanes_df.groupBy("key", "lane").agg(
        _reduce_modulo(F.sum("value")).alias("value")
    )
    group_fingerprint = F.array_sort(F.collect_list(F.struct("lane", "value")))["value"]
    return sums_df.groupBy(F.col("key").alias(group_col)).agg(
        group_fingerprint.alias("fingerprint")
    )


def compare_revisions(revisions: DataFrame) -> DataFrame:
    """Fingerprint `text`, update it incrementally for `edited_text`, and compare `text` with that and `other_text`.

    Adds `fingerprint` and `edited_fingerprint` as hex strings, plus the similarity of `text` to `edited_text` and
    to `other_text` as `near_edited` and `near_other`. Existing columns with these names are overwritten.
    """
    return (
        revisions.withColumn("fingerprint", fingerprint("text"))
        .withColumn(
            "edited_fingerprint",
            update_fingerprint("fingerprint", "text", "edited_text"),
        )
        .withColumn(
            "near_edited", estimate_similarity("fingerprint", "edited_fingerprint")
        )
        .withColumn(
            "near_other",
            let(
                fingerprint("other_text"),
                lambda other: estimate_similarity("fingerprint", other),
            ),
        )
        .withColumn("fingerprint", to_hex("fingerprint"))
        .withColumn("edited_fingerprint", to_hex("edited_fingerprint"))
    )
