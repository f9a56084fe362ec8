"""Detect license text in documents using k-gram matching and diagonal voting.

Each word k-gram in a document is hashed and joined to the template k-grams. Each hit votes for a diagonal: its
position in the document minus its offset in the template. An exact copy puts all votes on one diagonal, while
each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are therefore
merged into a candidate span, which is then verified word by word against the template.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storemart.llm.license_templates import TEMPLATES, Template
from storemart.session import create_local_df

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 500_000

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], k: int, max_drift: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return a DataFrame of templates, a DataFrame of their k-grams, and the distinct k-gram widths."""
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    rows = []
    for template_id, (label, text, min_score) in enumerate(templates):
        if words := re.findall(WORD_PATTERN, text.translate(lowercase_table)):
            drift = min(max_drift, int(len(words) * (1 - min_score)))
            rows.append(
                (template_id, label, words, min(k, len(words)), drift, float(min_score))
            )
    if not 0 < sum(len(row[2]) for row in rows) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates are broadcast, and must have from 1 to {MAX_TEMPLATE_WORDS:,} words in all."
        )

    schema = "template int, label string, wording array<string>, width int, drift int, min_score double"
    templates_df = create_local_df(spark, rows, schema)
    offsets_df = templates_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("wording") - F.col("width")))
    )
    gram_hash = F.xxhash64(F.slice("wording", F.col("offset") + 1, F.col("width")))
    return (
        templates_df,
        offsets_df.select(gram_hash.alias("gram"), "template", "offset", "width"),
        sorted({row[3] for row in rows}),
    )


def _count_diagonal_hits(
    docs: DataFrame, template_grams_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Collect k-gram hits per document, template and diagonal.

    Each document's first k-gram is kept even if unmatched, so documents without hits stay in the output.
    """
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    position = F.col("place")
    gram_hashes = F.array(
        *[
            F.xxhash64(*[F.get("words", position + i) for i in range(width)])
            for width in widths
        ]
    )
    return (
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words")
        )
        .select(
            "*",
            F.size("words").alias("n_words"),
            F.posexplode_outer("words").alias("place", "word"),
        )
        .withColumn("gram", F.explode(gram_hashes))
        .join(F.broadcast(template_grams_df), "gram", "left")
        .filter(F.col("template").isNotNull() | (F.coalesce(position, F.lit(0)) == 0))
        .withColumn(
            "hit",
            F.struct(
                position,
                "offset",
                F.slice("words", position + 1, F.col("width")).alias("seen"),
            ),
        )
        .groupBy(
            *_DOCUMENT_COLUMNS,
            "template",
            (position - F.col("offset")).alias("diagonal"),
        )
        .agg(F.collect_set("hit").alias("hits"))
    )


def _merge_diagonals(hits_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge the hits of consecutive diagonals into a band when their gap is at most the template's `drift`."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    is_same_band = (F.lag("template").over(window) == F.col("template")) & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= F.col("drift")
    )
    return (
        hits_df.join(
            F.broadcast(templates_df.select("template", "drift")), "template", "left"
        )
        .withColumn("opens", F.when(is_same_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _verified_span() -> Column:
    """Return a band's scored span, or null if it scores below `min_score`.

    Hits are scanned in text order, counting only words that match the template and follow its word order.
    """
    width = F.col("width")

    def make_state(
        matched: Column, start: Column, end: Column, template_end: Column
    ) -> Column:
        return F.struct(
            matched.alias("matched"),
            start.alias("start"),
            end.alias("end"),
            template_end.alias("reached"),
        )

    def merge_hit(acc: Column, hit: Column) -> Column:
        end = hit["place"] + width
        template_end = hit["offset"] + width
        new_words = F.least(width, end - acc["end"], template_end - acc["reached"])
        is_exact_match = hit["seen"] == F.slice("wording", hit["offset"] + 1, width)
        start = F.when(acc["matched"] == 0, hit["place"]).otherwise(acc["start"])
        return F.when(
            is_exact_match & (new_words > 0),
            make_state(acc["matched"] + new_words, start, end, template_end),
        ).otherwise(acc)

    def finalize_span(acc: Column) -> Column:
        score = F.try_divide(
            acc["matched"], F.greatest(F.size("wording"), acc["end"] - acc["start"])
        )
        span = [acc[name].cast("long").alias(name) for name in ("start", "end")]
        return F.when(
            score >= F.col("min_score"),
            F.struct(*span, "template", "label", score.alias("score")),
        )

    return F.aggregate("hits", make_state(*[F.lit(0)] * 4), merge_hit, finalize_span)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the `spans` of each full text that match one of `templates`, in text order.

    Each span has 0-based `start` and `end` word offsets, the `template` index, its `label`, and a `score`: the
    number of matched words divided by the length of the template or the span, whichever is longer. A template
    shorter than `k` words is treated as a single k-gram. Diagonals are merged across gaps of up to `max_drift`
    words, except for templates that require an exact match. All spans are reported, including overlapping ones.

    Null and empty texts have no words and no spans. Rows with the same id and text are deduplicated; every other
    row gets its own output row, even if its id is null or duplicated.
    Empty input gives an empty result, and extra columns are ignored.
    """
    templates_df, template_grams_df, widths = _build_template_tables(
        docs.sparkSession, templates, k, max_drift
    )
    bands_df = _merge_diagonals(
        _count_diagonal_hits(docs, template_grams_df, widths), templates_df
    )
    return (
        bands_df.join(F.broadcast(templates_df), "template", "left")
        .withColumn("span", _verified_span())
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(F.array_sort(F.collect_list("span")).alias("spans"))
        .select("doc_id", F.col("n_words").cast("long"), "spans")
    )
