"""Extract the main text of web pages by removing site-wide boilerplate.

Every element subtree is hashed and counted per host, and subtrees that recur across many of a host's pages are
removed from all of them. No template can be learned for a host with few pages, and reader comments never recur, so
the remaining content is then filtered using the page's own markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.llm.arrays import iter_text_slices, make_text_udf
from storemart.llm.html_article import extract_article_blocks
from storemart.llm.html_tree import Element, Page, hash64
from storemart.operators.joins import skew_aware_join
from storemart.session import materialize

MAX_BROADCAST_BYTES = 2**25

_SUBTREE_TYPE = pa.struct(
    {"place": pa.int64(), "key": pa.int64(), "in_article": pa.bool_()}
)
_OUTLINE_TYPE = pa.struct({"content": pa.int64(), "subtrees": pa.list_(_SUBTREE_TYPE)})


@dataclass(frozen=True)
class PageThreshold:
    """A minimum of `pages` pages plus a `share` of the host's other pages, so small hosts need a higher fraction."""

    pages: int
    share: float

    def met_by(self, count_col: str) -> Column:
        """Return whether the page count in `count_col` meets the threshold for a host with `host_pages` pages."""
        return F.col(count_col) >= self.pages + self.share * F.greatest(
            F.col("host_pages") - self.pages, F.lit(0)
        )


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for how many pages must contain a subtree for it to be part of the template.

    Articles may share a sentence by chance, so the stricter `in_article` threshold applies inside article markup.
    The looser `rotating` threshold applies at DOM positions where more than `rotating_share` of all subtrees recur,
    as is typical of ads and teasers.
    """

    anywhere: PageThreshold = PageThreshold(3, 0.4)
    in_article: PageThreshold = PageThreshold(6, 0.7)
    rotating: PageThreshold = PageThreshold(2, 0.004)
    rotating_share: float = 0.8


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without `www.` or port, or null if it has no host."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]/]*\]|[^/?#:\s]*)"
    return F.nullif(F.regexp_extract(F.lower(url), pattern, 1), F.lit(""))


def _subtree_key(element: Element) -> int:
    return element.place ^ element.subtree


def _extract_outlines(sources: list[str]) -> pa.Array:
    def build_outline(page: Page) -> tuple:
        subtrees = {
            (element.place, _subtree_key(element), element.in_article)
            for element in page.subtrees()
        }
        return hash64(*[block.text for block in extract_article_blocks(page)]), sorted(
            subtrees
        )

    return pa.array([build_outline(Page(html)) for html in sources], _OUTLINE_TYPE)


def learn_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return a `template` per `host`: the hashes of its recurring subtrees, each combined with its DOM position.

    Pages are deduplicated by article content, so a frequently copied article is not mistaken for a template. Every
    threshold is a fraction of the host's pages, so template size depends on page size rather than page count.
    """
    outline_udf = make_text_udf(
        _extract_outlines,
        "content long, subtrees array<struct<place long, key long, in_article boolean>>",
    )
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").dropna()
    outlines = pages_with_host.select(
        "host", outline_udf("html").alias("outline")
    ).select("host", "outline.*")
    distinct_pages = materialize(
        outlines.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
    )

    host_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    subtrees = distinct_pages.select("host", F.inline("subtrees"))
    position_counts = subtrees.groupBy("host", "place").agg(
        F.count("*").alias("at_place")
    )
    recurring_subtrees = (
        subtrees.groupBy("host", "place", "key", "in_article")
        .count()
        .filter(F.col("count") > 1)
    )
    recurring_counts = recurring_subtrees.groupBy("host", "place").agg(
        F.sum("count").alias("recurring")
    )
    subtree_stats = skew_aware_join(
        recurring_subtrees,
        skew_aware_join(
            recurring_counts.join(position_counts, ["host", "place"]),
            host_counts,
            "host",
        ),
        ["host", "place"],
    )

    is_rotating = thresholds.anywhere.met_by("at_place") & (
        F.col("recurring") > thresholds.rotating_share * F.col("at_place")
    )
    is_template = F.when(
        F.col("in_article"), thresholds.in_article.met_by("count")
    ).otherwise(
        thresholds.anywhere.met_by("count")
        | is_rotating & thresholds.rotating.met_by("count")
    )
    return (
        subtree_stats.filter(is_template)
        .groupBy("host")
        .agg(F.sort_array(F.collect_set("key")).alias("template"))
    )


def _extract_page_text(
    html: str, template: np.ndarray, use_markup: bool
) -> tuple[str, int]:
    page = Page(html)
    subtrees = list(page.subtrees())
    keys = np.array([_subtree_key(element) for element in subtrees], np.int64)
    in_template = np.searchsorted(template, keys, "right") > np.searchsorted(
        template, keys, "left"
    )
    template_blocks = page.blocks_within(
        subtrees[index] for index in np.flatnonzero(in_template)
    )
    content_blocks = (
        extract_article_blocks(page, template_blocks)
        if use_markup
        else [block for block in page.blocks if block not in template_blocks]
    )
    return " ".join(block.text for block in content_blocks), len(template_blocks)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    use_markup: bool = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return `page_id`, `url`, `text`, `n_chars` and `n_template_blocks` for every row of `pages`.

    `pages` must have `page_id`, `url` and `html`. Character references are decoded, whitespace is collapsed, and
    blocks are joined in page order with single spaces. Null or empty HTML yields empty text. A page whose URL is null
    or has no host has no template. Null and duplicate ids are passed through. If `use_markup` is false, only the
    template, scripts and styles are removed. Empty input produces an empty result, and extra columns are ignored.

    The templates are broadcast if their estimated size fits within `max_broadcast_bytes`. Otherwise a sort-merge
    join shuffles the pages, and adaptive query execution splits skewed hosts.
    """
    materialized_templates = materialize(templates)
    template_bytes = (
        materialized_templates.agg(
            F.sum(F.octet_length("host") + 8 * F.size("template") + 64)
        ).first()[0]
        or 0
    )
    pages_df = pages.select("page_id", "url", "html", extract_host("url").alias("host"))
    pages_df = pages_df.join(
        materialized_templates.hint(
            "broadcast" if template_bytes <= max_broadcast_bytes else "merge"
        ),
        "host",
        "left",
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for sources in iter_text_slices(batch["html"]):
                chunk = batch.slice(offset, len(sources))
                offset += len(sources)
                page_templates = [
                    row.values.to_numpy() if row.is_valid else np.empty(0, np.int64)
                    for row in chunk["template"]
                ]
                texts, removed_counts = zip(
                    *[
                        _extract_page_text(html, template, use_markup)
                        for html, template in zip(sources, page_templates)
                    ]
                )
                result_columns = {
                    "text": texts,
                    "n_chars": [len(text) for text in texts],
                    "n_template_blocks": removed_counts,
                }
                yield pa.record_batch(
                    {"page_id": chunk["page_id"], "url": chunk["url"], **result_columns}
                )

    schema = (
        pages_df.select("page_id", "url")
        .schema.add("text", "string")
        .add("n_chars", "long")
    )
    return pages_df.drop("host").mapInArrow(
        extract_batches, schema.add("n_template_blocks", "long")
    )
