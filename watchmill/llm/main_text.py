"""Main text extraction from web pages by removing each site's template boilerplate.

The first pass hashes the element subtrees of every page and counts them per host. The second
removes subtrees that recur on many pages of the same host. Markup heuristics are applied as well,
since counts cannot detect boilerplate that varies between pages, such as ads and reader comments,
or the template of a site with too few pages.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from watchmill.llm.batches import make_row_udf, make_text_udf
from watchmill.llm.jobs import stored_result
from watchmill.llm.page_layout import PageLayout
from watchmill.operators.lookup import Lookup
from watchmill.operators.sieve import KeyBloomFilter
from watchmill.workspace import materialize

_MIN_PAGES, _ENOUGH_PAGES = 3, 100
_MIN_SHARE, _MIN_ARTICLE_SHARE = 0.25, 0.8
_WHOLE_PAGE_SUBTREE = -1
_SUBTREES_SCHEMA = (
    "array<struct<version: bigint, subtree: bigint, in_article: boolean>>"
)


@stored_result
def site_templates(
    pages: DataFrame,
    min_pages: int = _MIN_PAGES,
    min_share: float = _MIN_SHARE,
    min_article_share: float = _MIN_ARTICLE_SHARE,
    enough_pages: int = _ENOUGH_PAGES,
) -> DataFrame:
    """Return a row for each ``subtree`` hash that recurs on a ``host``.

    A block element is recurring if it appears on at least ``min_pages`` pages and ``min_share`` of
    the host's pages. Appearing on ``enough_pages`` pages waives the share requirement, which covers
    section templates on large hosts. Inside article markup, where sentences may legitimately
    repeat, the thresholds are ``min_pages`` and ``min_article_share`` instead. Pages are
    deduplicated by main text before counting, so a copied article is not treated as boilerplate.

    Counts are grouped by host and subtree, so a large host does not cause partition skew.
    """
    return _find_recurring_subtrees(
        _explode_page_subtrees(pages),
        min_pages,
        min_share,
        min_article_share,
        enough_pages,
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    ``templates`` is the output of ``site_templates`` and is computed from ``pages`` by default.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines.

    Null or empty HTML and template-only pages produce an empty string. Pages whose URL is null or
    has no host use markup heuristics only. Duplicate rows and rows with null ids each produce an
    output row, other columns are ignored, and empty input returns an empty DataFrame.
    """

    def extract_text(html: pa.Scalar, template: pa.Scalar) -> str:
        page = PageLayout((html.as_py() or b"").decode(errors="replace"))
        return page.main_text(frozenset(template.as_py() or ()))

    template_lookup = Lookup(_match_page_templates(pages, templates), "page")
    candidates_df, unmatched_df = KeyBloomFilter(template_lookup).split(
        pages.select("page_id", "url", "html", _page_key())
    )
    # A salted join would also materialize the HTML. AQE handles skew from heavily duplicated pages.
    joined_df = candidates_df.join(template_lookup.rows.hint("merge"), "page", "left")
    combined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    text = make_row_udf(extract_text, "string")(col("html").cast("binary"), "template")
    return combined_df.select("page_id", "url", text.alias("text"))


@stored_result
def _match_page_templates(pages: DataFrame, templates: DataFrame | None) -> DataFrame:
    """Collect the recurring subtrees present in each ``page`` into a ``template`` array."""
    subtrees_df = materialize(_explode_page_subtrees(pages))
    templates = (
        _find_recurring_subtrees(subtrees_df) if templates is None else templates
    )
    join_key = struct("host", "subtree")
    template_lookup = Lookup(templates.select(join_key.alias("key")).distinct(), "key")
    matched_df = template_lookup.attach(
        subtrees_df, join_key, how="left_semi", stored=True
    )
    return matched_df.groupBy("page").agg(collect_set("subtree").alias("template"))


def _explode_page_subtrees(pages: DataFrame) -> DataFrame:
    subtrees_udf = make_text_udf(
        lambda texts: [_hash_subtrees(text) for text in texts], _SUBTREES_SCHEMA
    )
    return (
        pages.select(_url_host(), _page_key(), "html")
        .filter(col("host").isNotNull())
        .select("host", "page", inline(subtrees_udf("html")))
    )


def _find_recurring_subtrees(
    subtrees_df: DataFrame,
    min_pages: int = _MIN_PAGES,
    min_share: float = _MIN_SHARE,
    min_article_share: float = _MIN_ARTICLE_SHARE,
    enough_pages: int = _ENOUGH_PAGES,
) -> DataFrame:
    counts_df = materialize(
        subtrees_df.drop("page")
        .distinct()
        .groupBy("host", "subtree", "in_article")
        .count()
        .filter(col("count") >= min_pages)
    )
    is_whole_page = col("subtree") == _WHOLE_PAGE_SUBTREE
    host_totals_df = counts_df.filter(is_whole_page).select(
        "host", col("count").alias("pages")
    )
    share = col("count") / col("pages")
    recurs_outside_article = (share >= min_share) | (col("count") >= enough_pages)
    is_recurring = when(col("in_article"), share >= min_article_share).otherwise(
        recurs_outside_article
    )
    recurring_df = (
        counts_df.filter(~is_whole_page)
        .join(host_totals_df, "host")
        .filter(is_recurring)
    )
    return materialize(recurring_df.select("host", "subtree"))


def _page_key() -> Column:
    return xxhash64(_url_host(), "html").alias("page")


def _url_host() -> Column:
    hostname = regexp_extract(
        lower("url"), r"^\s*(?:[a-z]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return nullif(hostname, lit("")).alias("host")


def _hash_subtrees(html: str) -> list[tuple[int, int, bool]]:
    """Return a whole-page sentinel and the distinct block hashes, tagged with a main text hash."""
    page = PageLayout(html)
    text_hash = xxhash.xxh3_64_intdigest(page.main_text().encode()) >> 1
    return [
        (text_hash, *subtree)
        for subtree in [(_WHOLE_PAGE_SUBTREE, False), *page.subtrees()]
    ]
