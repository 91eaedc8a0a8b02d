"""Extract the main text of web pages by removing DOM subtrees that repeat across pages of the same host."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lower,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.frames import map_texts, materialize, materialize_in, text_or_empty
from shelfcast.llm.html_tree import BLOCK_END, Element, Page
from shelfcast.session import create_scratch_folder, scratch_scope

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"
_TEMPLATE_COLUMNS = ("around", "within", "repeated", "of_one_story")
# Text that repeats only across pages of one story is kept as content if it has at least this many characters
# and is at least as long as the rest of the page.
_STORY_CHARS = 400


@dataclass(frozen=True)
class TemplateRule:
    """A subtree is part of a host's template if at least `min_pages` and `min_share` of its distinct pages have it."""

    min_pages: int
    min_share: float

    def __post_init__(self) -> None:
        if self.min_pages < 2 or not 0 < self.min_share <= 1:
            raise ValueError(
                "a template needs at least two pages and a share in (0, 1]"
            )

    def holds(self, n_pages: Column, host_pages: Column) -> Column:
        return (n_pages >= self.min_pages) & (n_pages >= self.min_share * host_pages)


def extract_main_text(
    pages: DataFrame,
    outside_article_rule: TemplateRule = TemplateRule(min_pages=3, min_share=0.4),
    inside_article_rule: TemplateRule = TemplateRule(min_pages=8, min_share=0.9),
    keep: Sequence[str] = ("page_id", "url"),
    min_repeat_pages: int = 5,
) -> DataFrame:
    """Extract the article text from each page's `html`, using its `url` to determine the host.

    Returns one row per input row with the `keep` columns, `text` (one line per block) and `n_template_blocks` (the
    number of template subtrees removed). Articles quote each other, so a stricter rule applies inside elements marked
    up as articles. Elsewhere, a subtree found on at least `min_repeat_pages` distinct pages counts as template
    regardless of its share, since a host may have many layouts. That rule preserves a story served in many layouts
    and never removes all of a page's text.

    Frequency counts can't detect boilerplate on hosts with few pages, rotating ads or user comments. Elements marked
    up as boilerplate are therefore removed too, as is everything outside the article elements, if there are any.

    Null `html` gives empty text. A page without a host has no template. Duplicate pages are counted once, but each
    gets its text. Pages are parsed in full, regardless of length or nesting depth. Result columns replace `keep`
    columns of the same name. Empty input gives empty output.
    """
    if min_repeat_pages < 2:
        raise ValueError("a template needs at least two pages")
    templates = find_page_templates(
        pages, outside_article_rule, inside_article_rule, min_repeat_pages
    )
    # The template lists grow with the input. A shuffle hash join streams the much larger HTML side without sorting it.
    joined = pages.join(
        templates.hint("shuffle_hash"), _page_key() == templates["page"], "left"
    )
    joined = joined.select(
        pages["*"],
        struct(*(templates[name] for name in _TEMPLATE_COLUMNS)).alias("_template"),
    )

    def extract_batch(
        htmls: pa.StringArray, templates: pa.StructArray
    ) -> Mapping[str, Sequence]:
        results = [
            _extract_page_text(
                Page(html), *(set(template[name] or ()) for name in _TEMPLATE_COLUMNS)
            )
            for html, template in zip(htmls.to_pylist(), templates.to_pylist())
        ]
        return dict(zip(("text", "n_template_blocks"), zip(*results)))

    inputs = [text_or_empty("html"), col("_template")]
    return map_texts(
        joined, extract_batch, "text string, n_template_blocks long", keep, inputs
    )


def find_page_templates(
    pages: DataFrame,
    outside_article_rule: TemplateRule,
    inside_article_rule: TemplateRule,
    min_repeat_pages: int,
) -> DataFrame:
    """Return the template subtree hashes for each `page`.

    `around` and `within` list the subtrees that satisfy the outside- and inside-article rules, and `repeated` lists
    those on at least `min_repeat_pages` distinct pages. Repeated subtrees whose pages all share the same longest text
    run are also listed in `of_one_story`.

    Each page lists only its own subtrees, however many its host repeats. The tables are materialized so that joins
    against them can split skewed keys.
    """

    def hash_subtrees(htmls: pa.StringArray) -> Mapping[str, Sequence]:
        results = [
            (
                page.hash,
                page.longest_run_hash(),
                list({element.hash for element in page.elements if element.is_block}),
            )
            for page in map(Page, htmls.to_pylist())
        ]
        return dict(zip(("content", "story", "subtrees"), zip(*results)))

    result_folder = create_scratch_folder(pages.sparkSession, "templates")
    with scratch_scope():
        keyed_pages = pages.select(
            _extract_host().alias("host"),
            _page_key().alias("page"),
            text_or_empty("html").alias("text"),
        )
        schema = "content long, story long, subtrees array<long>"
        hashed_pages = map_texts(
            keyed_pages.filter("host <> ''"), hash_subtrees, schema, ["host", "page"]
        )
        hashed_pages = materialize(
            hashed_pages.filter(size("subtrees") > 0), "subtrees"
        )
        subtree = explode("subtrees").alias("subtree")
        distinct_pages = hashed_pages.dropDuplicates(["host", "content"])
        host_counts = materialize(
            distinct_pages.groupBy("host").agg(count("*").alias("host_pages")), "hosts"
        )
        by_subtree = distinct_pages.select("host", "story", subtree).groupBy(
            "host", "subtree"
        )
        subtree_counts = by_subtree.agg(
            count("*").alias("count"),
            (F.min("story") == F.max("story")).alias("one_story"),
        )
        n_pages = col("count")
        host_pages = col("host_pages")
        candidates = subtree_counts.filter(
            n_pages
            >= min(
                outside_article_rule.min_pages,
                inside_article_rule.min_pages,
                min_repeat_pages,
            )
        )

        flagged_subtrees = candidates.join(host_counts, "host").select(
            "host",
            "subtree",
            outside_article_rule.holds(n_pages, host_pages).alias("around"),
            inside_article_rule.holds(n_pages, host_pages).alias("within"),
            (n_pages >= min_repeat_pages).alias("repeated"),
            ((n_pages >= min_repeat_pages) & col("one_story")).alias("of_one_story"),
        )
        template_subtrees = materialize(
            flagged_subtrees.filter(" OR ".join(_TEMPLATE_COLUMNS)), "chosen"
        )
        matches = hashed_pages.select("host", "page", subtree).join(
            template_subtrees, ["host", "subtree"]
        )
        agg_exprs = (
            collect_set(when(col(name), col("subtree"))).alias(name)
            for name in _TEMPLATE_COLUMNS
        )
        return materialize_in(matches.groupBy("page").agg(*agg_exprs), result_folder)


def _extract_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _page_key() -> Column:
    """Return a join key shared by all pages with the same host and HTML."""
    return xxhash64(_extract_host(), text_or_empty("html"))


def _extract_page_text(
    page: Page,
    outside_hashes: Set[int],
    inside_hashes: Set[int],
    repeated_hashes: Set[int],
    single_story_hashes: Set[int],
) -> tuple[str, int]:
    text, n_blocks = _strip_template(
        page, outside_hashes, inside_hashes, repeated_hashes
    )
    if single_story_hashes:
        result_with_story = _strip_template(
            page, outside_hashes, inside_hashes, repeated_hashes - single_story_hashes
        )
        if not text or len(result_with_story[0]) - len(text) >= max(
            len(text), _STORY_CHARS
        ):
            text, n_blocks = result_with_story
    return (
        (text, n_blocks)
        if text
        else _strip_template(page, outside_hashes, inside_hashes, set())
    )


def _strip_template(
    page: Page,
    outside_hashes: Set[int],
    inside_hashes: Set[int],
    repeated_hashes: Set[int],
) -> tuple[str, int]:
    def is_template(element: Element) -> bool:
        if element.is_article or element.in_article or element.holds_main:
            return element.hash in inside_hashes
        return element.hash in outside_hashes or (
            element.hash in repeated_hashes and not element.holds_article
        )

    template = [element for element in page.elements if is_template(element)]
    boilerplate = [
        element
        for element in page.elements
        if element.is_furniture and not element.holds_main
    ]
    is_deleted = _count_covering_elements(template + boilerplate, len(page.runs))
    remaining_runs = [
        "" if deleted and run is not BLOCK_END else run
        for run, deleted in zip(page.runs, is_deleted)
    ]

    in_article = _count_covering_elements(
        (element for element in page.elements if element.is_article), len(page.runs)
    )
    article_text = _render_lines(
        run if inside else BLOCK_END for run, inside in zip(remaining_runs, in_article)
    )
    return article_text or _render_lines(remaining_runs), len(template)


def _count_covering_elements(elements: Iterable[Element], n_runs: int) -> Iterable[int]:
    """Count how many of `elements` contain each text run."""
    deltas = [0] * (n_runs + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.end] -= 1
    return accumulate(deltas)


def _render_lines(runs: Iterable[str | None]) -> str:
    blocks = (
        "".join(block).split()
        for is_end, block in groupby(runs, lambda run: run is BLOCK_END)
        if not is_end
    )
    return "\n".join(" ".join(words) for words in blocks if words)
