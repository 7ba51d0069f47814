"""Main-text extraction from web pages by removing each site's template.

Every element subtree is hashed, Spark counts the hashes per host, and subtrees that are frequent
across the host's pages, or across its pages with the same layout and language, are removed. Outside
the article, subtrees are also matched by layout position alone, which catches menus, adverts and
comments whose text changes from page to page.
Markup heuristics then remove boilerplate too rare to detect by frequency, as on a single-page host.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, explode, expr, struct
from xxhash import xxh3_64_intdigest

from alicerce.functions.expressions import aliased_columns, unique_column_name
from alicerce.llm.corpus import make_block_udf
from alicerce.llm.markup import HEADING_TAGS, Element, HtmlOutline
from alicerce.llm.url_filter import url_host
from alicerce.operators.joins import broadcast_if_small
from alicerce.sources.scratch import materialize

# Tags, and tokens in a class, id or role, that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies dialog footer header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

_HTML = "make_valid_utf8(coalesce(html, ''))"
_URL = "make_valid_utf8(coalesce(url, ''))"
_PAGE_ARROW_TYPE = pa.struct(
    {"layout": pa.int64(), "version": pa.int64(), "subtrees": pa.list_(pa.int64())}
)
_DECLARED_LANGUAGE = re.compile(
    r"""<html\s[^<>]*?\blang\s*+=\s*+["']?([\w-]++)""", re.IGNORECASE
)
_PATH_LANGUAGE = re.compile(
    r"^[^/]*+//[^/?#]*+/([a-z]{2}(?:[-_][a-z]{2,4})?)/", re.IGNORECASE
)


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = 5,
    min_fraction: float = 0.5,
    min_article_fraction: float = 0.9,
) -> DataFrame:
    """Return the ``template`` (hashes of frequent subtrees) for each ``host`` and ``layout``.

    The row with a null layout applies to the whole host. Other rows add subtrees that are frequent
    only among pages with the same article position and language.

    A subtree must appear on at least ``min_pages`` pages and on ``min_fraction`` of the host's or
    layout's pages. Inside an article, where authors legitimately repeat content, the threshold is
    ``min_article_fraction`` instead. Duplicates of an article count as one page, and pages without
    a host are ignored. Template size is bounded by the average number of subtrees per page divided
    by the fraction, regardless of host size.
    """
    fingerprint_udf = make_block_udf(
        _fingerprint_pages, "layout BIGINT, version BIGINT, subtrees ARRAY<BIGINT>"
    )
    fingerprints = materialize(
        pages.select(url_host(col("url")).alias("host"), "url", "html")
        .where("host <> ''")
        .select("host", fingerprint_udf(expr(_HTML), expr(_URL)).alias("page"))
        .select("host", "page.*")
    )

    def find_frequent_subtrees(*group_cols: str) -> DataFrame:
        totals = fingerprints.groupBy(*group_cols).agg(
            *aliased_columns(total="count(DISTINCT version)")
        )
        return (
            fingerprints.select(
                *group_cols, "version", explode("subtrees").alias("subtree")
            )
            .groupBy(*group_cols, "subtree")
            .agg(*aliased_columns(pages="count(DISTINCT version)"))
            .where(col("pages") >= min_pages)
            .join(
                broadcast_if_small(totals.where(col("total") >= min_pages)),
                list(group_cols),
            )
            .where(
                f"pages >= total * if(subtree & 1 = 1, {min_article_fraction}, {min_fraction})"
            )
            .select(*group_cols, "subtree")
        )

    host_subtrees = materialize(find_frequent_subtrees("host"))
    layout_subtrees = find_frequent_subtrees("host", "layout").join(
        host_subtrees, ["host", "subtree"], "left_anti"
    )
    return materialize(
        layout_subtrees.unionByName(host_subtrees, allowMissingColumns=True)
        .groupBy("host", "layout")
        .agg(*aliased_columns(template="collect_list(subtree)"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, use_markup: bool = True
) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, one block per line in order.

    ``templates`` defaults to :func:`detect_site_templates` on the same pages. If ``use_markup`` is
    false, only template matches are removed. Character references are decoded and whitespace is
    collapsed. Null html produces empty text, a page with a null url has no template, duplicate rows
    are preserved, and empty input produces empty output.
    """

    def extract_batch(markups: pa.Array, hashes: pa.Array) -> pa.Array:
        rows = zip(markups.to_pylist(), hashes.to_pylist())
        texts = [
            _Page(markup).text(set(template or ()), use_markup)
            for markup, template in rows
        ]
        return pa.array(texts, pa.string())

    temp_names = ("_site", "_host", "_layout", "_extra")
    site_col, host_col, layout_col, extra_col = (
        unique_column_name(pages, name) for name in temp_names
    )
    templates = detect_site_templates(pages) if templates is None else templates
    host_templates = templates.groupBy("host").agg(
        *aliased_columns(
            template="first(template) FILTER (WHERE layout IS NULL)",
            layouts="count(layout)",
        )
    )
    host_lookup = broadcast_if_small(host_templates.select(struct("*").alias(site_col)))
    df = pages.withColumn(host_col, url_host(col("url")))
    df, hashes = (
        df.join(host_lookup, col(host_col) == col(site_col).host, "left"),
        col(site_col).template,
    )

    layout_templates = templates.where("layout IS NOT NULL")
    if not layout_templates.isEmpty():
        # Hashing a page's layout needs an extra parse, so skip hosts with no layout templates.
        markup = expr(f"if({site_col}.layouts > 0, {_HTML}, '')")
        df = df.withColumn(
            layout_col, make_block_udf(_hash_page_layouts, "BIGINT")(markup, expr(_URL))
        )
        layout_lookup = broadcast_if_small(
            layout_templates.select(struct("*").alias(extra_col))
        )
        join_condition = expr(
            f"{host_col} = {extra_col}.host AND {layout_col} = {extra_col}.layout"
        )
        df = df.join(layout_lookup, join_condition, "left")
        hashes = concat(
            *(coalesce(col(name).template, array()) for name in (site_col, extra_col))
        )
    text = make_block_udf(extract_batch, "STRING")(expr(_HTML), hashes)
    return df.withColumn("text", text).drop(site_col, host_col, layout_col, extra_col)


def _fingerprint_pages(markups: pa.Array, urls: pa.Array) -> pa.Array:
    pages = zip(map(_Page, markups.to_pylist()), urls.to_pylist())
    return pa.array(
        [(page.layout(url), *page.describe()) for page, url in pages], _PAGE_ARROW_TYPE
    )


def _hash_page_layouts(markups: pa.Array, urls: pa.Array) -> pa.Array:
    pages = zip(map(_Page, markups.to_pylist()), urls.to_pylist())
    return pa.array([page.layout(url) for page, url in pages], pa.int64())


def _language(pattern: re.Pattern, text: str) -> str:
    return match[1].lower() if (match := pattern.search(text)) else ""


def _hash_subtree(text: str, in_article: bool = False) -> int:
    """Hash text to a non-negative long whose lowest bit flags a subtree inside an article."""
    return xxh3_64_intdigest(text.encode()) >> 2 << 1 | in_article


def _with_ancestors(elements: Iterable[Element]) -> list[Element]:
    """Return the elements and their ancestors without duplicates, walking from child to parent."""
    visited: dict[Element, None] = {}
    for element in elements:
        while element and element not in visited:
            visited[element] = None
            element = element.parent
    return list(visited)


class _Page:
    """A parsed HTML page with its article and boilerplate elements identified."""

    def __init__(self, markup: str):
        outline = HtmlOutline(markup)
        self._body = outline.elements[0]
        self._blocks = outline.blocks
        self._elements = [element for element in outline.elements if element.parts]
        self._headlines = self._find_headlines(outline.title)
        self._headed = set(_with_ancestors(self._headlines))
        self._marked = self._subtrees(
            lambda element: element.tag in ("article", "main")
        )
        self._furniture = self._find_furniture()
        roots = self._find_article()
        self._is_delimited = self._body not in roots
        self._spine = set(_with_ancestors(roots))
        self._article = self._subtrees(roots.__contains__)
        self._roots = roots
        self._language = _language(_DECLARED_LANGUAGE, markup)

    def layout(self, url: str) -> int:
        """Hash the language and article position, falling back to the body's named children."""
        named_children = (
            e for e in self._elements if e.parent is self._body and e.names
        )
        slots = sorted(
            {e.slot for e in (self._roots if self._is_delimited else named_children)}
        )
        return _hash_subtree(
            " ".join([self._language, _language(_PATH_LANGUAGE, url), *slots])
        )

    def describe(self) -> tuple[int, list[int]]:
        """Return the article's content hash, for deduplication, and the distinct subtree hashes."""
        hashes = {
            subtree for element in self._elements for subtree in self._hashes(element)
        }
        return _hash_subtree(self.text((), use_markup=True)), list(hashes)

    def text(self, template: Collection[int], use_markup: bool) -> str:
        blocks = self._blocks
        if template:
            template_elements = self._subtrees(
                lambda e: any(h in template for h in self._hashes(e))
            )
            blocks = [
                block for block in blocks if block.element not in template_elements
            ]
        if use_markup:
            content = self._article - self._furniture
            links_allowed = self._marked | self._headlines
            blocks = [
                block
                for block in blocks
                if block.element in content
                and (block.element in links_allowed or not block.mostly_links)
            ]
        return "\n".join(block.text for block in blocks)

    def _hashes(self, element: Element) -> tuple[int, ...]:
        if element in self._spine:
            return ()
        if element in self._article:
            return (_hash_subtree(element.content, self._is_delimited),)
        return _hash_subtree(element.content), _hash_subtree(element.slot)

    def _subtrees(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching ``predicate`` and all their descendants."""
        selected: set[Element] = set()
        for element in self._elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected

    def _find_headlines(self, title: str) -> set[Element]:
        """Return the ``h2`` elements matching most of the page title, falling back to ``h1``."""
        title_matches = {
            block.element
            for block in self._blocks
            if block.element.tag == "h2"
            and len(title) < 2 * block.prose
            and block.text in title
        }
        return title_matches or {
            element for element in self._elements if element.tag == "h1"
        }

    def _find_furniture(self) -> set[Element]:
        """Find boilerplate by markup, excluding article wrappers such as a page-wide form."""
        known_content = [
            e for e in self._marked if e.tag == "main" or e in self._headlines
        ]
        wrappers = {
            element for element in self._headed if 2 * element.prose > self._body.prose
        }
        wrappers.update(_with_ancestors(known_content))

        def is_boilerplate(element: Element) -> bool:
            name_matches = (
                element.tag not in HEADING_TAGS
                and not BOILERPLATE_NAMES.isdisjoint(element.names)
            )
            return (
                name_matches or element.tag in BOILERPLATE_TAGS
            ) and element not in wrappers

        return self._subtrees(is_boilerplate)

    def _find_article(self) -> set[Element]:
        """Find the article roots, trying ``article``, ``main``, then the headline's container."""
        content = [
            element for element in self._elements if element not in self._furniture
        ]
        articles = {element for element in content if element.tag == "article"}
        if articles:
            content_headlines = self._marked & self._headlines
            return (articles & self._headed) or (articles | content_headlines)
        if main_elements := {element for element in content if element.tag == "main"}:
            return main_elements
        headline = next(
            (element for element in content if element in self._headlines), None
        )
        return {self._around(headline, content) if headline else self._body}

    def _around(self, headline: Element, content: list[Element]) -> Element:
        """Find the headline's nearest ancestor with as much prose as the longest paragraph run."""
        prose_lengths = Counter({None: 1})
        candidates = set(content) - {headline}
        for block in self._blocks:
            if block.element in candidates and not block.mostly_links:
                container = (
                    block.element.parent if block.element.tag == "p" else block.element
                )
                prose_lengths[container] += block.prose
        min_prose_length = headline.prose + max(prose_lengths.values())
        ancestors = (e for e in _with_ancestors([headline]) if e.tag != "section")
        return next((e for e in ancestors if e.prose >= min_prose_length), self._body)
