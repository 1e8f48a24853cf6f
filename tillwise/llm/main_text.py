"""Main content extraction and boilerplate removal for web pages.

Branches with low importance in the host's style tree are removed from every page. Entropy cannot
detect boilerplate whose text varies between pages, such as ads and reader comments, or any on a
single-page host. Branches identified as boilerplate by their markup and containers with high link
density are therefore removed too. In what remains, the article is the smallest branch enclosing
the headline that contains a large enough share of the text, on this page or across the site.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import with_computed_columns, temp_column_name, sanitize_text
from tillwise.llm.hot_keys import salted_join
from tillwise.llm.page_tree import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    PageTree,
)
from tillwise.llm.site_style import (
    MIN_IMPORTANCE,
    extract_host,
    page_fingerprint,
    build_templates,
)
from tillwise.sizing import broadcast_if_small

MAX_LINK_DENSITY = 0.7

# Minimum share of the page's or site's text for an ancestor of the headline to be the article.
MIN_ARTICLE_SHARE = 0.25

# Without a headline, the article is the innermost container that reaches either text share.
DOMINANT_ON_PAGE, DOMINANT_ON_SITE = 0.9, 0.6


def extract(pages: DataFrame, min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """Add the main ``text`` extracted from each row's full ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null pages and pages with no article produce an empty string. Pages whose
    ``url`` has no host use markup heuristics only. Duplicates of a page on the same host never
    cause all of its text to be removed.
    """
    joined = pages
    join_key = temp_column_name()
    host_template_col = temp_column_name()
    page_template_col = temp_column_name()
    by_host, by_page = build_templates(pages, min_importance, MIN_ARTICLE_SHARE)
    for key_expr, lookup, template_col in (
        (extract_host("url"), by_host, host_template_col),
        (page_fingerprint(), by_page, page_template_col),
    ):
        keyed = joined.withColumn(join_key, key_expr)
        lookup = lookup.toDF(join_key, template_col)
        key_counts = pages.groupBy(key_expr).count()
        joined = salted_join(
            keyed, lookup, join_key, key_counts, "left", prepare=broadcast_if_small
        ).drop(join_key)

    def extract_batch(rows: pa.StructArray) -> list[list[str]]:
        texts = []
        for html, *templates in zip(*(field.to_pylist() for field in rows.flatten())):
            noisy_nodes = {
                node for template in templates if template for node in template["noisy"]
            }
            text_shares = dict(
                entry
                for template in templates
                if template
                for entry in template["shares"]
            )
            texts.append(extract_article_text(PageTree(html), noisy_nodes, text_shares))
        return [texts]

    source = F.struct(
        sanitize_text("html").alias("html"), host_template_col, page_template_col
    )
    extracted = with_computed_columns(
        joined, source, extract_batch, "text string"
    ).drop(host_template_col, page_template_col)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_article_text(
    page: PageTree, noisy_nodes: Collection[int], text_shares: Mapping[int, float]
) -> str:
    """Extract the article using the noisy nodes and largest text shares of the host's style tree."""
    blocks = _drop_link_heavy_containers(
        page, _drop_branches(page, page.blocks, _find_boilerplate_branches(page))
    )
    blocks = (
        _drop_branches(page, blocks, _find_template_branches(page, noisy_nodes))
        or blocks
    )
    in_article = _subtree_mask(page, [_find_article_element(page, blocks, text_shares)])
    return "\n".join(block.text for block in blocks if in_article[block.element])


def _find_template_branches(page: PageTree, noisy_nodes: Collection[int]) -> list[int]:
    """Find noisy branches, excluding plain article paragraphs and headings, which may repeat."""
    content_tag_counts = _count_subtree_tags(page, ("article", "main"))
    return [
        idx
        for idx, element in enumerate(page.elements)
        if element.node in noisy_nodes
        and not content_tag_counts[idx]
        and (element.tag in CONTAINER_TAGS or element.names or not element.in_article)
    ]


def _find_boilerplate_branches(page: PageTree) -> list[int]:
    """Find branches whose markup indicates boilerplate, unless they wrap the article itself."""
    sizes = _sizes(page, page.blocks)
    has_main = _count_subtree_tags(page, ("main",))
    has_headline = _count_subtree_tags(page, ("h1",))
    has_article = _count_subtree_tags(page, ("article",))
    branches = _find_reader_comments(page, has_headline) if has_article[0] > 1 else []
    for idx, element in enumerate(page.elements):
        is_header = element.tag == "header" or "header" in element.names
        is_candidate = not BOILERPLATE_WORDS.isdisjoint(element.names)
        is_candidate = is_candidate or element.tag == "form" and not has_article[idx]
        is_candidate = (
            is_candidate or is_header and not (element.in_article and has_headline[idx])
        )
        wraps_article = has_main[idx] or has_headline[idx] and 2 * sizes[idx] > sizes[0]
        if element.tag in BOILERPLATE_TAGS or is_candidate and not wraps_article:
            branches.append(idx)
    return branches


def _find_reader_comments(page: PageTree, has_headline: list[int]) -> list[int]:
    """Find articles nested in the headline's article, the HTML convention for reader comments."""
    articles = [
        idx for idx, element in enumerate(page.elements) if element.tag == "article"
    ]
    in_main_article = _subtree_mask(
        page, [idx for idx in articles if has_headline[idx]]
    )
    return [i for i in articles if in_main_article[i] and not has_headline[i]]


def _drop_link_heavy_containers(page: PageTree, blocks: list[Block]) -> list[Block]:
    """Drop link-heavy containers bottom-up so they do not inflate their ancestors' link density."""
    sizes = [0] * len(page.elements)
    link_chars = [0.0] * len(page.elements)
    link_heavy = []
    for element, text, link_share in blocks:
        sizes[element] += len(text)
        link_chars[element] += (
            len(text) * link_share * (page.elements[element].tag != "h1")
        )
    for idx in range(len(page.elements) - 1, 0, -1):
        element = page.elements[idx]
        if (
            element.tag in CONTAINER_TAGS
            and link_chars[idx] > MAX_LINK_DENSITY * sizes[idx]
        ):
            link_heavy.append(idx)
        else:
            sizes[element.parent] += sizes[idx]
            link_chars[element.parent] += link_chars[idx]
    return _drop_branches(page, blocks, link_heavy)


def _find_article_element(
    page: PageTree, blocks: list[Block], text_shares: Mapping[int, float]
) -> int:
    """Return the index of the element that contains the article."""
    elements = page.elements
    sizes = _sizes(
        page, (block for block in blocks if elements[block.element].tag != "h1")
    )
    if not sizes[0]:
        return 0
    page_shares = [size / sizes[0] for size in sizes]
    site_shares = [
        text_shares.get(element.node, 0) if size else 0
        for element, size in zip(elements, sizes)
    ]

    headlines = [
        block.element for block in blocks if elements[block.element].tag == "h1"
    ]
    article_headlines = [idx for idx in headlines if elements[idx].in_article]
    if article_headlines:
        return next(
            i
            for i in _self_and_ancestors(page, article_headlines[0])
            if elements[i].tag in ("article", "main")
        )
    if len(headlines) == 1:
        ancestors = _self_and_ancestors(page, headlines[0])
        return next(
            i
            for i in ancestors
            if max(page_shares[i], site_shares[i]) >= MIN_ARTICLE_SHARE
        )

    # A container's direct text belongs with its child containers, so do not descend past it.
    containers = _nearest_containers(page)
    containers_with_text = {containers[block.element] for block in blocks}
    article_idx = 0
    for idx, element in enumerate(elements):
        if element.tag in ("article", "main") and page_shares[idx] > 0.5:
            article_idx = idx
        elif (
            element.parent == article_idx
            and element.tag in CONTAINER_TAGS
            and article_idx not in containers_with_text
        ):
            if (
                page_shares[idx] >= DOMINANT_ON_PAGE
                or site_shares[idx] >= DOMINANT_ON_SITE
            ):
                article_idx = idx
    return article_idx


def _self_and_ancestors(page: PageTree, idx: int) -> Iterator[int]:
    """Yield an element's index, followed by those of its ancestors up to the root."""
    while idx >= 0:
        yield idx
        idx = page.elements[idx].parent


def _nearest_containers(page: PageTree) -> list[int]:
    """Return each element's nearest container (itself or an ancestor), defaulting to the root."""
    containers = [0]
    for idx, element in enumerate(page.elements[1:], 1):
        containers.append(
            idx if element.tag in CONTAINER_TAGS else containers[element.parent]
        )
    return containers


def _sizes(page: PageTree, blocks: Iterable[Block]) -> list[int]:
    """Return the total text length of the ``blocks`` in each element's subtree."""
    sizes = [0] * len(page.elements)
    for block in blocks:
        sizes[block.element] += len(block.text)
    return _sum_subtrees(page, sizes)


def _count_subtree_tags(page: PageTree, tags: Collection[str]) -> list[int]:
    """Count occurrences of ``tags`` in each element's subtree, including the element itself."""
    return _sum_subtrees(page, [element.tag in tags for element in page.elements])


def _sum_subtrees(page: PageTree, values: list[int]) -> list[int]:
    for idx in range(len(values) - 1, 0, -1):
        values[page.elements[idx].parent] += values[idx]
    return values


def _subtree_mask(page: PageTree, branches: list[int]) -> list[bool]:
    """Return a boolean mask of the elements in ``branches`` and their descendants."""
    roots = set(branches)
    mask = [0 in roots]
    for idx, element in enumerate(page.elements[1:], 1):
        mask.append(mask[element.parent] or idx in roots)
    return mask


def _drop_branches(
    page: PageTree, blocks: list[Block], branches: list[int]
) -> list[Block]:
    if not branches:
        return blocks
    is_dropped = _subtree_mask(page, branches)
    return [block for block in blocks if not is_dropped[block.element]]
