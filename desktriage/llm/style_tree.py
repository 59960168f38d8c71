"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, whose nodes are the elements that share a path of tags and classes.
Template layout and text are the same on every page, while content varies, so a node's importance is based on the
entropy of its child layouts and on how rarely its text repeats across pages. Elements marked up as menus, ads or
comments get no importance, because they vary as much as content does. Extraction keeps the branch around a page's
highest-scoring text and drops all other branches, along with any low-importance boxes inside the main branch.

The tree is built by aggregating over node hashes, so no host, however large, has to fit in a single task. Neither does
its tree: each page is joined only to the statistics of its own nodes. Pages with the same outline (set of nodes) share
that lookup.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from desktriage.llm.batches import Columns, map_batches, split_batches
from desktriage.llm.corpus import text_bytes
from desktriage.llm.dom import HEADING_TAGS, Element, Page, hash_to_long, parse_page
from desktriage.llm.scratch import join_aggregate, store, stores_result
from desktriage.llm.url_filter import url_host
from desktriage.runtime import ensure_min_parallelism

_MAX_BROADCAST_NODES = 1_000_000

# Observation kinds: one of a node's texts, its child layout, or the outline of a page that contains it.
_TEXT, _LAYOUT, _OUTLINE = range(3)

_PRESENTATION_WEIGHT = 0.1
_MAIN_BRANCH_FRACTION = 0.6
_BOX_TAGS = frozenset("article center div form main section".split())
# These tags also count as boxes when they have their own class.
_NOTE_TAGS = frozenset("ol p table ul".split())
_CONTAINER_TAGS = _BOX_TAGS | {"td"}


class NodeStatistics(NamedTuple):
    """A node's layout variability, text variability and non-link text fraction (all 0 to 1), and mean text length."""

    presentation: float
    variety: float
    unlinked: float
    n_chars: float

    @property
    def content(self) -> float:
        """The importance of the node's own text."""
        return self.variety * self.unlinked


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages``, extracting the text from its full ``html``.

    A branch is dropped if its importance is below ``threshold`` times that of the page's highest-scoring text (the
    first one on ties). Character references are decoded, whitespace is collapsed, and blocks are joined with a space.
    Null or empty pages and pages without main text yield an empty string. URLs without a host are treated as one site.
    Duplicate rows and null ids are passed through, other columns are ignored, and empty input gives an empty result.
    """
    trees = site_style_trees(pages)
    if (trees.agg(F.sum(F.size("nodes"))).first()[0] or 0) <= _MAX_BROADCAST_NODES:
        trees = F.broadcast(trees)
    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        *_site_and_markup_columns(),
    )
    parsed = map_batches(
        ensure_min_parallelism(html_df),
        _parse_pages,
        "page_id long, url string, site long, outline long, page binary",
    )
    with_trees = parsed.join(trees, ["site", "outline"], "left")
    return map_batches(
        with_trees,
        partial(_clean_pages, threshold),
        "page_id long, url string, text string",
    )


@stores_result
def site_style_trees(pages: DataFrame) -> DataFrame:
    """Return the ``nodes`` and their statistics for each ``site`` (host hash) and page ``outline``.

    Only nodes that occur on more than one page are listed. Statistics for the rest can be derived from their own page.
    """
    schema = (
        "site long, node long, kind long, feature long, n_chars long, n_link_chars long"
    )
    observations = map_batches(
        ensure_min_parallelism(pages.select(*_site_and_markup_columns())),
        _emit_node_observations,
        schema,
    )
    counts = observations.groupBy("site", "node", "kind", "feature").agg(
        F.count("*").alias("pages"),
        F.sum("n_chars").alias("n_chars"),
        F.sum("n_link_chars").alias("n_link_chars"),
    )
    counts = store(counts, "features")
    features = counts.where(F.col("kind") != _OUTLINE)
    layout_pages = F.when(F.col("kind") == _LAYOUT, F.col("pages")).otherwise(0)
    n_pages = F.sum(layout_pages)
    total_chars = F.greatest(F.sum("n_chars"), F.lit(1))
    # Use log base (n_pages + 1) so that a small sample of pages cannot produce an extreme score.
    layout_entropy = (
        F.log(n_pages) - F.sum(layout_pages * F.log("pages")) / n_pages
    ) / F.log1p(n_pages)
    text_entropy = (
        F.sum(F.col("n_chars") * F.log("pages")) / total_chars / F.log1p(n_pages)
    )
    non_link_ratio = F.greatest(1 - F.sum("n_link_chars") / total_chars, F.lit(0.0))
    statistics = F.array(
        layout_entropy, 1 - text_entropy, non_link_ratio, F.sum("n_chars") / n_pages
    )
    nodes = features.groupBy("site", "node").agg(
        n_pages.alias("pages"), statistics.alias("statistics")
    )
    outlines = counts.where(F.col("kind") == _OUTLINE).select(
        "site", "node", F.col("feature").alias("outline")
    )
    shared_nodes = join_aggregate(outlines, nodes.where("pages > 1"), ["site", "node"])
    return shared_nodes.groupBy("site", "outline").agg(
        F.collect_list(F.struct("node", "statistics")).alias("nodes")
    )


def extract_page_text(
    page: Page, tree: Mapping[int, NodeStatistics], threshold: float
) -> str:
    """Return the text of the page's important branches. Nodes missing from ``tree`` are scored from this page alone."""
    node_stats, article_ids = {}, set()
    for element in page.elements:
        if (
            element.surrounding
            or element.parent
            and element.parent.id not in node_stats
        ):
            continue
        non_link_ratio = max(0.0, 1 - element.n_link_chars / max(element.n_chars, 1))
        stats = tree.get(element.id) or NodeStatistics(
            1.0, 1.0, non_link_ratio, element.n_chars
        )
        # Links usually indicate a menu, but inside an article or a title they count as regular text.
        if (
            element.tag == "article"
            or element.parent
            and element.parent.id in article_ids
        ):
            article_ids.add(element.id)
        non_link_ratio = (
            1.0 if element.id in article_ids or element.tag == "h1" else stats.unlinked
        )
        node_stats[element.id] = stats._replace(
            unlinked=non_link_ratio,
            n_chars=max(stats.n_chars, 1.0) * bool(element.n_chars),
        )

    page = page._replace(
        elements=[element for element in page.elements if element.id in node_stats]
    )
    top_element = _find_top_content_element(page.elements, node_stats)
    if top_element and article_ids and node_stats[top_element.id].content < threshold:
        top_element = _find_top_content_element(
            [element for element in page.elements if element.id in article_ids],
            node_stats,
        )
    if not top_element:
        return ""
    content_ids = _select_content_nodes(
        page, node_stats, top_element, threshold * node_stats[top_element.id].content
    )
    return " ".join(text for element, text in page.blocks if element.id in content_ids)


def _find_top_content_element(
    elements: list[Element], node_stats: Mapping[int, NodeStatistics]
) -> Element | None:
    text_elements = (element for element in elements if element.n_chars)
    return max(
        text_elements,
        key=lambda element: node_stats[element.id].content
        * node_stats[element.id].n_chars,
        default=None,
    )


def _select_content_nodes(
    page: Page,
    node_stats: Mapping[int, NodeStatistics],
    top_element: Element,
    min_importance: float,
) -> set[int]:
    """Return the main branch's node ids, minus low-importance boxes. Headings and plain paragraphs, lists and cells are not boxes."""
    content_ids = set(_find_main_path(page, node_stats, top_element, min_importance))
    importance = _compute_branch_importance(page, node_stats)
    root = page.elements[0]
    body_text_ids = set()
    for element in reversed(page.elements[1:]):
        if element.tag not in HEADING_TAGS and (
            element.n_chars or element.id in body_text_ids
        ):
            body_text_ids |= {element.id, element.parent.id}
    for element in page.elements[1:]:
        is_box = element.id in body_text_ids and (
            element.tag in _BOX_TAGS or element.is_styled and element.tag in _NOTE_TAGS
        )
        if element.parent.id in content_ids and (
            importance[element.id] >= min_importance
            or not (is_box or element.parent is root)
        ):
            content_ids.add(element.id)
    return (
        content_ids
        if node_stats[root.id].content >= min_importance
        else content_ids - {root.id}
    )


def _compute_branch_importance(
    page: Page, node_stats: Mapping[int, NodeStatistics]
) -> dict[int, float]:
    """Score nodes bottom-up, blending presentation with the length-weighted mean importance of their text and children."""
    importance = {}
    weighted_sums = Counter()
    lengths = Counter()
    for element in reversed(page.elements):
        stats = node_stats[element.id]
        length = lengths[element.id] + stats.n_chars
        mean = (weighted_sums[element.id] + stats.content * stats.n_chars) / max(
            length, 1.0
        )
        presentation_weight = _PRESENTATION_WEIGHT if element.layout else 0.0
        importance[element.id] = (
            presentation_weight * stats.presentation + (1 - presentation_weight) * mean
        )
        if element.parent:
            weighted_sums[element.parent.id] += importance[element.id] * length
            lengths[element.parent.id] += length
    return importance


def _find_main_path(
    page: Page,
    node_stats: Mapping[int, NodeStatistics],
    top_element: Element,
    min_importance: float,
) -> list[int]:
    """Return the node ids from ``top_element`` up to the first container with the title and most of the important text."""
    content_scores = Counter()
    title_counts = Counter()
    for element in reversed(page.elements):
        if (stats := node_stats[element.id]).content >= min_importance:
            content_scores[element.id] += stats.content * stats.n_chars
            title_counts[element.id] += element.tag == "h1" and stats.n_chars > 0
        if element.parent:
            content_scores[element.parent.id] += content_scores[element.id]
            title_counts[element.parent.id] += title_counts[element.id]
    path = [top_element]
    while path[-1].parent:
        path.append(path[-1].parent)
    root_id = path[-1].id
    start_height = next(
        (height for height, element in enumerate(path) if element.tag == "article"), 0
    )
    for height, element in enumerate(path[start_height:], start_height):
        covers_title = title_counts[element.id] or not title_counts[root_id]
        is_dominant = (
            content_scores[element.id]
            >= _MAIN_BRANCH_FRACTION * content_scores[root_id]
            or element.tag == "article"
        )
        if covers_title and is_dominant and element.tag in _CONTAINER_TAGS:
            return [element.id for element in path[: height + 1]]
    return [element.id for element in path]


def _site_and_markup_columns() -> tuple[Column, Column]:
    return F.xxhash64(url_host(F.col("url"))).alias("site"), text_bytes("html").alias(
        "text"
    )


def _iter_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, Page]]:
    for site, markup in zip(
        batch["site"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        yield site, parse_page(markup.decode("utf-8-sig", "replace"), site)


def _hash_page_structure(page: Page) -> int:
    return hash_to_long(str(sorted(element.id for element in page.elements)))


def _emit_node_observations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit a layout row and one row per distinct text for each node of each page, plus a row per node and outline."""
    for batch in split_batches(batches):
        observations, outlines = [], {}
        for site, page in _iter_pages(batch):
            outlines[site, _hash_page_structure(page)] = page.elements
            for node in page.elements:
                observations.append(
                    (
                        site,
                        node.id,
                        _LAYOUT,
                        hash_to_long(">".join(node.layout)),
                        0,
                        node.n_link_chars,
                    )
                )
            lengths = Counter()
            for node, text in page.blocks:
                lengths[node.id, hash_to_long(text)] += len(text)
            observations += [
                (site, node_id, _TEXT, feature, length, 0)
                for (node_id, feature), length in lengths.items()
            ]
        for (site, outline), elements in outlines.items():
            observations += [
                (site, node.id, _OUTLINE, outline, 0, 0) for node in elements
            ]
        yield list(np.array(observations, np.int64).T)


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches):
        pages = [page for _, page in _iter_pages(batch)]
        yield batch["page_id"], batch["url"], batch["site"], list(
            map(_hash_page_structure, pages)
        ), list(map(_serialize_page, pages))


def _serialize_page(page: Page) -> bytes:
    """Pickle a page using only built-in types, so that workers can load it without importing this package."""
    get_fields = attrgetter(*Element.__slots__[2:])
    elements = [
        (element.id, element.parent and element.parent.id, *get_fields(element))
        for element in page.elements
    ]
    return pickle.dumps(
        (elements, [(element.id, text) for element, text in page.blocks])
    )


def _deserialize_page(payload: bytes) -> Page:
    (element_records, blocks), elements = pickle.loads(payload), {}
    for node_id, parent_id, *fields in element_records:
        elements[node_id] = Element(node_id, elements.get(parent_id), *fields)
    return Page(
        list(elements.values()), [(elements[node_id], text) for node_id, text in blocks]
    )


def _clean_pages(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        tree_cache = {}
        for chunk in split_batches([batch], column="page"):
            texts = []
            for row_idx, key in enumerate(
                zip(
                    chunk["site"].to_pylist(), chunk["outline"].to_pylist(), strict=True
                )
            ):
                if key not in tree_cache:
                    shared_nodes = chunk["nodes"][row_idx].as_py() or ()
                    tree_cache[key] = {
                        node["node"]: NodeStatistics(*node["statistics"])
                        for node in shared_nodes
                    }
                texts.append(
                    extract_page_text(
                        _deserialize_page(chunk["page"][row_idx].as_py()),
                        tree_cache[key],
                        threshold,
                    )
                )
            yield chunk["page_id"], chunk["url"], texts
