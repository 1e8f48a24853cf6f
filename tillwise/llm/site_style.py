"""Detect each host's page template using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree whose nodes are paths of tags and names. For a node that
appears on m pages, using base-m logarithms:

- presentation importance is the entropy of its child layouts;
- content importance is one minus the mean entropy of its text blocks across pages;
- composite importance combines presentation importance with the mean of its content and children.

A node that appears on only one page has importance 1. Templates repeat the same layout and text on
every page, so their importance is near 0. Counts use partial aggregation to scale to large hosts.

Every node is scored, regardless of its page count. A node never appears on more pages than its
parent, so the tree can be split into tiers by the order of magnitude of that count. Tiers are
scored from least to most frequent, with each connected component processed independently. This
takes only a few passes, regardless of the tree's width or depth.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwise.llm.batches import OutputSchema, slice_column, sanitize_text
from tillwise.llm.components import connected_components
from tillwise.llm.hot_keys import salted_join
from tillwise.llm.page_tree import PageTree
from tillwise.llm.scratch import Scratch
from tillwise.sizing import broadcast_if_small, create_small_dataframe
from tillwise.workspace import materialize

# Weight of a node's content and children in its importance, raised to its number of layouts.
ATTENUATION = 0.9
MIN_IMPORTANCE = 0.5

# Page counts within a tier differ by less than this factor, so a component has at most this many
# times its mean node count per page. This only affects partitioning, never the result.
TIER_RATIO = 256

_RATED = (
    "host string, node bigint, parent bigint, pages bigint, importance double, noisy boolean, "
    "mass double"
)
_DIGITS = b"0123456789"
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return F.lower(F.regexp_extract(sanitize_text(url_col), _HOST, 1))


def page_fingerprint() -> Column:
    """Return a fingerprint that identifies a page by its host and ``html``."""
    hash_input = F.concat_ws("/", extract_host("url"), sanitize_text("html"))
    return F.substring(F.unhex(F.sha2(hash_input, 256)), 1, 16)


def build_style_trees(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Build each host's tree as ``host``, ``node``, ``importance``, ``noisy`` and ``share`` rows.

    A node is noisy if it and all its descendants score below ``min_importance``. ``share`` is the
    length of its subtree's text, weighted by content importance, relative to the host's mean page.
    Nodes with no text in their subtree and pages with no host are excluded.
    """
    with Scratch(pages.sparkSession) as scratch:
        return materialize(
            _build_trees(_count_observations(pages), min_importance, scratch).drop(
                "common"
            )
        )


def build_templates(
    pages: DataFrame, min_importance: float, min_share: float
) -> tuple[DataFrame, DataFrame]:
    """Build two (key, template) tables of ``noisy`` nodes and ``shares`` of at least ``min_share``.

    The first is keyed by host and holds its common nodes, which are bounded in number. The second
    holds all other nodes, keyed by :func:`page_fingerprint`, so row size is independent of host size.
    """
    meets_min_share = F.col("share") >= min_share
    template = F.struct(
        F.collect_set(F.when(F.col("noisy"), F.col("node"))).alias("noisy"),
        F.collect_set(F.when(meets_min_share, F.struct("node", "share"))).alias(
            "shares"
        ),
    )
    template = template.withField("shares", F.map_from_entries(template["shares"]))
    with Scratch(pages.sparkSession) as scratch:
        observations = scratch.table(_count_observations(pages))
        trees = _build_trees(observations, min_importance, scratch)
        template_nodes = scratch.table(trees.filter(F.col("noisy") | meets_min_share))
        node_pages = observations.filter("length = 0").select("host", "node", "holders")
        rare_nodes = node_pages.join(
            template_nodes.filter("NOT common"), ["host", "node"]
        )
        by_host = template_nodes.filter("common").groupBy("host")
        by_page = rare_nodes.withColumn("page", F.explode("holders")).groupBy("page")
        return tuple(
            materialize(grouped.agg(template.alias("template")))
            for grouped in (by_host, by_page)
        )


def _build_trees(
    observations: DataFrame, min_importance: float, scratch: Scratch
) -> DataFrame:
    """Compute the :func:`build_style_trees` rows, flagging nodes ``common`` on their host."""
    nodes = _partition_nodes(_compute_entropies(observations), scratch)
    schema = OutputSchema(_RATED)
    scored_df = create_small_dataframe(observations.sparkSession, [], _RATED)
    for (tier,) in sorted(nodes.select("tier").distinct().collect()):
        child_stats = scored_df.groupBy("host", F.col("parent").alias("node")).agg(
            F.sum("pages").alias("below_pages"),
            (F.sum(F.col("pages") * F.col("importance")) / F.sum("pages")).alias(
                "below_mean"
            ),
            F.bool_and("noisy").alias("below_noisy"),
            F.sum("mass").alias("below_mass"),
        )
        tier_nodes = nodes.filter(F.col("tier") == tier).join(
            child_stats, ["host", "node"], "left"
        )
        tier_scores = tier_nodes.groupBy("host", "piece").applyInArrow(
            lambda component: schema.table_of_rows(
                _compute_composite_importance(component.to_pylist(), min_importance)
            ),
            schema.struct,
        )
        scored_df = scored_df.union(scratch.table(tier_scores))

    mass_per_page = F.col("mass") / F.col("pages")
    hosts = scored_df.filter("parent IS NULL").select(
        "host", "pages", F.greatest(mass_per_page, F.lit(1))
    )
    hosts = hosts.toDF("host", "host_pages", "mean_page")
    node_counts = scored_df.groupBy("host").count()
    return salted_join(
        scored_df, hosts, "host", node_counts, prepare=broadcast_if_small
    ).select(
        "host",
        "node",
        "importance",
        "noisy",
        (mass_per_page / F.col("mean_page")).alias("share"),
        (F.col("pages") * TIER_RATIO > F.col("host_pages")).alias("common"),
    )


def _compute_entropies(observations: DataFrame) -> DataFrame:
    """Compute the ``presentation`` and ``content`` importance of each node."""
    key_cols = ["host", "node", "parent"]
    features = observations.groupBy(*key_cols, "length", "feature").agg(
        F.sum("pages").alias("pages")
    )

    is_layout = F.col("length") == 0
    page_count = F.col("pages")
    nodes = features.groupBy(*key_cols).agg(
        F.sum(F.when(is_layout, page_count)).alias("pages"),
        F.count_if(is_layout).alias("layouts"),
        F.sum(F.when(is_layout, page_count * F.ln(page_count))).alias("layout_repeats"),
        F.sum(page_count * F.col("length")).alias("text"),
        F.sum(page_count * F.col("length") * F.ln(page_count)).alias("text_repeats"),
    )
    max_entropy = F.ln(F.greatest(page_count, F.lit(2)))
    return nodes.select(
        *key_cols,
        "pages",
        "layouts",
        "text",
        (1 - F.col("layout_repeats") / page_count / max_entropy).alias("presentation"),
        (1 - F.try_divide("text_repeats", "text") / max_entropy).alias("content"),
    )


def _partition_nodes(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each node's ``tier`` and its connected component id within that tier (``piece``)."""
    endpoint_cols = {
        "a": F.xxhash64("host", "node", "tier"),
        "b": F.xxhash64("host", "parent", "tier"),
    }
    tier = F.floor(F.log(float(TIER_RATIO), "pages"))
    tiered_df = scratch.table(nodes.withColumn("tier", tier).withColumns(endpoint_cols))
    parents = tiered_df.select(F.col("a").alias("b"))
    child_counts = tiered_df.groupBy("b").count()
    edges = salted_join(tiered_df.select("a", "b"), parents, "b", child_counts).select(
        "a", "b"
    )
    components = connected_components(edges, scratch).select(
        F.col("node").alias("a"), "root"
    )
    assigned_df = tiered_df.join(components, "a", "left").withColumn(
        "piece", F.coalesce("root", "a")
    )
    return scratch.table(assigned_df.drop("a", "b", "root"))


def _count_observations(pages: DataFrame) -> DataFrame:
    """Count the pages containing each layout (length 0) and text block of each node.

    For layout rows, ``holders`` lists the fingerprints of those pages.
    """
    schema = OutputSchema(
        "host string, node bigint, parent bigint, length int, feature bigint, pages bigint, "
        "holders array<binary>"
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_column(batch["html"], 4 << 20):
                feature_pages = defaultdict(list)
                for host, html, key in zip(*batch[row_slice].to_pydict().values()):
                    for feature in _extract_features(host, PageTree(html)):
                        feature_pages[feature].append(key)
                page_keys = [
                    None if length else keys
                    for (*_, length, _), keys in feature_pages.items()
                ]
                yield schema.batch(
                    *zip(*feature_pages),
                    list(map(len, feature_pages.values())),
                    page_keys,
                )

    keyed_pages = pages.select(
        extract_host("url"), sanitize_text("html"), page_fingerprint()
    ).toDF("host", "html", "key")
    return keyed_pages.filter("host != ''").mapInArrow(count_features, schema.struct)


def _extract_features(host: str, page: PageTree) -> set[tuple]:
    parents, layouts = {0: None}, {0: 0}
    for element in page.elements[1:]:
        if element.node not in parents:
            parent = parents[element.node] = page.elements[element.parent].node
            layouts[element.node] = 0
            layouts[parent] = (31 * layouts[parent] + element.node) % (1 << 63)
    features = {
        (host, node, parents[node], 0, layout) for node, layout in layouts.items()
    }
    for block in page.blocks:
        # Strip digits so template text that differs only in dates or counters hashes the same.
        node, text = page.elements[block.element].node, block.text.encode().translate(
            None, _DIGITS
        )
        text = text or block.text.encode()
        features.add((host, node, parents[node], len(text), xxh64_intdigest(text) >> 1))
    return features


def _compute_composite_importance(
    nodes: list[dict], min_importance: float
) -> list[tuple]:
    """Compute composite importance bottom-up for the nodes of one connected component.

    Each input node includes aggregates of its children in lower-frequency tiers, if any.
    """
    children = defaultdict(list)
    node_ids = {node["node"] for node in nodes}
    for node in nodes:
        children[node["parent"]].append(node)
    bfs_order = [node for node in nodes if node["parent"] not in node_ids]
    for node in bfs_order:
        bfs_order.extend(children[node["node"]])

    child_scores = defaultdict(list)
    mass = defaultdict(float)
    rows = []
    for node in reversed(bfs_order):
        scores = child_scores[node["node"]]
        if node["below_pages"]:
            scores.append(
                (node["below_pages"], node["below_mean"], node["below_noisy"])
            )
            mass[node["node"]] += node["below_mass"]
        subtree_weight = ATTENUATION ** node["layouts"] if scores else 1
        if node["text"]:
            scores.append(
                (node["pages"], node["content"], node["content"] < min_importance)
            )
            mass[node["node"]] += node["text"] * node["content"]
        if scores:
            mean = sum(pages * value for pages, value, _ in scores) / sum(
                p for p, _, _ in scores
            )
            importance = (1 - subtree_weight) * node[
                "presentation"
            ] + subtree_weight * mean
            is_noisy = importance < min_importance and all(
                noisy for _, _, noisy in scores
            )
            child_scores[node["parent"]].append((node["pages"], importance, is_noisy))
            mass[node["parent"]] += mass[node["node"]]
            node_key = node["host"], node["node"], node["parent"]
            rows.append(
                (*node_key, node["pages"], importance, is_noisy, mass[node["node"]])
            )
    return rows
