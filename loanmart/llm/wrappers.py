"""Extract the main text of web pages using per-host wrapper induction.

Every distinct page of a host is aligned with one seed page by simple tree matching, and votes on
the seed's nodes. Nodes with constant text form the template. The others are slots, and the
smallest subtree with most of the slots' text is the content region. Extraction aligns a page with
the wrapper and drops the nodes that match the template or lie outside the content region. Pages
whose text is in different containers than the seed's are grouped by container, and each such
layout variant gets its own seed and wrapper.

Induction shuffles only skeletons (DOM trees with hashes in place of text) and votes that are
pre-aggregated before the shuffle. Large hosts are distributed across many tasks to avoid skew.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    when,
)

from loanmart.llm.common import batch_udf, skew_safe_left_join, sanitize_text, value_udf
from loanmart.llm.dom import HEADING_TAGS, PROSE_TAGS, Node, align, parse
from loanmart.operators.dedupe import first_per_key
from loanmart.runtime import materialize, repartition_if_underparallelized

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#\s]+)"
# Minimum share of its parent's varying text that a block needs to count as the content block.
_CONTENT_SHARE = 0.5
# Share of body text matching the seed at which an article is always considered a near-duplicate.
_NEAR_DUPLICATE_SHARE = 0.8
# A page is a layout variant if more than this share of its new text is at paths the seed lacks.
_VARIANT_SHARE = 0.25
_VOTE_FIELDS = ("same", "copied", "varying", "guests")
_VOTES_SCHEMA = (
    "array<struct<node int, same int, copied int, varying long, guests int>>"
)


def induce_wrappers(
    pages: DataFrame, constant_share: float = 0.8, min_pages: int = 2
) -> DataFrame:
    """Induce a JSON ``wrapper`` per ``host`` and ``variant`` with ``min_pages``+ distinct pages.

    A host's seed is the smallest page with its most common layout. Pages that align with it get
    the empty variant; the others are grouped by the DOM path of their text, and each group's seed
    is selected the same way. Pages without a host are ignored.

    A node is part of the template if ``constant_share`` of the variant's pages have the same text
    at that position. Pages with identical blocks are deduplicated, so copies of an article do not
    turn it into template text. Near-duplicates of the seed's article are excluded from the vote
    on the paragraphs they share with it.
    """
    layout_udf = value_udf(_extract_layout, "layout string, skeleton string")
    with_host = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    )
    with_layout = repartition_if_underparallelized(
        with_host.filter("host IS NOT NULL")
    ).withColumn("page", layout_udf("html"))
    distinct_pages = materialize(
        with_layout.select("host", "page.*").dropna().distinct()
    )

    variant_and_votes = value_udf(
        _compute_variant_and_votes, f"variant string, votes {_VOTES_SCHEMA}"
    )("seed", "skeleton")
    seeds = _select_seeds(distinct_pages, ["host"])
    with_votes = skew_safe_left_join(
        distinct_pages, seeds, ["host"], spread_by="skeleton"
    ).withColumn("ballot", variant_and_votes)
    variant_skeleton = when(col("ballot.variant") != "", col("skeleton"))
    page_votes = materialize(
        with_votes.select(
            "host", "layout", "ballot.*", variant_skeleton.alias("skeleton")
        )
    )
    main_wrappers = _aggregate_votes(
        page_votes, seeds, ["host"], constant_share, min_pages
    )
    main_wrappers = main_wrappers.select("host", lit("").alias("variant"), "wrapper")

    variant_pages = page_votes.filter("variant != ''").drop("votes")
    keys = ["host", "variant"]
    if variant_pages.isEmpty():
        return main_wrappers
    seeds = _select_seeds(variant_pages, keys)
    votes = value_udf(_compute_node_votes, _VOTES_SCHEMA)("seed", "skeleton")
    page_votes = skew_safe_left_join(
        variant_pages, seeds, keys, spread_by="skeleton"
    ).withColumn("votes", votes)
    return main_wrappers.unionByName(
        _aggregate_votes(page_votes, seeds, keys, constant_share, min_pages)
    )


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the page's main ``text`` for each (page_id, url, html) row.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space
    in document order. If a page marks up its article, content is extracted from there, excluding
    template text and the ``div`` blocks next to the content region. If the host has no wrapper,
    only these are removed: elements marked up as boilerplate, anything outside the page's
    article, and standalone links outside an article.

    Null or empty html yields empty text. All rows are preserved, including duplicates and rows
    with a null ID or URL. Other columns are ignored, and an empty input yields an empty result.
    """
    with_host = pages.select(
        "page_id", "url", extract_host("url").alias("host"), "html"
    )
    wrappers = materialize(wrappers)
    main_wrappers = wrappers.filter("variant = ''").drop("variant")
    with_wrapper = skew_safe_left_join(
        repartition_if_underparallelized(with_host),
        main_wrappers,
        ["host"],
        spread_by="page_id",
    )
    variant_wrappers = wrappers.filter("variant != ''").withColumnRenamed(
        "wrapper", "further"
    )
    if not variant_wrappers.isEmpty():
        variant = batch_udf(_variant_batch, "string")(sanitize_text("html"), "wrapper")
        with_variant = with_wrapper.withColumn("variant", variant)
        with_wrapper = skew_safe_left_join(
            with_variant, variant_wrappers, ["host", "variant"], spread_by="page_id"
        )
        with_wrapper = with_wrapper.withColumn(
            "wrapper", coalesce("further", "wrapper")
        )
    text = batch_udf(_extract_batch, "string")(sanitize_text("html"), "wrapper")
    return with_wrapper.select("page_id", "url", text.alias("text"))


def extract_host(url: str) -> Column:
    """Return the lowercased host and port of a URL, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _select_seeds(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Select each group's ``seed``: the smallest skeleton with its most common layout."""
    layouts = pages.groupBy(*keys, "layout").agg(
        count("*").alias("pages"),
        F.min(struct(F.length("skeleton"), "skeleton")).alias("page"),
    )
    seeds = first_per_key(layouts, keys, [desc("pages"), desc("page")])
    return materialize(seeds.select(*keys, col("page.skeleton").alias("seed")))


def _aggregate_votes(
    page_votes: DataFrame,
    seeds: DataFrame,
    keys: list[str],
    constant_share: float,
    min_pages: int,
) -> DataFrame:
    """Aggregate votes into a ``wrapper`` for each seed with at least ``min_pages`` voting pages."""
    by_node = page_votes.select(*keys, inline("votes")).groupBy(*keys, "node")
    tallies = by_node.agg(
        count("*").alias("pages"),
        *(F.sum(field).alias(field) for field in _VOTE_FIELDS),
    )
    # There is one tally per seed node. Every page votes on the root, so the max is the page count.
    groups = tallies.groupBy(*keys).agg(
        F.max("pages").alias("pages"),
        F.max(col("pages") - col("guests")).alias("aligned"),
        collect_list(struct("node", *_VOTE_FIELDS)).alias("tallies"),
    )
    wrapper = value_udf(_build_wrapper, "string")(
        "seed", "tallies", "aligned", lit(constant_share)
    )
    eligible_groups = groups.filter(col("pages") >= min_pages).join(seeds, keys)
    return eligible_groups.select(*keys, wrapper.alias("wrapper"))


def _extract_layout(html: str) -> tuple[str, str] | None:
    """Return a hash of the page's block types and its skeleton, or None if it has no text."""

    def serialize(node: Node) -> list:
        content = (
            list(map(serialize, node.children)) if node.children else _digest(node.text)
        )
        return [node.tag, node.names, content]

    page = parse(html)
    if not page.children:
        return None
    block_types = sorted(
        {f"{node.tag} {node.names}" for node in page.walk() if not _is_plain_text(node)}
    )
    return _digest(",".join(block_types)), json.dumps(
        serialize(page), separators=(",", ":")
    )


def _digest(text: str) -> str:
    """Return the length and hash that replace a text in a skeleton."""
    return f"{len(text)} {xxhash.xxh32_hexdigest(text.encode())}"


def _deserialize_node(packed: list) -> Node:
    tag, names, content = packed
    if isinstance(content, str):
        return Node(tag, names, text=content)
    return Node(tag, names, children=list(map(_deserialize_node, content)))


def _leaf_text_length(leaf: Node) -> int:
    """Return the original text length of a skeleton leaf."""
    return int(leaf.text.partition(" ")[0])


def _detect_variant(seed: Node, page: Node) -> str:
    """Return "" if the page aligns with the seed, else a hash of the path its text moved to.

    A page that only adds blocks to the seed's, or only omits some of them, still aligns.
    """
    seed_paths = dict(_iter_text_paths(seed))
    page_paths = dict(_iter_text_paths(page))
    known_paths = set(seed_paths.values())
    known_texts = {leaf.text for leaf in seed_paths}
    if known_paths <= set(page_paths.values()):
        return ""
    new_text_lengths = Counter()
    for leaf, path in page_paths.items():
        if leaf.text not in known_texts:
            new_text_lengths[path] += _leaf_text_length(leaf)
    moved_text_lengths = Counter(
        {
            path: length
            for path, length in new_text_lengths.items()
            if path not in known_paths
        }
    )
    if moved_text_lengths.total() <= _VARIANT_SHARE * new_text_lengths.total():
        return ""
    return _digest(max(moved_text_lengths, key=moved_text_lengths.get))


def _iter_text_paths(node: Node, path: str = "") -> Iterator[tuple[Node, str]]:
    """Yield each non-link text node with the path of block types leading to it."""
    for child in node.children:
        child_path = (
            f"{path}/" if _is_plain_text(child) else f"{path}/{child.tag} {child.names}"
        )
        if child.text and child.tag != "a":
            yield child, child_path
        yield from _iter_text_paths(child, child_path)


def _compute_variant_and_votes(
    seed: str, skeleton: str
) -> tuple[str, list[tuple[int, ...]]]:
    """Return a page's variant and its votes on the host's seed.

    Votes from a page of another variant are flagged in ``guests``: they count in favor of the
    text it shares with the seed, but never against text that differs.
    """
    variant = _detect_variant(
        _deserialize_node(json.loads(seed)), _deserialize_node(json.loads(skeleton))
    )
    votes = _compute_node_votes(seed, skeleton)
    if variant:
        votes = [(node, same, 0, 0, 1) for node, same, *_ in votes if same or node == 0]
    return variant, votes


def _compute_node_votes(seed: str, skeleton: str) -> list[tuple[int, ...]]:
    """Return one vote per seed node matched in the page: the node index, whether its text recurs
    in a different article, whether it recurs in a near-duplicate, the length of new non-link text
    in its subtree, and the cross-variant ``guests`` flag (always 0)."""
    seed_tree = _deserialize_node(json.loads(seed))
    page = _deserialize_node(json.loads(skeleton))
    node_index = {node: i for i, node in enumerate(seed_tree.walk())}
    pairs = align(seed_tree, page)
    matching_nodes = {
        page_node
        for seed_node, page_node in pairs
        if page_node.text and page_node.text == seed_node.text
    }
    copied = (
        set()
        if skeleton == seed
        else set(_near_duplicate_paragraphs(page, matching_nodes))
    )
    same = matching_nodes - copied
    new_nodes = (
        node
        for node in page.walk()
        if node.text and node.tag != "a" and node not in matching_nodes
    )
    varying = _subtree_sums(page, {node: _leaf_text_length(node) for node in new_nodes})
    return [
        (
            node_index[seed_node],
            int(page_node in same),
            int(page_node in copied),
            varying[page_node],
            0,
        )
        for seed_node, page_node in pairs
    ]


def _near_duplicate_paragraphs(page: Node, matching_nodes: set[Node]) -> Iterator[Node]:
    """Yield the text nodes that the page's near-duplicate articles share with the seed.

    An article is a near-duplicate if all its headings match the seed, if nearly all its text
    matches, or if a majority matches by both character count and paragraph count.
    """
    for article in _iter_articles(page):
        headings = [node for node in article.walk() if node.tag in HEADING_TAGS]
        titles = {node for heading in headings for node in heading.walk() if node.text}
        text_nodes = {
            node for node in article.walk() if node.text and _is_plain_text(node)
        } | titles
        if shared := text_nodes & matching_nodes:
            overlap = sum(map(_leaf_text_length, shared)) / sum(
                map(_leaf_text_length, text_nodes)
            )
            is_mostly_shared = overlap > 0.5 and 2 * len(shared - titles) > len(
                text_nodes - titles
            )
            if (
                titles
                and titles <= matching_nodes
                or overlap >= _NEAR_DUPLICATE_SHARE
                or is_mostly_shared
            ):
                yield from shared


def _subtree_sums(tree: Node, values: dict[Node, int]) -> dict[Node, int]:
    """Return the sum of ``values`` over each node and its descendants."""
    sums = {}
    for node in reversed(list(tree.walk())):
        sums[node] = values.get(node, 0) + sum(map(sums.get, node.children))
    return sums


def _build_wrapper(
    seed: str, tallies: list[dict], pages: int, constant_share: float
) -> str:
    packed = json.loads(seed)
    nodes = list((root := _deserialize_node(packed)).walk())
    template, copied_lengths = [], {}
    for tally in tallies:
        voter_count = pages - tally["copied"] + tally["guests"]
        if tally["same"] >= max(constant_share * voter_count, 2):
            template.append(tally["node"])
        elif tally["copied"]:
            copied_lengths[nodes[tally["node"]]] = tally["copied"] * _leaf_text_length(
                nodes[tally["node"]]
            )
    # Text shared only by near-duplicates counts as content, just like varying text.
    varying = _subtree_sums(root, copied_lengths)
    for tally in tallies:
        varying[nodes[tally["node"]]] += tally["varying"]

    titled_articles = list(filter(_has_h1, _iter_articles(root)))
    region, side_blocks = _find_content_region(
        titled_articles[0] if len(titled_articles) == 1 else root, varying
    )
    node_index = {node: i for i, node in enumerate(nodes)}
    wrapper = {
        "seed": packed,
        "template": sorted(template),
        "region": node_index[region],
        "beside": [node_index[node] for node in side_blocks],
    }
    return json.dumps(wrapper)


def _find_content_region(
    region: Node, varying: dict[Node, int]
) -> tuple[Node, list[Node]]:
    """Return the innermost block containing the title and main slot, along with its side blocks.

    The descent stops where the text is split across paragraphs or several blocks of one type.
    """

    def has_title(node: Node) -> bool:
        return any(
            descendant.tag == "h1" and varying[descendant] for descendant in node.walk()
        )

    while slots := [node for node in region.children if varying[node]]:
        main_slot = max(slots, key=varying.get)
        if (
            _is_plain_text(main_slot)
            or varying[main_slot] < _CONTENT_SHARE * varying[region]
        ):
            break
        # An unnamed div or td has no distinctive type, so treat one with the title as standalone.
        is_standalone = (main_slot.tag, main_slot.names) in (
            ("div", ""),
            ("td", ""),
        ) and has_title(main_slot)
        same_type_slots = [
            node
            for node in slots
            if (node.tag, node.names) == (main_slot.tag, main_slot.names)
        ]
        if len(same_type_slots) > 1 and not is_standalone:
            break
        content_indices = [
            i
            for i, node in enumerate(region.children)
            if varying[node]
            and (node is main_slot or _is_plain_text(node) or has_title(node))
        ]
        if len(content_indices) > 1:
            surrounding = (
                region.children[: content_indices[0]]
                + region.children[content_indices[-1] + 1 :]
            )
            return region, [
                node for node in surrounding if node.tag in ("div", "section")
            ]
        region = main_slot
    return region, []


def _extract_batch(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_page_text(*page) for page in _with_wrappers(htmls, wrappers)],
        pa.string(),
    )


def _variant_batch(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
    def get_variant(html: str, wrapper: _Wrapper | None) -> str:
        layout = wrapper and _extract_layout(html)
        return (
            _detect_variant(wrapper.seed, _deserialize_node(json.loads(layout[1])))
            if layout
            else ""
        )

    return pa.array(
        [get_variant(*page) for page in _with_wrappers(htmls, wrappers)], pa.string()
    )


def _with_wrappers(
    htmls: pa.Array, wrappers: pa.Array
) -> Iterator[tuple[str, _Wrapper | None]]:
    parsed_wrappers = {
        wrapper_json: _load_wrapper(wrapper_json)
        for wrapper_json in wrappers.unique().drop_null().to_pylist()
    }
    return zip(htmls.to_pylist(), map(parsed_wrappers.get, wrappers.to_pylist()))


class _Wrapper(NamedTuple):
    seed: Node
    template: set[Node]
    region: Node
    beside: set[Node]


def _load_wrapper(wrapper_json: str) -> _Wrapper:
    wrapper = json.loads(wrapper_json)
    nodes = list(_deserialize_node(wrapper["seed"]).walk())
    template, side_blocks = (
        {nodes[i] for i in wrapper[key]} for key in ("template", "beside")
    )
    return _Wrapper(nodes[0], template, nodes[wrapper["region"]], side_blocks)


def _extract_page_text(html: str, wrapper: _Wrapper | None) -> str:
    region = page = parse(html)
    texts = {node: node.text for node in page.walk() if node.text}
    template_nodes, side_nodes = set(), set()
    if wrapper:
        for node, text in texts.items():
            node.text = _digest(text)
        for seed_node, page_node in align(wrapper.seed, page):
            if seed_node is wrapper.region:
                region = page_node
            if seed_node in wrapper.beside:
                side_nodes.update(page_node.walk())
            if seed_node in wrapper.template and page_node.text == seed_node.text:
                template_nodes.add(page_node)

    def content_length(node: Node) -> int:
        return sum(
            len(texts.get(descendant, ""))
            for descendant in node.walk()
            if descendant not in template_nodes
        )

    main_node = next((node for node in region.walk() if _is_main(node)), region)
    articles = list(_iter_articles(page))
    titled_articles = list(filter(_has_h1, articles))
    if (
        titled_articles
        or articles
        and 2 * sum(map(content_length, articles)) >= content_length(main_node)
    ):
        content_nodes = set(region.walk()) - side_nodes
        blocks = (
            node
            for article in titled_articles or articles
            for node in _iter_without_side_blocks(article, content_nodes)
        )
    else:
        blocks = (
            node for node in _iter_without_menus(main_node) if node not in side_nodes
        )
    return " ".join(
        texts[node] for node in blocks if node.text and node not in template_nodes
    )


def _iter_without_side_blocks(node: Node, content_nodes: set[Node]) -> Iterator[Node]:
    """Yield an article's nodes in document order, skipping ``div`` blocks outside the content.

    Sections, figures and lists are semantically part of the article and are kept, however small.
    """
    if not content_nodes.isdisjoint(node.walk()):
        yield node
        for child in node.children:
            yield from _iter_without_side_blocks(child, content_nodes)
    elif node.tag != "div":
        yield from node.walk()


def _iter_articles(node: Node) -> Iterator[Node]:
    """Yield the outermost article elements."""
    if node.tag == "article":
        yield node
    else:
        for child in node.children:
            yield from _iter_articles(child)


def _iter_without_menus(node: Node) -> Iterator[Node]:
    """Yield nodes in document order, skipping links that are not in a paragraph or heading."""
    yield node
    for child in node.children:
        if child.tag != "a" or node.tag in PROSE_TAGS - {"li", "td"}:
            yield from _iter_without_menus(child)


def _has_h1(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())


def _is_main(node: Node) -> bool:
    return node.tag == "main"


def _is_plain_text(node: Node) -> bool:
    """Return whether a node is body text: it has no class and is not a layout container."""
    is_layout = node.names or node.tag == "td" and node.children
    return node.tag in ("", "a") or node.tag in PROSE_TAGS and not is_layout
