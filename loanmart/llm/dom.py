"""Lenient parsing of HTML into a tree of text blocks, and alignment of two such trees.

Only block elements become nodes; inline markup is flattened into their text. Boilerplate that is
identifiable from the markup alone (a ``nav``, a hidden element, the class ``advert``) is removed
here, because it may vary from page to page just as content does.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from html import unescape

import numpy as np

# HTML tags grouped by how they are parsed.
_RAW_TEXT_TAGS = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BOILERPLATE_BLOCK_TAGS = set("aside dialog footer form header menu nav search".split())
_BOILERPLATE_INLINE_TAGS = set(
    "audio button canvas object select svg template video".split()
)
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre summary td th".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_BLOCK_TAGS
    | set(
        "address article center details div dl fieldset figure hgroup legend main ol section table "
        "tbody tfoot thead tr ul".split()
    )
)
# Maps a start tag to the open elements it implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}
# Class, id or role keywords that identify menus, sidebars, notices, ads and user comments.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that identify an article when its tag does not.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | ({_RAW_TEXT_TAGS})(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
            | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# "col2" and "col3" are different blocks, but "post-17" and "post-18" are the same block on two pages.
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|(?<=[a-z])\d(?!\d)")
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_NUMERIC_CHARREF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Nesting depth is capped, as in browsers; the text of deeper elements is preserved.
_MAX_DEPTH = 120
# Larger alignments are split on the optimal path, which saves memory without changing the result.
_MAX_ALIGNMENT_CELLS = 4096
# Alignment score for a matched pair with equal text; any other matched pair scores 1.
_TEXT_MATCH_SCORE = 3


class Node:
    """A block with ``text`` if it is a leaf, else ``children``. ``names`` holds attribute tokens."""

    __slots__ = ("tag", "names", "text", "children")

    def __init__(
        self, tag: str, names: str = "", text: str = "", children: Sequence[Node] = ()
    ):
        self.tag = tag
        self.names = names
        self.text = text
        self.children = list(children)

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def parse(html: str) -> Node:
    """Parse a page into a tree of text blocks without boilerplate. Accepts any string as HTML."""
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.read_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            (
                builder.close(tag.lower())
                if closing
                else builder.open(tag.lower(), attributes)
            )
        if text:
            builder.read_text(text)
    builder.end_run()
    _prune(builder.root, in_article=False)
    return builder.root


def align(first: Node, second: Node) -> list[tuple[Node, Node]]:
    """Return the node pairs of an optimal top-down, order-preserving mapping between two trees.

    This is simple tree matching (Yang, 1991): nodes match if their tags and names do, and the
    child lists are aligned by dynamic programming. Equal text scores higher, so that a static
    block is matched to its counterpart among similar siblings. The mapping is exact at every
    size, so runtime grows with the product of the child list lengths.
    """

    def get_signature(node: Node) -> tuple:
        return node.tag, node.names, node.text, len(node.children)

    # Fast path: identical trees have one optimal mapping, and every seed is aligned with itself.
    if all(
        get_signature(a) == get_signature(b)
        for a, b in zip(first.walk(), second.walk())
    ):
        return list(zip(first.walk(), second.walk()))
    return [(first, second), *_align_children(first.children, second.children)[1]]


def _align_children(
    left: list[Node], right: list[Node]
) -> tuple[int, list[tuple[Node, Node]]]:
    if len(left) * len(right) > _MAX_ALIGNMENT_CELLS and min(len(left), len(right)) > 1:
        i = len(left) // 2
        j = _best_split(left, right, i)
        prefix = _align_children(left[:i], right[:j])
        suffix = _align_children(left[i:], right[j:])
        return prefix[0] + suffix[0], prefix[1] + suffix[1]

    dp, subtree_pairs = [[0] * (len(right) + 1)], {}
    for i, a in enumerate(left):
        prev_row, row = dp[i], [0]
        for j, b in enumerate(right):
            score = 0
            if a.tag == b.tag and a.names == b.names:
                score = prev_row[j] + (
                    _TEXT_MATCH_SCORE if a.text and a.text == b.text else 1
                )
                if a.children and b.children:
                    subtree_score, subtree_pairs[i, j] = _align_children(
                        a.children, b.children
                    )
                    score += subtree_score
            row.append(max(score, row[j], prev_row[j + 1]))
        dp.append(row)

    pairs, i, j = [], len(left), len(right)
    while i and j:
        if dp[i][j] == dp[i][j - 1]:
            j -= 1
        elif dp[i][j] == dp[i - 1][j]:
            i -= 1
        else:
            i, j = i - 1, j - 1
            pairs += [(left[i], right[j]), *subtree_pairs.get((i, j), ())]
    return dp[-1][-1], pairs


def _best_split(left: list[Node], right: list[Node], middle: int) -> int:
    """Return the optimal index to split ``right`` when ``left`` is split at ``middle``.

    Follows Hirschberg (1975), keeping only one row of the DP table in memory. Each cell tracks
    where its traceback crosses the middle row, so ties are broken exactly as in the full table.
    """
    prev_row = np.zeros(len(right) + 1, np.int64)
    crossing_cols = np.arange(len(right) + 1)
    for i, scores in enumerate(_score_rows(left, right)):
        row = np.maximum.accumulate(
            np.append(0, np.maximum(prev_row[1:], prev_row[:-1] + scores))
        )
        if i >= middle:
            traceback_cols = np.searchsorted(row, row)
            crossing_cols = crossing_cols[
                traceback_cols - (row > prev_row[traceback_cols])
            ]
        prev_row = row
    return int(crossing_cols[-1])


def _score_rows(left: list[Node], right: list[Node]) -> Iterator[np.ndarray]:
    """Yield, for each node of ``left``, its ``_alignment_score`` against every node of ``right``."""
    label_ids, indices_by_key = {}, defaultdict(list)
    right_labels = np.array(
        [label_ids.setdefault((b.tag, b.names), len(label_ids)) for b in right]
    )
    for j, b in enumerate(right):
        indices_by_key[b.tag, b.names, b.text].append(j)
    indices_by_key = {key: np.array(indices) for key, indices in indices_by_key.items()}
    for a in left:
        scores = (right_labels == label_ids.get((a.tag, a.names), -1)).astype(np.int64)
        if (matches := indices_by_key.get((a.tag, a.names, a.text))) is not None:
            scores[matches] = (
                _TEXT_MATCH_SCORE
                if a.text
                else [_alignment_score(a, right[j]) for j in matches]
            )
        yield scores


def _alignment_score(a: Node, b: Node) -> int:
    """Return the score of the optimal mapping between two trees, without building its pairs."""
    if a.tag != b.tag or a.names != b.names:
        return 0
    if not (a.children and b.children):
        return _TEXT_MATCH_SCORE if a.text and a.text == b.text else 1
    row = [0] * (len(b.children) + 1)
    for a_child in a.children:
        prev_row, row = row, [0]
        for j, b_child in enumerate(b.children):
            row.append(
                max(
                    prev_row[j] + _alignment_score(a_child, b_child),
                    row[j],
                    prev_row[j + 1],
                )
            )
    return 1 + row[-1]


class _TreeBuilder:
    """Builds the tree from tags and text. Each text run is a leaf, tagged ``a`` if link-only."""

    def __init__(self):
        self.root = Node("body")
        self._open = [self.root]
        self._run: list[str] = []
        self._in_link, self._only_links = False, True
        # Stack of open tags in the inline boilerplate element being skipped, its own tag first.
        self._muted: list[str] = []

    def read_text(self, text: str) -> None:
        if not self._muted:
            if "&" in text:
                text = unescape(_NUMERIC_CHARREF_PATTERN.sub(r"\1", text))
            self._run.append(text)
            if self._only_links and not self._in_link:
                self._only_links = not any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and tag in _BOILERPLATE_INLINE_TAGS
        ):
            self.read_text(" " if tag in ("br", "hr") else "")
        elif self._muted and (
            tag not in _BLOCK_TAGS or self._muted[0] in _BOILERPLATE_INLINE_TAGS
        ):
            self._muted = [*self._muted[:_MAX_DEPTH], tag]
        elif tag in _BLOCK_TAGS or "-" in tag and not self._run:
            self.end_run()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._open.pop()
            if len(self._open) < _MAX_DEPTH:
                self._open[-1].children.append(
                    node := Node(tag, _extract_attribute_tokens(attributes))
                )
                self._open.append(node)
        elif (
            tag in _BOILERPLATE_INLINE_TAGS
            or attributes
            and self._hides(tag, attributes)
        ):
            self._muted = [tag]
        elif tag == "a":
            self._in_link = True

    def close(self, tag: str) -> None:
        if tag in self._muted:
            while self._muted.pop() != tag:
                pass
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS or "-" in tag:
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag == tag:
                    self.end_run()
                    del self._open[depth:]
                    return
            self.read_text(" " if tag in _BLOCK_TAGS else "")

    def end_run(self) -> None:
        self._muted = []
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._open[-1].children.append(
                    Node("a" if self._only_links else "", text=text)
                )
            self._run, self._only_links = [], True

    def _hides(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element is boilerplate. Code comments in ``pre`` are content."""
        if tag in ("html", "body", "head") or self._open[-1].tag == "pre":
            return False
        return _has_boilerplate_marker(_extract_attribute_tokens(attributes))


def _extract_attribute_tokens(attributes: str) -> str:
    """Return an element's class, id, role and itemprop tokens, plus "hidden" if it is hidden."""
    tokens = []
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            tokens += _NAME_TOKEN_PATTERN.findall(value)
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            tokens.append("hidden")
    return " ".join(tokens).lower()


def _has_boilerplate_marker(names: str) -> bool:
    tokens = names.split()
    return "hidden" in tokens[-1:] or not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)


def _prune(node: Node, in_article: bool) -> None:
    """Remove boilerplate and empty descendants; collapse blocks with one text run into leaves."""
    retained_children = []
    for child in node.children:
        if child.children and not _is_boilerplate(
            child, child_in_article := in_article or _is_article(child)
        ):
            _prune(child, child_in_article)
            grandchildren = child.children
            if len(grandchildren) == 1 and not grandchildren[0].tag:
                child.text, child.children = grandchildren[0].text, []
            if grandchildren:
                retained_children.append(child)
        elif child.text:
            retained_children.append(child)
    node.children = retained_children


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    if node.tag in HEADING_TAGS or not (
        node.tag in _BOILERPLATE_BLOCK_TAGS or _has_boilerplate_marker(node.names)
    ):
        return False
    # A misleadingly named or unclosed container may hold the main content.
    tag_counts = Counter(descendant.tag for descendant in node.walk())
    has_article_content = in_article or tag_counts["article"] or tag_counts["p"] > 1
    return not (tag_counts["main"] or tag_counts["h1"] and has_article_content)


def _is_article(node: Node) -> bool:
    return node.tag in ("article", "main") or not _ARTICLE_KEYWORDS.isdisjoint(
        node.names.split()
    )
