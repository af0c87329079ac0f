import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loanmart.llm import common, dom, queries, wrappers
from tests.llm.support import collect_ordered_by_id, frame, generate_text
from tests.support import read_raw_rows, get_sample_dir, to_sorted_tuples

SCHEMA = "page_id long, url string, html string"

# Synthetic pages mapped to their expected main text. Each page gets its own host.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just text": "just text",
    "<p>a&amp;b &lt;p&gt; &#233;&nbsp;\n x<p>1 < 2": "a&b <p> é x 1 < 2",
    "<P>un<b>bro</B>ken<br>line<li>one<li>two": "unbroken line one two",
    "<title>t</title><script>'</p><p>no'</script><style>p{}</style><!-- <p>no -->yes": "yes",
    '<p title="a > b">quoted <a href=/x/>link</a> <span class="ad">no</span>end': "quoted link end",
    "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><footer>no</footer>": "yes",
    '<p>yes<div id="cookieNotice">no</div><form>no<button>no</button></form><p hidden>no': "yes",
    "<article><header><h1>Title</h1></header><p>Body</p><section class=comments>"
    "<article><p>no</p></article></section></article><div>no</div>": "Title Body",
    '<div class="with-sidebar"><main><p>yes</p></main><div>no</div></div>': "yes",
    "<nav><a href=/>no</a><article><h1>Title</h1>after an unclosed menu": (
        "Title after an unclosed menu"
    ),
    "<ul><li><a href=/>no</a></ul><div><p>yes <svg><text>no</text></svg>too</div>": "yes too",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a b c",
    f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
    "<div>" * 5000 + "deep": "deep",
    "<p>word " * 30_000: " ".join(["word"] * 30_000),
}


def extract_page_text(spark, rows):
    pages_df = frame(spark, SCHEMA, rows)
    return wrappers.extract_text(pages_df, wrappers.induce_wrappers(pages_df))


def make_non_semantic_page(page_number: int, paragraphs: list[str]) -> str:
    """Build a page with no semantic markup to identify the main content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<div>Welcome to our site</div><div class=c1>{body}<p>Tell your friends</p></div>"
        f"<div class=c2>Offer number {page_number}</div><div>Made with care</div>"
    )


def test_single_page_host_falls_back_to_markup_heuristics(spark):
    rows = [
        (n, f"http://host{n}.example/", page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert collect_ordered_by_id(
        extract_page_text(spark, rows), "text", "page_id"
    ) == list(SINGLE_PAGE_CASES.values())


@pytest.mark.parametrize(
    "limit", [0, 1 << 20], ids=["shuffled wrappers", "broadcast wrappers"]
)
def test_removes_template_nodes_and_extracts_main_slot(spark, monkeypatch, limit):
    monkeypatch.setattr(common, "BROADCAST_BYTES", limit)
    articles = [
        [generate_text(10 * n + part, 30) for part in range(1 + n % 4)]
        for n in range(12)
    ]
    articles[3].append("A line that two stories share")
    articles[7].append("A line that two stories share")
    articles += [articles[0]] * 60
    rows = [
        (
            n,
            f"https://{'Site' if n % 2 else 'site'}.example/{n}",
            make_non_semantic_page(n, article),
        )
        for n, article in enumerate(articles)
    ]
    rows.append((99, "https://other.example/", make_non_semantic_page(0, ["Alone"])))
    *texts, single_page_text = collect_ordered_by_id(
        extract_page_text(spark, rows), "text", "page_id"
    )
    assert texts == [" ".join(article) for article in articles]
    assert single_page_text.startswith("Welcome to our site Alone")


def test_excludes_variable_blocks_outside_main_content(spark):
    layouts = [
        "<div>{offer}</div><div><h1>{title}</h1>{story}</div><div>{replies}</div>",
        "<div class=a>{offer}</div><h1>{title}</h1><div class=b>{story}</div><div>{replies}</div>",
        "<table><tr><td><div>{offer}</div><td><h1>{title}</h1>{story}<td>{replies}</table>",
        '<div class="has-sidebar"><div class="post-header"><h1>{title}</h1></div>{story}</div>',
    ]
    rows, expected = [], []
    for n in range(40):
        paragraphs = [generate_text(10 * n + part, 40) for part in range(2 + n % 3)]
        page = layouts[n % 4].format(
            offer=f"Offer {n}",
            title=f"Title {n}",
            story="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            replies="".join(
                f"<div><p>{generate_text(-n - k, 20)}</p></div>"
                for k in range(1 + n % 3)
            ),
        )
        rows.append((n, f"http://host{n % 4}.example/{n}", page))
        expected.append(" ".join([f"Title {n}", *paragraphs]))
    assert (
        collect_ordered_by_id(extract_page_text(spark, rows), "text", "page_id")
        == expected
    )


def test_near_duplicate_articles_keep_shared_paragraphs(spark):
    pages = [
        f"<article><h1>Title</h1><p>Shared</p><p>Edit {n}</p></article>"
        for n in range(5)
    ]
    result_df = extract_page_text(
        spark, [(n, "http://a.example/", page) for n, page in enumerate(pages)]
    )
    assert collect_ordered_by_id(result_df, "text", "page_id") == [
        f"Title Shared Edit {n}" for n in range(5)
    ]


def test_template_and_slots_apply_inside_article_element(spark):
    layouts = [
        "<article><h1>{title}</h1>{story}<p>Subscribe to our newsletter</p></article>",
        "<article><div class=a>{offer}</div><h1>{title}</h1><div class=b>{story}</div></article>",
        "<article><div class=a><h1>{title}</h1>{story}</div><div class=b>{offer}</div></article>",
        "<article><h1>Our site</h1><h2>{title}</h2>{story}</article><div>{offer}</div>",
    ]
    rows, expected = [], []
    for n in range(40):
        paragraphs = [generate_text(10 * n + part, 40) for part in range(1 + n % 3)]
        page = layouts[n % 4].format(
            offer=f"Offer {n}", title=f"Title {n}", story="<p>" + "<p>".join(paragraphs)
        )
        rows.append((n, f"http://host{n % 4}.example/{n}", page))
        expected.append(" ".join([f"Title {n}", *paragraphs]))
    assert (
        collect_ordered_by_id(extract_page_text(spark, rows), "text", "page_id")
        == expected
    )


def test_near_duplicates_keep_content_and_drop_shared_boilerplate(spark):
    articles = [
        [f"Title {n % 2}", generate_text(1, 60), f"Edit {n}"] for n in range(18)
    ]
    articles += [
        [f"Other {n}", generate_text(n, 90), generate_text(n + 10, 90)] for n in (2, 3)
    ]
    template = "<article><h1>{}</h1><p>{}<p>{}<p>Subscribe to our newsletter</article>"
    rows = [
        (n, "http://a.example/", template.format(*article))
        for n, article in enumerate(articles)
    ]
    assert collect_ordered_by_id(
        extract_page_text(spark, rows), "text", "page_id"
    ) == list(map(" ".join, articles))


def test_induces_wrapper_for_each_host_layout(spark):
    layouts = [
        *[
            "<div class=a>{story}<p>Tell your friends</p></div><div class=b>{offer}</div>"
        ]
        * 7,
        *["<div class=c>{offer}</div><section>{story}<p>Write to us</p></section>"] * 3,
        *["<table><tr><td>{story}<p>Come again</p></table>"] * 2,
        "<div class=once>{story}</div>",
    ]
    rows, expected = [], []
    for n, layout in enumerate(layouts):
        paragraphs = [generate_text(10 * n + part, 40) for part in range(2 + n % 3)]
        page = layout.format(story="<p>" + "<p>".join(paragraphs), offer=f"Offer {n}")
        rows.append(
            (n, f"http://a.example/{n}", "<div>Welcome to our site</div>" + page)
        )
        expected.append(" ".join(paragraphs))
    assert (
        collect_ordered_by_id(extract_page_text(spark, rows), "text", "page_id")
        == expected
    )


def test_tree_alignment_preserves_order_and_depth():
    left_tree = dom.parse("<div><p>a</p><p>end</p></div><ul><li>b</li></ul>")
    right_tree = dom.parse(
        "<h1>x</h1><div><p>y</p><p>z</p><p>end</p></div><ol><li>b</li></ol>"
    )
    pairs = sorted((a.tag, a.text, b.text) for a, b in dom.align(left_tree, right_tree))
    assert pairs == [
        ("body", "", ""),
        ("div", "", ""),
        ("p", "a", "y"),
        ("p", "end", "end"),
    ]


def test_aligns_long_sibling_lists_without_truncation():
    page = "".join(f"<p>{n}" for n in range(3000))
    assert len(dom.align(dom.parse(page), dom.parse(page))) == 3001


def test_removes_trailing_boilerplate_from_long_pages(spark):
    notices = "".join(f"<p>Notice {letter}</p>" for letter in "ABCD")
    sizes = [1, 2, 3, 4, 5, 6, 7, 8, 677, 678, 5000]
    articles = [[f"Line {k} of {size}" for k in range(size)] for size in sizes]
    rows = [
        (n, "http://a.example/", f"<h1>Title {n}</h1><p>{'<p>'.join(article)}{notices}")
        for n, article in enumerate(articles)
    ]
    expected = [
        " ".join([f"Title {n}", *article]) for n, article in enumerate(articles)
    ]
    assert (
        collect_ordered_by_id(extract_page_text(spark, rows), "text", "page_id")
        == expected
    )


def test_split_alignment_matches_full_table_alignment(monkeypatch):
    rng = random.Random(1)
    fragments = [
        "<p>a",
        "<p>b",
        "<p>c",
        "<h2>a</h2>",
        "<div>",
        "<div class=x>",
        "</div>",
        "</div>",
    ]
    for _ in range(300):
        trees = [
            dom.parse("".join(rng.choices(fragments, k=rng.randint(0, 60))))
            for _ in "ab"
        ]
        alignments = []
        for max_cells in (1, 10**9):
            monkeypatch.setattr(dom, "_MAX_ALIGNMENT_CELLS", max_cells)
            alignments.append(set(dom.align(*trees)))
        assert alignments[0] == alignments[1]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;x", "<!--", "<p", "<div", "</div>", "<svg>", "<a>"]
        )
    )
)
def test_parser_accepts_arbitrary_input(fragments):
    tree = dom.parse("".join(fragments))
    assert all(bool(node.text) != bool(node.children) for node in list(tree.walk())[1:])


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, "<p>a"),
        (1, "no url", "<p>b"),
        *[(2, "http://a.example", "<p>c")] * 2,
    ]
    pages_df = frame(spark, SCHEMA, rows).withColumns(
        {"host": lit(1), "text": lit("old")}
    )
    result_df = wrappers.extract_text(pages_df, wrappers.induce_wrappers(pages_df))
    assert to_sorted_tuples(result_df) == [
        (page_id, url, page[3:]) for page_id, url, page in rows
    ]
    assert extract_page_text(spark, []).count() == 0


def test_page_main_text_query_extracts_exact_article_text(spark):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_raw_rows(get_sample_dir("sf0.1"), "pages")
    expected = [
        (p["page_id"], p["url"], text := extract_article_text(p["html"]), len(text))
        for p in pages
    ]
    assert to_sorted_tuples(
        queries.page_main_text(spark, get_sample_dir("sf0.1"))
    ) == sorted(expected)
