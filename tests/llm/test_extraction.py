"""Tests for main text extraction from HTML. All pages and hosts are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from annals.llm.extraction import extract_main_text
from annals.llm.html_lines import find_lcs_positions, parse_page
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import generate_text, with_conflicting_columns

MARKUP_FRAGMENTS = [*"<>/='\"&#; !?a", "</", "<p", "<!--", "-->", "<title", "<script"]


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )
    return to_multiset(extract_main_text(pages_df).drop("url"))


def make_non_semantic_html(section, body):
    return f"<div>Welcome to {section}</div><div>{body}</div><div>All about {section}</div>"


@settings(max_examples=300)
@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return 1 + lcs_length(a[1:], b[1:])
        return max(lcs_length(a[1:], b), lcs_length(a, b[1:]))

    positions = find_lcs_positions(left, right)
    right_iter = iter(right)
    assert len(set(positions)) == lcs_length(left, right)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;amp;\n <b>b</b>c&#233;<p> d <br>e", ["a &amp; bcé", "d", "e"]),
        (
            "<head><title>t</title><script>'</p>'</script><p>x<!-- c --><style>p{}</style>",
            ["x"],
        ),
        (
            "<header>h</header><nav>n</nav>x<aside>s</aside><form>f</form><footer>c",
            ["x"],
        ),
        (
            "<div class='cookie-notice'><div>c</div>c</div><div class='has-sidebar'>x</div>",
            ["x"],
        ),
        (
            "o<article><header><h1>x</h1></header><div id=comments><article>c</article>",
            ["x"],
        ),
        (
            "<ul><li><a>m</a><li><a>n</a></ul><p>see <a>it</a><button>b</button>",
            ["see it"],
        ),
        ("<form><main><p>x<p hidden>h</main></form>", ["x"]),
        ("<![bogus]></div></p>x", ["x"]),
        ("x&#" + "1" * 5_000 + ";", ["x\N{REPLACEMENT CHARACTER}"]),
        ("<P title='a>b' CLASS=x>1 < 2</ >3<svg/>4", ["1 < 234"]),
        ("outside<article></article>", []),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_parser_excludes_non_content_elements(html, lines):
    assert [line.text for line in parse_page(html).lines if not line.ruled_out] == lines


@settings(max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_html_yields_normalized_non_empty_lines(fragments):
    for line in parse_page("".join(fragments)).lines:
        assert line.text and line.text == " ".join(line.text.split())


def test_detects_boilerplate_from_nearest_url(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr("annals.llm.extraction.PAGES_PER_RANGE", 3)
    rows = [
        (
            n,
            f"https://{'big' if n < 40 else 'small'}.example/s{n // 2}/{n}",
            make_non_semantic_html(n // 2, n),
        )
        for n in range(46)
    ]
    assert run_extraction(spark, rows) == to_multiset((n, str(n)) for n in range(46))


def test_removes_boilerplate_from_all_duplicate_pages(spark, as_on_a_cluster):
    rows = [
        (page_id, "//a.example/1", make_non_semantic_html("a", "often"))
        for page_id in range(30)
    ]
    rows.append((30, "//a.example/2", make_non_semantic_html("a", "once")))
    assert run_extraction(spark, rows) == to_multiset(
        enumerate(["often"] * 30 + ["once"])
    )


@pytest.mark.parametrize("pages_per_range", [500, 4])
def test_removes_boilerplate_from_url_variants_regardless_of_distance_to_next_article(
    spark, as_on_a_cluster, monkeypatch, pages_per_range
):
    monkeypatch.setattr("annals.llm.extraction.PAGES_PER_RANGE", pages_per_range)
    article = generate_text(1, 60)
    page = make_non_semantic_html("a", article)
    other_urls = ("same.example/2", "near.example/0", "longer.example/2")
    cases = [
        (f"//{url}", make_non_semantic_html("a", "other"), "other")
        for url in other_urls
    ]
    for n in range(30):
        session_lines = [f"v{n}"] * (1 + n % 3)
        session_page = f"<title>t</title>{'<br>'.join(session_lines)}{page}"
        cases += [
            (f"//same.example/1?utm={n}", page, article),
            (
                f"//near.example/1?session={n}",
                session_page,
                "\n".join([*session_lines, article]),
            ),
            (
                f"//longer.example/1?reply={n}",
                f"{page}<div>reply {n}</div>",
                f"reply {n}",
            ),
            (
                f"//only.example/1?utm={n}",
                page,
                f"Welcome to a\n{article}\nAll about a",
            ),
        ]
    cases.append(("//longer.example/1", page, article))
    rows = [(i, url, html) for i, (url, html, _) in enumerate(cases)]
    assert run_extraction(spark, rows) == to_multiset(
        (i, case[2]) for i, case in enumerate(cases)
    )


def test_preserves_text_of_duplicates_quotes_and_edge_case_pages(spark):
    article = generate_text(1, 40)
    long_text = "\n".join(generate_text(seed, 9) for seed in range(5_000))
    quote_template = (
        "<article><p>{}</p><p>a quote</p><div>Tell a friend</div></article>"
    )
    cases = [
        ("//a.example/1", make_non_semantic_html("a", article), article),
        ("//a.example/1?copy", make_non_semantic_html("a", article), article),
        (
            "//A.example/2",
            make_non_semantic_html("a", long_text.replace("\n", "<br>")),
            long_text,
        ),
        ("//b.example/1", quote_template.format("one"), "one\na quote"),
        ("//b.example/1", quote_template.format("two"), "two\na quote"),
        (
            "//alone.example/",
            make_non_semantic_html("a", "x"),
            "Welcome to a\nx\nAll about a",
        ),
        (None, "<p>no url", "no url"),
        ("not a url", "<p>no url", "no url"),
        ("//c.example/1", None, ""),
        ("//c.example/2", "", ""),
    ]
    rows = [(i or None, url, html) for i, (url, html, _) in enumerate(cases)] * 2
    assert run_extraction(spark, rows) == to_multiset(
        [(i or None, case[2]) for i, case in enumerate(cases)] * 2
    )
    assert not run_extraction(spark, [])
