"""Wrappers generalise over a host's pages, and only article text is extracted. All test pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.articles import extract_article_text
from starcast.llm.html_extraction import extract_articles, infer_wrappers
from starcast.llm.markup import parse_page
from starcast.llm.wrappers import Wrapper
from tests.llm.samples import random_text, table
from tests.support import assert_same_rows

# Layout name -> (page template, paragraph template, reader comment template).
LAYOUTS = {
    "semantic": (
        """<header><h1>The Site</h1></header><nav>{menu}</nav><div id="cookieBar">{notice}</div><main><article>
        <header><h1>{title}</h1></header>{paragraphs}<div class="ad-slot">{advert}</div><footer>Filed under x</footer>
        </article><section id="comments"><h2>Comments</h2>{comments}</section></main><aside>{advert}</aside>
        <form><label>Mail</label><input><button>Go</button></form><footer>{notice}</footer>""",
        "<p>{}</p>",
        "<article><p>{}</p></article>",
    ),
    "meaningless classes": (
        """<div class="a">{menu}</div><div class="b">{notice}</div><div class="c"><div class="d"><h1>{title}</h1>
        {paragraphs}<div class="e">Tell your friends</div></div><div class="f">{comments}</div></div>
        <div class="g">{advert}</div>""",
        "<p>{}",
        '<div class="h"><div class="i">reader</div><p>{}</p></div>',
    ),
    "headline apart": (
        """<div class="page content-sidebar"><div class="top">{menu}</div><div class="t"><h1>{title}</h1></div>
        <div class="story">{paragraphs}{comments}</div><div class="sidebar">{advert}</div></div>""",
        '<div class="para">{}</div>',
        '<div class="box"><h5>reader</h5><div class="says">{}</div></div>',
    ),
    "bare divs": (
        "<div>{menu}</div><div><h1>{title}</h1>{paragraphs}<p>Thanks for reading.</p></div><div><p>{notice}</p></div>",
        "<p>{}</p>",
        "",
    ),
    "table": (
        "<form><table><tr><td>{menu}<td><h1>{title}</h1>{paragraphs}<td>{advert}<tr><td>{notice}</table></form>",
        "{}<br><br>",
        "",
    ),
    "comments in the article": (
        """<article class="post has-comments social"><h1>{title}</h1>{paragraphs}
        <div class="z"><h3>{advert}</h3>{comments}<div class="y"><b>first</b><p>{advert}</p></div></div></article>
        <div class="n">{notice}</div>""",
        "<p>{}</p>",
        '<div class="y"><b>reader</b><p>{}</p></div>',
    ),
    "sections": (
        '<div class="m">{menu}</div><div class="w"><h1>{title}</h1>{paragraphs}</div><ol class="k">{comments}</ol>',
        "<section><p>{}</p></section>",
        "<li><b>reader</b><p>{}</p></li>",
    ),
    "numbered classes": (
        """<div class="c1">{menu}</div><div class="c2">{notice}</div><div class="c3"><h1>{title}</h1>{paragraphs}</div>
        <div class="c4">{comments}</div><div class="c5"><p>{advert}</p></div>""",
        "<p>{}</p>",
        '<div class="c6"><b>reader</b><p>{}</p></div>',
    ),
    "small headline apart": (
        '<div class="m">{menu}</div><div class="w"><h2>{title}</h2><div class="t">{paragraphs}</div></div>',
        "<p>{}</p>",
        "",
    ),
    "unsigned comments under a standing heading": (
        '<nav>{menu}</nav><main><h1>{title}</h1>{paragraphs}<section class="k"><h2>Join in</h2>{comments}</section>',
        "<p>{}</p>",
        "<div><p>{}</p></div>",
    ),
    "comments known by their heading": (
        "<article><h1>{title}</h1>{paragraphs}<section><h2>Kommentare (3)</h2>{comments}</section></article>",
        "<p>{}</p>",
        "<p>{}</p>",
    ),
    "inline adverts and players": (
        """<article><h1>{title}</h1><a class="sponsored" href="/x"><div>{advert}</div></a><video>{notice}</video>
        {paragraphs}<ins class="adsbygoogle">{advert}</ins><small class="copyright">{notice}</small></article>""",
        '<p><span style="display: none">unseen</span>{}</p>',
        "",
    ),
}
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <li> <ul> <td> <article> <header> <a ='\" > & x y".split()


def make_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return a page's HTML and article text. The notice and the combined comments are each longer than some articles."""
    template, paragraph_template, comment_template = LAYOUTS[layout]
    blocks = [
        random_text(100 * page_id + i, 25 if i else 5) for i in range(2 + page_id % 4)
    ]
    html = template.format(
        title=blocks[0],
        paragraphs="".join(map(paragraph_template.format, blocks[1:])),
        comments="".join(
            comment_template.format(random_text(7000 + 10 * page_id + i, 20))
            for i in range(page_id % 3 * 3)
        ),
        menu=" | ".join(
            f'<a href="/{word}">{word}</a>'
            for word in random_text(9000 + page_id, 30).split()
        ),
        advert=random_text(8000 + page_id, 8),
        notice=random_text(9999, 60),
    )
    return html, "\n".join(blocks)


def extract_single_page(html: str) -> str:
    parsed = parse_page(html)
    return extract_article_text(parsed, Wrapper.of([parsed]))


def test_direct_and_merged_wrappers_infer_slots_optionals_and_repeats():
    pages = [
        "<h1>A</h1><p>b<p>c<footer>f</footer>",
        "<nav>n</nav><h1>D</h1><p>e<footer>f</footer>",
    ]
    merged = Wrapper.of([parse_page(pages[0])])
    merged.merge(Wrapper.from_json(Wrapper.of([parse_page(pages[1])]).to_json()))
    assert merged.to_json() == Wrapper.of(map(parse_page, pages)).to_json()
    assert merged.pattern() == "nav{#text}? h1{#text} p{#text}+ footer{#text}"
    assert [bool(node.children[0].constants) for node in merged.children[1:]] == [
        False,
        False,
        True,
    ]
    assert (
        Wrapper.of([parse_page("<dl><dt>a<dd>b<dt>c<dd>d</dl>")]).pattern()
        == "dl{(dt{#text}? dd{#text}?)+}"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_is_extracted(layout):
    pages, articles = zip(*(make_page(layout, page_id) for page_id in range(8)))
    parsed = list(map(parse_page, pages))
    wrapper = Wrapper.of(parsed)
    assert [extract_article_text(tree, wrapper) for tree in parsed] == list(articles)


def test_markup_is_stripped_and_entities_are_decoded():
    html = """<!DOCTYPE html><title>t</title><style>p{}</style><ARTICLE><h1> A &amp;\n B </h2>
        <p title="a>b">un<b>broken<script>x="</p>"</script></b> <a href=x>li</a>nk<!-- <p>no -->
        1 < 2 &#x41;&eacute;&amp
        <ul><li>one<li>two</ul><p hidden>no</p><table><tr><td>c1<td>c2</table><p>&lt;p&gt; last"""
    assert (
        extract_single_page(html)
        == "A & B\nunbroken link 1 < 2 Aé&\none\ntwo\nc1\nc2\n<p> last"
    )


def test_inline_boilerplate_ends_at_closing_tag_or_block_boundary():
    html = """<body class="ads"><article><p>a <span class="ad">x<span>y</span>z</span> b<p>c <b hidden>never closed
        <p>d <span class="ad"/>e <img class="ad"> f<pre><span class="comment"># code</span></pre>"""
    assert extract_single_page(html) == "a b\nc\nd e f\n# code"


def test_paragraph_divs_with_numbered_classes_are_all_extracted():
    blocks = [random_text(seed, 20) for seed in range(3)]
    assert extract_single_page(
        "".join(f'<div class="p{i}">{text}</div>' for i, text in enumerate(blocks))
    ) == "\n".join(blocks)


@pytest.mark.parametrize(
    "source",
    ["", "<nav>menu</nav><footer>legal</footer>", "<script>never closed", "<!-- open"],
)
def test_pages_without_an_article_yield_empty_text(source):
    assert extract_single_page(source) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_single_page("<article>" + "<div>" * 5000 + "deep") == "deep"
    assert extract_single_page("<p>word " * 20_000) == "\n".join(["word"] * 20_000)


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(tokens):
    assert "\n\n" not in extract_single_page("".join(tokens))


def test_extracts_hosts_across_partitions_and_edge_case_rows_individually(
    spark, either_join_plan
):
    hosts = enumerate(LAYOUTS)
    rows = [
        (n, f"https://{host}.example/{n}", *make_page(layout, n))
        for host, layout in hosts
        for n in range(8)
    ]
    page = make_page("semantic", 50)
    rows += [
        (None, None, *page),
        (1, "no scheme", *page),
        *[(2, "https://twice.example/", *page)] * 6,
    ]
    rows += [
        (3, "https://0.example/", None, ""),
        (4, "https://emoji.example/", "<p>🎬é", "🎬é"),
    ]
    pages = table(
        spark, [row[:3] for row in rows], "page_id BIGINT, url STRING, html STRING"
    ).repartition(5)
    assert_same_rows(
        extract_articles(pages),
        [(page_id, url, text, len(text)) for page_id, url, _, text in rows],
    )


def test_host_without_a_common_template_is_still_extracted(spark):
    rows = [
        (n, "https://odd.example/", f"<div class={random_text(n, 1)}><p>text {n}")
        for n in range(9)
    ]
    pages = table(spark, rows, "page_id BIGINT, url STRING, html STRING")
    (host,) = infer_wrappers(pages).collect()
    assert (host.host, host.n, Wrapper.from_json(host.wrapper).instances) == (
        "odd.example",
        9,
        9,
    )
    assert_same_rows(
        extract_articles(pages).select("page_id", "text"),
        [(n, f"text {n}") for n in range(9)],
    )


def make_page_with_heading_ids(page_id: int, n_headings: int) -> tuple[str, str]:
    """Return a page's HTML and article text. Heading ids are unique; notices and comments have no semantic markup."""
    blocks, sections = [random_text(page_id, 5)], ""
    for seed in range(10_000 * (page_id + 1), 10_000 * (page_id + 1) + n_headings):
        anchor = "".join(chr(ord("q") + int(digit)) for digit in str(seed))
        blocks += [f"Part {anchor}", random_text(seed, 25)]
        sections += f'<h2 id="{anchor}">{blocks[-2]}</h2><p>{blocks[-1]}</p>'
    template, _, comment_template = LAYOUTS["meaningless classes"]
    sections += "".join(
        comment_template.format(random_text(7000 + 10 * page_id + i, 20))
        for i in range(page_id % 3)
    )
    html = template.format(
        title=blocks[0],
        paragraphs=sections,
        comments="",
        menu="",
        advert="",
        notice=random_text(9999, 60),
    )
    return html, "\n".join(blocks)


@pytest.mark.parametrize("n_pages", [8, 400])
def test_template_is_inferred_despite_thousands_of_anchors_and_a_huge_page(
    spark, either_join_plan, n_pages
):
    rows = [
        (
            n,
            f"https://wiki.example/{n}",
            *make_page_with_heading_ids(n, 6 if n else 1500),
        )
        for n in range(n_pages)
    ]
    pages = table(
        spark, [row[:3] for row in rows], "page_id BIGINT, url STRING, html STRING"
    ).repartition(5)
    wrappers = infer_wrappers(pages)
    assert_same_rows(
        extract_articles(pages, wrappers).select("page_id", "text"),
        [(row[0], row[3]) for row in rows],
    )
    if n_pages == 400:
        assert Wrapper.from_json(wrappers.first().wrapper).size() < 30


def test_boilerplate_and_comments_are_detected_after_name_folding():
    comment = '<div class="x"><div class="who">reader</div><div class="says">well put</div></div>'
    parsed = parse_page(
        f'<article><h1>T</h1><p class="promo">buy</p><p>{random_text(1, 30)}</p>{comment * 2}</article>'
    )
    parsed.fold_names(kept=())
    assert (
        extract_article_text(parsed, Wrapper.of([parsed])) == f"T\n{random_text(1, 30)}"
    )


def test_empty_input(spark):
    assert (
        extract_articles(
            table(spark, [], "page_id BIGINT, url STRING, html STRING")
        ).count()
        == 0
    )


def test_article_may_end_in_a_nested_list_or_a_table():
    trailing_html = "<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g<td>h</table>"
    assert extract_single_page(
        f"<article><h1>T</h1><p>{random_text(1, 30)}</p>{trailing_html}</article>"
    ).split("\n")[2:] == list("abcdefgh")


def extract_with_shared_wrapper(pages: list[str]) -> list[str]:
    """Extract each page's article using a wrapper built in three partitions, serialized and merged."""
    parsed = list(map(parse_page, pages))
    wrapper = Wrapper()
    for partition in range(3):
        wrapper.merge(Wrapper.from_json(Wrapper.of(parsed[partition::3]).to_json()))
    final_wrapper = Wrapper.from_json(wrapper.to_json(finished=True))
    return [extract_article_text(tree, final_wrapper) for tree in parsed]


@pytest.mark.parametrize("depth", [5, 5000])
def test_extraction_is_independent_of_nesting_depth(depth):
    pages, articles = zip(*(make_page("semantic", page_id) for page_id in range(3)))
    assert extract_with_shared_wrapper(
        ["<div>" * depth + html for html in pages]
    ) == list(articles)
    unclosed = "".join(f"<div>line {i}" for i in range(depth))
    boilerplate = '<nav>menu</nav><aside>more</aside><div class="ad">buy</div>'
    assert extract_single_page(f"<article>{unclosed}{boilerplate}") == "\n".join(
        f"line {i}" for i in range(depth)
    )


@pytest.mark.parametrize("n_pages", [1, 5, 500])
@pytest.mark.parametrize("frame", ["<article>{}</article>", '<div class="q">{}</div>'])
def test_headings_and_labels_shared_by_all_articles_are_kept(n_pages, frame):
    recipe = """<h1>{}</h1><p>{}</p><h2>Ingredients</h2><table><tr><th>What<th>Amount<tr><td>{}<td>{}
        <tr><td>salt<td>a pinch</table><section><h2>Method</h2><p>{}</p></section><p>Serve with:</p><p>{}</p>"""
    text = "{}\n{}\nIngredients\nWhat\nAmount\n{}\n{}\nsalt\na pinch\nMethod\n{}\nServe with:\n{}"
    page_values = [
        [
            random_text(10 * n + i, n_words)
            for i, n_words in enumerate((4, 30, 2, 1, 20, 9))
        ]
        for n in range(n_pages)
    ]
    pages = [frame.format(recipe.format(*values)) for values in page_values]
    assert extract_with_shared_wrapper(pages) == [
        text.format(*values) for values in page_values
    ]


@pytest.mark.parametrize("n_pages", [1, 8])
def test_content_sections_with_boilerplate_keywords_in_their_id_are_kept(n_pages):
    template = """<article><h1>{}</h1><section id="social-policy"><h2>{}</h2><p>{}</p></section>
        <section id="market-share"><p>{}</p></section><h2 id="related-work">{}</h2><p id="legal-notice">{}</p>
        <div id="cookies"><h2>Cookies</h2><p>{}</p></div>
        <section id="related-reading"><h2>More</h2><a href="/a">one more story</a></section>
        <section class="share-buttons">Tell others</section></article>"""
    page_values = [
        [random_text(10 * n + i, 12) for i in range(7)] for n in range(n_pages)
    ]
    expected = [
        "\n".join([*values[:6], "Cookies", values[6]]) for values in page_values
    ]
    assert (
        extract_with_shared_wrapper(
            [template.format(*values) for values in page_values]
        )
        == expected
    )


def test_section_with_ambiguous_id_is_dropped_if_constant_across_pages():
    section = '<section id="newsletter"><h2>Newsletter</h2><p>Get our letter every week</p></section>'
    pages = [
        f"<article><p>{random_text(n, 30)}</p>{section}<p>{random_text(n + 50, 30)}</p></article>"
        for n in range(4)
    ]
    assert extract_with_shared_wrapper(pages) == [
        f"{random_text(n, 30)}\n{random_text(n + 50, 30)}" for n in range(4)
    ]


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"]
)
def test_article_header_is_kept_and_page_header_is_dropped(frame):
    article = (
        f"<header><h1>Title</h1><p>The lead.</p></header><p>{random_text(1, 30)}</p>"
    )
    assert (
        extract_single_page(f"<header><p>Our motto</p></header>{frame.format(article)}")
        == f"Title\nThe lead.\n{random_text(1, 30)}"
    )


def make_unmarked_page(page_id: int, is_odd: bool = False) -> tuple[str, str]:
    """Return a page's HTML and article text. Its long notice is only detectable by comparison with other pages."""
    blocks = [random_text(3 * page_id + i, 15) for i in range(3)]
    notice = random_text(9999 + is_odd * page_id, 80)
    paragraphs = f'<p>{blocks[0]}</p><div class="c">{notice}</div><p>{blocks[1]}</p><p>{blocks[2]}</p>'
    return (
        f'<div class="a">{random_text(9998, 70)}</div><div class="b">{paragraphs}</div>',
        "\n".join(blocks),
    )


def test_non_semantic_host_with_outlier_pages_is_extracted_only_with_a_wrapper(spark):
    rows = [
        (n, f"https://plain.example/{n}", *make_unmarked_page(n, is_odd=n % 100 == 7))
        for n in range(400)
    ]
    pages = table(
        spark, [row[:3] for row in rows], "page_id BIGINT, url STRING, html STRING"
    ).repartition(5)
    assert_same_rows(
        extract_articles(pages).select("page_id", "text"),
        [(row[0], row[3]) for row in rows],
    )
    assert not any(
        extract_article_text(parse_page(html), Wrapper()) == text
        for *_, html, text in rows
    )


def test_article_duplicated_on_most_pages_of_a_host_is_not_boilerplate():
    pages, articles = zip(
        *(make_unmarked_page(max(page_id, 69)) for page_id in range(100))
    )
    assert extract_with_shared_wrapper(list(pages)) == list(articles)


def test_constant_label_is_dropped_with_the_links_it_introduces():
    template = '<div class="fixed-header"><h1>{}</h1><p>{}</p><h3>Pass it on:</h3><div><a href="/m">Mail</a></div><p>{}'
    page_values = [[random_text(3 * n + i, 12) for i in range(3)] for n in range(8)]
    assert extract_with_shared_wrapper(
        [template.format(*values) for values in page_values]
    ) == list(map("\n".join, page_values))
