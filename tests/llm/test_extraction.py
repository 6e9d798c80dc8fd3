"""Test that inferred wrappers match their source pages and extract the article text."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playshelf.llm import extraction, wrappers
from playshelf.llm.articles import extract_article_text
from playshelf.llm.extraction import extract_main_text, infer_wrappers
from playshelf.llm.html_tokens import CLOSE, OPEN, tokenize
from playshelf.llm.queries import page_texts
from tests.building import create_df
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import hypothesis_settings, generate_text, read_sample_rows, words

PAGE_SCHEMA = "page_id bigint, url string, html string"
MENU = '<a href="/">Home</a> | <a href="/n">News</a> | <a href="/c">Contact us</a>'

# Fragments used to generate malformed HTML.
HTML_FRAGMENTS = (
    """< > / <! <!-- --> <p <div </p> <li> <a href= " ' &# & x <svg""".split()
)

TEMPLATES = {
    "semantic": """<header><h1>The Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p>By {aside}</p></header>{body}<div>Share this story</div>
        <form><label>Mail</label><button>Go</button></form>
        <section><article><p>{comment}</p></article></section></article>
        <aside><p>{aside}</p></aside></main><footer>&copy; {aside}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div>
        <div class="cookie-banner">{aside}</div><div class="post-7">
        <div class="entry-header"><h1>{title}</h1></div>
        <div class="ad-slot">{aside}</div><div class="text">{body}</div></div>
        <div id="comments"><div><p>{comment}</p></div></div>
        <div class="sidebar">{aside}</div></div>""",
    "bare": """<div>{menu}</div><div><p>We use cookies, and this notice is rather long.</p></div>
        <div><h1>{title}</h1>{body}<p>Subscribe for more stories like this one.</p></div>
        <div><div><h4>Ann</h4><p>{comment}</p></div><div><h4>Bo</h4><p>{aside}</p></div></div>
        <div>All rights reserved.</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><b>{aside}</b>
        <tr><td colspan=3>Imprint and terms</table></form>""",
}


def induce_wrapper(*pages: str) -> wrappers.Node:
    return wrappers.merge_wrappers(*(wrappers.page_wrapper(page)[0] for page in pages))


def extract_texts(*pages: str) -> list[str]:
    wrapper = wrappers.from_json(wrappers.to_json(induce_wrapper(*pages)))
    parsed_pages = map(wrappers.page_wrapper, pages)
    return [
        extract_article_text(wrappers.fill_slots(wrapper, page), blocks, len(pages))
        for page, blocks in parsed_pages
    ]


def make_site(template: str, count: int) -> list[tuple[str, str]]:
    """Generate (page HTML, expected article text) pairs from a template."""
    pages = []
    for seed in range(0, 100 * count, 100):
        paragraph_numbers = range(1, 2 + seed // 100 % 4)
        blocks = [
            generate_text(seed, 6),
            *(generate_text(seed + i, 32) for i in paragraph_numbers),
        ]
        parts = {
            "menu": MENU,
            "aside": generate_text(seed + 20, 8),
            "comment": generate_text(seed + 30, 64),
        }
        body = "".join(f"<p>{block}" for block in blocks[1:])
        pages.append(
            (template.format(title=blocks[0], body=body, **parts), "\n\n".join(blocks))
        )
    return pages


def as_regex(node: wrappers.Node) -> str:
    body = "".join(map(as_regex, node.children))
    if node.slot:
        body = node.label
    elif not node.is_group:
        body = f"<{node.label}>{body}</>"
    return f"(?:{body}){{{int(not node.optional)},{'' if node.repeated else 1}}}"


def serialize_tokens(page: str) -> str:
    tokens = (
        {OPEN: f"<{value}>", CLOSE: "</>"}.get(kind, kind)
        for kind, value in tokenize(page)
    )
    return f"<page>{''.join(tokens)}</>"


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = induce_wrapper(
        "<h1>A</h1><dl><dt>a<dd>b</dl><ul><li>x</ul>",
        "<h1>B</h1><p>Note</p><dl><dt>c<dd>d<dt>e<dd>f</dl><ul><li>x<li>y</ul>",
        "<h1>C</h1><dl><dt>g<dd>h</dl><ul></ul>",
    )
    assert wrappers.pattern(wrapper) == (
        "<page><h1>#text</h1>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
        "<ul>(<li>#text</li>)*</ul></page>"
    )


@pytest.mark.parametrize("seed", range(30))
def test_wrapper_matches_all_source_pages(seed):
    rng = random.Random(seed)
    parts = "<div> </div> </div> <p>a</p> <h2>b</h2> <h2>b</h2><p>c</p> <ul><li>d</ul> e".split()
    pages = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5)]
    pattern = re.compile(as_regex(induce_wrapper(*pages)))
    assert all(pattern.fullmatch(serialize_tokens(page)) for page in pages)
    assert not pattern.fullmatch(serialize_tokens("<pre>other</pre>"))


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_article_from_each_template(name):
    pages, articles = zip(*make_site(TEMPLATES[name], 6))
    assert extract_texts(*pages) == list(articles)


def test_keeps_unmarked_boilerplate_when_host_has_one_page():
    (page, article), *_ = make_site(TEMPLATES["bare"], 1)
    assert extract_texts(page) == [
        article + "\n\nSubscribe for more stories like this one."
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text", "plain text"),
        (
            "<P>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute; &amp;lt; &nope;",
            "a&b <p> ééé &lt; &nope;",
        ),
        (
            "<p> a\n\t<b>b</b><i>c</i><br>d&nbsp; </p><p> </p><p>1 < 2",
            "a bc d\n\n1 < 2",
        ),
        (
            '<script>"</p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z',
            "z",
        ),
        ("<title>t</title><p>kept</p><script>never closed<p>lost", "kept"),
        (
            "<article><p>See <a href=x>this</a>.<p><a href=y>Source</a>",
            "See this.\n\nSource",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<p>a</div></span>b</p>c", "a\n\nb\n\nc"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep nesting"),
    ],
)
def test_strips_markup_and_decodes_character_references(page, text):
    assert extract_texts(page) == [text]
    assert extract_texts(*[page] * 4) == [text] * 4


@pytest.mark.parametrize(
    "frame",
    [
        '<div class="page with-sidebar"><article>{}</article><div class="sidebar">Side</div></div>',
        '<div class="hasComments overflow-hidden">{}</div>',
        '<article class="post category-social tag-cookies">{}</article>',
        '<div class="content-sidebar-wrap"><main>{}</main><aside>Side</aside></div>',
        '<form id="page"><article>{}</article></form>',
    ],
)
def test_layout_and_topic_names_do_not_mark_article_as_boilerplate(frame):
    assert extract_texts(frame.format("<h2>Title</h2><p>The story.</p>")) == [
        "Title\n\nThe story."
    ]


@pytest.mark.parametrize(
    "body, text",
    [
        ('<p>a <span class="ad">Buy <span>this</span> now</span> b', "a b"),
        ('<p>a <span hidden>x</span><a style="display: none" href=x>y</a> b', "a b"),
        (
            '<p>a</p><ins class="advert">Buy</ins><label>Mail <input></label><p>b',
            "a\n\nb",
        ),
        ("<p>a</p><video src=x>This cannot be played.</video><p>b", "a\n\nb"),
        ('<p>a <span class="ad">never closed<p>b', "a\n\nb"),
        ('<p>a <img class="ad"> b <a href="/ads/hidden">c</a>', "a b c"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<p>a<h2 id="social-media">Social media</h2><p>b', "a\n\nSocial media\n\nb"),
    ],
)
def test_removes_only_ads_and_hidden_text_within_article(body, text):
    assert extract_texts(f"<article>{body}</article>") == [text]


@pytest.mark.parametrize(
    "unclosed",
    [
        "<div>" * 64,
        "<div>" * 5000,
        '<div class="sidebar-wrap">' * 70 + "<main>",
        "<main>" * 5000,
    ],
    ids=["at the limit", "far beyond it", "named frames", "telling elements"],
)
def test_removes_boilerplate_at_any_nesting_depth(unclosed):
    page = f"""{unclosed}<h1>Title</h1><p>The story.</p><nav><div>Menu</div>Home</nav>
        <aside><p>Side</aside><div class="ad"><div>Buy</div>now</div><p>Its ending.</p>
        {'<div class="comment"><p>Nice' * 2000}"""
    assert extract_texts(page) == ["Title\n\nThe story.\n\nIts ending."]


@hypothesis_settings
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_balanced_token_stream(parts):
    kinds = [kind for kind, _ in tokenize("".join(parts))]
    assert kinds.count(OPEN) == kinds.count(CLOSE)
    extract_texts("".join(parts), " ".join(parts))


def test_handles_skewed_hosts_edge_case_rows_and_oversized_wrappers(
    at_scale, monkeypatch
):
    paragraphs = [generate_text(seed, 8) for seed in range(5000)]
    sites = {name: make_site(template, 8) for name, template in TEMPLATES.items()}
    cases = [(f"http://{name}.test/", *page) for name in sites for page in sites[name]]
    irregular_html = "".join(
        f'<p class="{block}">{block}' for block in paragraphs[:1000]
    )
    cases += [
        (None, "<p>No address", "No address"),
        ("nowhere", "", ""),
        ("http://bare.test/", None, ""),
        (
            "http://long.test/",
            "<article><p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        (
            "http://long.test/",
            f"<article>{irregular_html}",
            "\n\n".join(paragraphs[:1000]),
        ),
    ]
    assert (
        len(wrappers.to_json(induce_wrapper(irregular_html)))
        > extraction.MAX_WRAPPER_CHARS
    )
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = create_df(
        at_scale,
        [(page_id, url, page) for page_id, (url, page, _) in cases_with_ids],
        PAGE_SCHEMA,
    )
    pages_df = pages_df.withColumns(
        {"text": F.lit(1), "host": F.lit(2), "wrapper": F.lit(3)}
    )
    expected = [
        (page_id, url, text, len(text)) for page_id, (url, _, text) in cases_with_ids
    ]
    assert_same_rows(extract_main_text(pages_df).collect(), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def make_varied_site(spark, templates: list[str], num_pages: int, num_divs: int):
    """Return one host's pages, each with unique divs, and the expected (page ID, article) pairs."""
    rows, articles = [], []
    for page_id in range(num_pages):
        page, article = make_site(templates[page_id % len(templates)], page_id + 1)[
            page_id
        ]
        class_names = ("-".join(words(1000 * page_id + i, 3)) for i in range(num_divs))
        page += "".join(
            f'<div class="{name}"><a href=x>More</a></div>' for name in class_names
        )
        rows.append((page_id, "http://varied.test/", page))
        articles.append((page_id, article))
    merged_wrapper = induce_wrapper(*(page for *_, page in rows))
    assert len(wrappers.to_json(merged_wrapper)) > 3 * extraction.MAX_WRAPPER_CHARS
    return create_df(spark, rows, PAGE_SCHEMA), articles


@pytest.mark.parametrize(
    "count, boxes", [(60, 20), (4, 400)], ids=["many shapes", "huge pages"]
)
def test_removes_unmarked_boilerplate_when_wrapper_exceeds_size_limit(
    at_scale, count, boxes
):
    pages_df, articles = make_varied_site(at_scale, [TEMPLATES["bare"]], count, boxes)
    assert rows_of(extract_main_text(pages_df), "page_id", "text") == articles


def test_slot_counts_distinguish_optional_boilerplate_from_common_text_and_rare_titles(
    spark,
):
    with_common_text = "<div><h1>{title}</h1><p>Often said.</p>{body}</div>"
    with_notice = "<div><h1>{title}</h1></div><div><p>A notice.</p></div><div><pre></pre>{body}</div>"
    rare_layout = "<section><header><h1>{title}</h1></header>{body}</section>"
    pages_df, articles = make_varied_site(
        spark,
        [with_notice, with_notice, with_notice, with_common_text, rare_layout],
        10,
        400,
    )
    for page_id, article in articles[3::5]:
        articles[page_id] = page_id, article.replace("\n\n", "\n\nOften said.\n\n", 1)
    assert rows_of(extract_main_text(pages_df), "page_id", "text") == articles


def test_wrappers_do_not_depend_on_partitioning(spark):
    mixed_pages = [
        page for template in TEMPLATES.values() for page, _ in make_site(template, 5)
    ]
    pages_df = create_df(
        spark,
        [
            (page_id, "http://One.test", page)
            for page_id, page in enumerate(mixed_pages)
        ],
        PAGE_SCHEMA,
    )
    (baseline,) = infer_wrappers(pages_df.coalesce(1)).collect()
    assert (baseline.host, baseline.n_rows) == ("one.test", 20)
    assert infer_wrappers(pages_df.repartition(5)).collect() == [baseline]


def test_sample_page_texts_match_article_elements(spark, sample_tables, sample_dir):
    texts = dict(rows_of(page_texts(spark, sample_dir), "page_id", "text"))
    for page in read_sample_rows(sample_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert texts[page["page_id"]] == "\n\n".join(filter(None, blocks))
