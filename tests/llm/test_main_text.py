"""Tests for main-text extraction on synthetic pages with known article text."""

import random
import re
import time
from collections import Counter
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulometer.llm.html_tree import parse_outline
from haulometer.llm.main_text import (
    Paths,
    extract_main_text,
    score_containers,
    select_content_paths,
)
from haulometer.llm.queries import page_texts
from haulometer.llm.tables import read_table
from tests.llm.support import prose, table, sort_rows_null_safe

SCHEMA = "page_id bigint, url string, html string"
NOISE = prose("noise", 200)

BOILERPLATE_HTML = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{ }}</style>
<script>t = "</p><p>no"</script></head>
<body class="sidebar-left"><header><h1>Site</h1></header><div id="cookieNotice">{NOISE}</div><nav>{NOISE}</nav>
<form><div class="sidebar-layout"><main><ARTICLE class="post tag-cookies"><h1>Fish &amp; chips</h1><!-- <p>no</p> -->
<div class="body"><p title="a > b">One<b>word</b>,\n two&nbsp;&#x1F600;<br>lines<p>1 < 2 &lt;p&gt;
<div class="ad-300">Buy</div><form><p>Subscribe</p></form><p hidden>no</p><span class="advert">no</span>
<ul><li><a href=a>Up</a><li><a href=b>Back</a><li><a href=c>On</a></ul><ul><li>salt<li>a <a href=d>link</a></ul></div>
<section class="comments"><article><p>{NOISE}</p></article></section><footer>By me</footer></ARTICLE></main>
<aside>{NOISE}</aside></div></form><div role="contentinfo">{NOISE}</div>"""


def extract_texts(spark, pages):
    result_df = extract_main_text(
        table(spark, [(page_id, *page) for page_id, page in enumerate(pages)], SCHEMA)
    )
    return [row.text for row in sorted(result_df.collect())]


def test_extracts_text_without_host_context(spark):
    long_text = prose(0, 500_000)
    expected = {
        BOILERPLATE_HTML: "Fish & chips Oneword, two 😀 lines 1 < 2 <p> Up Back On salt a link",
        "<article><header><h1>Title</h1><p>By me</p></header><p>Body</p></article>": "Title Body",
        "<table><tr><td>Home<td><p>The story itself<p>goes on here<tr><td>End</table>": "The story itself goes on here",
        "<div class=t1>First part</div><div>x</div><div class=t2>Second part</div>": "First part x Second part",
        f"<nav>Home</nav><div><p>{long_text}</div></b></section><p class=": long_text,
        f"<form><div><h1>Wrapped</h1><svg/><p>{NOISE}</div></form>": f"Wrapped {NOISE}",
        "<nav>Never closed<article><h1>Still</h1>found</article>": "Still found",
        f"<div>Home</div><div><h1>Title</h1><div>{NOISE}</div></div><div>2020</div>": f"Title {NOISE}",
        f"<article><h1>Short</h1>story</article><div>{NOISE}</div>": "Short story",
        "no markup &copy": "no markup ©",
        "<p>cut off<script>never closed": "cut off",
        f"<nav>{NOISE}</nav><article></article>": "",
        "": "",
        None: "",
    }
    assert extract_texts(spark, [(None, html) for html in expected]) == list(
        expected.values()
    )


def test_preserves_article_text_with_boilerplate_like_attributes_and_links(spark):
    story = "<h2>Title</h2><p>The story.</p>"
    links = "".join(f"<li><a href=/{n}>Link {n}</a>" for n in range(3))
    page_template = f"<nav>Home</nav><div id=cookie-notice>{NOISE}</div>{{}}<div class=comments><h2>Replies</h2>{NOISE}</div>"
    wrapper_cases = [
        f'<article class="post comments-open">{story}</article>',
        f'<div class="post comments-open">{story}</div>',
        f"<div class=content-sidebar-wrap><article>{story}</article><div class=sidebar>{NOISE}</div></div>",
        f"<div class=content-sidebar-wrap><div class=entry>{story}</div></div>",
        f"<form action=/><article>{story}</article></form>",
        f"<main><form><div>{story}</div></form></main>",
        f"<ul>{links}</ul>{story}<ul>{links}</ul>",
    ]
    nested_cases = {
        '<section id="market-share">Rising</section><section id="social-history">Long</section>': "Rising Long",
        '<h2 id="binary-search">Halving</h2><h3 id="comments">On comments</h3>': "Halving On comments",
        '<table><tr class="header"><th>Year<td class=header>Sales</table>': "Year Sales",
        '<pre><span class="comment"># a</span></pre><p><code><span class="hljs-comment">// b</span></code>': "# a // b",
        '<p>Then <span class="hljs-comment">// c</span>': "Then // c",
        f"<ul>{links}</ul>": "Link 0 Link 1 Link 2",
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;": "\ufffd A",
        '<ol class="commentlist"><li>First!</ol><div class="acme-ad">Buy</div><p>End': "End",
        f'<ul class="acme-share-icons">{links}</ul><div class=notice>We have moved</div><p>End': "End",
    }
    pages = [
        *wrapper_cases,
        *(f"<article>{story}{fragment}</article>" for fragment in nested_cases),
    ]
    expected = ["Title The story."] * len(wrapper_cases) + [
        f"Title The story. {text}" for text in nested_cases.values()
    ]
    assert (
        extract_texts(spark, [(None, page_template.format(page)) for page in pages])
        == expected
    )


def test_path_voting_matches_reference_across_templates(spark):
    rng = random.Random(0)
    css_classes = ("first", "second", "third", "fourth")
    # The containers differ only at the start of a long DOM path.
    open_tags = "<div class=a-rather-long-name>" * 20
    close_tags = "</div>" * 21
    pages = []
    for page_id in range(300):
        host = rng.randrange(4)
        main_class = rng.choices(css_classes, [12, 5, 1, host])[0]
        page_classes = {main_class, *rng.sample(css_classes, 2)}
        texts = {
            name: prose(
                (page_id, name), 300 if name == main_class else rng.randint(1, 20)
            )
            for name in sorted(page_classes)
        }
        pages.append((host, texts))

    votes = Counter(
        (host, max(texts, key=lambda name: len(texts[name]))) for host, texts in pages
    )
    expected = []
    for host, texts in pages:
        total_votes = sum(votes[host, name] for name in css_classes)
        selected = sorted(
            (name for name in texts if votes[host, name] >= 0.1 * total_votes),
            key=lambda c: -votes[host, c],
        )
        expected.append(max(map(texts.get, selected or texts), key=len))
    html = (
        "".join(
            f"<div class={name}>{open_tags}<h1>{text}</h1>{close_tags}"
            for name, text in text_by_class.items()
        )
        for _, text_by_class in pages
    )
    assert (
        extract_texts(
            spark, zip((f"http://h{host}.example/" for host, _ in pages), html)
        )
        == expected
    )


def test_host_context_resolves_ambiguous_blocks_and_recovers_article(spark):
    def make_links(seed):
        return "".join(f"<li><a href=/>{word}</a>" for word in prose(seed, 3).split())

    def make_page(n):
        teaser = f"<div class=acme-notice>Read {n} times</div>"
        return f"<article><p>{prose(n, 50)}<ul>{make_links('menu')}</ul>{teaser}<ul>{make_links(-n)}</ul></article>"

    pages = [("http://one.example/", make_page(n)) for n in range(1, 7)] + [
        ("http://copies.example/", make_page(1))
    ] * 5
    pages += [
        (
            "http://two.example/",
            f"<div class=nav-wrap><div>{prose(n, n * 40 + 2)}</div></div>",
        )
        for n in range(4)
    ]
    expected = [f"{prose(n, 50)} {prose(-n, 3)}" for n in range(1, 7)]
    expected += [f"{prose(1, 50)} {prose('menu', 3)} Read 1 times {prose(-1, 3)}"] * 5
    assert extract_texts(spark, pages) == expected + [
        prose(n, n * 40 + 2) for n in range(4)
    ]


def test_host_content_path_takes_precedence_over_longer_unmarked_comments(
    spark, no_broadcasts
):
    def make_page(seed, n_article_words, n_comment_words):
        return f"<div class=a{seed}><p>{prose(seed, n_article_words)}</div><div class=b><p>{prose(0, n_comment_words)}</div>"

    pages = [(f"http://www.one.example/{i}", make_page(i, 100, 5)) for i in range(20)]
    pages += [
        ("HTTPS://one.example:443/", make_page(20, 10, 500)),
        ("http://two.example/", make_page(20, 10, 500)),
    ]
    pages += [("http://one.example/other", "<section>Another template</section>")]
    expected = [
        *(prose(i, 100) for i in range(20)),
        prose(20, 10),
        prose(0, 500),
        "Another template",
    ]
    assert extract_texts(spark, pages) == expected


def test_breaks_path_ties_by_name_and_preserves_duplicate_rows(spark):
    rows = [
        (None, "http://a.example/", html)
        for html in ("<section>s</section>", "<article>a</article>")
    ] * 2
    pages_df = table(spark, rows, SCHEMA)
    assert sort_rows_null_safe(select_content_paths(pages_df)) == [
        ("a.example", ["body>article", "body>section"], [])
    ]
    assert (
        sort_rows_null_safe(extract_main_text(pages_df).select("page_id", "text"))
        == [(None, "a")] * 2 + [(None, "s")] * 2
    )


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    for row in (
        page_texts(spark, sample_dir)
        .join(read_table(spark, sample_dir, "pages"), "page_id")
        .collect()
    ):
        article = re.search("(?s)<article>.*</article>", row.html)[0]
        assert row.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        assert row.n_chars == len(row.text)


@pytest.mark.parametrize(
    "markup",
    [
        "<div>x",
        "<nav>",
        "<a b='",
        "<!--",
        "<script ",
        "</p>",
        "<",
        "<p a=\"'",
        "<article>",
    ],
)
def test_pathological_markup_takes_linear_time(markup):
    start_time = time.process_time()
    page = parse_outline(markup * 50_000)
    page.text([score_containers(page, Paths())[0].block])
    assert time.process_time() - start_time < 10


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> </table> <b> </body> <article> <h1> word".split()
        )
    )
)
def test_preserves_non_boilerplate_words_for_any_tag_nesting(tokens):
    page = parse_outline(" ".join(tokens))
    assert page.text(page.blocks[:1]).split() == ["word"] * tokens.count("word")


def test_empty_table(spark):
    assert extract_texts(spark, []) == []
