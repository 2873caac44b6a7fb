"""Test HTML template inference and main-text extraction. All sites are synthetic."""

import html
import random
import re

from tests.llm.samples import collect_sorted, prose, with_extra_columns
from wardhouse.llm import queries
from wardhouse.llm.html_extraction import extract_main_text
from wardhouse.llm.html_templates import deduce_templates

PAGES_SCHEMA = "page_id long, url string, html string"

LABELLED_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a="</p><p>x"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice">We use cookies</div><main><article><header><h1>Caf&eacute;  news</h1></header>
<p>One <b>bo</b>ld<br>word<span class="ad">Buy <span>now</span>!</span>.<p title="a>b">1 < 2 &amp;amp; &#x1F600;
<aside>Also read</aside><div class="ad">Advert</div><ul><li>first<li><a href="x">second</a></ul><!-- <p>no</p> -->
<form><label>Mail</label><input></form><p hidden>secret</p><footer>Tags</footer></article>
<section id="comments"><article><p>A reader wrote a comment that is much longer than the article itself is.</p>
</article></section></main><div role="complementary">Side</div><footer>Legal</footer></body></html>"""


def extract_texts(spark, urls_and_pages):
    pages = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(urls_and_pages)], PAGES_SCHEMA
    )
    return [row.text for row in collect_sorted(extract_main_text(pages), "page_id")]


def make_unlabelled_page(seed, paragraphs):
    """Build a page with no semantic markup identifying the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"""<div class="w"><div class="a"><a href="/">Home</a> <a href="/x">{prose(seed, 2)}</a></div>
        <div class="b">{prose(1, 150)}</div>
        <div class="c">{body}<p>Thank you for reading our paper.</p></div>
        <div class="d"><p>{prose(900 + seed, 40)}</p></div></div>"""


def test_site_template_identifies_article_when_single_page_extraction_fails(spark):
    articles = [[prose(10 * i + j, 70) for j in range(2 + i % 3)] for i in range(1, 9)]
    articles.append(["A very short article."])
    pages = [
        (f"https://Paper.example/{n}", make_unlabelled_page(n, article))
        for n, article in enumerate(articles)
    ]
    *texts, text_without_template = extract_texts(
        spark, [*pages, ("https://other.example/", pages[-1][1])]
    )
    assert texts == [" ".join(article) for article in articles]
    assert text_without_template != texts[-1]


def test_extracts_articles_without_semantic_markup(spark):
    layouts = [
        "<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{teaser}</div><div>{comments}</div></div>",
        "<table><tr><td>{teaser}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{comments}</table><p>{notice}",
        "<div><h1>Daily Nothing</h1>{menu}</div><div><h1>{title}</h1>{body}<div><h3>Letters</h3>{comments}</div></div>",
        "<div class=q>{notice}</div><div class=r><h1>{title}</h1></div><div class=s>{body}</div><div class=t>{teaser}",
        "<p>{teaser}</p><div class='page with-sidebar'><h2>{title}</h2>{lines}<ul><li>{menu}</ul></div>",
        "<div>{menu}</div><div><div>{title}</div>{boxes}</div><div>{teaser}</div>",
    ]
    rng, pages, expected = random.Random(1), [], []
    for i in range(20 * len(layouts)):
        word_counts = [5, *rng.choices(range(5, 120), k=rng.randint(1, 7))]
        title, *paragraphs = (prose(rng.random(), count) for count in word_counts)
        sections = {
            "title": title,
            "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            "boxes": "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            "lines": "<br><br>".join(paragraphs),
            "menu": " ".join(
                f"<a href=/>{prose(rng.random(), 2)}</a>" for _ in range(6)
            ),
            "teaser": prose(rng.random(), 15),
            "notice": prose(0, 60),
            "comments": "".join(
                f"<div><p>{prose(rng.random(), 60)}</p></div>"
                for _ in range(rng.randrange(6))
            ),
        }
        pages.append(
            (
                f"http://site{i % len(layouts)}.example",
                layouts[i % len(layouts)].format(**sections),
            )
        )
        expected.append(" ".join([title, *paragraphs]))
    assert extract_texts(spark, pages) == expected


def test_template_nests_classes_and_excludes_those_with_inconsistent_order(spark):
    def make_page(page_id):
        items = "<li><h2>x</h2></li>" * (2 + page_id)
        divs = (
            ['<div class="left"></div>', '<div class="right"></div>']
            if page_id < 4
            else []
        )
        return f"<ul>{items}</ul>" + "".join(divs[:: 1 if page_id % 2 else -1])

    pages = spark.createDataFrame(
        [(i, "http://a.example", make_page(i)) for i in range(6)], PAGES_SCHEMA
    )
    root, child = sorted(
        deduce_templates(pages).collect(), key=lambda row: row.parent_id is not None
    )
    assert (root.parent_id, child.parent_id) == (None, root.class_id)
    assert [sum(token.is_markup for token in row.tokens) for row in (root, child)] == [
        2,
        2,
    ]


def test_duplicate_articles_and_shared_paragraphs_are_kept_as_content(
    spark, many_partitions
):
    duplicate_article = [prose(1, 50), prose(2, 50)]
    shared_paragraphs = [prose(3, 9), prose(4, 9)]
    mirror_articles = [duplicate_article] * 6
    mixed_articles = [
        (
            duplicate_article
            if n % 3 == 0
            else [prose(10 + n, 50), *shared_paragraphs[: 2 * (n % 2)]]
        )
        for n in range(24)
    ]
    pages = [
        (
            f"http://{host}.example/{n}",
            f"<div class=ad>{n}</div><article><p>{'<p>'.join(article)}</article>",
        )
        for host, articles in (("mirror", mirror_articles), ("mixed", mixed_articles))
        for n, article in enumerate(articles)
    ]
    assert extract_texts(spark, pages) == [
        " ".join(article) for article in mirror_articles + mixed_articles
    ]


def test_removes_boilerplate_and_handles_malformed_html(spark):
    long_text = prose(5, 100_000)
    expected = {
        LABELLED_PAGE: "Café news One bold word. 1 < 2 &amp; 😀 first second",
        None: "",
        "": "",
        "plain  text": "plain text",
        "<p>cut off <a href='x": "cut off",
        "</div></p><P>stray ends</SPAN></P><script>never closed": "stray ends",
        "<form><h1>All</h1><p>in one form</p></form>": "All in one form",
        "<nav>only a menu</nav><article></article>": "",
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65;</p>": "� A",
        "<div>" * 20_000 + long_text: long_text,
    }
    assert extract_texts(
        spark, [(f"http://{n}.example", page) for n, page in enumerate(expected)]
    ) == [*expected.values()]


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [(None, None, "<p>😀 same</p>")] * 5 + [(1, "no url", "<p>other</p>")]
    pages = with_extra_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "host", "template", "tokens", "text"
    )
    result = (
        extract_main_text(pages)
        .select("text", "n_chars", "host", "template", "tokens")
        .collect()
    )
    assert (
        sorted(result)
        == [("other", 5, *["extra"] * 3)] + [("😀 same", 6, *["extra"] * 3)] * 5
    )


def test_empty_table(spark):
    assert extract_texts(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, medium_lake):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_sorted(queries.read_table(spark, medium_lake, "pages"), "page_id")
    texts = [
        row.text
        for row in collect_sorted(queries.page_texts(spark, medium_lake), "page_id")
    ]
    assert texts == [extract_article_text(page.html) for page in pages]
