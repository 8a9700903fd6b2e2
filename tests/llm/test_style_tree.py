import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscope.llm.page_pruning import extract_page_text
from gapscope.llm.page_tree import Page
from gapscope.llm.style_tree import extract_main_text
from tests.llm.corpora import generate_words, table

PAGES_SCHEMA = "page_id long, url string, html string"
TAGS = "a b p h1 li ul td div nav main article".split()
LONG_PARAGRAPH = "A paragraph that is clearly long enough to be taken for the running text of a page."


def extract_single_page_text(html):
    return extract_page_text(Page("", html, {}), {}, 0.5)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text", "just text"),
        ("<p>a &amp;\n b&#33; &lt;p&gt; 1 < 2", "a & b! <p> 1 < 2"),
        ("<p><b>c<br>d<p>e<i>f</i>g", "c d\n\nefg"),
        ("a<br> <br>b", "a\n\nb"),
        ('<title>t</title><script>x="</p>"</script><style>p{}</style>k', "k"),
        ('<!-- <p>c --><p title="a>b">k', "k"),
        ("<p>kept<script>never closed <p>x", "kept"),
        ("<nav>m</nav><div class='top-ad'>ad</div><p>k<p hidden>h<footer>f", "k"),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<p>see <a href=x>this</a> one<ul><li><a href=y>menu</a></ul>",
            "see this one",
        ),
        ("<p>k</p><form><p>Sign up</p><button>Go</button></form>", "k"),
        (
            "<form><div class='has-sidebar'><main><p>k</main><aside>s</aside></div></form>",
            "k",
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>T</h1><p>by X</header><p>k"
            f"<section id=comments><p>{LONG_PARAGRAPH}</section></article><div>{LONG_PARAGRAPH}</div>",
            "T\n\nk",
        ),
        (
            f"<div><div><h1>T</h1></div><div><p>{LONG_PARAGRAPH}</div><div><h3>Replies</h3>"
            + f"<div><div>Ann</div><p>{LONG_PARAGRAPH} {LONG_PARAGRAPH}</div>" * 2,
            f"T\n\n{LONG_PARAGRAPH}",
        ),
        (
            f"<section><h1>T</h1><p>{LONG_PARAGRAPH}</section><section><p>k</section>",
            f"T\n\n{LONG_PARAGRAPH}\n\nk",
        ),
        (
            "<article><h1>T</h1><p>k</p><article><p>a comment</article></article>",
            "T\n\nk",
        ),
        ("<div class=with-sidebar><p>kept</p><div class=sidebar>s</div></div>", "kept"),
        (
            "<div class=post-header><h1>T</h1>by X</div><h2 id=related-work>k</h2>a",
            "T\n\nk\n\na",
        ),
        (
            "<pre>x <span class=comment># y</span></pre><p><span class=share>Share</span>",
            "x # y",
        ),
        (
            f"<div><h1>T</h1><p>{LONG_PARAGRAPH * 5}</div><div><p>{LONG_PARAGRAPH * 50}</div>",
            f"T\n\n{LONG_PARAGRAPH * 5}",
        ),
        (
            f"<div><h1>Site</h1>motto</div><div><h1>T</h1><p>{LONG_PARAGRAPH}</div>",
            f"T\n\n{LONG_PARAGRAPH}",
        ),
        (
            f"<div><div>{LONG_PARAGRAPH}</div><div>k</div></div><div>(c)</div>",
            f"{LONG_PARAGRAPH}\n\nk",
        ),
        ("<nav>m</nav><div class=ad>no article here</div>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
            + [
                "<a href=x>",
                "<div class=x>",
                "<br>",
                "<",
                ">",
                "<!--",
                '="',
                "word ",
                LONG_PARAGRAPH,
            ]
        ),
        max_size=40,
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_single_page_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def make_unlabelled_site(n_pages):
    """Yield (page, expected text) pairs for one site.

    The template is entirely inside the article container, so it is only detectable by
    repetition across pages.
    """
    rng = random.Random(7)
    ads = [" ".join(generate_words(rng, 20)) for _ in range(2)]
    for page_id in range(n_pages):
        title, *paragraphs = (
            " ".join(generate_words(rng, rng.randint(5, 40)))
            for _ in range(rng.randint(3, 7))
        )
        if page_id % 3 == 0:
            paragraphs.append("A line that some articles share.")
        html = (
            f"<div class=x1><div class=x2>Welcome, visitor {page_id}</div><h1>{title}</h1>"
            + "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
            + f"<p>Please tell your friends.</p><div class=x3>{ads[page_id % 2]}</div>"
            + f"<div><p>{LONG_PARAGRAPH * 9}</p></div></div>"
        )
        url = f"{rng.choice(['http://www.', 'HTTPS://'])}News.example.org/{page_id}"
        yield (page_id, url, html), "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize("broadcast_nodes", [1000, 0])
def test_site_template_is_pruned_with_and_without_broadcast(spark, broadcast_nodes):
    pages, articles = zip(*make_unlabelled_site(24), strict=True)
    html = pages[1][2]
    offsite_pages = [
        (24, "http://other.example.org/", html),
        (25, None, html),
        (26, "?", None),
    ]
    duplicate_pages = [
        (27 + n, "http://copies.example.org/", f"<h1>T</h1><div><p>{LONG_PARAGRAPH}")
        for n in range(6)
    ]
    extracted_df = extract_main_text(
        table(spark, [*pages, *offsite_pages, *duplicate_pages], PAGES_SCHEMA),
        0.5,
        broadcast_nodes,
    )
    rows = extracted_df.orderBy("page_id").collect()
    assert [row.text for row in rows] == [
        *articles,
        *[extract_single_page_text(html)] * 2,
        "",
        *[f"T\n\n{LONG_PARAGRAPH}"] * 6,
    ]
    assert "Welcome" in extract_single_page_text(html)
    assert all(row.n_chars == len(row.text) for row in rows)
