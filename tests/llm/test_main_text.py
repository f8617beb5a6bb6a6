"""Tests for template inference and main text extraction on synthetic sites."""

import pytest

from tablewright.llm.html_outline import Outline
from tablewright.llm.main_text import extract_main_text
from tablewright.llm.templates import infer_templates
from tests.llm.support import prose, table
from tests.support.tables import collect_rows

LONG_TEXT = prose(0, 30)

# Page HTML mapped to its expected main text. Each page is placed on a separate host.
SINGLE_PAGE_CASES = {
    "plain &amp;amp; &#x41;&eacute; 1 < 2": "plain &amp; Aé 1 < 2",
    "<p>a <b>b</b>c<br>d\n\te<p>f<hr>g": "a bc d e\n\nf\n\ng",
    "<title>t</title><style>p{}</style><script>'</p>'</script><!-- <p>c --><p>x": "x",
    '<P TITLE="a > b">x</P><p hidden>y<p style="display: none">z': "x",
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>": "a\n\nb\n\nc\n\nd",
    "<nav>n</nav><article></article><footer>f</footer>": "",
    "<header><h1>Site</h1></header><article><header><h1>T</h1>by me</header><p>x": "T\n\nx",
    "<article><p>x<span class=ad>y</span> z<form>f</form><aside>s</aside><p>w": "x z\n\nw",
    f"<article>x<div id=comments><article><h1>re</h1>{LONG_TEXT}</article></div></article>": "x",
    f"<main><p>x</p></main><section class='user-comments'><article>{LONG_TEXT}</article>": "x",
    f"<form><nav>n</nav><main><p>{LONG_TEXT}<button>go</button></main></form>": LONG_TEXT,
    f"<form><div><a href=/>home</a></div><div><p>{LONG_TEXT}</div></form>": LONG_TEXT,
    f"<h1>T</h1><div class=has-sidebar><p>{LONG_TEXT}</div><div>imprint</div>": f"T\n\n{LONG_TEXT}",
    f"<main><section>{LONG_TEXT}</section><section>y</section></main>": f"{LONG_TEXT}\n\ny",
    f"<main><p>lead</p><div><p>{LONG_TEXT}</p></div></main>": f"lead\n\n{LONG_TEXT}",
    f"<main><div>lead</div><div>{LONG_TEXT}</div></main>": f"lead\n\n{LONG_TEXT}",
    f"<div>a<div><div><p>{LONG_TEXT}</div><ul><li>b</ul></div></div>": f"a\n\n{LONG_TEXT}\n\nb",
    f"<div class=intro><p>lead</div><div><p>{LONG_TEXT}</div>": f"lead\n\n{LONG_TEXT}",
    f"<a href=#x>skip</a><aside><p>s</aside><div><p>{LONG_TEXT}</div><div>imprint</div>": LONG_TEXT,
    "<article><h2 class=section-header>T</h2><p>x</article>": "T\n\nx",
    "<article>a<br> <br>b<br><i>c</i><br>d": "a\n\nb c d",
    "<main><ul><li><a href=1>up</a><li><a href=2>on</ul><p><a href=3>x</a> <a href=4>y</a>": "x y",
    "<div>" * 5000 + "deep": "deep",
    "<p>cut off <a href='x": "cut off",
}


def page_of_site(n: int) -> tuple[str, str]:
    """Return a page with non-semantic class names and its expected article text."""
    paragraphs = [prose(100 * n + k, 3 if n == 0 else 60) for k in range(1 + n % 4)]
    paragraphs += ["A sentence that many articles share."] * (n % 2)
    promo = "<div class=k><p>Try our other product.</p></div>" * (n % 3 == 0)
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    page = f"""
        <div class=q><a href=/>Home</a> <a href=/{n}>{prose(n, 2)}</a></div>
        <div class=w>
          <div class=x><h1>Title {n}</h1>{body}{promo}<p>Tell your friends.</p></div>
          <div class=y>{prose(5000 + n, 12)}</div>
        </div>
        <div class=z>Printed on every page.</div>"""
    return page, "\n\n".join([f"Title {n}", *paragraphs])


def site(spark, pages: list[str]):
    rows = [(n, f"HTTP://Site.example/{n}", page) for n, page in enumerate(pages)]
    return spark.createDataFrame(table("pages", rows)).coalesce(3)


def extract_texts(pages_df) -> list[str]:
    return [
        text for _, text in collect_rows(extract_main_text(pages_df), "page_id", "text")
    ]


def text_token(page: str, text: str) -> int:
    return next(block.token for block in Outline(page).blocks if block.text == text)


@pytest.fixture(scope="module")
def lone_texts(spark) -> dict[str, str]:
    rows = [
        (n, f"http://host{n}.example/", page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    return dict(
        zip(
            SINGLE_PAGE_CASES,
            extract_texts(spark.createDataFrame(table("pages", rows))),
        )
    )


@pytest.mark.parametrize("page", SINGLE_PAGE_CASES, ids=lambda page: page[:30])
def test_falls_back_to_html_structure_without_template(lone_texts, page):
    assert lone_texts[page] == SINGLE_PAGE_CASES[page]


def test_template_locates_main_slot_and_removes_boilerplate(spark):
    pages, articles = zip(*map(page_of_site, range(36)))
    assert extract_texts(site(spark, pages)) == list(articles)
    assert extract_texts(site(spark, pages[:1])) != [articles[0]]


def test_keeps_lead_paragraph_next_to_larger_container(spark):
    parts = [(prose(n, 35), prose(100 + n, 65)) for n in range(12)]
    pages = [
        f"<main><p>{lead}<div><p>{body}</div><p>Share it.</main>"
        for lead, body in parts
    ]
    assert extract_texts(site(spark, pages)) == [
        "\n\n".join(article) for article in parts
    ]


def test_keeps_boilerplate_text_found_outside_its_template_slots(spark):
    boilerplate = "<blockquote>Less is more.</blockquote>"
    texts = [prose(n, 30) for n in range(36)]
    placements = (
        [(boilerplate, "", "")]
        + [("", boilerplate, ""), ("", "", boilerplate)] * 8
        + [("", "", "")] * 19
    )
    pages = [
        f"<article>{before_body}<p>{text}</p>{after_body}<h2>Share it.</h2>{after_heading}</article>"
        for text, (before_body, after_body, after_heading) in zip(
            texts, placements, strict=True
        )
    ]
    assert extract_texts(site(spark, pages)) == [
        f"Less is more.\n\n{texts[0]}",
        *texts[1:],
    ]


def test_nested_article_tag_preserves_remaining_slot_content(spark):
    texts = [prose(n, 30) for n in range(12)]
    pages = [f"<div class=x><p>{text}</p></div><div>imprint</div>" for text in texts]
    pages[0] = pages[0].replace("</p>", "</p><article>quoted</article>")
    pages[1] = "<article>another layout</article><div>imprint</div>"
    assert extract_texts(site(spark, pages)) == [
        f"{texts[0]}\n\nquoted",
        "another layout",
        *texts[2:],
    ]


def test_equivalence_classes_group_by_occurrence_vector_and_nest(spark):
    pages = [page_of_site(n)[0] for n in range(36)]
    classes = infer_templates(site(spark, pages)).collect()
    class_by_token = {token: row for row in classes for token in row.tokens}
    root = class_by_token[text_token(pages[0], "Printed on every page.")]
    optional = class_by_token[text_token(pages[0], "Try our other product.")]
    assert class_by_token[text_token(pages[0], "Tell your friends.")] == root
    assert (root.host, root.pages, root.parent_id) == ("site.example", 36, None)
    assert (optional.pages, len(optional.tokens), optional.parent_id) == (
        12,
        5,
        root.class_id,
    )
    assert (
        text_token(pages[1], "A sentence that many articles share.")
        not in class_by_token
    )


def test_inconsistently_ordered_tokens_form_no_equivalence_class(spark):
    h2, h3 = "<h2>one</h2>", "<h3>other</h3>"
    pages = [[h2 + h3, h3 + h2, ""][n % 3] + prose(n, 9) for n in range(30)]
    assert [row.pages for row in infer_templates(site(spark, pages)).collect()] == [30]


def test_keeps_article_text_duplicated_across_all_pages(spark):
    pages = [
        f"<nav>{n}</nav><article><p>{LONG_TEXT}<p>{n}</article>" for n in range(12)
    ]
    assert extract_texts(site(spark, pages)) == [
        f"{LONG_TEXT}\n\n{n}" for n in range(12)
    ]
