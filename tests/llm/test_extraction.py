"""Main texts of web pages that the tests make up."""

import pytest
from pyspark.sql import functions as F

from brigade.llm.extraction import BlockRules, extract_main_text, main_text

PROSE = "This is a sentence of the kind that an article has and it goes on for a while. "

PAGES = {
    "an article without what surrounds it": (
        """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/a>Home</a></nav><div class="ad-slot">Buy the best now.</div>
        <main><article class="post tag-social"><header><h1>Fish &amp; chips</h1></header><p>One <b>bold</b><br>
        line.</p><aside>Related</aside><p>See <a href="x>y">the link</a> for more.</p><form>Mail <input><button>Go</button></form>
        <!-- a <p>remark</p> --><footer>Tags</footer><section id="comments"><article class="comment"><p>A reader says so.</p></article></section>
        </article></main><footer>&copy; 2020</footer></body></html>""",
        "Fish & chips\n\nOne bold line.\n\nSee the link for more.",
    ),
    "a page without sections": (
        f"""<div><a href=1>Home</a> <a href=2>News</a> <a href=3>About</a></div><div>Title</div><div>{PROSE * 4}</div><div>Short end.</div>
        <div><a href=4>Next</a></div><div><a href=5>Older</a></div><div>Other pages</div><div><a href=6>More</a></div>""",
        f"Title\n\n{(PROSE * 4).strip()}\n\nShort end.",
    ),
    "comments marked by their class only": (f"<p>{PROSE * 3}<div class='user-comments'><p>{PROSE * 5}</div>", (PROSE * 3).strip()),
    "open tags": ("<article><h1>A<p>B <b>c<p>d<ul><li>e<li>f</ul></article><p>after", "A\n\nB c\n\nd\n\ne\n\nf"),
    "an advert that is never closed": ("<div class=ad>Buy this<article><p>The text.</p></article>", "The text."),
    "text about tags": ("<p>a &lt;b&gt; c &amp;amp; d</p>", "a <b> c &amp; d"),
    "no tags": ("just text", "just text"),
    "only a script": ("<script>let a = 1 < 2", ""),
    "hidden text": ("<article><p hidden>no</p><p style='display: none'>no</p><p>yes</p></article>", "yes"),
    "a broken attribute": ('<article><p title="open>text</p></article>', "text"),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert main_text(page) == want


def test_undecided_blocks_follow_the_nearest_decided_one():
    links = "<div><a href=1>one</a></div>"
    page = links + "<div>near the links</div><div>near too</div><div>near the prose</div>" + f"<div>{PROSE * 4}</div>"
    assert main_text(page).split("\n\n")[:-1] == ["near too", "near the prose"]


def test_long_text_without_stop_words_is_prose_only_inside_an_article():
    text = "lorem ipsum " * 30
    assert main_text(f"<article><p>{text}</p></article>") == text.strip()
    assert main_text(f"<p>{text}</p><p>{PROSE * 3}</p>") == (PROSE * 3).strip()
    assert main_text(f"<p>{text}</p>", BlockRules(stop_words=frozenset({"lorem"}))) == text.strip()


def test_pages_keep_their_other_columns(spark):
    long = "<article>" + "<p>word and word</p>" * 50_000 + "</article>"
    rows = [(1, None, "x", "old"), (2, "", "x", "old"), (2, "", "x", "old"), (None, "<p>é</p>", None, None), (4, long, "x", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, `a b` string, text string").withColumn("n_chars", F.lit("x"))
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "a b", "text", "n_chars"]
    got = {(r.page_id, r["a b"], r.n_chars) for r in found.collect()}
    assert got == {(1, "x", 0), (2, "x", 0), (None, None, 1), (4, "x", 50_000 * 15 - 2)}
    assert found.count() == 5
    assert extract_main_text(pages.limit(0)).count() == 0
