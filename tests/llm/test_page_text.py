import pytest

from tickertide.llm.page_text import extract_text, main_text, train_block_tree

# Made-up pages that the tree was not trained on: (html, main text).
WORDS = "one two three four five six seven eight nine ten " * 3
TEXT = WORDS.strip()
PAGES = [
    (f"<nav><a href='/'>Home</a></nav><article><h1>Title &amp; more</h1><p>{WORDS}</p><p>Short.</p></article><footer>end</footer>",
     f"Title & more\n\n{TEXT}\n\nShort."),
    (f"<body><div class='top-banner'>{WORDS}</div><main><p>a<b>b</b>&nbsp;c<br>d\n  e</p><script>x='</p>'</script></main>", "ab c d e"),
    (f"<article><p>{WORDS}</p><div class='comments'><p>{WORDS}</p></div><aside>{WORDS}</aside><p>{WORDS}</p></article>",
     f"{TEXT}\n\n{TEXT}"),
    (f"<div><a href=1>A</a></div><div><p>{WORDS * 2}</p><p>{WORDS * 2}</p></div><div><a href=2>B c</a></div>",
     f"{(WORDS * 2).strip()}\n\n{(WORDS * 2).strip()}"),
    ("<!-- <article>no</article> --><style>p{}</style><article><p>Cut off &am", "Cut off &am"),
    ("<article><p title='a > b'>5 < 6 and x</p></article></div></section>", "5 < 6 and x"),
    # Wrappers around the whole page: a form, a layout element, and both around a text without an article element.
    (f"<form id='f'><nav><a href=1>A</a></nav><article><h1>Title</h1>{f'<p>{WORDS}</p>' * 5}</article></form>",
     "\n\n".join(["Title", *[TEXT] * 5])),
    (f"<div class='content-sidebar-wrap'><main><p>{WORDS}</p></main><div class='sidebar'><p>{WORDS}</p></div></div>", TEXT),
    (f"<form><div class='has-sidebar'><div><h1>A b c d e</h1><p>{WORDS * 2}</p><p>{WORDS * 2}</p></div>"
     f"<div class='share'>{WORDS}</div></div></form>", f"A b c d e\n\n{(WORDS * 2).strip()}\n\n{(WORDS * 2).strip()}"),
    # Slips in the markup: a stray apostrophe, an empty drawing, and names on elements without end tags.
    (f"<article><h1>Title</h1><img alt=Joe's src=a.png><p>{WORDS}</p><p>It's here</p></article>", f"Title\n\n{TEXT}\n\nIt's here"),
    (f"<article><h1>Title</h1><svg class='i'/><p>{WORDS}</p></article>", f"Title\n\n{TEXT}"),
    (f"<article><p>{WORDS}<p class='advert'>{WORDS}<p>{WORDS}</article>", f"{TEXT}\n\n{TEXT}"),
    (f"<article><p>{WORDS}</p><ul><li class='share'>{WORDS}<li>a b c d</ul><p>{WORDS}</p></article>", f"{TEXT}\n\na b c d\n\n{TEXT}"),
    (f"<table><tr><td class='sidebar'><ul><li>{WORDS}</ul><td><h1>A b c</h1><p>{WORDS * 2}<p>{WORDS * 2}</table>",
     f"A b c\n\n{(WORDS * 2).strip()}\n\n{(WORDS * 2).strip()}"),
    ("", ""), (None, ""), ("<nav>", ""), ("<article><!-- never closed <p>x</p>", ""),
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark)


def test_pages(spark, tree):
    for html, text in PAGES:
        assert main_text(html, tree) == text
    pages = spark.createDataFrame([(i, p[0], "mine") for i, p in enumerate(PAGES)], "page_id int, html string, text string")
    rows = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert rows == {i: p[1] for i, p in enumerate(PAGES)}
    assert extract_text(pages.limit(0)).count() == 0


def test_long_broken_pages_take_linear_time(tree):
    for piece in ("<div>", "</p>", "<a href='", "<!--", "<", "&amp", "<script>", "x ", "<p class=\"", "<p>", "<td>", "<ul><li>", "<svg/>", "<a b='", "= '"):
        main_text(piece * 100_000, tree)
