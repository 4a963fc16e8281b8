"""A small labelled table: made-up pages whose main elements are marked ``data-main``.

Numbers in braces stand for that many words. Only lengths, links and elements matter to
the classifier, so the words themselves say nothing.
"""

import re

_LINKS = "<ul><li><a href='/'>{1}</a></li><li><a href='/'>{2}</a></li><li><a href='/'>{1}</a></li></ul>"

_PAGES = (
    # News article with marked-up page parts.
    f"<nav>{_LINKS}</nav><div class='ad'>{{14}}</div><article data-main><h1>{{9}}</h1><p>{{60}}</p><p>{{35}}</p>"
    "<p>{4}</p><p>{80}</p></article><footer>{12}</footer>",
    # Very short articles.
    f"<nav>{_LINKS}</nav><article data-main><h1>{{2}}</h1><p>{{1}}</p></article><footer>{{5}}</footer>",
    f"<header>{_LINKS}</header><div class='ad'>{{30}}</div><main data-main><p>{{3}}</p><p>{{6}}</p></main><footer>{{22}}</footer>",
    # Articles at the very end of the page, with short last lines.
    f"<nav>{_LINKS}</nav><article data-main><h1>{{4}}</h1><p>{{30}}</p><p>{{2}}</p></article>",
    f"<header>{_LINKS}</header><div class='ad'>{{9}}</div><main data-main><p>{{4}}</p></main>",
    "<article data-main><h1>{5}</h1><p>{3}</p><p>{1}</p></article>",
    "<main data-main><p>{25}</p><p>{5}</p></main>",
    # Article with links in its text, a list of sources, adverts and readers' comments inside.
    f"<header><a href='/'>{{3}}</a></header><article data-main><h1>{{7}}</h1><p>{{20}}<a href='/'>{{5}}</a>{{15}}</p>"
    "<ul><li><a href='/'>{6}</a></li><li><a href='/'>{8}</a></li></ul><h2>{3}</h2><p>{50}</p></article>"
    "<section class='comments'><h3>{2}</h3><p>{25}</p><p>{40}</p><p>{3}</p></section>",
    "<article><div data-main><h1>{8}</h1><p>{45}</p></div><aside><p>{30}</p></aside><div data-main><p>{70}</p></div>"
    "<div class='comments'><p>{45}</p><p>{12}</p></div><form>{6}</form></article><footer>{30}</footer>",
    # Blog without any telling elements.
    f"<div>{_LINKS}</div><div data-main><h1>{{6}}</h1><p>{{55}}</p><p>{{90}}</p><p>{{25}}</p></div>"
    "<div><p><a href='/'>{4}</a></p><p><a href='/'>{6}</a></p></div><div><p>{4}</p></div>",
    f"<div><a href='/'>{{2}}</a> <a href='/'>{{2}}</a></div><div data-main><h2>{{5}}</h2><p>{{30}}</p><p>{{12}}</p><p>{{64}}</p></div>"
    f"<div>{_LINKS}</div><div>{{5}}</div>",
    "<table><tr><td><a href='/'>{2}</a><td><a href='/'>{1}</a></table><div data-main><p>{120}</p><p>{75}</p></div><p>{3}</p>",
    # Cookie notice, sidebar, search form, newsletter.
    f"<div id='cookie-notice'><p>{{35}}</p><button>{{1}}</button></div><div class='sidebar'><h3>{{2}}</h3><p>{{40}}</p>{_LINKS}</div>"
    "<div class='content' data-main><h1>{10}</h1><p>{42}</p><p>{18}</p><p>{66}</p></div><form>{4}<p>{20}</p></form>"
    "<div class='newsletter'><p>{28}</p></div><footer><p>{45}</p></footer>",
    # Start page: links only.
    f"<div>{_LINKS}</div><div><p><a href='/'>{{8}}</a></p><p><a href='/'>{{9}}</a></p><p><a href='/'>{{7}}</a></p></div><div>{{4}}</div>",
    # Plain page without any structure.
    "<div data-main><p>{40}</p><p>{85}</p><p>{33}</p></div>",
)

EXAMPLES = tuple(re.sub(r"\{(\d+)\}", lambda m: "word " * int(m[1]), page) for page in _PAGES)
