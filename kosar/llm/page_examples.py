"""Labelled pages from which the page model learns what belongs to an article.

Written for this library, with made-up texts. Everything inside an element
with ``data-main="1"`` is article text, up to an inner element with
``data-main="0"``. ``LONG``, ``SHORT`` and ``WORDS`` stand for a paragraph, a
sentence and a few words.
"""

_TEXTS = {
    "LONG": (
        "The river rose slowly through the night, and by morning the lower fields were covered. "
        "People moved their animals up the hill, where the old barns stood, and waited there for two days. "
        "Nobody was hurt, but the bridge had to be closed until the water went down again."
    ),
    "SHORT": "The bridge was closed for a week.",
    "WORDS": "More stories",
}

_LINKS = "<ul><li><a href='#'>WORDS</a></li><li><a href='#'>WORDS</a></li><li><a href='#'>WORDS</a></li></ul>"

_PAGES = [
    f"""<body><header><a href="/">WORDS</a></header><nav>{_LINKS}</nav><div class="ad">SHORT</div>
    <article data-main="1"><h1>WORDS</h1><p>LONG<p>SHORT<p>WORDS<p>LONG</article>
    <aside class="sidebar">{_LINKS}<p>SHORT</p></aside><footer>&copy; WORDS SHORT</footer></body>""",
    f"""<body><div id="header" class="banner"><span>WORDS</span></div><div class="menu nav">{_LINKS}</div>
    <div class="cookie notice"><p>SHORT SHORT</p><button>WORDS</button></div>
    <div id="content" data-main="1"><h1>WORDS</h1><div class="text"><p>SHORT</p><p>LONG</p><blockquote>SHORT</blockquote></div></div>
    <div class="comments" id="comments"><h3>WORDS</h3><div class="comment"><p>LONG</p></div><div class="comment"><p>SHORT</p></div></div>
    <div id="footer">SHORT</div></body>""",
    f"""<body><nav role="navigation">{_LINKS}</nav><main data-main="1"><h1>WORDS</h1><section><h2>WORDS</h2><p>LONG</p>
    <ul><li>SHORT</li><li>WORDS</li></ul></section><section><h2>WORDS</h2><p>SHORT</p><p>LONG</p></section>
    <div class="ad advert" data-main="0"><p>SHORT</p></div><p>LONG</p></main>
    <form class="search"><label>WORDS</label><p>SHORT</p></form><footer><p>SHORT</p>{_LINKS}</footer></body>""",
    f"""<body><div class="page"><div class="top header">{_LINKS}</div><div class="post article entry" data-main="1"><h1>WORDS</h1>
    <p>LONG</p><p>LONG</p><p>WORDS</p><h2>WORDS</h2><p>SHORT</p><aside class="related promo" data-main="0">{_LINKS}<p>SHORT</p></aside>
    <table><tr><td>WORDS</td><td>WORDS</td></tr></table></div><div class="sidebar widget">{_LINKS}<p>LONG</p></div>
    <div class="newsletter signup"><form><p>SHORT</p></form></div><div class="footer copyright">SHORT</div></div></body>""",
    """<body data-main="1"><h1>WORDS</h1><p>LONG</p><p>SHORT</p><p>LONG</p></body>""",
    f"""<body><div class="advertisement banner ads sponsored"><p>LONG</p></div><article data-main="1"><h1>WORDS</h1><p>LONG</p><p>SHORT</p>
    <figure><figcaption>SHORT</figcaption></figure><div class="share social" data-main="0">{_LINKS}</div><p>LONG</p>
    <section class="comments responses" data-main="0"><h2>WORDS</h2><ol><li><p>LONG</p></li><li><p>SHORT</p></li></ol></section></article>
    <div class="notice consent alert"><p>SHORT</p></div><footer>SHORT</footer></body>""",
    """<body><div class="header"><p>SHORT</p></div><article data-main="1"><h1>WORDS</h1><ol><li>SHORT</li><li>LONG</li></ol>
    <ul><li>WORDS</li><li>SHORT</li></ul><p>SHORT</p></article><div class="ad sponsored"><p>LONG</p><p>LONG</p></div>
    <div class="comments"><div class="comment"><p>LONG</p></div><div class="comment"><p>LONG</p><p>SHORT</p></div></div>
    <footer><p>LONG</p></footer></body>""",
    """<body><div class="cookie notice"><p>LONG</p></div><div class="article content" data-main="1"><h1>WORDS</h1><p>SHORT</p>
    <ul><li>LONG</li><li>SHORT</li></ul></div><aside class="sidebar"><p>LONG</p><p>LONG</p></aside>
    <section class="comments"><ul><li class="comment">LONG</li><li class="comment">LONG</li></ul></section>
    <form><p>LONG</p></form><div class="footer"><p>LONG</p></div></body>""",
    """<body><article data-main="1"><header><h1>WORDS</h1></header><p>LONG</p><p>SHORT</p>
    <section class="comments" data-main="0"><h2>WORDS</h2><ol><li class="comment"><p>LONG</p></li></ol></section>
    <div class="comments" data-main="0"><h2>WORDS</h2><p>LONG</p><p>SHORT</p></div></article></body>""",
]


def pages() -> list[str]:
    """The labelled pages with their texts filled in."""
    out = []
    for page in _PAGES:
        for name, text in _TEXTS.items():
            page = page.replace(name, text)
        out.append(page)
    return out
