"""Web pages written for training the page model, with their main text marked.

``data-main="1"`` marks an element whose text belongs to the article, ``data-main="0"`` one whose
text does not; the elements inside follow it unless they are marked themselves.  ``<x-main>`` only carries a
mark to the elements inside it and is no element of the page.
"""

PAGES = [
    # news
    """<html><body data-main="0"><div class="cookie-notice banner">We use cookies.</div>
    <header class="site-header"><a class="logo">Daily</a><nav class="main-menu"><ul><li><a>Home</a></li><li><a>World</a></li></ul></nav></header>
    <main data-main="1"><article class="post story"><header class="entry-header"><h1>Title</h1></header>
    <p>First paragraph of <a>the</a> story.</p><p>Second <b>bold</b> and <i>slanted</i> words.</p><figure><img><figcaption>A caption.</figcaption></figure>
    <div class="ad advert" data-main="0">Buy now</div><h2>Part</h2><p>More.</p><p><a>A whole line that links.</a></p><blockquote><p>Quote.</p></blockquote>
    <div class="share social" data-main="0"><a>Share</a><a>Tweet</a></div></article></main>
    <aside class="sidebar related"><h3>Related</h3><ul><li><a>One</a></li><li><a>Two</a></li></ul></aside>
    <footer class="site-footer"><p>Copyright.</p><a>Terms</a></footer></body></html>""",
    # blog with reader comments
    """<html><body data-main="0"><div id="header" class="header"><h1><a>Blog name</a></h1><p class="tagline">Words</p></div><div id="nav" class="menu navigation"><a>About</a><a>Archive</a></div>
    <div id="content" class="content main" data-main="1"><div class="post entry-content"><h2>Title</h2><p>Text <em>here</em>.</p><ul><li>Item</li><li>Item</li></ul><pre><code>x = 1</code></pre><p>End.<br>Line.</p></div>
    <div id="comments" class="comments comment-list" data-main="0"><h3>Comments</h3><div class="comment"><p>Nice post.</p></div><div class="comment reply"><p>Thanks.</p></div><form class="comment-form"><label>Name</label><textarea>Say</textarea><button>Send</button></form></div></div>
    <div id="sidebar" class="sidebar widget"><form class="search"><input><button>Go</button></form><div class="widget tags"><a>a</a><a>b</a></div></div>
    <div id="footer" class="footer"><span>Powered by</span></div></body></html>""",
    # handbook
    """<html><body data-main="0"><nav class="breadcrumb breadcrumbs"><a>Docs</a><a>Guide</a></nav><nav class="toc sidebar"><ol><li><a>Intro</a></li></ol></nav>
    <article data-main="1"><h1>Guide</h1><p>Do this.</p><table><tr><th>Key</th><td>Value</td></tr></table><section class="section"><h2>Next</h2><p>Do that, see <a>here</a>.</p><ul><li><a>Source of this</a></li></ul><dl><dt>Term</dt><dd>Meaning</dd></dl></section>
    <nav class="pagination pager" data-main="0"><a>Next</a></nav></article><div class="newsletter subscribe signup"><form><p>Join</p><button>OK</button></form></div><footer><p>Made by us.</p></footer></body></html>""",
    # plain page
    """<html><body data-main="0"><nav><ul><li><a>Home</a></li></ul></nav><div class="ad">Offer.</div>
    <article data-main="1"><h1>Title</h1><p><b>Lead.<br><p>Text.</p><p>Text.</p></article><footer>Imprint</footer></body></html>""",
    """<html><body data-main="0"><div class="promo sponsored">Sponsored</div><div class="ads advertisement">Deal</div><div class="popup modal overlay"><p>Sign in</p></div>
    <div role="main" class="article-body text story-body" data-main="1"><h1>Title</h1><p>One.</p><p>Two.</p><div class="paragraph"><span>Three.</span></div><aside class="pullquote related" data-main="0"><a>Also read</a></aside><p>Four.</p></div>
    <section class="comments discussion" data-main="0"><h2>Responses</h2><article class="comment"><p>First!</p></article></section><div class="notice alert warning"><p>Maintenance tonight.</p></div>
    <div class="footer legal copyright"><p>All rights reserved.</p></div></body></html>""",
]

SHORT = "A few words"
LINE = "One line of text, as it stands in lists and captions."
LONG = ("This sentence is part of a text that people came to read, so it goes on for a while. Another one follows it, "
        "with a thought of its own, and then the paragraph comes to its end.")
LINKS = "<a>Home</a> <a>About us</a> <a>Contact</a>"

#: What stands before, in and after the main text of the composed pages.  Many say nothing by their names.
BEFORE = [
    "", f"<nav><ul><li><a>{SHORT}</a></li><li><a>Other</a></li></ul></nav>", f"<div>{LINKS}</div>", f'<header><h1>{SHORT}</h1><p>{SHORT}</p></header>',
    f'<div class="navbar top">{LINKS}</div>', f'<ul class="menu"><li><a>{SHORT}</a></li><li><a>{SHORT}</a></li></ul>', f'<div id="header"><h2><a>{SHORT}</a></h2></div>',
    f'<div class="cookie-consent notice"><p>{LONG}</p><button>Accept</button></div>', f"<table><tr><td>{LINKS}</td></tr></table>",
    f"<header>{LINKS}</header><nav>{LINKS}</nav>", f'<div class="ad"><p>{LINE}</p></div>',
]
MAIN = [
    f"<article><h1>{SHORT}</h1><p>{LONG}</p><p>{LONG}</p></article>", f"<main><h1>{SHORT}</h1><p>{LINE}</p><p>{LONG}</p></main>",
    f"<div><p>{LONG}</p><p>{LONG}</p><p>{LINE}</p></div>", f"<div><p>{LINE}</p></div>", f"<p>{LINE}</p><p>{LONG}</p>", f"<h1>{SHORT}</h1><p>{LONG}</p><p>{SHORT}</p>",
    f"<p>{SHORT}</p>", f'<div class="col-md-8"><h1>{SHORT}</h1><p>{LONG}</p><p>{LINE}</p></div>', f'<div class="content"><h2>{SHORT}</h2><p>{LONG}</p><ul><li>{LINE}</li><li>{SHORT}</li></ul></div>',
    f"<div><h1>{SHORT}</h1><div>{LONG}<br><br>{LONG}</div></div>", f"<section><h2>{SHORT}</h2><p>{LONG}</p><blockquote><p>{LINE}</p></blockquote></section>",
    f"<table><tr><td><h1>{SHORT}</h1><p>{LONG}</p><p>{LONG}</p></td></tr></table>", f'<div id="post"><h1>{SHORT}</h1><p>{LONG}</p><pre><code>{LINE}</code></pre><h2>{SHORT}</h2><p>{LINE}</p></div>',
    f"<div><span>{LONG}</span></div><div><span>{LINE}</span></div>", f"<article><header><h1>{SHORT}</h1></header><p>{LINE}</p><figure><img><figcaption>{LINE}</figcaption></figure><p>{LONG}</p></article>",
    f"<h1>{SHORT}</h1><table><tr><th>{SHORT}</th><td>{LINE}</td></tr><tr><th>{SHORT}</th><td>{SHORT}</td></tr></table><p>{LONG}</p>",
]
AFTER = [
    "", f"<footer><p>{SHORT}</p></footer>", f'<div class="footer">{SHORT} {LINKS}</div>', f'<div class="comments"><h3>{SHORT}</h3><div class="comment"><p>{LONG}</p></div><div class="comment"><p>{LINE}</p></div></div>',
    f'<aside><h3>{SHORT}</h3><ul><li><a>{SHORT}</a></li></ul><p>{LINE}</p></aside>', f"<div>{LINKS}</div>", f"<form><p>{LINE}</p><label>{SHORT}</label><button>Send</button></form>",
    f'<div class="sidebar"><p>{LINE}</p>{LINKS}</div><footer>{SHORT}</footer>', f'<div class="advert"><p>{LINE}</p></div><footer><p>{LINE}</p></footer>',
    f'<section id="comments"><p>{LONG}</p><p>{LONG}</p></section><footer>{LINKS}</footer>', f'<div class="related"><h3>{SHORT}</h3><ul><li><a>{LINE}</a></li><li><a>{LINE}</a></li></ul></div>',
]
AROUND = [("", ""), ('<div class="wrapper">', "</div>"), ('<div class="container"><div class="row">', "</div></div>"), ('<div id="page">', "</div>"), ("<div><div>", "</div></div>")]


def composed_pages() -> list[str]:
    """Pages in which each main text meets all that may stand before and after it, and all that may be around them."""
    pages = []
    for i, main in enumerate(MAIN):
        for j in range(len(BEFORE)):
            start, end = AROUND[(i + j) % len(AROUND)]
            pages.append(f'<html><body data-main="0">{start}{BEFORE[j]}<x-main data-main="1">{main}</x-main>{AFTER[(i + 3 * j) % len(AFTER)]}{end}</body></html>')
    return pages
