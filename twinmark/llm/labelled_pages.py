"""Small invented web pages, labelled: elements marked ``data-main`` hold the main text, ``data-comment`` what readers wrote.

:data:`PAGES` were written by hand. :func:`varied` puts many more together from
layouts, ways to write an article, and the things that surround one.
"""

import random

PAGES = (
    """<html><head><title>Rivers</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul></nav>
<div class="ad">Buy two boots today and get one pair of socks free in every store.</div>
<article><h1 data-main>How rivers change their beds</h1><p data-main>A river never rests. In its upper course it carries gravel, further down only sand and mud remain, and each flood moves some of it.</p>
<p data-main>Slowly.</p><p data-main>Where the slope ends the water drops its load, and the bed rises until the river finds a new way to the sea.</p></article>
<footer>&copy; 2020 rivers.test &middot; All rights reserved</footer></body></html>""",
    """<body><header><div class="logo">The Daily Page</div><form action="/s"><label>Search this site</label><button>Go</button></form></header>
<main><article><h1 data-main>Council votes for a new bridge</h1><div class="share">Share this on your favourite network</div>
<p data-main>After nine hours of debate the council agreed to build the bridge that the northern quarter has wanted for years.</p>
<p data-main>Work begins in spring.</p><aside class="related"><h3>Related</h3><ul><li><a href="/a">Old bridge closed for repairs</a></li><li><a href="/b">Ferry prices rise again</a></li></ul></aside>
<p data-main>The cost is put at forty million, most of it paid by the state. "We can live with that," said the mayor.</p>
<section class="comments" data-comment><h2>3 comments</h2><p>About time! I have waited for this bridge since I moved here, and so have all my neighbours.</p><p>Too expensive.</p></section></article></main>
<aside class="sidebar"><h3>Most read</h3><p>Ten places for a quiet weekend that you have never heard of before</p></aside><footer><p>Imprint | Privacy | Terms</p></footer></body>""",
    """<body><div id="cookie-notice">We use cookies to make this site work better for you. By going on you accept our policy.<button>Accept</button></div>
<div class="menu"><a href="/1">Start</a> <a href="/2">Recipes</a> <a href="/3">About</a></div>
<div class="content"><h2 data-main>Bread with three ingredients</h2><p data-main>Mix flour, water and salt. Wait.</p><ul><li data-main>500 g of flour</li><li data-main>350 g of water</li><li data-main>10 g of salt</li></ul>
<p data-main>Let the dough rest overnight, fold it twice in the morning, and bake it in a hot pot for forty minutes.</p></div>
<div class="newsletter">Subscribe to our letter and get a new recipe each week.<form><input name="m"><button>Subscribe</button></form></div>
<div class="footer">Made with love in a small kitchen</div></body>""",
    """<body><div class="navbar"><ul><li><a href="/">Index</a></li><li><a href="/f">Forum</a></li></ul></div><div class="post"><h1 data-main>Fixing a squeaky door</h1>
<p data-main>First find out where the noise comes from. Mostly it is the upper hinge.</p><blockquote data-main>Oil cures most things that time has dried out.</blockquote>
<p data-main>Lift the door, clean the pin and put a drop of oil on it.</p><pre data-main>lift, clean, oil, close</pre></div>
<div id="comments" data-comment><div class="comment"><p>Thanks, this worked for the door of my cellar, which had kept us awake for weeks.</p></div><div class="comment"><p>Nice.</p></div><form class="reply"><label>Leave a reply</label><textarea></textarea></form></div>
<div class="ads"><p>Doors at half price. Only this week. Order now and save.</p></div></body>""",
    """<body><nav><a href="/">Accueil</a><a href="/x">Livres</a></nav><article><h1 data-main>Le jardin en hiver</h1><p data-main>En hiver le jardin dort.</p>
<p data-main>Sous la neige les racines attendent, et celui qui marche entre les arbres entend seulement ses propres pas sur le chemin.</p><p data-main>Rien ne presse.</p><p data-main>Puis un matin, tout recommence.</p></article>
<footer>Mentions l&eacute;gales &middot; Contact</footer></body>""",
    """<body><div class="ad">Jetzt kaufen und sparen.</div><nav><ul><li><a href="/">Start</a></li><li><a href="/v">Verein</a></li><li><a href="/k">Kontakt</a></li></ul></nav><article><h1 data-main>Der alte Turm</h1>
<p data-main>Der Turm steht seit achthundert Jahren am Rand der Stadt und hat drei Br&auml;nde und zwei Kriege gesehen.</p><p data-main>Heute nisten dort Falken.</p><p data-main>Ja.</p></article><div class="ad">Urlaub am Meer, sieben N&auml;chte, jetzt buchen und zwei davon geschenkt bekommen.</div><footer>Alle Rechte vorbehalten</footer></body>""",
    """<body><header><h1><a href="/">Tech Notes</a></h1><p>Short texts about long problems</p></header><section class="entry"><h2 data-main>Why clocks drift</h2>
<p data-main>Every quartz swings a little too fast or too slow, and warmth makes it worse.</p><table><tr><td data-main>Cheap quartz</td><td data-main>20 seconds a month</td></tr><tr><td data-main>Oven quartz</td><td data-main>1 second a year</td></tr></table>
<p data-main>That is why computers ask others for the time.</p></section><div class="widget"><h4>Archive</h4><ul><li><a href="/1">January</a></li><li><a href="/2">February</a></li></ul></div>
<div class="social">Follow us</div><footer><p>Written by hand, hosted at home since 2009, no tracking of any kind.</p></footer></body>""",
    """<body><div class="banner">Notice: this site will be closed for repairs on Sunday from six to nine.</div><div role="navigation"><a href="/a">A to Z</a> <a href="/b">Maps</a></div>
<div id="main"><p data-main>The lake is forty metres deep and frozen from December to March.</p><p data-main>Fish live there all the same. They stay near the ground, where the water keeps four degrees.</p><div class="promo">Book a boat tour now!</div><p data-main>In April the ice breaks with a noise that can be heard in the village.</p></div>
<div class="sidebar"><p>Weather today: sunny, with some wind from the west in the afternoon and clear skies at night.</p></div><div id="footer">Contact: office@lake.test</div></body>""",
    """<body><ul class="breadcrumb"><li>Home</li><li>Science</li></ul><article><header><h1 data-main>Bees can count</h1></header><p data-main>They learn to stop after the third mark, even if the marks are moved.</p><figure><figcaption data-main>A bee in front of the third mark.</figcaption></figure>
<h2 data-main>The test</h2><p data-main>Sugar water waited behind mark three. After some days the bees went there directly.</p><div class="tags"><a href="/t">bees</a> <a href="/u">maths</a></div></article>
<section id="respond" class="comment-list" data-comment><p>My bees cannot even find their own hive, but I am glad that others do better.</p></section><footer>Science for all</footer></body>""",
    """<body><p data-main>This page has no frame at all, only a text.</p><p data-main>It was written by hand in a plain editor and tells, in a few sentences, how its author learned to swim.</p><p data-main>It took a summer.</p></body>""",
    """<body><div><div><h1 data-main>Notes on soup</h1><div data-main>Soup is patient. It forgives too much water and too little time, but never too much salt.</div><div data-main>Taste it often.</div></div></div><div><a href="/1">Back</a> <a href="/2">Next</a></div></body>""",
    """<body data-main>Sometimes a page is nothing but words, without any element around them.</body>""",
    """<body data-main>Short &amp; plain</body>""",
)

# Where the article stands.
LAYOUTS = {
    "article": "<article>{}</article>",
    "main": "<main>{}</main>",
    "main with sections": "<main><section>{}</section></main>",
    "article in main": "<main><article>{}</article></main>",
    "named box": '<div class="{name}">{}</div>',
    "plain box": "<div><div>{}</div></div>",
    "section": "<section>{}</section>",
    "table cell": '<table><tr><td width="120"><a href="/a">Start</a><br><a href="/b">Index</a></td><td>{}</td></tr></table>',
    "no box": "{}",
}
_NAMES = ("content", "post", "entry", "story", "text", "article-body", "page", "wrapper", "col-8")

_WORDS = (
    "the old harbour lies quiet when winter comes and boats wait under snow for someone to mend them while gulls walk along "
    "der Hafen liegt still und niemand fragt nach dem Weg la mer monte le soir et les enfants rentrent el viento trae arena a la casa"
).split()


def _sentence(pick: random.Random, words: int, end: str = ".") -> str:
    return " ".join(pick.choices(_WORDS, k=words)).capitalize() + end


def _links(pick: random.Random, many: int, around: str = "{}") -> str:
    return "".join(around.format(f'<a href="/{i}">{_sentence(pick, pick.randint(1, 4), "")}</a> ') for i in range(many))


def _article(pick: random.Random) -> str:
    """Heading and paragraphs, lists, tables and quotes in any mixture."""

    def paragraph() -> str:
        text = " ".join(_sentence(pick, pick.randint(2, 18), pick.choice(".....?!")) for _ in range(pick.choice((1, 1, 2, 4))))
        if pick.random() < 0.2:
            text = text.replace(" ", f' <a href="/x">{_sentence(pick, 2, "")}</a> ', 1)
        return f"<{tag} data-main>{text}</{tag}>"

    def items() -> str:
        kind = pick.choice(("ul", "ol"))
        rows = (f"<li data-main>{_sentence(pick, pick.randint(1, 9), pick.choice(('', '.')))}</li>" for _ in range(pick.randint(2, 7)))
        return f"<{kind}>{''.join(rows)}</{kind}>"

    def table() -> str:
        rows = (f"<tr><td data-main>{_sentence(pick, 2, '')}</td><td data-main>{pick.randint(1, 99)}</td></tr>" for _ in range(pick.randint(2, 4)))
        return f"<table>{''.join(rows)}</table>"

    def quote() -> str:
        kind = pick.choice(("blockquote", "pre", "h2", "h3", "figcaption"))
        return f"<{kind} data-main>{_sentence(pick, pick.randint(2, 9), pick.choice(('', '.')))}</{kind}>"

    def inset() -> str:
        return pick.choice((
            '<div class="share">Share this</div>',
            f'<aside><h4>Related</h4><ul>{_links(pick, 3, "<li>{}</li>")}</ul></aside>',
            f'<div class="ad">{_sentence(pick, 9, "!")}</div>',
        ))

    tag = pick.choice(("p", "p", "p", "p", "div"))
    parts = [paragraph() for _ in range(pick.randint(1, 5))]
    if pick.random() < 0.15:
        # Verses, dialogues and texts written by machines: many short or repeated paragraphs, some without an end mark.
        line = _sentence(pick, pick.randint(1, 4), pick.choice((".", "")))
        parts += [f"<p data-main>{line if pick.random() < 0.5 else _sentence(pick, pick.randint(1, 60), '')}</p>" for _ in range(pick.randint(5, 60))]
    for kind, chance in ((items, 0.4), (table, 0.15), (quote, 0.4), (inset, 0.2)):
        if pick.random() < chance:
            parts.insert(pick.randint(0, len(parts)), kind())
    heading = f"<{(h := pick.choice(('h1', 'h1', 'h2')))} data-main>{_sentence(pick, pick.randint(1, 9), '')}</{h}>"
    return pick.choice((heading, heading, f"<header>{heading}</header>", "")) + "".join(parts)


def _above(pick: random.Random) -> list[str]:
    return [
        f"<nav><ul>{_links(pick, pick.randint(2, 7), '<li>{}</li>')}</ul></nav>",
        f"<nav>{_links(pick, 4)}</nav>",
        f"<ul>{_links(pick, 5, '<li>{}</li>')}</ul>",
        f"<div>{_links(pick, 4)}</div>",
        f'<header><div class="logo">{_sentence(pick, 2, "")}</div><p>{_sentence(pick, 5, "")}</p></header>',
        f"<header><h1>{_sentence(pick, 2, '')}</h1>{_links(pick, 3)}</header>",
        f'<header>{_sentence(pick, 3, "")}</header>',
        f'<div class="cookie-notice">{_sentence(pick, 14)} <button>OK</button></div>',
        f'<div class="{pick.choice(("ad", "banner", "promo"))}">{_sentence(pick, pick.randint(3, 20))}</div>',
        '<form action="/s"><label>Search</label><button>Go</button></form>',
    ]


def _comments(pick: random.Random) -> str:
    """What readers wrote, with or without telling names."""
    title = pick.choice(("3 comments", "Comments", "Kommentare", "2 commentaires", "Comentarios", "Replies"))
    rows = "".join(f"<div><b>{_sentence(pick, 1, '')}</b><p>{_sentence(pick, pick.randint(2, 25))}</p></div>" for _ in range(pick.randint(1, 4)))
    return f"<{pick.choice(('section', 'div', 'div class=comments'))} data-comment><h3>{title}</h3>{rows}</div></section>"


def _below(pick: random.Random) -> list[str]:
    return [
        f'<aside class="sidebar"><h3>{_sentence(pick, 2, "")}</h3><p>{_sentence(pick, 12)}</p></aside>',
        f"<aside><p>{_sentence(pick, 15)}</p></aside>",
        f"<div><h4>Most read</h4><ul>{_links(pick, 4, '<li>{}</li>')}</ul></div>",
        f'<div class="newsletter">{_sentence(pick, 11)}<form><button>Subscribe</button></form></div>',
        f'<div class="ad">{_sentence(pick, 10)}</div>',
    ]


def varied(layout: str, many: int, seed: int = 1) -> tuple[str, ...]:
    """``many`` labelled pages of one of :data:`LAYOUTS`; the same arguments give the same pages."""
    pick, pages = random.Random(f"{layout} {seed}"), []
    for _ in range(many):
        above = pick.sample(_above(pick), pick.randint(0, 3))
        below = pick.sample(_below(pick), pick.randint(0, 2))
        article, inside = _article(pick), pick.random() < 0.5
        comments = _comments(pick) if pick.random() < 0.3 else ""
        body = LAYOUTS[layout].format(article + comments * inside, name=pick.choice(_NAMES)) + comments * (not inside)
        footer = pick.choice((
            f"<footer>&copy; {_sentence(pick, 6)}</footer>",
            f"<footer><p>{_sentence(pick, 12)}</p>{_links(pick, 2)}</footer>",
            f"<footer>{_sentence(pick, 2, '')}</footer>",
            f'<div id="footer">{_sentence(pick, 5, "")}</div>',
            f"<div>&copy; 2021 {_sentence(pick, 3, '')}</div>",
            "",
        ))
        pages.append(f"<html><body>{''.join(above)}{body}{''.join(below)}{footer}</body></html>")
    return tuple(pages)


def all_pages(per_layout: int = 60, without: str | None = None) -> tuple[str, ...]:
    """The pages that a model is fitted on: those written by hand and ``per_layout`` of every layout but ``without``."""
    return PAGES + tuple(page for layout in LAYOUTS if layout != without for page in varied(layout, per_layout))
