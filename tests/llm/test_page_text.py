import time

from kurate.llm.page_text import main_text, with_main_text

LONG = "A sentence of the story, with some commas, that goes on for long enough to count as prose in any page."
PAGE = f"""<html><head><title>T</title><style>p{{}}</style><script>var a="<p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, really, many, many, of them.</p></div>
<div id="main-column"><h2>Title &amp; more</h2><p>{LONG}<br>second&nbsp;line</p><p><b>bold<i> nested</b> rest<p>Short.
<form><p>Your mail</p></form><blockquote>{LONG}</blockquote><ul><li>item <a href=x>link</a></li></ul></div>
<div class="comments"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><aside>{LONG}</aside><footer>&copy; me</footer></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE).split("\n") == ["Title & more", f"{LONG} second line", "bold nested rest", "Short.", LONG, "item link"]


def test_siblings_of_the_best_container():
    page = f"<div><section><p>{LONG}</p><p>{LONG}</p></section><section><p>{LONG}</p></section><section><a href=x>{LONG}</a></section></div>"
    assert main_text(page).count(LONG) >= 3


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "plain"), (4, "<p>" * 3000 + "deep"), (5, "</p></div>x &am")], "page_id long, html string")
    rows = {r.page_id: (r.text, r.n_chars) for r in with_main_text(pages).collect()}
    assert rows == {1: ("", 0), 2: ("", 0), 3: ("plain", 5), 4: ("deep", 4), 5: ("x &am", 5)}
    assert with_main_text(pages.limit(0)).count() == 0


def test_article_in_several_containers():
    half = f"<div class=row><div class=text><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div></div>"
    links = "<div><ul><li><a href=x>Other, story</a></li><li><a href=y>One more</a></li></ul></div>"
    assert main_text(f"<div>{half}{half}{links}</div>").split("\n") == [LONG] * 6
    assert main_text(f"<div><article>{half}</article></div>" * 2).split("\n") == [LONG] * 6
    for tag in ("article", "main", "div"):
        page = f"<{tag}><h1>Title</h1><section>{f'<p>{LONG}</p>' * 5}</section><section><p>The end.</p></section>{links}</{tag}>"
        # What an article holds is its text; beside other text, a list of links is not.
        assert main_text(page).split("\n") == ["Title", *[LONG] * 5, "The end.", *(["Other, story", "One more"] if tag != "div" else [])]


def test_marks_on_elements_around_the_text():
    text = f"<h1>Title</h1><p>{LONG}</p><p>{LONG}</p>"
    side = f'<div class="sidebar"><p>{LONG}</p></div><footer><p>{LONG}</p></footer>'
    kept = ["Title", LONG, LONG]
    for start, end in (
        ('<div class="content-sidebar-wrap"><main>', "</main>{}</div>"),
        ('<div class="layout has-sidebar"><article>', "</article>{}</div>"),
        ('<div class="layout has-sidebar"><div>', "</div>{}</div>"),
        ("<form><div>", "</div>{}</form>"),
        ('<form><div class="has-comments"><article>', "</article>{}</div></form>"),
        ("<head><title>T</title><div>", "</div>{}"),
    ):
        assert main_text(start + text + end.format(side)).split("\n") == kept, start


def test_comments_and_notices_stay_out():
    # Reader comments and a notice made up for the test; they are longer than the text.
    comments = f'<section id="comments"><ol>{f"<li><article class=comment-body><p>{LONG}</p></article></li>" * 9}</ol></section>'
    notice = '<div class="cookie-notice"><p>We use cookies, really, many, many, of them.</p></div>'
    for tag in ("article", "div"):
        assert main_text(f"{notice}<{tag}><p>A short story.</p></{tag}>{comments}") == "A short story."
    assert main_text("<nav><p>Menu</p></nav><footer>&copy; me</footer>") == ""


def test_an_article_keeps_its_references_and_loses_neighbours():
    references = '<section><h2>References</h2><ul><li><a href=x>First source</a></li><li><a href=y>Second</a></li></ul></section>'
    text = f'<h1>Title</h1><section><p>{LONG}</p><p class="share-price">Up 3%</p><p><a href=z>A paragraph that is one link</a></p></section>'
    more = f'<div class="stories"><h3>More stories</h3><p>{LONG}</p><p>{LONG}</p></div><div class="share-box"><p>Share, share, share</p></div>'
    page = f"<body><div><article>{text}{references}</article>{more}</div></body>"
    assert main_text(page).split("\n") == ["Title", LONG, "Up 3%", "A paragraph that is one link", "References", "First source", "Second"]


def test_deep_pages_take_linear_time():
    began = time.process_time()
    for tag in ("div", "span", "article", 'div class="sidebar"', "a"):
        assert LONG in main_text(f"<{tag}>" * 100_000 + f"<p>{LONG}</p>" * 3 + f"</{tag.split()[0]}>" * 50_000 + "</b>" * 1000)
    assert time.process_time() - began < 60
