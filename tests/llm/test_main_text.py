"""Main text of small pages; all pages are made up for these tests."""

import time

from brewlytics.llm.main_text import extract, main_text

LONG = "This is what the article is about, and it goes on for a while so that it has the length and the words of a text. " * 2


def test_article_without_the_parts_around_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar"><header>Site</header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div><article><header><h1>Cats &amp; dogs</h1></header>
      <script>var a = "</p>";</script><p>One\n two<br>three<!-- no --></p><p>Caf&eacute; <b>bold<p>Last &lt;b&gt;
      <aside>Related</aside><form><input>Send</form><section id="comments"><p>{LONG}</p></section></article><footer>&copy;</footer></body></html>"""
    assert extract(page) == "Cats & dogs\nOne two three\nCafé bold\nLast <b>"


def test_pages_without_an_article_go_by_density_and_neighbours():
    links = "".join(f'<a href="{i}">Page number {i}</a> ' for i in range(9))
    page = f"<div>{links}</div><div>Menu</div><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p><div>End</div><div>{links}</div>"
    text = " ".join(LONG.split())
    assert extract(page).split("\n") == ["Title", text, "Short.", text]


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain"), (4, "<p>cut &am"), (5, "<p a='<b>'>x</p><script>never closed"), (6, "< 5 <"), (7, "<!-- open"), (8, "<nav>only</nav>")]
    rows = spark.createDataFrame(pages, "page_id long, html string").select("page_id", main_text("html").alias("text"))
    assert dict(map(tuple, rows.collect())) == {1: "", 2: "", 3: "plain", 4: "cut &am", 5: "x", 6: "< 5 <", 7: "", 8: ""}


def test_hidden_elements_without_an_end_tag_hide_no_text():
    for tag in ('<svg class="i" />', '<svg-icon name="x"></svg-icon>', "<button-group>", "<svg>", "<button>", "<noscript>", "<svg><title/></svg>"):
        assert extract(f"<article><p>Before {tag}after</p><p>{LONG}</p><svg><text>no</text></svg><button>no</button></article>").split("\n") == [
            "Before after", " ".join(LONG.split())], tag
    assert extract("<article><p>a<svg><svg><text>no</text></svg>no</svg>b</p><script>never closed <p>no</p></article>") == "ab"


def test_articles_are_evidence_only():
    text = " ".join(LONG.split())
    teaser = '<footer>End</footer><article><h3><a href="/o">Other</a></h3><p><a href="/o">Read on</a></p></article><footer>End</footer>'
    assert extract(f"<nav>Menu</nav><div>{LONG}</div><div>{LONG}</div>{teaser}") == f"{text}\n{text}"
    advert = '<div><a href="/buy">Cheap shoes, only today</a></div>'
    assert extract(f'<article><h1><a href="/">Title</a></h1><p>{LONG}</p>{advert}<p>Short.</p><p>{LONG}</p></article>') == f"Title\n{text}\nShort.\n{text}"
    unknown = "Żółw idzie powoli przez ogród. " * 9
    assert extract(f"<div>{LONG}</div><nav>Menu</nav><article><p>{unknown}</p><p>Koniec</p></article>") == f"{text}\n{unknown.strip()}\nKoniec"


def test_layout_names_around_the_main_text_drop_nothing():
    text = " ".join(LONG.split())
    for name in ("content-sidebar-wrap", "layout has-sidebar", "comments-open", "comments"):
        assert extract(f'<div class="{name}"><article class="post category-social"><h1>Title</h1><p>{LONG}</p></article></div>') == f"Title\n{text}", name
    assert extract(f'<div class="content-sidebar-wrap"><h1>Title</h1><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>') == f"Title\n{text}\n{text}\n{text}"
    assert extract(f'<div id="has-sidebar"><p>{LONG}</p></div><div class="sidebar">Subscribe</div>') == text
    replies = f'<div id="comments"><article class="comment"><p>{LONG}</p></article></div>'
    assert extract(f"<article><p>{LONG}</p>{replies}</article>{replies}") == text


def test_languages_without_known_stop_words():
    russian = " ".join(["Кошка сидит под столом и смотрит, как падает снег за окном старого дома."] * 4)
    japanese = "吾輩は猫である。名前はまだ無い。どこで生れたかとんと見当がつかぬ。" * 8
    for text in (russian, japanese):
        assert extract(f"<div><a href='/'>Menu</a></div><div>{text}</div>") == text
        assert extract(f"<p>{text}</p><p>{LONG}</p><p>{text}</p>").split("\n") == [text, " ".join(LONG.split()), text]


def test_time_grows_with_the_page():
    for part in ("<div>x</p>", '<div class="ad">x', "<article><div id='comments'>x"):
        started = time.process_time()
        extract(part * 40_000)
        assert time.process_time() - started < 20
