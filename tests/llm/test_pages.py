"""Main text of pages and the archive converter; all pages and archives are made up for the tests."""

import hashlib

import pytest

from pharos.llm import archives, main_text

PAGE = """<html><head><title>T</title></head><body><div id="top-menu"><a href=/>Home</a></div><div class="cookie-notice">We use
cookies, you know.</div><div class="post"><h2>A  title</h2><p>First &amp; longest paragraph,<br>with some text.<p><b>Second</b>
one, which is long too.<script>if (a < b) "</p>"</script><ul><li>Point<li>Other</ul></div><aside>Aside.</aside>
<div class="comments"><p>Nice article, thanks!</p></div><footer>&copy; me</footer>"""


def test_main_text():
    assert main_text.main_text(PAGE) == ("A title\nFirst & longest paragraph, with some text.\nSecond one, which is long too.\nPoint\nOther")
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p>") == ""
    assert main_text.main_text("<article><p>Short.</p></article><div>Some other words beside it</div>") == "Short."


def test_main_text_keeps_what_names_only_resemble():
    text = "<h2 id='related-work'>Related work</h2><p class='search'>A paragraph that is long enough, and has points.</p>"
    want = "Related work\nA paragraph that is long enough, and has points."
    for start, end in (("<div class='site with-sidebar'>", "</div>"), ("<article class='post comments-open'>", "</article>"), ("<div class='sidebar'>", "</div>")):
        assert main_text.main_text(f"<body>{start}{text}{end}</body>") == want


PARTS = ["The title", "A first paragraph, long enough to count. It has two sentences.", "A second one, which is also long enough, ends it."]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*PARTS)


@pytest.mark.parametrize("page", [
    "<form action='/x'><input name=state>{}<input type=submit></form>",
    "<div class='relative hidden md:block'>{}</div>",
    "<div class='page comments-open'>{}</div>",
    "<article>{}<div class='user-comments'><p>I liked it, thank you!</p></div></article>",
    "<article>{}<ol class='commentlist'>" + "<li>I liked it, thank you, it was a long and good read!</li>" * 9 + "</ol></article>",
    "<article>{}<form><p>Leave your address, please.</p><label>Address</label></form></article>",
    "<article>{}<div hidden>Not shown.</div><div style='color:red; display: none'>Nor this.</div><div aria-hidden=true>Nor this.</div></article>",
    "<article>{}<ul>" + "<li><a href='/x'>Another story to read</a></li>" * 9 + "</ul></article>",
], ids=["form around", "hidden in a class", "comments in a class", "comments", "many comments", "form", "hidden", "links"])
def test_main_text_of_an_article(page):
    assert main_text.main_text(f"<body>{page.format(ARTICLE)}</body>").split("\n") == PARTS


def test_title_in_an_articles_own_header():
    page = "<header><h2>The site</h2></header><article><header><h1>{}</h1><nav><h2>Menu</h2></nav>By me</header><p>{}</p><p>{}</p></article>"
    assert main_text.main_text(page.format(*PARTS)).split("\n") == PARTS


def test_main_text_among_links():
    """No mark tells the article, and most blocks are links."""
    links = "<div><ul>" + "".join(f"<li><a href='/{i}'>Section number {i}</a></li>" for i in range(40)) + "</ul></div>"
    parts = [f"Paragraph {i} says something, at some length, about its subject. Then it ends." for i in range(5)]
    table = "<table><tr><td>12</td><td>34</td></tr></table>"
    page = f"<body>{links}<div><h1>The title</h1>" + "".join(f"<p>{p}</p>" for p in parts[:3]) + table + f"<p>{parts[3]}</p><p>{parts[4]}</p></div>{links}</body>"
    assert main_text.main_text(page).split("\n") == ["The title", *parts[:3], "12", "34", *parts[3:]]


def test_extract_pages(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x")], "page_id long, url string, html string, text string")
    out = {r.page_id: r.text for r in main_text.extract_pages(pages).collect()}
    assert out == {1: main_text.main_text(PAGE), 2: ""}
    assert main_text.extract_pages(pages.limit(0)).count() == 0


def arc(version, bodies):
    more = " 200 - - 0 f" if version == 2 else ""
    fields = "URL IP-address Archive-date Content-type " + ("Result-code Checksum Location Offset Filename " if more else "") + "Archive-length"
    about = f"{version} 0 test\n{fields}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20010101 text/plain %d\n" % len(about) + about
    for n, body in bodies:
        data = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\nX-N: %d\r\n\r\n" % (len(body), n) + body
        out += f"\nhttp://a.example/{n} 192.0.2.1 200203 text/html; charset=x{more} {len(data)}\n".encode() + data
    return out


def test_arc_to_warc(spark, tmp_path):
    large, small = b"\xff\r\n\r\n" + b"a" * 1200, b"small"
    files = [(arc(1, [(1, large), (2, small), (3, b"")]),), (arc(2, [(4, large), (5, small)]),), (None,)]
    records = archives.arc_records(spark.createDataFrame(files, "content binary"))
    archives.write_warc(records, str(tmp_path / "w"), records["url"])
    out = {r.url[-1]: r for r in archives.read_warc(spark, str(tmp_path / "w")).collect()}
    assert {k: r.record_type for k, r in out.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "response", "5": "response"}
    assert out["1"].refers_to == out["4"].record_id and bytes(out["4"].payload) == large
    for k, body in (("1", large), ("2", small), ("3", b""), ("4", large)):
        assert (out[k].payload_bytes, out[k].payload_digest, out[k].date) == (len(body), hashlib.sha1(body).hexdigest(), "2002-03-01T00:00:00Z")
    twice = archives.arc_records(spark.createDataFrame([(arc(1, [(1, large), (1, large)]),)], "content binary"))
    archives.write_warc(twice, str(tmp_path / "t"), twice["url"])
    a, b = sorted(archives.read_warc(spark, str(tmp_path / "t")).collect(), key=lambda r: r.record_type)
    assert (a.record_type, b.record_type, b.refers_to) == ("response", "revisit", a.record_id)
    with pytest.raises(ValueError):
        list(archives.read_arc(arc(1, [(1, small)])[:-2]))
