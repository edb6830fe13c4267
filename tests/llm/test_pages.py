"""The pages and archives here are made up for the tests."""

import gzip
import hashlib

import pytest

from galley.llm.pages import main_text, main_texts
from galley.llm.warc import archived, normalise, read_records

LONG = "This paragraph is long enough to count as running text on a page that does not mark its article. "

PAGES = {
    None: "", "": "", "<p>": "",
    "<title>t</title><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three</b>"
    "<form>Search</form><div class='comments'>Nice!</div><p>four</article><footer>(c)</footer>": "A & B\n\nOne two three\n\nfour",
    "<script>var t='</p>';</script><!-- <p>no</p> --><main><p title='a>b'>yes &lt;i&gt;</main": "yes <i>",
    f"<div class=menu>Menu</div><div>{LONG}</div><p>Short end.</p><div id='cookie-notice'>We use cookies</div>":
        f"{LONG.strip()}\n\nShort end.",
    # The body lies outside the articles, which only hold teasers.
    f"<article><a href=/1>Teaser one</a></article><div>{LONG}</div><div>{LONG}</div><article><a href=/2>Teaser two</a></article>":
        f"{LONG.strip()}\n\n{LONG.strip()}",
    f"<div>Tagline</div><article><h1>Title</h1><p>By A<p>May<p>{LONG}</article><div>Imprint</div>":
        f"Title\n\nBy A\n\nMay\n\n{LONG.strip()}",
    "<nav><a>never closed<article><p>text</p></article>": "text",
    # Class names that only contain the name of page furniture.
    f"<div class='main-content has-sidebar'><p>{LONG}</p><p>End.</p></div><div class='left-sidebar'>{LONG}</div>":
        f"{LONG.strip()}\n\nEnd.",
    f"<body class='post social-policy'><p>{LONG}<p>End.": f"{LONG.strip()}\n\nEnd.",
    # What holds most of the text is no furniture, whatever it is called.
    f"<div class='related'>Other news</div><div id='page-widget'><p>{LONG}</p><p>{LONG}</p></div>": f"{LONG.strip()}\n\n{LONG.strip()}",
    # Adverts do not end an article.
    f"<article><p>{LONG}</p>{'<div class=ad><p>Buy!</p></div>' * 3}<p>The end.</p></article>": f"{LONG.strip()}\n\nThe end.",
}


@pytest.mark.parametrize("page", PAGES)
def test_main_text(page):
    assert main_text(page) == PAGES[page]


def pages(spark):
    large = "<p>" + "é" * 600
    rows = [(1, "u", large), (2, None, large), (3, "u\r\nv", large), (4, "u", "small"), (5, "u", "small"), (6, "u", None),
            (7, "u", "<p>\r\n\r\nContent-Length: 5\r\n\r\n</p>" * 100)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, file string")


def test_texts_of_a_table(spark):
    rows = {r.page_id: r.n_chars for r in main_texts(pages(spark)).collect()}
    assert rows[1] == 600 and rows[4] == 5 and rows[6] == 0
    assert main_texts(pages(spark).limit(0)).collect() == []


def test_archives_give_back_every_page(spark):
    table = {r.page_id: (r.html or "").encode() for r in pages(spark).collect()}
    records = {r.page_id: r for r in read_records(archived(pages(spark).repartition(2))).collect()}
    assert records.keys() == table.keys()
    for page_id, html in table.items():
        r = records[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(html), hashlib.sha1(html).hexdigest())
        repeats = page_id in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 3) if repeats else ("response", None))
        assert bytes(r.payload) == (b"" if repeats else html)
    assert read_records(archived(pages(spark).limit(0))).collect() == []


def test_archives_of_others_may_have_their_fields_in_any_order(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\n\r\nContent-Length: 3\r\n\r\n"
    records = [b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:  2\r\nWARC-Record-ID: <urn:uuid:1>\r\n\r\nhi\r\n\r\n",
               b"WARC/1.0\r\nContent-Length: %d\r\nWARC-Target-URI: http://a.example/?q=a:b\r\nWARC-Record-ID: <urn:uuid:2>\r\n"
               b"WARC-Type: response\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\n%s\r\n\r\n" % (len(page), page)]
    with gzip.open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(b"".join(records))
    members = normalise(spark.createDataFrame([(f"{scratch}/other.warc.gz",)], "file string"), scratch)
    assert [r.record_id for r in members.orderBy("at").collect()] == ["<urn:uuid:1>", "<urn:uuid:2>"]
    got = {r.record_type: (r.page_id, r.url, bytes(r.payload)) for r in read_records(members).collect()}
    assert got == {"warcinfo": (None, None, b"hi"), "response": (None, "http://a.example/?q=a:b", page)}
