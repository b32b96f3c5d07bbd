"""Web archives and main-text extraction, on pages made up for the tests."""

from __future__ import annotations

import gzip

from tillwise.llm.html_blocks import blocks
from tillwise.llm.main_text import main_texts
from tillwise.llm.web_archives import arc_records, captures_table, read_arc, read_warc, write_warc


def test_arc_to_warc_round_trip(spark, tmp_path):
    big, odd = b"<p>equal payload</p>" * 80, bytes(range(256))
    pages = [("http://a/1", "20200101000000", big), ("http://a/2", "20210101000000", big), ("http://a/3", "20190101000000", big),
             ("http://b/ with space", "20200101000000", b"small"), ("http://b/2", "20200101000001", b"small"),
             ("http://c/", "20200101", odd), ("http://d/", "20200101000000", b"")]
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"

    def arc(rows, version: int) -> bytes:
        more = " 200 - - 0 x.arc" if version == 2 else ""
        body = f"{version} 0 Made-up\n".encode()
        out = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain{more} {len(body)}\n".encode() + body + b"\n"
        for url, date, payload in rows:
            out += f"{url} 1.2.3.4 {date} text/html{more} {len(head + payload)}\n".encode() + head + payload + b"\n"
        return out

    folder = tmp_path / "arc"
    folder.mkdir()
    (folder / "one.arc").write_bytes(arc(pages[:3], 1))
    # Gzip members one after the other, as archives are usually packed; the last record is cut short.
    two = arc(pages[3:], 2)
    (folder / "two.arc.gz").write_bytes(gzip.compress(two[:100]) + gzip.compress(two[100:] + b"http://e/ 1.2.3.4 20200101000000 text/html 200 - - 0 x.arc 99\nx"))
    write_warc(read_arc(spark, str(folder)), str(tmp_path / "warc"))
    records = read_warc(spark, str(tmp_path / "warc"))
    found = {r["url"]: r for r in records.collect()}
    assert {u: (r["record_type"], r["payload"] and bytes(r["payload"])) for u, r in found.items() if r["record_type"] == "response"} == {
        u: ("response", p) for u, _, p in pages if u not in ("http://a/1", "http://a/3")}
    assert {found[u]["refers_to"] for u in ("http://a/1", "http://a/3")} == {found["http://a/2"]["record_id"]}
    assert found["http://c/"]["captured_at"] == "2020-01-01T00:00:00Z"
    assert {r["url"]: r["payload_bytes"] for r in captures_table(records).collect()} == {u: len(p) for u, _, p in pages}


def test_damaged_archives_give_their_sound_records():
    # Made-up archives with a broken header, too short a length, padding after and a cut in the compressed data.
    def record(name: str, body: bytes, length: int | None = None) -> bytes:
        return f"http://{name}/ 1.2.3.4 20200101000000 text/html {length or len(body)}\n".encode() + body + b"\n"

    sound = record("a", b"first") + b"http://x/ 1.2.3.4 someday text/html 5\nwrong\n" + record("b", b"one\ntwo three 4 5 6\n", 3) + record("c", b"last")
    names = ["http://a/", "http://b/", "http://c/"]
    assert [h["url"] for h, _ in arc_records(sound)] == names
    assert [h["url"] for h, _ in arc_records(gzip.compress(sound) + b"padding")] == names
    packed = gzip.compress(record("a", b"first")) + gzip.compress(record("b", bytes(range(256)) * 9))
    assert [h["url"] for h, _ in arc_records(packed[:-40])] == ["http://a/"]


def test_blocks_of_broken_markup():
    page = '<p>one <b>bold</b>er<br>two &amp; three<p class="x y">four<!-- <p>no --><script>var a = "</p>";</script><li>five</ul>six <7'
    assert [b.text for b in blocks(page)] == ["one bolder", "two & three", "four", "five", "six <7"]
    assert blocks("") == [] and blocks("<<<>>>") != [] and [b.text for b in blocks("<div>" * 3000 + "x")] == ["x"]


def test_main_text(spark):
    words = "Made up words that fill a paragraph of the page, number"
    article = "".join(f"<p>{words} {i}.</p>" for i in range(4))
    rows = [(i, f"http://x/{i}", f"<html><body><nav><ul><li><a href=/>Menu {i}</a></li></ul></nav><article><h1>Title {i}</h1>{article}"
             f"</article><footer>Foot {i}</footer></body></html>", "t") for i in range(80)]
    rows += [(100, None, None, "t"), (101, "u", "", "t"), (102, "u", "<nav>only a menu</nav>", "t")]
    # Layouts that the table does not mark with an article tag.
    rows.append((103, "u", f'<body><div class="menu"><a href=/>Home</a></div><div class="content"><h1>Title</h1>{article}</div>'
                 f'<div class="comments"><p>I like it, {words}</p></div><div class="footer">end</div>', "t"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r for r in main_texts(pages).collect()}
    body = " ".join(f"{words} {i}." for i in range(4))
    assert {i: found[i]["text"] for i in range(80)} == {i: f"Title {i} {body}" for i in range(80)}
    assert [found[i]["text"] for i in (100, 101, 102, 103)] == ["", "", "", f"Title {body}"]
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert main_texts(pages.limit(0)).count() == 0


def test_main_text_without_article_tags(spark):
    body = [f"A paragraph that was made up for the test and has the number {i}, among several others." for i in range(5)]
    def page(content: str) -> str:
        return (f'<body><div class="menu"><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></div>{content}'
                '<div class="footer"><p>Copyright</p></div></body>')

    article = '<div class="content"><h1>Title</h1>' + "".join(f"<p>{p}</p>" for p in body) + "</div>"
    pages = spark.createDataFrame([(i, "u", page(article)) for i in range(5)], "page_id long, url string, html string")
    assert {r["text"] for r in main_texts(pages).collect()} == {" ".join(["Title", *body])}
