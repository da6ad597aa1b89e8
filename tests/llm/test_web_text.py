"""Text of web responses and verdicts on URLs, on records made up for the tests."""

import zlib

import pytest

from starmart.llm import mixing, url_filter
from starmart.llm.warc_derivatives import derive, find, plain_text, record, split_headers

PAGE = b"<html><body><p>One two</body></html>"
SOURCE = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>")]


def conversion(headers, body, gap=b"\r\n"):
    """The text of the conversion record of an HTTP response, or None if there is none."""
    block = gap.join([b"HTTP/1.1 200 OK", *headers, b"", body])
    made = {r[1]: r[-1] for r in derive(record(SOURCE, block))}
    assert "metadata" in made
    return split_headers(made["conversion"])[2][:-4].decode() if "conversion" in made else None


def test_cells_and_options_stay_apart():
    page = "<table><tr><th>a<td>b</td><td>c</td></tr><tr><td>d</table><select><option>e<option>f</select>"
    assert plain_text(page) == "a b c\nd\ne\nf"


def test_headers_end_at_the_first_blank_line():
    body = b"<p>first</p>\r\n\r\n<p>second</p>"
    for gap in (b"\n", b"\r\n"):
        assert conversion([b"Content-Type: text/html"], body, gap) == "first\nsecond"
    first, fields, rest = split_headers(b"HTTP/1.1 200 OK\nA: b\n\nx\r\n\r\ny")
    assert (first, find(fields, "a"), rest) == ("HTTP/1.1 200 OK", "b", b"x\r\n\r\ny")


@pytest.mark.parametrize("encoding, wbits", [(b"x-gzip", 31), (b"gzip", 31), (b"deflate", 15), (b"deflate", -15)])
def test_compressed_bodies(encoding, wbits):
    packed = zlib.compressobj(wbits=wbits)
    body = packed.compress(PAGE) + packed.flush()
    assert conversion([b"Content-Encoding: " + encoding], body) == "One two"


def test_what_is_no_text_gives_no_conversion():
    png = b"\x89PNG\r\n\x1a\n\x00\x00\x00\rIHDR"
    assert conversion([b"Content-Encoding: br"], b"\x1b\x03\x00") is None
    assert conversion([b"Server: x"], png) is None
    assert conversion([b"Content-Type: image/png"], png) is None
    assert conversion([b"Server: x"], PAGE) == "One two"
    wide = "<p>é日".encode("utf-16")
    assert conversion([b"Content-Type: text/html; charset=utf-16"], wide) == "é日"


def test_mined_rules_block_urls_that_no_listed_rule_decides(spark):
    urls = [f"http://{w}-{i}.example.org/en/{i}" for i in range(30) for w in ("casino", "garden")]
    # Made-up hosts whose last word only ever stands beside a plain one.
    urls += [f"http://pills-zorb.example.org/en/{i}" for i in range(30)] + ["http://zorb.example.org/en/1", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    verdicts = {urls[r["page_id"]]: r["verdict"] for r in url_filter.judge_urls(pages).collect()}
    for url, verdict in verdicts.items():
        assert verdict == ("block" if url and ("casino" in url or "zorb" in url) else "allow")


def test_a_large_leaf_is_cut_at_its_budget_whichever_way_it_is_joined(spark, monkeypatch):
    rows = [(i, "en", "big" if i % 3 else "small", 1 + i % 5) for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, n_tokens int")
    tokens = sum(r[3] for r in rows)
    found = []
    for most in (0, 100):
        monkeypatch.setattr(mixing, "MOST_BROADCAST_LEAVES", most)
        chosen = mixing.mix(docs, ["lang", "source"], {("en", "big"): 3.0}, share=0.5, max_epochs=1).collect()
        by_source = {s: sum(r["n_tokens"] for r in chosen if r["source"] == s) for s in ("big", "small")}
        assert 0 <= by_source["big"] - 0.375 * tokens < 5 and 0 <= by_source["small"] - 0.125 * tokens < 5
        found.append(sorted(r["doc_id"] for r in chosen))
    assert found[0] == found[1] and len(set(found[0])) == len(found[0])
