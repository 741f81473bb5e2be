"""Test that derived WARC records are well-formed, link to their responses and match their content.

All records, including the malformed ones, are synthetic test data.
"""

import base64
import gzip
import hashlib
import json
import uuid
from datetime import UTC, datetime

from pyspark.sql.functions import lit

from moodline.llm import derivatives, warc

PAGE = """<!DOCTYPE html><HTML><title>Caf&eacute;
  news</title><style>p {}</style><script>var a = "</p><a href='no'>";</script><!-- <p>ad -->
<h1>Fish &amp; chips</h1><p title="a > b">One <b>bo</b>ld
  line<br>1 < 2 &lt;p&gt; <a class=x href="/a?b=1&amp;c">é</a> <A HREF=/b>link</a>"""
TEXT = "Café news\nFish & chips\nOne bold line\n1 < 2 <p> é link"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(block, *fields, warc_type="response"):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def http(payload, *headers, end="\r\n"):
    return end.join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def parse_record(data):
    header, body = bytes(data).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = body[: int(fields["Content-Length"])]
    assert (version, body[len(block) :]) == ("WARC/1.1", b"\r\n\r\n")
    assert fields["WARC-Block-Digest"] == sha1(block)
    return fields, block.decode()


def derive(spark, records, **options):
    """Return the parsed derived records, keyed by (source record index, WARC type)."""
    records_df = spark.createDataFrame(
        list(enumerate(records)), "block long, record binary"
    )
    clashing_df = records_df.withColumns(
        dict.fromkeys(["page", "refers_to", "carried"], lit(0))
    )
    rows = derivatives.derive_records(clashing_df, carry=["block"], **options).collect()
    return {(row.block, row.warc_type): parse_record(row.record) for row in rows}


def test_response_produces_linked_metadata_and_conversion_records(spark):
    block = http(
        PAGE.encode(),
        "Set-Cookie: a",
        "content-type: text/html",
        "Set-Cookie: b;\r\n\tc",
    )
    warc_headers = ["WARC-Record-ID: <urn:x:1>", "WARC-Date: 2024-02-27T01:02:03Z"]
    warc_headers += [
        "WARC-Target-URI: https://example.org/é",
        f"WARC-Block-Digest: {sha1(block)}",
    ]
    derived = derive(
        spark, [record(block, *warc_headers, f"WARC-Payload-Digest: {sha1(b'other')}")]
    )
    (metadata, envelope), (conversion, text) = (
        derived[0, "metadata"],
        derived[0, "conversion"],
    )
    assert text == TEXT
    for fields in (metadata, conversion):
        assert fields["WARC-Refers-To"] == "<urn:x:1>"
        assert fields["WARC-Target-URI"] == "https://example.org/é"
        assert fields["WARC-Date"] == "2024-02-27T01:02:03Z"

    envelope = json.loads(envelope)
    assert (
        envelope["conversion"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert [f"{h['name']}: {h['value']}" for h in envelope["warc_headers"]][
        1:5
    ] == warc_headers
    assert [header["value"] for header in envelope["http_headers"]] == [
        "a",
        "text/html",
        "b; c",
    ]
    assert (
        envelope["block_digest"]["verified"]
        and not envelope["payload_digest"]["verified"]
    )
    assert envelope["payload_digest"]["computed"] == sha1(PAGE.encode())
    assert (envelope["http_status"], envelope["title"]) == (200, "Café news")
    assert envelope["links"] == ["/a?b=1&c", "/b"]


def test_payloads_are_decompressed_and_decoded(spark):
    gzipped = gzip.compress("<p>é".encode())
    chunked = b"5\r\n%s\r\n%x;x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    cases = {
        http(chunked, "Content-Encoding: gzip", "Transfer-Encoding: chunked"): "é",
        http(
            b"\xe9\r\n\r\n<b>", "Content-Type: text/plain; charset=ISO-8859-1"
        ): "é\r\n\r\n<b>",
        http(b"<meta charset=cp1252>\x80", end="\n"): "€",
        http(b"\xff", "Content-Type: text/html; charset=unheard-of"): "�",
        http(b""): "",
        http(b"<p>word</p>" * 100_000): "\n".join(["word"] * 100_000),
        http(b"<a " * 50_000 + b"<script>never closed"): ("<a " * 50_000).strip(),
    }
    derived = derive(spark, map(record, cases))
    assert [derived[n, "conversion"][1] for n in range(len(cases))] == list(
        cases.values()
    )


def test_handles_edge_case_records(spark):
    image = record(http(b"\x89PNG\xff", "Content-Type: image/png"))
    corrupt = record(http(b"not zipped", "Content-Encoding: gzip"))
    records = [
        None,
        b"",
        b"\xff junk",
        record(b"GET /", warc_type="request"),
        image,
        image,
        corrupt,
    ]
    derived = derive(spark, records, made_at=datetime(2025, 1, 2, tzinfo=UTC))
    assert set(derived) == {(n, "metadata") for n in (4, 5, 6)}
    assert derived[4, "metadata"] == derived[5, "metadata"]
    fields, envelope = derived[4, "metadata"]
    assert fields["WARC-Refers-To"] == f"<{uuid.uuid5(uuid.NAMESPACE_URL, image).urn}>"
    assert fields["WARC-Date"] == "2025-01-02T00:00:00Z"
    assert json.loads(envelope)["problem"] == "not text"
    assert json.loads(derived[6, "metadata"][1])["problem"] == "unreadable encoding"
    assert derive(spark, []) == {}


def test_warc_files_round_trip(spark, tmp_path, output):
    nested = http(b"a\r\n\r\n" + record(b"inner"), "Content-Type: text/plain")
    records = [record(nested), record(http(PAGE.encode()))]
    crawl_dir = tmp_path / "crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "cut.warc").write_bytes(b"".join(records)[:-50])
    warc_df = warc.read_warc(spark, str(crawl_dir))
    actual = [row.record for row in sorted(warc_df.collect(), key=lambda row: row.path)]
    assert actual == [*records, records[0], None]

    derivatives.derive_files(spark, str(crawl_dir), output)
    written = warc.read_warc(spark, output).select("record").collect()
    assert sorted(written) == sorted(
        derivatives.derive_records(warc_df).select("record").collect()
    )
    assert len(written) == 6
