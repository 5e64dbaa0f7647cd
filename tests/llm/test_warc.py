"""Archives written, normalised and read back."""

from __future__ import annotations

import gzip
import hashlib
import io

from grist.llm.warc import Inflated, archive_round_trip, normalise, record

PAGES = "page_id long, url string, html string, refers_to string"


def test_round_trip(spark, tmp_path):
    long = "é" * 60
    html = {1: "short", 2: "short", 9: long, 5: long, 7: long + "x", 3: None, 4: "", 8: "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9}
    rows = [(i, None if i == 9 else f"http://a.com/{i}\r\nx: y", h, "clash") for i, h in html.items()]
    out = archive_round_trip(spark.createDataFrame(rows, PAGES), str(tmp_path)).collect()
    raw = {i: (h or "").encode() for i, h in html.items()}
    assert {r.page_id: tuple(r[1:]) for r in out} == {
        i: (len(b), hashlib.sha256(b).hexdigest(), "revisit" if i == 9 else "response", 5 if i == 9 else None) for i, b in raw.items()}
    assert len(out) == len(rows)
    assert archive_round_trip(spark.createDataFrame([], PAGES), str(tmp_path)).count() == 0


def test_normaliser_reads_any_cut_of_members():
    records = [record(i, "http://a.com/", b"x" * 3_000_000 if i == 2 else b"p%d" % i, "0", None, "1970-01-01T00:00:00Z") for i in range(5)]
    for source in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records)),
                   gzip.compress(b"".join(records)[:700]) + gzip.compress(b"".join(records)[700:])):
        out = io.BytesIO()
        index = normalise(io.BytesIO(source), out)
        assert [gzip.decompress(out.getvalue()[e["offset"]:e["offset"] + e["length"]]) for e in index] == records
    assert Inflated(io.BytesIO(gzip.compress(b""))).until(b"\r\n\r\n") == b""
