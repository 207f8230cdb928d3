"""Revisit resolution against a plain search over built archive records."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ferrolink.llm import revisits as rv

SCHEMA = "record_id string, record_type string, target_uri string, record_date timestamp, http_status int, http_headers string, payload string, url int"
START = dt.datetime(2026, 1, 1)


def test_latest_earlier_response_is_found(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        kind = rng.choice(["response", "revisit", "revisit"])
        page = rng.choice([1, 1, 1, 2, 3, 4])
        at = START + dt.timedelta(seconds=rng.choice([rng.randrange(40), rng.randrange(40_000)]))
        tag = rng.choice(["a", "b"])
        rows.append((f"r{i:03d}", kind, f"http://x.org/{page}", at, 200 if kind == "response" and i % 9 else 304, f'HTTP/1.1 200 OK\r\nETag: "{tag}"\r\n', f"body {i}", 1))
    rows += [("u1", "revisit", None, START, 304, None, None, 1), ("u2", "revisit", "http://x.org/1", None, 304, None, None, 1), (None, "response", "http://x.org/1", START, 200, None, "lost", 1)]
    got = {r.record_id: r for r in rv.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    full = [r for r in rows if r[1] == "response" and r[4] == 200 and r[0]]
    revisits = [r for r in rows if r[1] == "revisit"]
    assert len(got) == len(revisits)
    for r in revisits:
        earlier = [f for f in full if r[2] == f[2] and r[3] and f[3] < r[3]]
        found = max(earlier, key=lambda f: (f[3], f[0]), default=None)
        want = "no_response" if found is None else "resolved" if found[5] == r[5] else "changed"
        assert (got[r[0]].outcome, got[r[0]].response_id) == (want, found and found[0])
        assert got[r[0]].payload == (found[6] if want == "resolved" else None)


def test_only_permitted_headers_are_merged(spark):
    stored = 'HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: 9\r\nDate: old\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nLast-Modified: then\r\nETag: W/"1"'
    answer = 'HTTP/1.1 304 Not Modified\nDate: new: later\nContent-Length: 0\nETag: "1"\nLast-Modified: now\nX-More: 1'
    rows = [("a", "response", "https://www.X.org:443/p/?b=2&a=1#top", START, 200, stored, "text", 1), ("b", "revisit", "http://x.org/p?a=1&b=2", START + dt.timedelta(days=9), 304, answer, None, 1)]
    (row,) = rv.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row.outcome == "resolved" and row.payload == "text" and row.url == "x.org/p?a=1&b=2"
    assert [tuple(h) for h in row.headers] == [
        ("content-type", "text/html"), ("content-length", "9"), ("set-cookie", "a"), ("set-cookie", "b"),
        ("date", "new: later"), ("etag", '"1"'), ("last-modified", "now"), ("x-more", "1"),
    ]
    assert rv.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize(("url", "want"), [("HTTP://User@Www.A.com:80/x//", "a.com/x"), ("//a.com:8080?q", "a.com:8080?q"), (" mailto:x ", "mailto:x"), (None, None), ("", "")])
def test_canonical_url(spark, url, want):
    assert spark.createDataFrame([(url,)], "u string").select(rv.canonical_url(F.col("u"))).first()[0] == want
