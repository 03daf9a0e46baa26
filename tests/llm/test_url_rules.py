"""URL parts and rules against a direct reading of the same addresses."""

from __future__ import annotations

import random
import re

from rollwise.llm import urlfilter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def parts(url: str | None) -> tuple[str, str]:
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def longest_rule(host: str, path: str) -> tuple[str, str] | None:
    fits = [(h + p, verdict) for h, p, verdict in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits, key=lambda rule: len(rule[0]), default=None)


def test_rules_equal_a_direct_reading(spark):
    rng = random.Random(11)
    hosts = ["net", "example.net", "A.Example.NET", "badexample.net", "example.com", "x.example.com", "org", "a.b.org", "borg", "É.net", ""]
    paths = ["", "/", "/en/", "/en", "/EN/a", "/de/x", "/fr/", "/fr/?a=/de/", "?q=/en/", "#/en/", "/a#b?c", "//en/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no address", "a://b://c.net/", "example.net/en/"]
    rows = urlfilter.judge_urls(spark.createDataFrame(
        [(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string"), RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path = parts(urls[r.page_id])
        rule = longest_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0]), urls[r.page_id]
        assert rule is None or r.verdict == rule[1]
