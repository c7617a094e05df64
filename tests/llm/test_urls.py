"""Address rules against plain Python, and the trees on addresses held out from learning."""

import random
import re

from pyspark.sql import functions as F

from lectern.llm import urls


def by_rule(url):
    after = (url or "").partition("://")[2]
    host, rest = re.match(r"(?s)([^/?#]*)([^?#]*)", after).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in urls.RULES if ("." + host).endswith("." + r.split("/")[0]) and rest.startswith(r[r.index("/") :])]
    return host, rest, max(fitting, key=len, default=None)


def test_rules(spark):
    odd = [None, "", "no address", "http://", "://org/", "http://ORG/x", "http://notorg/x", "HTTP://A.Example.ORG/es/1?x=://com/de/", "http://example.org/en/1", "http://example.org/en/2#/es/"]
    odd += ["http://example.org", "http://com/de/a\nb?c", "http://x.com/fr/?a", "http://x.com?u=/fr/", "http://x.com/FR/", "http://org/es/", "http://a://b.org/es/", "http://É.org/es/", "http://x.com/de/" + "a" * 50_000]
    rows = [(i, u, "x") for i, u in enumerate(odd)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, features string")
    found = urls.filter_urls(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.host, r.path, r.rule) == by_rule(odd[r.page_id])
        assert r.verdict == urls.RULES[r.rule] if r.rule else r.verdict in ("allow", "block")
    assert urls.filter_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in urls.filter_urls(pages.where("page_id < 4")).collect()} == {"allow"}


def test_trees_judge_held_out_addresses(spark):
    """Addresses made up for this test: blocked ones are deep, full of digits and parameters, with some exceptions."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 9)))
    rows = []
    for i in range(3000):
        bad = rng.random() < 0.4
        look = bad if rng.random() < 0.97 else not bad
        host = f"{word()}{rng.randint(100, 99999)}-{word()}.net" if look else f"{word()}.net"
        path = "/".join(str(rng.randint(0, 10**7)) for _ in range(4)) + "?a=1&b=2" if look else word()
        rows.append((i, f"http://{host}/{path}", "block" if bad else "allow"))
    table = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    host, path = urls.host_and_path(F.col("url"))
    table = table.withColumns({"host": host, "path": path})
    judged = urls.UrlJudge(table.where("page_id % 3 > 0")).judge(table.where("page_id % 3 = 0"))
    assert judged.where("judged = verdict").count() > 0.93 * 1000
