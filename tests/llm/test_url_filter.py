"""URL rules on made-up addresses, against a plain comparison with every rule."""

from __future__ import annotations

import random
import re

import pytest

from ordermart.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

_draw = random.Random(3)
_HOSTS = ["a", "b", "a.b", "c.a.b", "b.a", "x.a", "org", "a.org"]
_PATHS = ["", "/", "/a", "/a/", "/a/b", "/ab", "/a/bc/", "//", "/a//b", "/é"]
RULES = [Rule(_draw.choice(_HOSTS), _draw.choice(_PATHS), _draw.choice([ALLOW, BLOCK])) for _ in range(25)]
URLS = [None, "", "nothing", "A.b/a", "http://", "://a", "x://a.b:80/a", "x://B.É/", "http://a://b/a",
        "http://org/" + "a/" * 5000,
        *(f"http://{_draw.choice(['', 'X.', 'c.', '.'])}{_draw.choice(_HOSTS)}{_draw.choice(_PATHS)}"
          f"{_draw.choice(['', 'c', '/d', '?a/b', '#x', 'B'])}" for _ in range(300))]


def _judged(url):
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (r.host.count("."), len(r.path), r.verdict == BLOCK), default=None)
    return host, path, best and best.name, best.verdict if best else ALLOW


@pytest.mark.parametrize("trie_rules", [1000, 0], ids=["trie", "join"])
def test_longest_rule_decides(spark, trie_rules):
    pages = spark.createDataFrame([(i, u, "clash", "x") for i, u in enumerate(URLS)],
                                  "id int, url string, judged string, host string")
    found = judge_urls(pages.unionAll(pages), RULES, trie_rules=trie_rules)
    assert found.columns == ["id", "url", "host", "judged"]
    rows = found.collect()
    assert len(rows) == 2 * len(URLS)
    for row in rows:
        assert tuple(row.judged) == _judged(URLS[row.id])
    assert judge_urls(pages.where("false"), RULES, trie_rules=trie_rules).count() == 0


def test_without_rules_the_default_holds(spark):
    pages = spark.createDataFrame([("http://a/b",)], "url string")
    assert tuple(judge_urls(pages, [], default=BLOCK).first().judged) == ("a", "/b", None, BLOCK)
    with pytest.raises(ValueError):
        judge_urls(pages, [Rule("", "/", BLOCK)])
