from math import log1p

import pytest
from pyspark.ml.feature import VectorAssembler
from vaultweave.llm import urls
from vaultweave.llm.urls import judge

RULES = {"com/": "allow", "shop.com/x/": "block", "net/": "block"}


def test_rules_come_first_and_trees_decide_the_rest(spark):
    rows = [(0, "http://A.Shop.COM/x/1?q=/y"), (1, "https://shop.com/xy#a"), (2, "no address"), (3, None), (4, "http://b.net"), (5, "http://b.net/"), (6, "a://b.org/?u=c://d.com/")]
    rows += [(10 + i, f"http://h{i}.{'com' if i % 2 else 'net'}/{'p' * (i % 9)}") for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["id"]: tuple(r)[1:] for r in judge(pages, RULES, trees=2).collect()}
    assert len(found) == len(rows)
    assert found[0] == ("a.shop.com", "/x/1", "shop.com/x/", "block") and found[1] == ("shop.com", "/xy", "com/", "allow")
    assert found[2][:3] == found[3][:3] == ("", "", None) and found[4][:3] == ("b.net", "", None)
    assert found[5][2:] == ("net/", "block") and found[6][:3] == ("b.org", "/", None)
    assert {r[3] for r in found.values()} == {"allow", "block"}
    assert judge(pages.limit(0), RULES).count() == 0


def test_suffixes_count_over_all_pages(spark, monkeypatch):
    seen = []

    class Watched(VectorAssembler):
        def transform(self, dataset, params=None):
            seen.append({r["suffix"]: r["suffix_count"] for r in dataset.select("suffix", "suffix_count").distinct().collect()})
            return super().transform(dataset, params)

    monkeypatch.setattr(urls, "VectorAssembler", Watched)
    pages = spark.createDataFrame([(i, f"http://h{i}.{'com net org'.split()[i % 3]}/") for i in range(90)], "page_id long, url string")
    assert judge(pages, RULES, sample=20, trees=2).count() == 90
    assert seen == [pytest.approx(dict.fromkeys(suffixes, log1p(30))) for suffixes in (["com", "net"], ["com", "net", "org"])]
