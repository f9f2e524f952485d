from hoopscope.llm import queries, url_rules

SCHEMA = "page_id bigint, url string, verdict int"
LABELLED = "url string, verdict string"


def test_written_rules_and_parts(spark):
    # Made-up addresses.
    cases = [("HTTP://A.Example.ORG/es/x?y=/en/#z", "a.example.org", "/es/x", "example.org/es/", "block"),
             ("x://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
             ("x://notexample.org/en/12#a?b", "notexample.org", "/en/12", "org/", "allow"),
             ("x://a.com/de/", "a.com", "/de/", "com/de/", "block"), ("x://a.com/fr/1", "a.com", "/fr/1", "com/fr/", "allow"),
             ("x://org?a", "org", "", None, "allow"), ("no address", "", "", None, "allow"), (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(cases)], SCHEMA)
    labelled = spark.createDataFrame([], LABELLED)
    found = {r.page_id: r for r in url_rules.judge_urls(pages, queries.URL_RULES, labelled, support=0.9).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(len(cases))] == [c[1:] for c in cases]
    assert url_rules.judge_urls(pages.limit(0), queries.URL_RULES, labelled).count() == 0


def test_mined_rules_reach_other_hosts(spark):
    # Made-up addresses: German sections are blocked on .com and always hold "shop".
    urls = [f"x://s{i % 7}.com/{'de/shop' if i % 2 else 'fr/news'}/{i}" for i in range(80)] + ["x://s.net/de/shop/1", "x://s.net/fr/news/1", "x://s.net/none"]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], SCHEMA).selectExpr("*", "'mine' as _tokens", "1 as _part")
    labelled = spark.createDataFrame([(u, "block" if "/de/" in u else "allow") for u in urls[:80]], LABELLED)
    found = {r.page_id: r for r in url_rules.judge_urls(pages, queries.URL_RULES, labelled, support=0.1).collect()}
    assert [found[i].verdict for i in (80, 81, 82)] == ["block", "allow", "allow"] and found[80].rule is None
    assert {(r._tokens, r._part) for r in found.values()} == {("mine", 1)}


def test_only_labels_teach(spark):
    # Made-up addresses: a written rule blocks Spanish sections of one host; labels say nothing against them.
    urls = [f"x://{host}/{part}/{i}" for i in range(40) for host in ("example.org", "b.net") for part in ("es", "en")]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], SCHEMA)
    # One bad page each of two sections is no pattern, nor is a page with half a label.
    labels = spark.createDataFrame([(i, int(i not in (2, 7)), 0) for i in range(12)] + [(2, 1, 0), (14, None, 0), (15, None, 1)],
                                   "doc_id bigint, quality int, toxic int")
    labelled = queries.labelled_urls(pages, labels)
    verdicts = {r.url: r.verdict for r in labelled.collect()}
    assert [verdicts[urls[i]] for i in (0, 2, 7, 14, 15)] == ["allow", "block", "block", None, "block"] and len(verdicts) == 14
    found = url_rules.judge_urls(pages, queries.URL_RULES, labelled).collect()
    assert {r.verdict for r in found if r.host == "b.net"} == {"allow"}
    assert {r.verdict for r in found if r.path.startswith("/es/") and r.host == "example.org"} == {"block"}


def test_query_on_stored_and_odd_tables(spark, small, odd):
    for folder in (small, odd):
        found = queries.judged_urls(spark, folder).collect()
        assert len(found) == spark.read.parquet(f"{folder}/pages.parquet").count()
        assert {r.verdict for r in found} <= {"allow", "block"}
