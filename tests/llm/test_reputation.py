"""Url verdicts."""

from tidemark.llm.reputation import Rule, host_scores, judge_urls

RULES = (Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/de/"))


def test_rules_and_parts(spark):
    urls = [
        None, "", "no scheme", "http://A.org/x/1?q#f", "http://b.A.org/x/", "http://ba.org/x/", "http://a.org", "http://É.com/de/#x", "x://com/de/://y", "http://u@h:80?q=/de/", "//a.org/",
    ]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id int, url string, Verdict string, rule int")
    none = spark.createDataFrame([], "url string, bad boolean")
    rows = judge_urls(pages, none, RULES).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/x/1", "a.org/x/", "block"), ("b.a.org", "/x/", "a.org/x/", "block"),
        ("ba.org", "/x/", "org/", "allow"), ("a.org", "", None, "allow"), ("É.com", "/de/", "com/de/", "block"), ("com", "/de/://y", "com/de/", "block"), ("u@h:80", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_hosts_borrow_strength(spark):
    pages = [(f"http://good{i}.fine.com/", False) for i in range(20) for _ in range(30)] + [(f"http://bad{i}.spam.net/", True) for i in range(20) for _ in range(30)]
    pages += [("http://new.fine.com/", True), ("http://new.spam.net/", True), (None, True), ("http://good1.fine.com/", None)]
    outcomes = spark.createDataFrame(pages, "url string, bad boolean")
    scores = {r.host: r for r in host_scores(outcomes).collect()}
    assert len(scores) == 42 and all(0 <= r.at_least <= r["mean"] <= 1 for r in scores.values())
    assert scores["new.spam.net"]["mean"] > 0.8 > scores["new.fine.com"]["mean"]  # one bad page each, among different neighbours
    verdicts = {r.url: r.verdict for r in judge_urls(outcomes.select("url"), outcomes).collect()}
    assert verdicts["http://bad3.spam.net/"] == "block" and verdicts["http://good3.fine.com/"] == "allow"


def test_unlabelled_hosts_take_after_their_domain(spark):
    # Made up for the test: one domain with bad pages only, one with good ones only.
    labelled = [(f"http://h{i}.spam.net/{j}", True) for i in range(10) for j in range(20)] + [(f"http://h{i}.fine.com/{j}", False) for i in range(10) for j in range(20)]
    outcomes = spark.createDataFrame([*labelled, ("http://10.0.0.1/", True)], "url string, bad boolean")
    urls = ["http://new.spam.net/", "http://u@new.spam.net.:80/", "http://new.fine.com/", "http://other.net/", "http://x.info/", "http://99.9.0.1/", "http:///x", None]
    pages = spark.createDataFrame([(u, "a", "b") for u in urls], "url string, domain string, suffix string")
    rows = {r.url: r for r in judge_urls(pages, outcomes).collect()}
    assert len(rows) == len(urls)
    assert rows[urls[0]].verdict == rows[urls[1]].verdict == "block" and rows[urls[2]].verdict == "allow"
    host = {r.host: r for r in host_scores(outcomes).collect()}["h1.spam.net"]
    assert host.at_least > rows[urls[0]].bad_share_at_least > rows["http://other.net/"].bad_share_at_least  # the further off, the less certain
    assert rows["http://x.info/"].bad_share == rows["http://99.9.0.1/"].bad_share  # both by all pages
    assert rows["http://x.info/"].verdict == "allow"
    assert rows["http:///x"].bad_share is None and rows[None].verdict == "allow"


def test_one_page_a_host(spark):
    outcomes = spark.createDataFrame([("http://a.com/", True), ("http://b.org/", False)], "url string, bad boolean")
    assert {r.host: r.n for r in host_scores(outcomes).collect()} == {"a.com": 1, "b.org": 1}
