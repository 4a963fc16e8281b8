import random
from datetime import datetime

from tickertide.llm.url_lists import filter_captures

ENTRY = "domain string, listed boolean, category string, since timestamp"


def day(n):
    return datetime(2026, 1, n)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    # Made-up domains.
    entries = spark.createDataFrame([
        ("Bad.example.", True, "spam", day(5)), ("bad.example", False, None, day(10)),
        ("bad.example", True, "fraud", day(20)), ("bad.example", False, None, day(20)),
        ("deep.ok.example", True, "adult", day(1)), ("ok.example", True, "news", day(3)),
        ("[2001:db8::1]", True, "mail", day(2)), (None, True, "spam", day(1)), ("x.example", True, "spam", None), ("never.example", None, "spam", day(1)),
    ], ENTRY)
    asked = [
        ("http://bad.example/a", day(4), None), ("https://u:p@WWW.bad.example:80/a", day(5), "spam"),
        ("http://bad.example?q", day(9), "spam"), ("http://bad.example", day(10), None),
        ("http://bad.example./", day(25), "fraud"), ("http://notbad.example/", day(6), None),
        ("http://a.deep.ok.example/", day(4), "adult"), ("http://ok.example/", day(4), "news"),
        ("http://never.example/", day(4), None), ("http://x.example/", day(4), None),
        (None, day(4), None), ("not a url", day(4), None), ("http://bad.example/", None, None),
        ("http://bad.example/twice", day(6), "spam"), ("http://bad.example/twice", day(6), "spam"),
        ("http://[2001:DB8::1]:80/a", day(6), "mail"), ("http://[2001:db8::2]/", day(6), None),
    ]
    captures = spark.createDataFrame([(i, *a[:2], "mine") for i, a in enumerate(asked)],
                                     "page_id long, url string, fetched_at timestamp, category string")
    rows = {r.page_id: r for r in filter_captures(captures, entries).collect()}
    assert [rows[i].category for i in range(len(asked))] == [a[2] for a in asked]
    assert all(r.blocked == (r.category is not None) for r in rows.values())
    assert filter_captures(captures, entries.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), entries).count() == 0


def test_every_capture_equals_reading_the_list_in_order(spark):
    draw = random.Random(2)
    names = ["a.x", "b.a.x", "x", "c.x", "y", "a.y", "::1"]
    entries = [(draw.choice(names), draw.random() < 0.6, draw.choice("pqr"), day(draw.randint(1, 28))) for _ in range(60)]
    hosts = [draw.choice(["", "www.", "b."]) + draw.choice(names[:-1]) for _ in range(400)] + ["[::1]"] * 20
    captures = [(i, f"http://{h}/", day(draw.randint(1, 28))) for i, h in enumerate(hosts)]

    def state(domain, at):
        """The domain's newest entry by then: listing wins over removal, then the first category."""
        known = [e for e in entries if e[0] == domain and e[3] <= at]
        newest = [e for e in known if e[3] == max(k[3] for k in known)]
        return min((e[2] for e in newest if e[1]), default=None)

    rows = {r.page_id: r for r in filter_captures(spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp"),
                                                  spark.createDataFrame(entries, ENTRY)).collect()}
    for i, url, at in captures:
        labels = hosts[i].strip("[]").split(".")
        above = [".".join(labels[n:]) for n in range(len(labels))]
        want = next(((d, c) for d in above if (c := state(d, at))), (None, None))
        assert (rows[i].domain, rows[i].category) == want
