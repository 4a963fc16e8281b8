"""Approximate jobs stay within their stated error against exact counts."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tickertide.plans import mentions, messages
from tickertide.plans.mentions import _message_tags


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    folder = tables(scale)
    exact = Counter({r.tag: r.n for r in _message_tags(spark, folder).groupBy("tag")
                     .agg(F.count("*").alias("n")).collect()})
    m = sum(exact.values())
    got = {r.tag: r.est_messages for r in mentions.approx_top_hashtags(spark, folder).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * m:
            assert tag in got
        if c < 0.005 * m:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * m


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_tags_per_day_within_five_percent(spark, scale):
    folder = tables(scale)
    tags = _message_tags(spark, folder, dedup=False)
    exact = {r.day: r.n for r in tags.groupBy(F.to_date("broker_time").alias("day"))
             .agg(F.countDistinct("tag").alias("n")).collect()}
    got = {r.day: r.distinct_tags for r in mentions.approx_distinct_hashtags_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] >= 0 and abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_rank_error(spark, scale):
    folder = tables(scale)
    values = defaultdict(list)
    for r in messages.parse_flat_changes(spark, folder).where("id is not null and change is not null").collect():
        values[r.id].append(r.change)
    for r in messages.approx_change_quantiles(spark, folder).collect():
        xs = sorted(values[r.id])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            slack = max(0.01 * n, 1)
            assert lo - slack <= q * n <= hi + 1 + slack
