import random

import pytest

from tests.llm.rows import odd_documents
from tickertide.llm.source_mix import expand_copies, mix_sources, source_targets


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing what is above the caps again and again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    target, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            rest -= target[s]
        free -= full
    return target


def test_targets_equal_repeated_resharing(spark):
    draw = random.Random(3)
    for n in (1, 2, 5, 30):
        sizes = {f"s{i:02}": int(draw.paretovariate(0.6) * 10) * (draw.random() > 0.1) for i in range(n)}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(reshared(sizes))


def test_sources_come_near_their_targets(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 9 as int)) as text",
                                          "case when id % 3 = 0 then 'big' when id % 50 = 1 then null "
                                          "else concat('s', id % 7) end as source", "0 as copies")
    mixed = mix_sources(docs)
    rows = mixed.groupBy("source").agg({"target": "max", "source_size": "max"}).collect()
    taken = {r.source: r.n for r in expand_copies(mixed).groupBy("source").agg({"size": "sum"})
             .withColumnRenamed("sum(size)", "n").collect()}
    assert all(abs(taken[r.source] - r["max(target)"]) < 0.06 * r["max(target)"] for r in rows)
    assert mixed.where("copies > 3 or copies < 0").count() == 0
    assert {tuple(r) for r in mixed.collect()} == {tuple(r) for r in mix_sources(docs.repartition(9)).collect()}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.size == len((r.text or "").encode().split()) for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("text is null")).first().copies == 0
