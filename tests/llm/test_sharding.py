import numpy as np

from tests.llm.rows import odd_documents
from tickertide.llm.sharding import permute, shuffle_into_shards


def test_permutation_is_one_to_one_and_reversible():
    for n in (1, 2, 3, 7, 64, 1000, 4097, 100_000):
        places = permute(np.arange(n), n, seed=3)
        assert np.array_equal(np.sort(places), np.arange(n))
        assert np.array_equal(permute(places, n, seed=3, inverse=True), np.arange(n))
    assert not np.array_equal(permute(np.arange(1000), 1000, 1), permute(np.arange(1000), 1000, 2))


def test_shards_are_even_gapless_and_independent_of_layout(spark):
    rows = spark.range(1003).selectExpr("id * 7 as doc_id", "id % 5 as size", "1 as shard")
    once = {tuple(r) for r in shuffle_into_shards(rows, "doc_id", 8, 5).collect()}
    again = {tuple(r) for r in shuffle_into_shards(rows.repartition(7, "size"), "doc_id", 8, 5).collect()}
    assert once == again and len(once) == 1003
    places = shuffle_into_shards(rows, "doc_id", 8, 5).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in places if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (125, 126)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = shuffle_into_shards(docs, "doc_id", 3).collect()
    assert len({(r.shard, r.slot) for r in rows}) == docs.count()
    assert shuffle_into_shards(docs.limit(0), "doc_id", 3).count() == 0
