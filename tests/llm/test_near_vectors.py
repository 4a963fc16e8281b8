import numpy as np

from tickertide.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, label int, embedding array<float>, n_links int"


def test_links_equal_comparing_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((40, 16))
    vectors = (centres[draw.integers(0, 40, 400)] + 0.25 * draw.standard_normal((400, 16))).astype(np.float32)
    labels = draw.integers(0, 3, 400)
    frame = spark.createDataFrame([(i, int(k), v.tolist(), 9) for i, (k, v) in enumerate(zip(labels, vectors))], SCHEMA)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(400)
    for _ in range(400):
        group = np.where(near, group, 999).min(axis=1)
    for block in (2048, 40):
        rows = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame, block=block).collect()}
        assert [rows[i] for i in range(400)] == [(near[i].sum() - 1, group[i], group[i] == i) for i in range(400)]


def test_copies_in_many_blocks(spark):
    for copies, block in ((3, 1), (60, 7), (4000, 2048)):
        frame = spark.range(copies).selectExpr("id as vec_id", "1 as label", "array(1.0f, 2.0f) as embedding")
        found = near_vectors(frame, block=block).groupBy("n_links", "component_id").count().collect()
        assert [tuple(r) for r in found] == [(copies - 1, 0, copies)]


def test_odd_rows(spark):
    one = [1.0, 2.0]
    frame = spark.createDataFrame([
        (0, 1, one, 0), (1, 1, [2.0, 4.0], 0), (2, 1, None, 0), (3, 1, [0.0, 0.0], 0), (4, 1, [1.0, None], 0),
        (5, 1, [float("nan"), 1.0], 0), (6, None, one, 0), (7, None, one, 0), (8, 2, one, 0), (9, 1, [1.0, 2.0, 0.0], 0),
        (10, 1, [], 0), (11, 1, [float("inf"), 1.0], 0), (12, 1, [1e38, 2e38], 0)], SCHEMA)
    rows = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert rows == {i: (2, 0) if i in (0, 1, 12) else (0, i) for i in range(13)}
    assert near_vectors(frame.limit(0)).count() == 0
