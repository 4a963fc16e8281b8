import random

import pytest

from tests.llm.rows import documents, odd_documents
from tickertide.llm import near_duplicates as search
from tickertide.llm.components import components


def groups_by_comparing_all(texts, width):
    """Set sizes and smallest reachable ids by comparing every pair."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                new, old = sorted((group[i], group[j]))
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def invented_texts(seed, families, copies):
    """Families of texts that drift apart edit by edit, so groups are chains as well as clusters."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiournt") for _ in range(3))
    texts = []
    for _ in range(families):
        words = [word() for _ in range(draw.choice([1, 2, 5, 30, 120]))]
        for _ in range(copies):
            texts.append(" ".join(words).capitalize())
            words[draw.randrange(len(words))] = word()
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_comparing_all_pairs(spark, width):
    texts = invented_texts(width, 40, 8)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in
            search.near_duplicates(documents(spark, texts), width).collect()}
    assert [rows[i] for i in range(len(texts))] == groups_by_comparing_all(texts, width)


def test_large_groups_split_over_tasks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(search, "MOST_TEXTS", 30)
    monkeypatch.setattr(search, "MOST_SHINGLES", 2000)
    texts = invented_texts(7, 4, 90)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in
            search.near_duplicates(documents(spark, texts), 2).collect()}
    assert [rows[i] for i in range(len(texts))] == groups_by_comparing_all(texts, 2)


def test_texts_near_the_threshold_join_a_large_group(spark):
    draw = random.Random(3)
    base = [str(draw.random()) for _ in range(300)]

    def edited(places):
        return " ".join(str(draw.random()) if i in places else w for i, w in enumerate(base))

    near = [edited({draw.randrange(300)}) for _ in range(400)]
    edge = [edited({*range(at, at + 22)}) for at in (draw.randrange(5, 270) for _ in range(400))]
    texts = [" ".join(base), *near, *edge]  # each of the last is 0.80 to 0.85 like the group, and less like the others
    apart = [r.doc_id for r in search.near_duplicates(documents(spark, texts)).collect() if r.component_id != 0]
    assert apart == []


def test_odd_rows(spark):
    docs = odd_documents(spark, component_id="1")
    rows = search.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert [group[i] for i in (0, 1, 2, 3)] == [0, 1, 2, 3]  # without words, or alone
    assert group[6] == group[5] == group[4] == group[9]  # repeated prose has few different shingles
    assert search.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_random_graphs(spark):
    draw = random.Random(2)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == group and len(rows) == len(group)
