import random

from pyspark.sql import functions as F

from tests.llm.rows import PROSE, documents, odd_documents
from tickertide.llm.phrase_fingerprint import add_fingerprint, likeness, phrase_hashes


def plain_phrases(data):
    """Each phrase is the shortest stretch that is not a phrase yet."""
    found, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in found:
            found.add(data[start:end])
            start = end
    return found


def random_texts(n):
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeé ", k=draw.randint(1, 9))) for _ in range(300)]
    return [" ".join(draw.choices(words, k=draw.randint(0, 400))) for _ in range(n)]


def test_hashes_stand_for_the_phrases():
    hash_of = {}
    for text in [*random_texts(200), "a" * 5000, "ab" * 3000, "\x00" * 50]:
        data = text.encode()
        want, got = plain_phrases(data), phrase_hashes(data).tolist()
        assert len(set(got)) == len(got) == len(want)
        # Phrases come in the order in which they are found: first seen is first hashed.
        start, order, seen = 0, [], set()
        for end in range(1, len(data) + 1):
            if data[start:end] not in seen:
                seen.add(data[start:end])
                order.append(data[start:end])
                start = end
        assert all(hash_of.setdefault(phrase, value) == value for phrase, value in zip(order, got))
    assert len(set(hash_of.values())) == len(hash_of)


def test_likeness_estimates_shared_phrases(spark):
    texts = random_texts(60)
    halves = [a[:len(a) // 2] + b[len(b) // 2:] for a, b in zip(texts, texts[1:] + texts[:1])]
    docs = spark.createDataFrame([(a, b) for a, b in zip(texts, halves)], "one string, other string")
    rows = add_fingerprint(add_fingerprint(docs, "one", "f"), "other", "g") \
        .withColumn("near", likeness(F.col("f"), F.col("g"))).collect()
    misses = []
    for row in rows:
        a, b = plain_phrases(row.one.encode()), plain_phrases(row.other.encode())
        misses.append(row.near - (len(a & b) / len(a | b) if a | b else 1.0))
    assert max(map(abs, misses)) < 0.2 and abs(sum(misses) / len(misses)) < 0.02


def test_odd_rows(spark):
    docs = odd_documents(spark, fingerprint="'mine'")
    rows = add_fingerprint(docs).withColumn("same", likeness(F.col("fingerprint"), F.col("fingerprint"))).collect()
    assert len(rows) == docs.count() and all(r.same == 1.0 and len(r.fingerprint) == 512 for r in rows)
    by_text = {}
    assert all(by_text.setdefault(r.text or "", r.fingerprint) == r.fingerprint for r in rows)
    assert by_text[PROSE] != by_text[""] == "0" * 512
    assert add_fingerprint(docs.limit(0)).count() == 0
    other = documents(spark, ["x"]).select(likeness(F.lit(None).cast("string"), F.lit("0" * 512)).alias("n"))
    assert other.first().n is None
