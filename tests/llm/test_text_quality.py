import collections
import os
import random
import re

from tests.conftest import tables
from tests.llm.rows import PROSE, documents, odd_documents
from tickertide.llm.text_quality import judge_quality, language_references, text_counts


def counted(text):
    """The counts by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_equal_their_definitions():
    draw = random.Random(1)
    for _ in range(3000):
        text = "".join(draw.choice(["a", "b", "é", " ", " ", "\n", "\t", "#", " ", "\x1c"])
                       for _ in range(draw.randint(0, 80)))
        assert text_counts(text) == counted(text)


def test_clean_labelled_documents_stay_and_most_junk_goes(spark):
    docs = spark.read.parquet(os.path.join(tables("sf0.01"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(tables("sf0.01"), "labels.parquet"))
    rows = judge_quality(docs).selectExpr("doc_id", "quality.base_failed", "quality.kept").join(labels, "doc_id") \
        .where("not base_failed").collect()
    clean, junk = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(clean) >= 0.99 * len(clean)
    assert sum(junk) <= 0.3 * len(junk)


def test_odd_rows(spark):
    docs = odd_documents(spark, quality="1")
    rows = judge_quality(docs).collect()
    assert len(rows) == docs.count()
    assert [r.quality.kept for r in rows if not (r.text or "").strip()] == [False] * 3
    assert all(r.quality.kept for r in rows if r.text == PROSE)
    assert judge_quality(docs.limit(0)).count() == 0


def test_without_references_only_the_base_rules_hold(spark):
    docs = documents(spark, [PROSE, "| # " * 3 + " ".join(map(str, range(60)))], lang="'xx'")
    assert language_references(docs).count() == 0
    assert [r.quality.kept for r in judge_quality(docs).collect()] == [True, True]


def test_clean_texts_of_any_language_stay(spark):
    # Made-up prose of random words in other scripts, and junk under the same language.
    draw = random.Random(5)

    def prose(letters):
        return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(120)) + "."

    junk = " ".join(f"|{draw.randrange(10**6)}|#A=" for _ in range(120))
    greek, russian = "αβγδεζηθικλμνοπρστυω", "абвгдежзиклмнопрстуя"
    rows = [(prose(russian), "ru", True) for _ in range(30)] + [(junk, "ru", False), (junk, None, False), (prose(russian), None, True)]
    rows += [(prose(greek), "el", True), (PROSE, "en", True), (junk, "en", False)]
    docs = spark.createDataFrame(rows, "text string, lang string, good boolean")
    assert {r.lang for r in language_references(docs).collect()} == {"ru", "en"}  # one Greek text is no measure
    assert judge_quality(docs).where("quality.kept != good").count() == 0
