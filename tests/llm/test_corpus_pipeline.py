import random

import corpus_pipeline
from tests.llm.rows import PROSE, documents, odd_documents


def words(seed, n=60):
    """Made-up prose: common words in random order."""
    common = PROSE.lower().replace(",", "").replace(".", "").split()
    return " ".join(random.Random(seed).choices(common, k=n))


def test_stages_keep_columns_and_do_their_work(spark):
    texts = [PROSE * 1, PROSE + "More.", words(3), words(4) + " jo@mail.example.com", "| # " * 90, "too short", None]
    docs = documents(spark, texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left = {r.doc_id: r for r in docs.collect()}
        if name == "quality":
            assert set(left) == {0, 1, 2, 3}
        if name == "near_duplicates":
            assert set(left) == {0, 2, 3}
        if name == "personal_data":
            assert left[3].text.endswith("[EMAIL]") and left[3].n_chars == len(left[3].text)


def test_stages_take_odd_and_empty_tables(spark):
    for docs in (odd_documents(spark, quality="1"), odd_documents(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, docs, "").collect()
