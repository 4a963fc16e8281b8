import collections
import os

import numpy as np
from tokenizers import Tokenizer

from tests.conftest import tables
from tests.llm.rows import documents, odd_documents
from tickertide.llm.packing import cut, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def check(docs, capacity=2048):
    """Every document comes back from its pieces, as another library tokenizes it; sequences have no gaps."""
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    pieces = pack_documents(docs, FOLDER, capacity).collect()
    whole, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert len(ids) == p.length > 0
        whole[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for row in docs.collect():
        parts = sorted(whole[row.doc_id])
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert [i for part in parts for i in part[1]] == ids and parts[0][2] == len(ids)
        assert [part[0] for part in parts] == np.cumsum([0, *[len(part[1]) for part in parts]])[:-1].tolist()
    for row in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(row)]])
        assert [offset for offset, _ in sorted(row)] == ends[:-1].tolist() and ends[-1] <= capacity
    return 1 - sum(p.length for p in pieces) / (capacity * len(sequences))


def test_documents_come_back_and_padding_is_little(spark):
    docs = spark.read.parquet(os.path.join(tables("sf0.01"), "documents.parquet"))
    assert check(docs) < 0.02
    assert check(docs.where("doc_id < 40"), 128) < 0.05


def test_added_tokens_keep_their_id(spark):
    # Made-up texts with the vocabulary's own end mark in them.
    check(documents(spark, ["a <|endoftext|> b", "<|endoftext|>", "x  <|endoftext|><|endoftext|>\n\n y", "<|endoftext| >"]))


def test_very_long_runs_keep_their_ids(spark):
    check(documents(spark, [" " * 1_000_000, "\n" * 1_000_000 + "end", " x" * 500_000]))


def test_cut_covers_every_length():
    for length in range(1, 5000):
        assert sum(cut(length)) == length and min(cut(length)) > 0


def test_odd_rows(spark):
    docs = odd_documents(spark, tokens="1").where("doc_id is not null").dropDuplicates()
    check(docs)
    assert pack_documents(docs.limit(0), FOLDER).count() == 0
    assert pack_documents(odd_documents(spark), FOLDER).where("doc_id is null").count() > 0
