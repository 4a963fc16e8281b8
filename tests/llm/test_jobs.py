"""The jobs' counts, digests and checksums, recomputed in plain Python from each operator's own results."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import tables
from tests.llm.test_private_data import by_search as private_by_search
from tests.llm.test_secret_scan import by_search as secrets_by_search
from tickertide.llm import jobs

SCALES = ["sf0.001", "odd"]


def documents(spark, scale):
    return {r.doc_id: r for r in spark.read.parquet(os.path.join(tables(scale), "documents.parquet")).collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job, search, kinds", [
    (jobs.private_data_report, private_by_search, ("email", "ip", "card", "phone")),
    (jobs.secret_report, secrets_by_search, ("assign", "access", "hex"))])
def test_span_reports(spark, scale, job, search, kinds):
    docs = documents(spark, scale)
    rows = job(spark, tables(scale)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for row in rows:
        spans = search(docs[row.doc_id].text or "")
        joined = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in kinds] == [sum(s[0] == k for s in spans) for k in kinds]
        assert [s for s in row.spans.split(",") if s.split(":")[0] in kinds] == [s for s in joined.split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
def test_document_shards(spark, scale):
    docs = documents(spark, scale)
    rows = jobs.document_shards(spark, tables(scale)).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    slots = collections.defaultdict(list)
    for row in rows:
        raw = (docs[row.doc_id].text or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "rows", None)
        slots[row.shard].append(row.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


@pytest.mark.parametrize("scale", SCALES)
def test_source_mix_plan(spark, scale):
    docs = documents(spark, scale)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for row in jobs.source_mix_plan(spark, tables(scale)).collect():
        source = docs[row.doc_id].source
        assert row.size == len(words(docs[row.doc_id].text)) and 0 <= row.taken <= 3 * row.size
        sizes[source] += row.size
        taken[source] += row.taken
        assert targets.setdefault(source, (row.source_size, row.target)) == (row.source_size, row.target)
    # Targets by resharing what is above three times a source's size until none is.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in capped) for s in order if s not in capped}
        over = {s: 3.0 * sizes[s] for s in share if share[s] > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    want = capped | share
    for source in order:
        assert targets[source] == (sizes[source], pytest.approx(want[source]))
    assert sum(abs(taken[s] - want[s]) for s in order) < 0.1 * sum(want.values())


@pytest.mark.parametrize("scale", SCALES)
def test_packed_documents(spark, scale):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
           for d, r in documents(spark, scale).items()}
    seen = collections.Counter()
    for row in jobs.packed_documents(spark, tables(scale)).collect():
        own = ids[row.doc_id]
        assert row.doc_tokens == len(own) and row.offset + row.length <= 2048
        assert row.ids_crc32 == zlib.crc32(own[row.start:row.start + row.length].tobytes())
        seen[row.doc_id] += row.length
    assert seen == {d: len(own) for d, own in ids.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicate_documents(spark, scale):
    sets = {}
    for doc_id, row in documents(spark, scale).items():
        said = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(row.text)]
        sets[doc_id] = {tuple(said[i:i + 2]) for i in range(max(1, len(said) - 1))} if said else set()
    group = {d: d for d in sets}
    ids = sorted(d for d in sets if sets[d])
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if 100 * (both := len(sets[a] & sets[b])) >= 80 * (len(sets[a]) + len(sets[b]) - both)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    rows = jobs.near_duplicate_documents(spark, tables(scale)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == \
        {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_page_texts_and_quality(spark, scale):
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(tables(scale), "pages.parquet")).collect()}
    rows = jobs.page_texts(spark, tables(scale)).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    assert all(r.url == pages[r.page_id].url and r.n_chars == len(r.text) for r in rows)
    docs = documents(spark, scale)
    for row in jobs.quality_report(spark, tables(scale)).collect():
        said = words(docs[row.doc_id].text)
        runs = collections.Counter(tuple(said[i:i + 5]) for i in range(len(said) - 4))
        repeated = {i + k for i in range(len(said) - 4) if runs[tuple(said[i:i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(said), sum(map(len, said)), len(repeated))
        assert row.base_failed == (len(said) < 10 or 100 * len(repeated) > 20 * len(said)) and not (row.base_failed and row.kept)
