import hashlib

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents
from tickertide.llm.manifest import add_proofs, proof_digest, record_digest, root_of

FIELDS = ("doc_id", "source", "text")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in FIELDS)))


def tree(nodes):
    """The top hash and, for each node, the hashes beside its way to it."""
    ways, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for leaf, at in enumerate(ways):
            first = at - at % 3
            beside[leaf] += [n for i, n in enumerate(nodes[first:first + 3], first) if i != at]
            ways[leaf] = at // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def check(docs, height):
    rows = docs.withColumn("leaf", record_digest(*map(F.col, FIELDS))).drop("text")
    got = add_proofs(rows, "doc_id", "source", "leaf", height) \
        .withColumn("folded", root_of(F.col("leaf"), F.col("proof"))) \
        .withColumn("digest", proof_digest(F.col("proof"))).collect()
    sources = {}
    for row in docs.collect():
        sources.setdefault((row.source or "").encode() if row.source is not None else None, []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, s or b""))
    leaves = {s: sorted(((r.doc_id is not None, r.doc_id or 0, leaf_of(r)) for r in sources[s])) for s in order}
    tops = {s: tree([leaf for *_, leaf in leaves[s]]) for s in order}
    root, last = tree([tops[s][0] for s in order])
    want = [(leaf, tops[s][0], root, root, sha("".join(beside + last[i])))
            for i, s in enumerate(order) for (*_, leaf), beside in zip(leaves[s], tops[s][1])]
    assert sorted((r.leaf, r.subroot, r.root, r.folded, r.digest) for r in got) == sorted(want)


def test_proofs_equal_a_plain_tree(spark):
    for n in (1, 4, 10, 82):  # with one group, and blocks of 3 leaves: up to four rounds
        check(documents(spark, [f"text {i}" for i in range(n)], source="'s'"), 1)
    for height in (2, 7):
        check(documents(spark, [f"text {i}" for i in range(150)], source="substr(text, 6, 1 + doc_id % 2)"), height)


def test_a_changed_record_leads_elsewhere(spark):
    docs = documents(spark, [f"text {i}" for i in range(20)])
    rows = docs.select("doc_id", "source", record_digest(F.col("text")).alias("leaf"),
                       record_digest(F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))).alias("seen"))
    proved = add_proofs(rows, "doc_id", "source", "leaf", 1).where(root_of(F.col("seen"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in proved.collect()] == [7]


def test_odd_rows(spark):
    docs = odd_documents(spark, source="case when doc_id % 4 = 0 then null when doc_id = 5 then '' else 'é' end")
    check(docs, 1)
    check(odd_documents(spark, proof="1", root="2", tree="3"), 2)
    rows = docs.select("doc_id", "source", F.lit("x").alias("leaf"))
    assert add_proofs(rows.limit(0), "doc_id", "source", "leaf").count() == 0
