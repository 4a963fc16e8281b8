import collections
import math
import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_documents
from tickertide.llm.secret_scan import find_secrets, window_entropy

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_search(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_known_formats_equal_a_plain_search(spark):
    draw = random.Random(8)
    parts = ["token", "PassWord", "api_key", "apikey", "secret", "=", ":", " ", '"', "'", "AKIA", "Q7", "deadbeef0",
             "0123456789abcdef", "x", "é", "\U0001F600", "\n", "abc.", "AKIAAKIA12345678"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    for row in find_secrets(documents(spark, texts)).collect():
        assert [(s.kind, s.start, s.end) for s in row.secrets if s.kind != "entropy"] == by_search(row.text)
        assert all(row.text[s.start:s.end] == s.value for s in row.secrets)


def test_window_entropy_equals_counting_each_window(spark):
    draw = random.Random(5)
    values = ["".join(draw.choice("abcdef01") for _ in range(n)) for n in (1, 19, 20, 21, 45, 100_000)] + ["a" * 30]

    def plain(v):
        windows = [collections.Counter(v[i:i + 20]) for i in range(len(v) - 19)]
        return max([-sum(c / 20 * math.log2(c / 20) for c in w.values()) for w in windows], default=0)

    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", window_entropy(F.col("v")).alias("e"))
    assert all(math.isclose(r.e, plain(r.v), abs_tol=1e-9) for r in rows.collect())


def test_random_strings_are_found_and_allowed_ones_are_not(spark):
    # Made-up keys.
    texts = ["key q8Zt2LmX9vRb4KpW7sNd1YhC end", "id 3f2b8c1e-9d4a-4c7b-8e1f-0a5d6c7b8e9f end",
             "sha256-q8Zt2LmX9vRb4KpW7sNd1YhC", "AAAAAAAAAAAAAAAAAAAAAAAAA1a", "internationalisierungen_und_mehr",
             "2024-01-01-2024-12-31-2025"]
    found = {r.doc_id: [s.kind for s in r.secrets] for r in find_secrets(documents(spark, texts)).collect()}
    assert found == {0: ["entropy"], 1: [], 2: [], 3: [], 4: [], 5: []}


def test_odd_rows(spark):
    docs = odd_documents(spark, secrets="1")
    rows = find_secrets(docs).collect()
    assert len(rows) == docs.count() and all(r.secrets == [] for r in rows)
    assert find_secrets(docs.limit(0)).count() == 0
