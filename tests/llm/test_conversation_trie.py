import collections
import hashlib
import random

from tickertide.llm.conversation_trie import TernaryTree, end_digests, prefix_trie, sequences

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(turns, conversations):
    """Every node as (conv_id, depth): (parent's conv_id, members, children, leaves, saved words, digest of ends)."""
    said = collections.defaultdict(list, {c: [] for c in conversations})
    for conv_id, turn, role, text in turns:
        said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = collections.defaultdict(list)
    for conv_id, rows in said.items():
        path = tuple(row[2:] for row in sorted(rows))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, depth == len(path)))
    below = collections.defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    children = collections.Counter(path[:-1] for path in members if path)
    nodes = {}
    for path, inside in members.items():
        ends = ",".join(str(c) for c, end in sorted(inside) if end)
        nodes[min(inside)[0], len(path)] = (
            min(members[path[:-1]])[0] if path else None, len(inside), children[path],
            sum(not children[p] for p in below[path]),
            sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below[path] if p),
            hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return nodes


def check(spark, turns, conversations=(), range_turns=200_000):
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    ends = sequences(spark.createDataFrame(turns, SCHEMA), listed)
    rows = prefix_trie(ends, range_turns).join(end_digests(ends), "node", "left").collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
           for r in rows}
    assert len(got) == len(rows) and got == plain_trie([t for t in turns if t[0] is not None], conversations)


def made_up_turns(n, texts, longest):
    draw = random.Random(n)
    return [(c, t, draw.choice(["user", "user", "assistant"]), " ".join(["w"] * draw.randint(0, 3)) + draw.choice(texts))
            for c in range(n) for t in range(draw.randint(0, longest))]


def test_nodes_equal_plain_prefixes(spark):
    for range_turns in (200_000, 40, 7):  # one range, several, and ranges shorter than a conversation
        check(spark, made_up_turns(120, ["a", "b"], 9), range(121), range_turns)


def test_copies_and_continued_conversations(spark):
    chain = [(c, t, "user", f"turn {t}") for c in range(40) for t in range(c)]
    copies = [(c, t, "user", "same words") for c in range(100, 160) for t in range(3)]
    for range_turns in (200_000, 30):
        check(spark, chain + copies, [0], range_turns)


def test_medians_first_keeps_branches_short():
    tree = TernaryTree()
    tree.insert_sorted([[i] for i in range(1000)])
    depth = {0: 0}
    for at in range(len(tree.number)):
        for links in (tree.lower, tree.higher, tree.next):
            if links[at]:
                depth[links[at]] = depth[at] + 1
    assert max(depth.values()) <= 10


def test_odd_rows(spark):
    long = "word " * 100_000
    turns = [(1, None, None, None), (1, 0, "user", long), (1, 0, "user", long), (2, None, "", ""), (2, 0, "user", long),
             (3, 5, "user", None), (3, 5, "user", None), (None, 0, "user", "x"), (4, 0, "us", "er"), (5, 0, "use", "r")]
    check(spark, turns)
    assert prefix_trie(sequences(spark.createDataFrame([], SCHEMA))).count() == 0
