import random
import re

from tests.llm.rows import documents, odd_documents
from tickertide.llm.private_data import find_anchors, find_private_data, mask_private_data, private_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        v = int(c) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def by_search(text):
    """The same spans by plain regular expressions."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "ip" and any(int(p) > 255 for p in m[0].split("."))
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits))
                    or kind == "phone" and not 9 <= len(digits) <= 15):
                continue
            found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_spans_equal_a_plain_search_on_random_text():
    draw, anchors = random.Random(4), find_anchors()
    for _ in range(20_000):
        text = "".join(draw.choice("0123456789012 4111..--@@+()ab.é") for _ in range(draw.randint(0, 50)))
        assert [s for s in private_spans(text, anchors) if s[0] in PATTERNS] == by_search(text)


def test_long_numbers_and_logins():
    # Made-up addresses, numbers and logins.
    anchors = find_anchors()
    zeros = "0" * 5000
    assert private_spans(f"{zeros}1.2.3.4", anchors) == [("ip", 0, 5007)]
    assert private_spans(f"{zeros}999.2.3.4 1.2.3.{'9' * 5000}", anchors) == []
    login = f"http://{'u' * 500}:{'p' * 3000}@files.example.com/"
    assert [s[0] for s in private_spans(login, anchors)] == ["login", "email"]
    private_spans("://" * 300_000 + "a:" * 300_000, anchors)


def test_international_account_numbers():
    # Published examples of account numbers.
    anchors = find_anchors()
    for text, number in [("IBAN: GB82 WEST 1234 5698 7654 32 and", "GB82 WEST 1234 5698 7654 32"),
                         ("IBAN is DE89370400440532013000.", "DE89370400440532013000"),
                         ("iban NL91 ABNA 0417 1643 00 OR CASH", "NL91 ABNA 0417 1643 00")]:
        assert [text[s:e] for kind, s, e in private_spans(text, anchors) if kind == "account"] == [number]


def test_added_kinds_and_masking(spark):
    # Made-up addresses, numbers and logins.
    texts = ["Mail jo.doe@mail.example.com or +1 (555) 555-0100.",
             "IBAN DE89 3704 0044 0532 0130 00, account no. 12345678; accounts of 2024 and the account",
             "see ftp://jo:hush@files.example.com/x and http://example.com/a:b",
             "Nothing here: 3.5 m, 12 of 30, room 101."]
    rows = {r.doc_id: r for r in mask_private_data(find_private_data(documents(spark, texts))).collect()}
    kinds = [[s.kind for s in rows[i].private_data] for i in range(4)]
    assert kinds == [["email", "phone"], ["account", "account"], ["login", "email"], []]
    assert rows[0].text == "Mail [EMAIL] or [PHONE]."
    assert rows[3].text == texts[3]
    assert "hush" not in rows[2].text


def test_odd_rows(spark):
    docs = odd_documents(spark, private_data="'mine'")
    rows = find_private_data(docs).collect()
    assert len(rows) == docs.count() and all(r.private_data == [] for r in rows)
    assert find_private_data(docs.limit(0)).count() == 0
    assert {r.text for r in mask_private_data(docs).collect()} == {r.text for r in docs.collect()}
