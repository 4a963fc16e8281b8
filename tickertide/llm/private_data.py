"""Find and mask personal data by expanding from anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, address
schemes and words that announce an account. A small parser per kind then expands from
its anchors to exact boundaries and checks the result. Text without anchors is passed
over at the automaton's speed, and every parser reads a stretch once, so the time grows
with the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")

# Words that announce an account or document number.
ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn", "social security", "tax id", "member id", "customer id")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER = re.compile(r"[0-9]++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@:\"'<>]++:[^\s/?#@\"'<>]++@[A-Za-z0-9.-]+")
# What may stand between such a word and the number.
LEAD = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|id))?[ ]{0,3}(?:[:#=]|is\b|was\b)?[ ]{0,3}", re.IGNORECASE)
ACCOUNT = re.compile(r"[A-Za-z]{0,4}[0-9](?:[ -]?[A-Za-z]{0,4}[0-9]){4,33}(?![A-Za-z0-9])")
# International account numbers: country, check digits, and up to 30 letters and digits in any groups.
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}")


def find_anchors():
    """The automaton of all anchors; each hit gives (what it announces, its length)."""
    import ahocorasick

    words = ahocorasick.Automaton()
    for sign in "@+0123456789":
        words.add_word(sign, (sign if sign in "@+" else "digit", 1))
    words.add_word("://", ("scheme", 3))
    for cue in ACCOUNT_CUES:
        for form in {cue, cue.upper(), cue.capitalize(), cue.title()}:
            words.add_word(form, ("account", len(form)))
    words.make_automaton()
    return words


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as in payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(value: str) -> str:
    return "".join(NUMBER.findall(value))


def iban_end(text: str, at: int) -> int | None:
    """Where the international account number that starts at ``at`` ends, by its check digits, or None.

    Capitals behind the number look like more of it, so shorter stretches are tried as well.
    """
    match = IBAN.match(text, at)
    end = match.end() if match else at
    while end - at >= 15:
        signs = [c for c in text[at:end] if c not in " -"]
        if not text[end:end + 1].isalnum() and text[end - 1] not in " -" and len(signs) >= 15 \
                and int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1:
            return end
        end -= 1
    return None


def private_spans(text: str | None, anchors) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by start and then by ``KINDS``.

    ``anchors`` comes from ``find_anchors`` and serves any number of texts.

    A stretch that has a kind's form but fails its check (a number part above 255, a wrong
    check digit, too few digits) is passed over whole, as a left-to-right search would.
    """
    if not text:
        return []
    found = []
    past = dict.fromkeys(KINDS, 0)  # each kind goes on behind its last match

    def take(kind: str, match: re.Match | None, good) -> None:
        if match:
            past[kind] = match.end()
            if good(match[0]):
                found.append((kind, *match.span()))

    for last, (anchor, length) in anchors.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= past["ip"]:
                match = IP.match(text, at)
                take("ip", match, lambda v: all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in v.split("."))))
                if not match:
                    past["ip"] = NUMBER.match(text, at).end()
            if at >= past["card"]:
                take("card", CARD.match(text, at),
                     lambda v: 12 <= len(d := _digits(v)) <= 19 and passes_luhn(d))
        elif anchor == "@":
            start = at
            while start > past["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                take("email", EMAIL.match(text, start), lambda v: True)
        elif anchor == "+":
            if at >= past["phone"]:
                take("phone", PHONE.match(text, at), lambda v: 9 <= len(_digits(v)) <= 15)
        elif anchor == "scheme":
            take("login", LOGIN.match(text, at), lambda v: True)
        elif at >= past["account"] and not (at and text[at - 1].isalnum()):
            start = LEAD.match(text, at + length).end()
            if end := iban_end(text, start):
                found.append(("account", start, end))
                past["account"] = end
            else:
                take("account", ACCOUNT.match(text, start), lambda v: len(_digits(v)) >= 5)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_spans(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``private_data``: an array of (kind, start, end) over the whole text.

    Places count code points, with exclusive ends. Null and empty texts have none.
    A column ``private_data`` is replaced.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = find_anchors()
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in private_spans(t, anchors)])

    return docs.withColumn("private_data", spans(text))


def mask_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace all personal data in ``text`` by its kind, such as [EMAIL]; null texts stay null."""
    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        anchors = find_anchors()
        for texts in batches:
            yield texts.map(lambda t: mask_spans(t, private_spans(t, anchors)))

    return docs.withColumn(text, masked(text))
