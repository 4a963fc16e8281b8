"""Judge documents by simple counts and by how far their make-up is from ordinary language.

Two histograms describe a text: the classes of its characters, and how often the common
words of four languages occur in it. Each is compared with the same histogram of whole
languages, as found in the documents, by Jensen-Shannon distance. Prose of any topic stays near its language; text
that is mostly symbols, tables, capitals or code does not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertide.llm.words import words_of

# The most common words of each language, in lower case.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with they be at from this by or not what all were we when",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so dass",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec elle",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha",
}
VOCABULARY = {w.encode(): i for i, w in enumerate(dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))}

SYMBOLS = re.compile(rb"[#*$%&|<>]")
# Byte classes: lower case, capitals, white space, sentence marks, other ASCII, beyond ASCII, and
# last digits, which take no part in the comparison: a phone number does not change the language.
CLASSES = 6
CLASS_OF_BYTE = np.full(256, 4, np.uint8)
CLASS_OF_BYTE[ord("a"):ord("z") + 1] = 0
CLASS_OF_BYTE[ord("A"):ord("Z") + 1] = 1
CLASS_OF_BYTE[ord("0"):ord("9") + 1] = CLASSES
CLASS_OF_BYTE[list(b" \t\n\x0b\f\r")] = 2
CLASS_OF_BYTE[list(b".,;:!?'\"()-")] = 3
CLASS_OF_BYTE[128:] = 5

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# A text speaks for its language if at least this share of its words is among the common ones.
LEAST_COMMON = 0.1
# Languages without a word list: the share of letters that an example needs, and the characters that make a reference.
LEAST_LETTERS = 0.7
LEAST_REFERENCE = 10_000
# Below these lengths a histogram says too little, and the text is given the benefit of the doubt.
LEAST_CHARACTERS = 100
LEAST_WORDS_COMPARED = 50
# Farthest distance from a language for a very long text, and the allowance for shorter ones.
CHARACTERS_APART = (0.05, 2.5)
WORDS_APART = (0.1, 2.8)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Numbers from 0 that are equal where ``values`` are, and how many different ones there are."""
    order = values.argsort()
    ordered = values[order]
    new = np.empty(len(values), bool)
    new[0] = False
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    steps = new.cumsum()
    ranks = np.empty(len(values), np.int64)
    ranks[order] = steps
    return ranks, int(steps[-1]) + 1


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """How many words lie in a run of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    runs = ids[:n]
    for i in range(1, window):
        runs, different = _ranks(runs * len(numbers) + ids[i:i + n])
        if different == n:  # no shorter run repeats, so none of the whole length does
            return 0
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.add.at(covered, np.flatnonzero(again) + window, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, words in repeated runs."""
    words = words_of(text)
    if not words:
        return 0, 0, len(SYMBOLS.findall((text or "").encode("utf-8", "surrogatepass"))), 0, 0
    raw = text.encode("utf-8", "surrogatepass")
    lines = [line for line in raw.split(b"\n") if line.split()] if b"\n" in raw else []
    characters = len(text) - (len(raw) - sum(map(len, words)))
    return (len(words), characters, len(SYMBOLS.findall(raw)), len(lines) - len(set(lines)),
            repeated_words(words))


def character_histogram(text: str | None) -> np.ndarray:
    """Bytes of the text by class."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return np.bincount(CLASS_OF_BYTE[np.frombuffer(raw, np.uint8)], minlength=CLASSES + 1)[:CLASSES]


def word_histogram(text: str | None) -> np.ndarray:
    """Occurrences of each common word, and last of all other words."""
    words = words_of((text or "").lower())
    known = [i for i in map(VOCABULARY.get, words) if i is not None]
    counts = np.bincount(known, minlength=len(VOCABULARY) + 1) if known else np.zeros(len(VOCABULARY) + 1, int)
    counts[-1] = len(words) - len(known)
    return counts


def divergence(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row to ``reference``: 0 for equal shares, 1 for none in common."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)

    def entropy(x: np.ndarray) -> np.ndarray:
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(axis=-1)

    return np.sqrt(np.maximum(0.0, entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2))


def compare(rows: np.ndarray, references: list[np.ndarray], long_enough: np.ndarray,
            farthest: float, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distance to its nearest reference, and whether that is near enough for its size.

    Short texts stray from any reference by chance, by about one over the root of their
    length. Rows that are not ``long_enough`` get distance 0.
    """
    if not references or not len(rows):
        return np.zeros(len(rows)), np.ones(len(rows), bool)
    distance = np.where(long_enough, np.min([divergence(rows, r) for r in references], axis=0), 0.0)
    return distance, distance <= farthest + slack / np.sqrt(np.maximum(rows.sum(axis=1), 1))


def language_references(docs: DataFrame) -> DataFrame:
    """Histograms of each language over the texts that ``docs`` gives it in ``lang``.

    All texts are read; junk, however much there is, must not become the measure. So texts of a
    language in ``COMMON_WORDS`` with hardly any common words are left out, and texts of any
    other language that are not mostly letters.

    One row per language: ``lang``, ``characters`` and ``words``. A language without a word list
    needs ``LEAST_REFERENCE`` characters. Each task adds up its own texts, so one small row per
    task and language is shuffled. Rows without text or language are not part of any reference.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, list[np.ndarray]] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = character_histogram(text), word_histogram(text)
                if lang in COMMON_WORDS:
                    example = own[1][:-1].sum() >= LEAST_COMMON * own[1].sum()
                else:
                    example = own[0][[0, 5]].sum() >= LEAST_LETTERS * own[0].sum()
                if not example:
                    continue
                totals[lang] = [x + y for x, y in zip(totals[lang], own)] if lang in totals else list(own)
        yield pd.DataFrame([(lang, c.tolist(), w.tolist()) for lang, (c, w) in totals.items()],
                           columns=["lang", "characters", "words"])

    def added(name: str, size: int):
        return F.array(*[F.sum(F.col(name)[i]) for i in range(size)]).alias(name)

    return docs.select("lang", "text").where("lang is not null and text is not null") \
        .mapInPandas(sums, "lang string, characters array<long>, words array<long>") \
        .groupBy("lang").agg(added("characters", CLASSES), added("words", len(VOCABULARY) + 1)) \
        .where(F.col("lang").isin(*COMMON_WORDS)
               | (F.aggregate("characters", F.lit(0).cast("long"), lambda a, b: a + b) >= LEAST_REFERENCE))


def judge_quality(docs: DataFrame, references: DataFrame | None = None) -> DataFrame:
    """Add ``quality``: the counts of ``text_counts``, ``base_failed``, both distances and ``kept``.

    A document fails the base rules with under ten words, or with over a fifth of its words
    in repeated runs of five. Others are kept if both histograms lie near a language in
    ``references`` (default: made from ``docs`` themselves): their own by ``lang`` or one of
    ``COMMON_WORDS``, and any where ``lang`` is null or missing. Texts too short for a histogram
    skip that comparison, as do all whose language has no reference. Null and blank texts have
    no words and fail. A column ``quality`` is replaced.
    """
    # One small row for each language.
    known = {r.lang: (np.array(r.characters), np.array(r.words))
             for r in (language_references(docs) if references is None else references).collect()}

    def measures(lang: str | None) -> list[tuple[np.ndarray, np.ndarray]]:
        if lang is not None and lang not in known:
            return []
        return [own for name, own in known.items() if lang is None or name == lang or name in COMMON_WORDS]

    @F.pandas_udf(f"{COUNTS}, base_failed boolean, character_distance double, word_distance double, kept boolean")
    def quality(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])
        n = out["n_words"].to_numpy()
        out["base_failed"] = (n < LEAST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * n)
        characters = np.array([character_histogram(t) for t in texts]).reshape(len(texts), -1)
        words = np.array([word_histogram(t) for t in texts]).reshape(len(texts), -1)
        far, near = np.zeros((2, len(texts))), np.ones((2, len(texts)), bool)
        groups: dict[str | None, list[int]] = {}
        for i, lang in enumerate(langs):
            groups.setdefault(lang if isinstance(lang, str) else None, []).append(i)
        for lang, rows in groups.items():
            usual = measures(lang)
            far[0, rows], near[0, rows] = compare(
                characters[rows], [u[0] for u in usual], characters[rows].sum(axis=1) >= LEAST_CHARACTERS, *CHARACTERS_APART)
            far[1, rows], near[1, rows] = compare(
                words[rows], [u[1] for u in usual], n[rows] >= LEAST_WORDS_COMPARED, *WORDS_APART)
        out["character_distance"], out["word_distance"] = far
        out["kept"] = ~out["base_failed"] & near.all(axis=0)
        return out

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.withColumn("quality", quality("text", lang.cast("string")))
