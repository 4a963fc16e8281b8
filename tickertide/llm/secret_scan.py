"""Find secrets: known key formats, assignments, and strings too random to be words.

All of it is built-in SQL functions: no Python runs in the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_KEY = r"[0-9a-f]{32,}"
# Strings that may be secrets: long, unbroken, with a digit and a letter.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
# Character classes from narrow to wide, with the bits per character above which a
# window of twenty characters counts as random. Twenty random characters reach about
# 3.3 bits in 16 symbols, 3.7 in 36 and 3.9 in 62 or more.
CLASSES = (("[0-9a-fA-F]+", 2.9), ("[0-9A-Z]+|[0-9a-z]+", 3.5), (".+", 3.7))

# Random-looking strings that are public by purpose: UUIDs, digests named as such in
# front of the value, image data, and published example keys.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^(sha1|sha256|sha384|sha512|md5)[-=]",
    r"^(iVBORw0KGgo|R0lGOD|/9j/)",
    r"EXAMPLE",
)

SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def pattern_spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` as spans in code points, end exclusive.

    SQL functions return matched strings but not their places. The pieces between the
    matches give them: a match starts after all earlier pieces and matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    empty = F.lit(None).cast(SPAN)
    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast(SPAN)).alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + F.length(item["piece"])
        end = begin + F.length(item["match"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                        item["match"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    items = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("piece"),
                         found.alias("match"))
    return F.when(F.size(found) > 0, F.aggregate(items, start, step, lambda s: s["spans"])) \
        .otherwise(F.array().cast(SPAN))


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(0.0)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    Counts per ASCII symbol follow the window: each step adds the character that enters
    and takes away the one that leaves, and the sum of c * log2(c) changes by those two
    terms only. Entropy is log2(window) less that sum over ``window``. Values shorter
    than the window have none (0).
    """
    state = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float("inf")).alias("least"))
    # The string is taken apart once; each step has the code that enters and the one that leaves. Nothing
    # leaves at first: -1 until the window is full, -2 in the step that fills it.
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) % 128)
    steps = F.zip_with(codes, F.slice(F.concat(F.array_repeat(F.lit(-1), window - 1), F.array(F.lit(-2)), codes), F.lit(1), F.size(codes)),
                       lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")))

    def step(s: Column, at: Column) -> Column:
        enters, leaves = at["enters"], at["leaves"]
        into = F.get(s["counts"], enters)
        out_of = F.when(leaves >= 0, F.get(s["counts"], leaves) + (enters == leaves).cast("int")).otherwise(0)
        total = s["sum"] + _weight(into + 1) - _weight(into) \
            + F.when(leaves >= 0, _weight(out_of - 1) - _weight(out_of)).otherwise(0.0)
        counts = F.transform(s["counts"], lambda n, i: n + (i == enters).cast("int") - (i == leaves).cast("int"))
        return F.struct(counts.alias("counts"), total.alias("sum"),
                        F.when(leaves != -1, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

    most = F.aggregate(steps, state, step, lambda s: s["least"])
    return F.when(F.length(value) >= window, F.log2(F.lit(float(window))) - most / window).otherwise(0.0)


def _is_random(span: Column) -> Column:
    value = span["value"]
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    allowed = reduce(lambda a, b: a | b, [value.rlike(p) for p in ALLOWED])
    limit = F.lit(None).cast("double")
    for symbols, bits in reversed(CLASSES):
        limit = F.when(value.rlike(f"^({symbols})$"), bits).otherwise(limit)
    return mixed & ~allowed & (F.when(mixed & ~allowed, window_entropy(value)).otherwise(0.0) >= limit)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: spans of all secrets in the whole text, by start and then kind.

    Kinds are ``assign`` (a named password, token or key with a value of eight characters
    or more), ``access`` (cloud access key ids), ``hex`` (32 or more hex digits) and
    ``entropy`` (other random strings; the allow list applies to these alone). Spans are
    structs of kind, start, end (code points, end exclusive) and value; those of different
    kinds may overlap. Null and empty texts have no spans; a column ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("_assign", pattern_spans(body, ASSIGNMENT, "assign")) \
        .withColumn("_access", pattern_spans(body, ACCESS_KEY, "access")) \
        .withColumn("_hex", pattern_spans(body, HEX_KEY, "hex")) \
        .withColumn("_long", pattern_spans(body, CANDIDATE, "entropy"))
    kept = F.concat(
        F.filter("_assign", lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 8),
        F.filter("_access", lambda s: s["end"] - s["start"] >= 16),
        F.col("_hex"),
        F.filter("_long", _is_random))
    rank = {"assign": 0, "access": 1, "hex": 2, "entropy": 3}

    def place(s: Column) -> Column:
        order = F.lit(0)
        for kind, n in rank.items():
            order = F.when(s["kind"] == kind, n).otherwise(order)
        return F.struct(s["start"].alias("at"), order.alias("rank"), s.alias("span"))

    return found.withColumn("secrets", F.transform(F.array_sort(F.transform(kept, place)), lambda x: x["span"])) \
        .drop("_assign", "_access", "_hex", "_long")
