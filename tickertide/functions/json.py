"""Strict JSON decoding: one document per text, with types that count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


END = "end_of_text"


def json_document(text: Column, schema: T.StructType | T.ArrayType) -> Column:
    """``text`` as one JSON value of ``schema``, an object or an array of arrays; null when it is anything else.

    The parser stops at the end of the first value and ignores what follows. So the text is read as
    the first of two elements, and the second one holds a hash of the text. Only if it comes back as
    the second was the text one whole value: text that is cut short, followed by more, empty, in single
    quotes, or of another kind gives null. NaN and Infinity are accepted, as most producers write
    them. Objects have a further field ``END``, which is null.
    """
    mark = F.xxhash64(text)
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField(END, T.LongType())])
        written = F.concat(F.lit(f'{{"{END}":'), mark, F.lit("}"))
        found = lambda last: last[END]
    else:
        written = F.concat(F.lit('[["'), mark, F.lit('"]]'))
        found = lambda last: F.get(F.get(last, F.lit(0)), F.lit(0)).try_cast("long")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), written, F.lit("]")), T.ArrayType(schema),
                         {"allowSingleQuotes": "false"})
    # As the argument of a lambda, the parsed text has a name and is not parsed again for each use.
    return F.get(F.transform(F.array(parsed), lambda p: F.when(
        (F.size(p) == 2) & (found(F.get(p, F.lit(1))) == mark), F.get(p, F.lit(0)))), F.lit(0))


def with_decoded(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed once for each row.

    Spark moves a filter below the column that it tests by copying the column's expression into it,
    and so would decode every text again for each condition. It does not move filters below a generator.
    """
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(value)).alias(name))


def json_string(value: Column) -> Column:
    """A VARIANT field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """A VARIANT field as text when it is a JSON number, else null."""
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), value.cast("string"))
