"""Small tables shared by the tests; every text, address, number and key in them is made up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = ("The reason for this is that the house on the hill was not for sale, and they had to look at others. "
         "It was the first of many in the town that we were to see, and all of them had been built by one man. ")


def documents(spark, texts, **columns):
    """One document per text with ids from 0; ``columns`` add or replace columns by a constant SQL expression."""
    rows = [(i, t, "en", f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        *[c for c in ("doc_id", "text", "lang", "source", "n_chars") if c not in columns],
        *[f"{expression} as {name}" for name, expression in columns.items()])


def odd_documents(spark, **columns):
    """Null, empty, blank, very long, repeated and unusual texts; null ids, languages and sources; a repeated row."""
    long = PROSE * 3000
    texts = [None, "", "  \n\t ", "word", long, PROSE, PROSE, "é \U0001F600 x", "a\x00b c", long + "end"]
    docs = documents(spark, texts, **columns)
    extra = spark.createDataFrame([(None, PROSE, None, None, None), (5, PROSE, "en", "s2", len(PROSE))], SCHEMA) \
        .selectExpr(*[c for c in ("doc_id", "text", "lang", "source", "n_chars") if c not in columns],
                    *[f"{expression} as {name}" for name, expression in columns.items()])
    return docs.union(extra)
