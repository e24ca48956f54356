"""Small tables that the tests build."""

from __future__ import annotations

ODD_TEXTS = [None, "", " \n\t ", "one", "Zwei Wörter", "a b c d e f", "a b c d e f", "x" * 50_000, "word " * 20_000,
             "naïve 🙂 text\x00with\r\nodd signs", "one"]


def documents(spark, texts=ODD_TEXTS, langs=("en", None)):
    """Documents with repeated ids and rows, a missing id, and columns named like results."""
    rows = [(i if i != 3 else None, t, langs[i % len(langs)], "src", 0.5, "x") for i, t in enumerate(texts)]
    rows.append((2, texts[2] if len(texts) > 2 else "", langs[0], "src", 0.5, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, kept string")


def empty(df):
    return df.where("false")
