"""Builders for small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for output or intermediate columns, plus one that looks like a nested field path.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_hash",
    "digest",
    "score",
    "label",
    "fingerprint",
    "group",
    "key",
    "draw",
    "_salt",
    "a.b",
)

_SYLLABLES = "ka lo mi ne su ta ri vo pe da gu shi".split()


def prose(seed: int, num_words: int = 120) -> str:
    """Generate lines of capitalised sentences from random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty, blank and long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c ", "en", None),
        (None, prose(4), "en", "web"),
        (5, prose(5), None, None),
        (5, prose(5), None, None),
        (6, prose(5), "en", "books"),
        (7, prose(7), "en", "web"),
        (7, prose(8), "en", "web"),
        (-9, prose(9, 70_000), "en", "books"),
        (10, "x" * 30_000, "en", "web"),
        (11, "Two words", "en", "web"),
        (
            2**40,
            "ÉCOLE naïve\u00a0 ǅ 漢字 🙂  a\x1c b\u2003 <|endoftext|>  <s> it's\n\n end \x00 ",
            "fr",
            "web",
        ),
    ]


def table(spark, rows, extra_columns=CONFLICTING_COLUMN_NAMES):
    """Create a documents DataFrame from ``rows``, adding a constant column for each name in ``extra_columns``."""
    docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return docs_df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def make_documents_df(spark, texts):
    """Create a documents DataFrame from ``texts``, with a single language and source and IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def make_labels_df(spark, labels):
    """Create a labels DataFrame with document IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(labels)), "doc_id long, label int"
    ).coalesce(1)
