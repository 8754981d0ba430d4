"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections import Counter

# Column names that collide with the operators' internal columns or need quoting.
CLASHING_COLUMNS = (
    "key",
    "value",
    "id",
    "node",
    "result",
    "toxic",
    "score",
    "ids",
    "count",
    "column1",
    "_0",
    "a.b`c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t\n\r\x0b\x0c",
    "a",
    "  two  spaces   and\n\nbreaks \n",
    "it's 12,345.6 -- isn't it?!",
    "İstanbul ǅ ß ΣΊΣΥΦΟΣ",
    "wide space   and\u0085more 　x",
    "😀 ꙮ 日本語 \x00\x1f",
    "<s> </s> <|endoftext|> <0x41>",
    " " * 40 + "indented",
    "x" * 3000,
)


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a reproducible string of space-separated random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_clashing_columns(df):
    """Add columns whose names could collide with an operator's internal columns."""
    extra_columns = [
        f"'kept' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS
    ]
    return df.selectExpr("*", *extra_columns)


def make_corpus(spark, rows, schema="doc_id long, text string"):
    """Create a documents DataFrame with up to three partitions and extra clashing columns."""
    return with_clashing_columns(spark.createDataFrame(list(rows), schema).coalesce(3))


def make_embeddings(spark, rows):
    """Create a DataFrame of double-precision embeddings with extra clashing columns."""
    return make_corpus(spark, rows, "vec_id long, embedding array<double>")


def assert_same_multiset(actual, expected):
    """Assert that two collections of rows are equal as multisets."""
    actual, expected = (
        Counter(repr(tuple(row)) for row in rows) for rows in (actual, expected)
    )
    unexpected, missing = (
        [row[:200] for row in rows][:5]
        for rows in (actual - expected, expected - actual)
    )
    assert not (unexpected or missing), f"found {unexpected} instead of {missing}"
