"""Small corpora and helpers for testing the corpus operators. All texts in these tests are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import create_df

# Edge cases for splitting, case folding and counting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?!",
    "x",
    "a  b \n\n c\r\n d\x0b\x0ce \x1c\x85 f\xa0g \u2003h \u3000",
    "It's they'LL 12,345.6 o'clock <|endoftext|> \\ \x00\x01 \x01",
    "Straße İstanbul ΟΔΟΣ \N{KELVIN SIGN} e\u0301 \u0301 =\u0338 \N{GRINNING FACE}\N{GRINNING FACE} 漢字かな",
    "same row twice",
    "same row twice",
]


def create_documents_df(spark, texts):
    """Create a DataFrame with a zero-based ``doc_id`` and a ``text`` column."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df, *names):
    """Add string columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in (*names, "odd.name `x`"))
    )


def generate_prose(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate sentences of random words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    for start in range(0, num_words, 9):
        sentence = " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 8)))
            for _ in range(min(9, num_words - start))
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).rstrip()


def get_normalised_words(text):
    """Split a text into normalised words (pure-Python reference implementation)."""
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
