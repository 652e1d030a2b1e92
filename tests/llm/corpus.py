"""Small corpora for the text tests. All texts, labels, addresses and names are synthetic."""

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from forecourt.session import create_local_dataframe

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate deterministic synthetic text. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "Word",
    "two Words",
    "It's 12 o'clock; we'LL see... ''s <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "ÉCOLE école e\N{COMBINING ACUTE ACCENT}cole İstanbul ΟΔΟΣ straße 漢字かな 😀👍🏽",
    "no\N{NO-BREAK SPACE}break nul\x00byte file\x1cseparator next\x85line",
    "x" * 3000,
    "repeated row",
    "repeated row",
    generate_text("very long", 120_000),
]


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a (doc_id, text) DataFrame. IDs default to a zero-based sequence."""
    rows = zip(ids or range(len(texts)), texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns of an incompatible type to test name collisions with an operator's columns."""
    return df.withColumns({name: array(lit("clash")) for name in columns})


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or tuples of several, into a dict keyed by the first column of df."""
    rows = df.select(df.columns[0], *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
