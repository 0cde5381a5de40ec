"""Helpers for building small test corpora. All texts are synthetic, including deliberate edge cases."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wellbook.small_tables import create_local_df

LONG_TEXT = " ".join(f"Word{number % 977}'s" for number in range(30_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "It's   they'RE\r\n\r\n we'll've 12½ 'd\x0b\x0cÉCOLE école ",
    "no\u00a0break \u2003 em\u0085next \x1c \x00 日本語 😀 \u212a",
    "a  <|endoftext|> b<|endoftext|>",
    "x" * 3_000,
    LONG_TEXT,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row lot size words word block slot ids features score digest locator fingerprint number "
    "epoch shard document count rank host path tokens trusted _metadata _position a.b"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.select("*", *[lit("other").alias(name) for name in extra_columns])


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case texts with sparse ids, plus a duplicate row, a duplicate id and a null id."""
    rows = [
        ((-1) ** index * 1000**index % 2**62 - 5, text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        (7, "said twice"),
        (7, "said twice"),
        (7, "same id, other text"),
        (None, "no id"),
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = ["ta", "lo", "min", "ker", "su", "an", "vel", "or", "di", "pe"]
    ranks = (int(rng.paretovariate(0.2)) % 100_000 for _ in range(num_words))
    words = ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]
    sentences = (
        " ".join(words[start : start + 9]).capitalize()
        for start in range(0, num_words, 9)
    )
    return ". ".join(sentences) + "."


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def run_duckdb_query(
    data_dir, query: str, tables=("documents", "embeddings", "pages")
) -> list[tuple]:
    connection = duckdb.connect()
    for name in tables:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(query).fetchall()


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
