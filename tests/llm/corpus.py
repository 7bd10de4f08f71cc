"""Helpers for small test corpora. Texts are synthetic, generated from random syllables."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = (
    "an ar be con de el en er fi ga in la lo mi ne or pa re si ta ti un ver wo".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  words ",
    "ÉCOLE École école İi ß ΣΑΣ",
    "no\N{NO-BREAK SPACE}break\N{EM SPACE}here\x1c!\x1c\x85x \x00 y",
    "日本語のテキスト、句読点。 😀😀 👍🏽",
    "same line\nsame line\n\n \n \nsame line \nother\r\nother\r\n",
    "a a a a a a b a a a # * $ % & | < >",
    "it's  they'll   I'M 12345 3.14,x²7\n\n\n  end\t\t",
    "x<|endoftext|> <|endoftext|><|endoftext|>y <|endoftext|",
    "ab" * 3000,
]


def generate_text(n_words: int, seed: object) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a documents DataFrame with IDs starting at 0. Keyword arguments override the default column values."""
    n_docs = len(texts)
    defaults = {
        "doc_id": range(n_docs),
        "text": texts,
        "lang": ["en"] * n_docs,
        "source": ["web"] * n_docs,
    }
    lengths = {"n_chars": [None if text is None else len(text) for text in texts]}
    return spark.createDataFrame(
        list(zip(*(defaults | lengths | overrides).values())), DOCUMENTS_SCHEMA
    )


def collect_by_doc_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def run_sql(statement: str, data_dir: str | Path, table_name: str) -> pa.Table:
    """Run a SQL statement in DuckDB against one table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(Path(data_dir, f"{table_name}.parquet"))
        )
        return pa.table(connection.sql(statement))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
