"""Test helpers for the corpus operators. All generated text is synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stakelens.expected_sql import load_expected_sql
from stakelens.llm.tables import CORPUS_TABLES
from stakelens.llm.words import WORD_PATTERN
from tests.support import create_df, get_sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": (
        "ka",
        "lo",
        "mi",
        "ren",
        "tus",
        "vok",
        "sha",
        "dre",
        "pi",
        "nul",
        "gor",
        "bet",
    ),
    "south": ("ñu", "ção", "ei", "zé", "qua", "fy", "ëw", "jua", "xi", "ô"),
    "east": ("да", "ле", "мир", "ок", "ту", "щи", "вы", "зя"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "Two words",
    "É é\u00a0è\u2028İ ß 名前 🙂\x00 \x1c",
    "same line\nsame line\r\n\n \nsame line\n...",
    "#*$%&|<> 12 34",
    "w" * 200_000,
    "a b c " * 40_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int = 120, language: str = "north") -> str:
    """Generate reproducible random text in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on whitespace, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").translate(_ASCII_LOWER))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def create_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from tuples of leading column values, or from texts with IDs assigned by position."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)],
    )


def read_sample_rows(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(
        Path(get_sample_dir(scale), f"{table_name}.parquet")
    ).to_pylist()


def create_corpus_dir(path: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file under `path` and return the directory path."""
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), path / f"{table_name}.parquet")
    return str(path)


def run_reference_query(
    query_name: str, data_dir: str, **extra_tables: pa.Table
) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `data_dir` and any extra tables."""
    with duckdb.connect() as connection:
        for table_name in CORPUS_TABLES:
            if (path := Path(data_dir, f"{table_name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(table_name)
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        return pa.table(connection.sql(load_expected_sql(query_name)))
