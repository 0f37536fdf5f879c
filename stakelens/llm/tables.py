"""Readers for the corpus job inputs: four tables in a data folder, and a tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stakelens.sources.folders import table_path

CORPUS_TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}

TOKENIZER_FILE = "byte_bpe_50k.json"

# Token id appended to each document in a training sequence.
END_OF_TEXT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting whichever of its ``CORPUS_TABLES`` columns are present."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([column for column in CORPUS_TABLES[name] if column in df.columns])


def load_tokenizer_definition(
    tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE
) -> str:
    """Read tokenizer JSON from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Executors don't need the file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
