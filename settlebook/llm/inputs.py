"""Read corpus tables from a data directory and locate tokenizer vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOKENIZER_DIR = "TOKENIZER_DIR"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SUBWORD_MODEL_FILE = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus table, whose columns are listed in ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``(item_id, text)`` benchmark items that must be excluded from training."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_severity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotators' ``toxic`` labels as ``(doc_id, grade)``, on any scale starting at 0."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", col("toxic").alias("grade"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set {TOKENIZER_DIR} to the folder of {name}"
        )
    return os.path.join(directory, name)
