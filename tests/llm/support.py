"""Small test corpora and reference word tokenizers for validating the operators.

All texts are synthetic.
"""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "?!",
    "x",
    "ÉCOLE École école İ ß ﬁ",
    "a\0b a\x1cb a\x85b a\xa0b a\u2028b",
    "𝒳😀 日本語のテキスト",
    "ab " * 300,
    "trailing\n",
]

# Use very small Arrow batches to exercise batch boundaries.
SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def whitespace_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed, n_words, vocabulary=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def corpus(spark, rows, partitions=3, key="doc_id"):
    """Create a DataFrame from ``(id, text)`` pairs."""
    rows = list(rows)
    columns = {
        key: pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_conflicting_columns(docs, names):
    """Add a string column for each space-separated name, plus one with a dot in its name."""
    return docs.withColumns({name: lit("extra") for name in [*names.split(), "a.b"]})


def read_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))
