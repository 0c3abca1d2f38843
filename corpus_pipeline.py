"""Training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing
``labels`` and ``benchmark``, and processes the full output of the previous stage. The first four
stages only filter rows and return the ``documents`` columns unchanged. Every stage processes texts
without truncation, accepts nulls in any column, drops extra columns, and returns an empty result
for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from settlebook.cluster.scratch import ScratchDir, spill
from settlebook.llm import byte_bpe
from settlebook.llm.decontamination import find_contamination
from settlebook.llm.exact_dedup import drop_exact_duplicates
from settlebook.llm.inputs import (
    BPE_RANKS_FILE,
    DOCUMENT_COLUMNS,
    benchmark,
    documents,
    read_severity_grades,
    get_tokenizer_path,
)
from settlebook.llm.jaccard import drop_near_duplicates
from settlebook.llm.toxicity import score_severity, train_severity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents.

    Nothing is dropped if there are no labels. Null and empty texts get the lowest score, and
    duplicate rows are either all kept or all dropped.
    """
    model = train_severity_model(
        documents(spark, sf_dir), read_severity_grades(spark, sf_dir)
    )
    return score_severity(docs, model).filter(~col("toxic")).select(DOCUMENT_COLUMNS)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs.select(DOCUMENT_COLUMNS), keep_largest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (similarity threshold 0.75).

    Null and blank texts never match and are all kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text.

    Null and empty texts are kept, and duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_contamination(docs, benchmark(spark, sf_dir))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and check the round trip. Null text yields no tokens."""
    vocabulary = byte_bpe.ByteBPE.from_rank_file(get_tokenizer_path(BPE_RANKS_FILE))
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return byte_bpe.encode(docs, vocabulary, decode_again=True).select(
        "doc_id", "lang", "source", "n_tokens", "ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each as Parquet to the shared checkpoint dir."""
    *filter_stages, (_, final_stage) = STAGES
    docs = documents(spark, sf_dir)
    with ScratchDir(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.spill(stage(spark, docs, sf_dir))
        return spill(final_stage(spark, docs, sf_dir))
