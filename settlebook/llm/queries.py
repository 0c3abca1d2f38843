"""Named corpus jobs. Each applies one operator to the ``documents`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sha2,
    size,
    sort_array,
)

from settlebook.llm import byte_bpe
from settlebook.llm.decontamination import find_contamination
from settlebook.llm.exact_dedup import find_exact_duplicates
from settlebook.llm.identity import in_fold
from settlebook.llm.inputs import (
    BPE_RANKS_FILE,
    SUBWORD_MODEL_FILE,
    benchmark,
    documents,
    read_severity_grades,
    get_tokenizer_path,
)
from settlebook.llm.jaccard import cluster_near_duplicates
from settlebook.llm.language_id import identify_language, train_language_model
from settlebook.llm.lattice import PieceModel
from settlebook.llm.license_templates import FAMILY_NAMES
from settlebook.llm.licenses import scan_licenses
from settlebook.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from settlebook.llm.lm_scoring import score_documents
from settlebook.llm.toxicity import score_severity, train_severity_model


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 13-gram overlap with benchmark items."""
    return find_contamination(
        documents(spark, data_dir), benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        size("spans").cast("long").alias("n_spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    return find_exact_duplicates(documents(spark, data_dir), keep_largest=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 0.75."""
    return cluster_near_duplicates(documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in the largest id."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    text_hash = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    bitmaps = build_keep_bitmaps(docs, keep_largest=True)
    return apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", text_hash
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute document log10 probabilities under subword and word models, with a 1/7 holdout."""
    pieces = PieceModel.from_sentencepiece(
        get_tokenizer_path(SUBWORD_MODEL_FILE, tokenizer_dir)
    )
    return score_documents(documents(spark, data_dir), pieces, training=~in_fold(2, 7))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained with a 25% holdout."""
    docs = documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes.

    The ``base`` columns, ``first_word`` and ``last_word`` describe exact license family matches.
    ``labels`` also includes versions and notices, and ``score`` is the best match's similarity.
    """

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(f"{matches_col}.label"))), ",")

    family_matches = F.filter(
        "matches", lambda match: match.template < len(FAMILY_NAMES)
    )
    return (
        scan_licenses(documents(spark, data_dir))
        .withColumn("families", family_matches)
        .select(
            "doc_id",
            "n_words",
            size("families").cast("long").alias("n_base"),
            array_min("families.first_word").cast("long").alias("first_word"),
            array_max("families.first_word").cast("long").alias("last_word"),
            format_labels("families").alias("base_labels"),
            format_labels("matches").alias("labels"),
            coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
        )
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBPE.from_rank_file(
        get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode(
        documents(spark, data_dir), tokenizer, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and predict each document's expected severity and toxicity flag."""
    docs = documents(spark, data_dir)
    model = train_severity_model(docs, read_severity_grades(spark, data_dir))
    return score_severity(docs, model).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )
