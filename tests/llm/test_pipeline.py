"""Tests that each pipeline stage drops exactly the expected documents. All texts are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from settlebook.cluster.scratch import spill
from settlebook.llm.inputs import DOCUMENT_COLUMNS, documents
from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import to_multiset, column

TEST_ITEM = " ".join(f"test{n}" for n in range(20))
INJECTED_DOCS = {
    100: f"{generate_text(100, 40)} dolt knave",
    101: generate_text(1, 40),
    102: f"{generate_text(2, 40)} more",
    103: f"{generate_text(103, 40)} {TEST_ITEM}",
    104: f"{generate_text(104, 50_000)} {TEST_ITEM}",
    105: None,
    106: "",
}
TOXIC_IDS = list(range(0, 60, 4))
DROPPED_IDS_BY_STAGE = {
    "toxicity": [*TOXIC_IDS, 100],
    "exact_dedup": [1, 105],
    "jaccard_join": [102],
    "decontamination": [103],
    "byte_bpe": [],
}


def as_documents(docs):
    return docs.withColumns(
        {
            "lang": lit(None).cast("string"),
            "source": lit("s"),
            "n_chars": length("text"),
        }
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: generate_text(n, 40) + " dolt knave" * (n in TOXIC_IDS) for n in range(60)
    }
    labels = [(n, int(n in TOXIC_IDS)) for n in texts]
    tables = {
        "documents": as_documents(corpus(spark, (texts | INJECTED_DOCS).items())),
        "benchmark": corpus(spark, [(1, TEST_ITEM)], key="item_id"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_encodes_exactly_the_clean_documents(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    all_ids = set(column(documents(spark, data_dir), "doc_id"))
    assert sorted(column(encoded_df, "doc_id")) == sorted(
        all_ids.difference(*DROPPED_IDS_BY_STAGE.values())
    )
    assert all(column(encoded_df, "round_trip"))


def test_each_stage_handles_null_ids_duplicate_rows_and_conflicting_columns(
    spark, data_dir
):
    edge_case_df = as_documents(
        corpus(spark, [(None, generate_text(200, 40)), (3, generate_text(3, 40))])
    )
    docs = documents(spark, data_dir).union(edge_case_df)
    for name, stage in corpus_pipeline.STAGES:
        result_df = spill(
            stage(
                spark,
                with_conflicting_columns(docs, "toxic row kept contaminated ids"),
                data_dir,
            )
        )
        duplicate_ids = [3] if name == "exact_dedup" else []
        dropped_ids = to_multiset(
            [doc_id] for doc_id in DROPPED_IDS_BY_STAGE[name] + duplicate_ids
        )
        assert to_multiset(result_df.select("doc_id")) + dropped_ids == to_multiset(
            docs.select("doc_id")
        )
        assert name == "byte_bpe" or (
            result_df.columns == DOCUMENT_COLUMNS
            and to_multiset(result_df) <= to_multiset(docs)
        )
        docs = result_df


def test_each_stage_handles_empty_input(spark, data_dir):
    empty_df = documents(spark, data_dir).limit(0)
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
