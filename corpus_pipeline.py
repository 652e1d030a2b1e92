"""Corpus pipeline: filter toxic text, deduplicate, decontaminate and tokenize documents."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cli import main
from forecourt.llm.bpe import encode_texts
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.queries import toxicity_model
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.toxicity import drop_toxic
from forecourt.sources.tables import read_table_with_file_schema
from forecourt.sources.workspace import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Remaining rows, including duplicates, are unchanged.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document in each cluster.

    Documents are linked if the SimHashes of their 3-word shingles are within Hamming distance 3.
    Exact duplicate rows are also dropped. Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Items shorter than ten words must appear in full. Null and empty texts are kept, and the
    remaining rows and columns are unchanged.
    """
    return drop_contaminated(
        docs, read_table_with_file_schema(spark, sf_dir, "benchmark")
    )


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and token_ids for each row. Null and empty texts yield no tokens."""
    return encode_texts(docs).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in a data directory.

    Each stage is materialized to shared storage, so losing an executor recomputes at most part of
    one stage. Empty input produces empty output.
    """
    docs = read_table_with_file_schema(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(offered={"run": run})
