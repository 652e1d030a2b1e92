"""Jobs that run the text operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from forecourt.llm import (
    bpe,
    chat,
    decontamination,
    main_text,
    simhash,
    token_files,
    toxicity,
)
from forecourt.llm.licences import scan_licences
from forecourt.llm.syncmers import fingerprint_documents
from forecourt.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from forecourt.session import create_local_dataframe
from forecourt.sources.tables import read_table_with_file_schema
from forecourt.sources.workspace import resolve_output_dir

FOLDS = 5
END_OF_DOCUMENT = 2

# Default (host, path, verdict) rules, used when no rules table is given.
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the model."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model to the labelled documents that are not held out."""
    labels = read_table_with_file_schema(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(
        read_table_with_file_schema(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table_with_file_schema(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def url_verdicts(
    spark: SparkSession, data_dir: str, rules_table: str | None = None
) -> DataFrame:
    """Return an allow or block verdict for each page's URL.

    ``rules_table`` is the path to a Parquet table with host, path and verdict columns.
    """
    if rules_table:
        rules = spark.read.parquet(rules_table)
    else:
        rules = create_local_dataframe(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    verdicts = apply_url_rules(
        read_table_with_file_schema(spark, data_dir, "pages"), build_rule_index(rules)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's boilerplate."""
    texts = main_text.extract_main_text(
        read_table_with_file_schema(spark, data_dir, "pages")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def file_licences(spark: SparkSession, files_table: str) -> DataFrame:
    """Detect the licence of each file in a Parquet table of (doc_id, repository, path, text)."""
    return scan_licences(spark.read.parquet(files_table))


def document_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and hashes of each document's closed syncmers."""
    docs = fingerprint_documents(
        read_table_with_file_schema(spark, data_dir, "documents")
    )
    return docs.select("doc_id", "anchors.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(
        read_table_with_file_schema(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation with each of its speakers as the assistant, with loss spans."""
    return chat.rotate_perspectives(
        read_table_with_file_schema(spark, data_dir, "conversations"), "role"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as Huffman-coded token files, then read them back and return an index.

    Without ``out_dir``, the files are temporary and last only as long as the application.
    """
    docs = read_table_with_file_schema(spark, data_dir, "documents")
    output_path = resolve_output_dir(spark, out_dir)
    token_files.write_token_files(docs, output_path, END_OF_DOCUMENT, tokenizer_file)
    stored = token_files.read_token_files(spark, output_path, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs, items = (
        read_table_with_file_schema(spark, data_dir, t)
        for t in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_table_with_file_schema(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_file).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
