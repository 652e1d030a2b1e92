"""Corpus pipeline tests on data seeded with known cases. Texts and toxic terms are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_QUESTION = generate_text("question", 30)
CLEAN_TEXTS = [generate_text(n) for n in range(200)] + [generate_text("long", 5000)]
TOXIC_TEXTS = [f"{generate_text(-n)} snarfblat" for n in range(1, 50)]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].upper(),
    CLEAN_TEXTS[-1] + " postscript",
]
CONTAMINATED_TEXTS = [f"{generate_text('leak')} {BENCHMARK_QUESTION}"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS + TOXIC_TEXTS + DUPLICATE_TEXTS + CONTAMINATED_TEXTS
    labels = [(n, int(text in TOXIC_TEXTS)) for n, text in enumerate(texts) if n % 3]
    tables = {
        "documents": documents(spark, texts),
        "labels": create_local_dataframe(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_encodes_exactly_the_clean_documents(spark, folder):
    reference = Tokenizer.from_file(WORD_TOKENIZER)
    expected = [
        reference.encode(text, add_special_tokens=False).ids for text in CLEAN_TEXTS
    ]
    assert collect_by_id(corpus_pipeline.run(spark, folder), "token_ids") == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(("stage", "kept"), [(0, 12), (1, 9), (2, 12), (3, 12)])
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, folder, stage, kept):
    _, run_stage = corpus_pipeline.STAGES[stage]
    docs = documents(
        spark, EDGE_CASE_TEXTS, [None, 1, 2, None, 4, 5, 6, 7, 8, 9, 9, 10]
    )
    docs = with_conflicting_columns(
        docs, "score", "fingerprint", "component_id", "spans", "token_ids"
    )
    result = run_stage(spark, docs, folder)
    assert len(result.collect()) == kept
    assert result.dtypes == docs.dtypes or run_stage is corpus_pipeline.bpe_encoding
    assert run_stage(spark, docs.limit(0), folder).collect() == []
