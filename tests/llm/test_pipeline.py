import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.cli import main
from tillhouse.llm import jobs
from tillhouse.sources.scratch import Scratch

BENCHMARK_TEXT = generate_text("item", 30)
CLEAN_DOCS = [(n, generate_text(n, 80)) for n in range(400)] + [
    (400, generate_text(400, 30_000))
]
# Synthetic test data: deliberately corrupted text and a fake password.
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).replace(" ", "$$ ")) for n in range(500, 560)
]
DOC_WITH_SECRET = (600, f"{generate_text(600, 60)} password: opensesame")
NEAR_DUPLICATE_DOCS = [
    (700, CLEAN_DOCS[1][1].upper()),
    (701, f"{CLEAN_DOCS[400][1]} more"),
]
CONTAMINATED_DOC = (800, f"{generate_text(800, 60)} {BENCHMARK_TEXT}")


def write_corpus(spark, corpus_dir, rows):
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:300]] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:30]
    ]
    tables = {
        "documents": add_conflicting_columns(create_documents_df(spark, rows)),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        DOC_WITH_SECRET,
        *NEAR_DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    valid_edge_rows = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 50
    ]
    retained_rows = [*CLEAN_DOCS, *set(valid_edge_rows)]
    expected = {
        "quality_rules": [
            *CLEAN_DOCS,
            *valid_edge_rows,
            DOC_WITH_SECRET,
            *NEAR_DUPLICATE_DOCS,
            CONTAMINATED_DOC,
        ],
        "near_dedup": [*retained_rows, DOC_WITH_SECRET, CONTAMINATED_DOC],
        "decontamination": [*retained_rows, DOC_WITH_SECRET],
        "secret_scan": [
            *retained_rows,
            (600, DOC_WITH_SECRET[1].replace("opensesame", "[REDACTED]")),
        ],
    }
    docs = raw_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = Scratch(spark).save(stage(spark, docs, corpus_dir))
        if name in expected:
            assert docs.dtypes == raw_df.dtypes
            assert_same_rows(
                collect_sorted_rows(docs, "doc_id", "text"), expected[name]
            )
    first_pieces = collect_sorted_rows(docs.filter("piece = 0"), "doc_id")
    assert_same_rows(first_pieces, [(doc_id,) for doc_id, _ in expected["secret_scan"]])
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["empty", "nulls"])
def test_empty_or_all_null_corpus_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect() == []
    )


def test_cli_writes_training_sequences(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, CLEAN_DOCS[:30])
    output_dir = str(tmp_path / "sequences")
    command = ["training-sequences", "--corpus-dir", corpus_dir, "--output", output_dir]
    assert main(command, spark, modules=[jobs]) == 0
    assert (
        sum(len(row.offsets) for row in spark.read.parquet(output_dir).collect()) == 30
    )
