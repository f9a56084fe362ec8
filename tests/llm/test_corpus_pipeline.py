"""Tests for the corpus pipeline using injected cases. The insults are synthetic test data."""

import corpus_pipeline
from storemart.session import materialize, create_local_df
from storemart.sources.parquet import read_raw_source
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of

BENCHMARK_ITEM = generate_text(7000, 30)
SHARED_PASSAGE = "\n".join(generate_text(8000 + line, 10) for line in range(14))
INJECTED_DOCS = {
    500: f"{generate_text(500, 60)} 1d10t l o s e r",
    501: f"{generate_text(501, 60)}\n{SHARED_PASSAGE}",
    502: f"{SHARED_PASSAGE}\n{generate_text(502, 60)}",
    503: generate_text(101, 60),
    504: replace_random_words(generate_text(102, 60), 1, 1),
    505: f"{generate_text(505, 60)} {replace_random_words(BENCHMARK_ITEM, 2, 3).upper()}",
    506: generate_text(506, 40),
    507: generate_text(506, 40),
}


def _write_inputs(spark, input_dir, rows, labels, benchmark_items):
    documents = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3], text and len(text) or 0)
        for doc_id, text in rows
    ]
    with_conflicting_columns(
        make_corpus(spark, documents, "source string, n_chars long")
    ).write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    labels = [(n, int(n % 10 == 0)) for n in range(100, 400)]
    rows = [
        (n, generate_text(n, 60) + " idiot loser" * toxic) for n, toxic in labels
    ] + [*INJECTED_DOCS.items(), *EDGE_CASE_ROWS]
    input_dir = _write_inputs(spark, tmp_path, rows, labels, [(1, BENCHMARK_ITEM)])
    docs, removed_ids = read_raw_source(spark, input_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, input_dir))
        assert docs.dtypes == stage_input.dtypes
        removed_ids[name] = [
            row[0]
            for row in rows_of(
                stage_input.select("doc_id").exceptAll(docs.select("doc_id"))
            )
        ]
    assert removed_ids == {
        "toxicity": [*range(100, 400, 10), 500],
        "line_dedup": [503],
        "near_dedup": [4, 504, 507],
        "decontamination": [505],
    }
    assert rows_of(docs.filter("doc_id = 502"), "text", "n_chars") == [
        (generate_text(502, 60), len(generate_text(502, 60)))
    ]

    blocks = corpus_pipeline.mix_sources(spark, docs, input_dir).collect()
    retained_rows = rows_of(docs, "doc_id", "text")
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        doc_id for doc_id, _ in retained_rows
    }
    word_count = sum(len((text or "").encode().split()) for _, text in retained_rows)
    assert abs(sum(block.n_tokens for block in blocks) - 1.5 * word_count) <= 1.5


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_inputs(spark, tmp_path, [], [], [])).count()
        == 0
    )
