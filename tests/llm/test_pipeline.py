import pytest

import corpus_pipeline
from marginlens.sources.tables import table_path
from tests.helpers import select_sorted, collect_rows
from tests.llm.corpus import documents, junk, make_labels_df, prose, with_extra_columns

GOOD, BAD = range(150), range(150, 190)
EXCLUDED_TEXTS = {
    190: None,
    191: "",
    192: prose(192, 10),
    193: prose(3),
    194: prose(4) + " one more",
}
TEXTS = {**{n: prose(n) for n in GOOD}, **{n: junk(n) for n in BAD}, **EXCLUDED_TEXTS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_path):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, [*TEXTS.values()], [*TEXTS]).write.parquet(
        table_path(data_dir, "documents")
    )
    labelled_ids = [*GOOD[::2], *BAD[:24]]
    labels_df = make_labels_df(
        spark, labelled_ids, [int(n in GOOD) for n in labelled_ids], "quality"
    )
    labels_df.write.parquet(table_path(data_dir, "labels"))
    return data_dir


def test_packs_only_deduplicated_high_quality_documents(spark, folder, library_ids):
    plan = collect_rows(corpus_pipeline.run(spark, folder))
    assert select_sorted(plan, "doc_id", "n_tokens") == [
        (n, len(library_ids(TEXTS[n])) + 1) for n in GOOD
    ]


def test_stages_handle_null_ids_duplicate_rows_and_column_collisions(spark, folder):
    extra_texts = {None: prose(500), 7: TEXTS[7], 501: prose(501, 400)}
    docs_df = documents(
        spark, [*TEXTS.values(), *extra_texts.values()], [*TEXTS, *extra_texts]
    )
    docs_df = with_extra_columns(
        docs_df, "strength", "kept", "row", "n_words", "n_tokens", "component_id"
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, folder)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = spark.createDataFrame(filtered_df.toArrow())
    assert select_sorted(collect_rows(docs_df), "doc_id", "kept") == [
        (n, "extra") for n in (*GOOD, 501, None)
    ]
    assert select_sorted(
        collect_rows(pack(spark, docs_df, folder)), "doc_id"
    ) == select_sorted(collect_rows(docs_df), "doc_id")


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_long_document_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    long_doc_df = documents(spark, [prose(1, 50_000)], [900])
    assert {
        row["doc_id"] for row in collect_rows(stage(spark, long_doc_df, folder))
    } == {900}
    assert collect_rows(stage(spark, documents(spark, []), folder)) == []
