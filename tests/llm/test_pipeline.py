"""Test the pipeline end to end with injected cases, and queries on empty tables and against SQL."""

import pytest

import corpus_pipeline
from tests.comparing import assert_matches_sql
from tests.llm.corpus import SCHEMAS, write_tables
from tillwise.llm import queries, queries_sql

QUERIES = [
    queries.document_languages,
    queries.token_file_contents,
    queries.benchmark_overlaps,
    queries.page_texts,
    queries.quality_scores,
    queries.nearest_vectors,
    queries.piece_ids,
    queries.archived_pages,
    queries.document_shards,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def no_rows_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("none"), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_produce_empty_results(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize("name", ["nearest_vectors", "archived_pages"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), sample_dir)


def test_each_stage_drops_only_its_own_injected_cases(spark, sample_dir, tmp_path):
    tables = {
        name: queries.read(spark, sample_dir, name).collect()
        for name in ("documents", "labels", "benchmark")
    }
    high_quality_ids = {label.doc_id for label in tables["labels"] if label.quality}
    benchmark_texts = [item.text for item in tables["benchmark"]]
    clean_texts = [
        doc.text
        for doc in tables["documents"]
        if doc.doc_id in high_quality_ids
        and doc.n_chars > 2000
        and not any(i in doc.text for i in benchmark_texts)
    ]
    # Synthetic test cases: corrupted, unknown-language, duplicate and contaminated texts.
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts[:9]]
    injected_texts = {
        "quality": low_quality_texts[:1],
        "language": [
            clean_texts[1].translate({code: code + 975 for code in range(97, 123)})
        ],
        "near_duplicates": [
            clean_texts[2],
            clean_texts[2],
            f"{clean_texts[3]} And one more.",
        ],
        "decontamination": [
            f"{clean_texts[4][:900]}\n{benchmark_texts[0]}\n{clean_texts[5][:900]}"
        ],
        "sentencepiece": [],
    }
    ids = iter(range(1000, 2000))
    cases = {
        stage: {next(ids): text for text in texts}
        for stage, texts in injected_texts.items()
    }
    extra_rows = [row for case in cases.values() for row in case.items()] + [
        (3000, None),
        (None, ""),
    ]
    extra_rows += enumerate(low_quality_texts[1:], 4000)
    tables["labels"] += [(doc_id, 0, 0) for doc_id in range(4000, 4008)]
    tables["documents"] += [(*row, None, None, None) for row in extra_rows]

    data_dir = write_tables(spark, tmp_path, **tables)
    result = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()
    input_ids = {row[0] for row in tables["documents"]}
    for stage, _ in corpus_pipeline.STAGES:
        stage_df = spark.read.parquet(f"{data_dir}/out/{stage}")
        output_ids = {row.doc_id for row in stage_df.collect()}
        assert (input_ids - output_ids) & set(range(1000, 2000)) == cases[stage].keys()
        assert output_ids <= input_ids and len(output_ids) > 0.8 * len(input_ids)
        assert (
            stage == "sentencepiece"
            or stage_df.columns == tables["documents"][0].__fields__
        )
        input_ids = output_ids
    assert not input_ids & {3000, None}
    assert all(row.round_trip and row.ids for row in result)
