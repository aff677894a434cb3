import random

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import create_dataframe, collect_rows


def write_inputs(spark, data_dir, rows, benchmark_items):
    docs = corpus.documents(spark, rows)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_dataframe(
        spark, "item_id bigint, text string", benchmark_items
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    languages = enumerate(["north", "south"] * 45)
    rows = [
        (i, corpus.generate_text(rng, 200, lang), lang, f"s{i % 3}")
        for i, lang in languages
    ]
    benchmark_text = corpus.generate_text(rng, 20)
    rows += [
        (100, "αβγ δεζη θικλμ νξοπ ρστυ φχψω", None, "s0"),
        (101, rows[0][1], "north", "s1"),
        (102, f"{rows[2][1]} heim", "north", "s1"),
        (103, f"{corpus.generate_text(rng, 99)} {benchmark_text}", "north", "s2"),
        *corpus.edge_case_documents(),
    ]
    docs = write_inputs(spark, tmp_path, rows, [(1, benchmark_text)])
    result = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    accepted_ids, deduplicated_ids, decontaminated_ids, mixed_ids, _ = (
        [r.doc_id for r in collect_rows(df)] for df in stage_dfs
    )
    assert set(accepted_ids) >= {*range(90), 101, 102, 103, None}
    assert not set(accepted_ids) & {100, 9000, 9001, 9002, 9003}
    assert len(deduplicated_ids) == len(set(deduplicated_ids)) and set(
        accepted_ids
    ) - set(deduplicated_ids) == {101, 102}
    assert set(deduplicated_ids) - set(decontaminated_ids) == {103}
    assert (
        set(mixed_ids) <= set(decontaminated_ids)
        and max(map(mixed_ids.count, mixed_ids)) == 3
    )
    assert (
        len({(row.shard, row.slot) for row in result}) == len(result) == len(mixed_ids)
    )


def test_language_filter_drops_only_non_alphabetic_texts_from_unlabeled_corpus(
    spark, tmp_path
):
    rows = [
        (i, text, None, "web")
        for i, text in enumerate(["heim vik", "ми ра", "12 ?", "", None])
    ]
    filtered_df = corpus_pipeline.filter_languages(
        spark, corpus.documents(spark, rows), str(tmp_path)
    )
    assert sorted(row.doc_id for row in collect_rows(filtered_df)) == [0, 1]


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    write_inputs(
        spark, tmp_path, [(i, "heim vik", "north", "web") for i in range(4)], []
    )
    applied_filters = []

    def run_pipeline(*conditions, **options):
        def make_filter_stage(condition):
            return lambda _, docs, __: applied_filters.append(condition) or docs.filter(
                condition
            )

        stages = [
            (f"step{i}", make_filter_stage(condition))
            for i, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out"), **options
        )

    failing_filter = "assert_true(doc_id < 2, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 0", failing_filter)
    assert [stage_dir.name for stage_dir in (tmp_path / "out").iterdir()] == ["step0"]
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id > 0", "doc_id < 3")

    resumed_df = run_pipeline("doc_id > 0", "doc_id < 3", resume=True)
    assert sorted(row.doc_id for row in collect_rows(resumed_df)) == [1, 2]
    assert applied_filters == ["doc_id > 0", failing_filter, "doc_id < 3"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
