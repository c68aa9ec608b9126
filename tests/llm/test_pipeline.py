"""End-to-end tests for the five-stage corpus pipeline. The low-quality documents are synthetic."""

import pytest

import corpus_pipeline
from millrace import SettingsError
from millrace.workspace import materialize
from tests.llm.texts import prose, split
from tests.support import assert_same_rows, collect_tuples


def test_stages_drop_expected_documents_and_pack_the_rest(spark, frame, path):
    clean = dict(enumerate(prose(seed, 200) for seed in range(100)))
    low_quality = {100 + i: "*** ".join(split(prose(100 + i))) for i in range(15)}
    exact_dups = {-1: clean[1], -2: clean[2]}
    near_dups = {203: clean[3].replace(". ", ".\n")}
    rows = [
        (i, text, "en", f"site{i % 3}")
        for i, text in (clean | low_quality | exact_dups | near_dups).items()
    ]
    docs = frame("doc_id long, text string, lang string, source string", *rows)
    docs.write.parquet(path("documents.parquet"))

    ids_by_stage = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, path("")), name)
        ids_by_stage.append({doc_id for (doc_id,) in collect_tuples(docs, "doc_id")})
    assert ids_by_stage[:3] == [
        {*clean, *exact_dups, *near_dups},
        {*clean, *near_dups},
        {*clean},
    ]
    assert (
        ids_by_stage[4] == ids_by_stage[3] < ids_by_stage[2]
        and 35 < len(ids_by_stage[3]) < 65
    )
    assert_same_rows(corpus_pipeline.run(spark, path("")), docs)


def test_interrupted_run_resumes_after_last_completed_stage(spark, numbered, path):
    for name in "corpus", "other":
        numbered("a", "b", "c").write.parquet(path(f"{name}/documents.parquet"))

    def make_filter_stage(excluded_text: str):
        return lambda spark, docs, data_dir: docs.filter(docs.text != excluded_text)

    def fail(spark, docs, data_dir):
        raise InterruptedError

    def run_pipeline(dataset: str, first_stage, second_stage):
        stages = [("first", first_stage), ("second", second_stage)]
        return corpus_pipeline.run_stages(spark, path(dataset), stages, path("work"))

    with pytest.raises(InterruptedError):
        run_pipeline("corpus", make_filter_stage("a"), fail)
    assert collect_tuples(run_pipeline("corpus", fail, make_filter_stage("b"))) == [
        (2, "c")
    ]
    with pytest.raises(SettingsError):
        run_pipeline("other", fail, fail)
