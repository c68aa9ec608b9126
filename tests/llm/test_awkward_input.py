"""Test all operators and stages on nulls, duplicates, extreme texts, name clashes, empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from millrace.llm import plans
from millrace.llm.exact_dedup import mark_exact_duplicates
from millrace.llm.language_id import identify_language, train_language_classifier
from millrace.llm.language_model import score_likelihood, train_language_model
from millrace.llm.main_text import extract_main_text
from millrace.llm.mixing import mix_documents
from millrace.llm.packing import pack_chunks
from millrace.llm.quality import score_quality
from millrace.llm.secret_scan import scan_secrets, train_secret_model
from millrace.llm.simhash import mark_near_duplicates
from millrace.llm.substring_dedup import remove_repeated_windows
from tests.llm.texts import EDGE_CASE_TEXTS, prose
from tests.support import collect_dicts, collect_tuples

# Column names the operators use internally, plus one that needs quoting. All must be preserved.
PASSTHROUGH_COLUMNS = "row tie rank block shard draw found words n number node identity axis_0 a.`b".split()

OPERATORS = {
    "quality": lambda docs, _: score_quality(docs),
    "n_removed": lambda docs, _: remove_repeated_windows(docs),
    "base_score": lambda docs, vocab: score_likelihood(
        docs, train_language_model(docs, vocab, passes=1)
    ),
    "text": lambda docs, _: extract_main_text(docs.withColumn("html", col("text"))),
    "lang_pred": lambda docs, vocab: identify_language(
        docs, train_language_classifier(docs, vocab)
    ),
    "secrets": lambda docs, _: scan_secrets(
        docs, train_secret_model(docs, augmented=200)
    ),
    "group_size": lambda docs, _: mark_exact_duplicates(docs),
    "offset": lambda docs, _: pack_chunks(docs.withColumn("length", lit(700))),
    "component": lambda docs, _: mark_near_duplicates(docs),
    "sampled": lambda docs, _: mix_documents(docs, plans.MIXTURE, 0.5),
}


@pytest.fixture(params=["odd rows", "no rows"])
def docs(request, frame):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(12)), prose(12, 50_000), "z9" * 5000]
    rows = [(i, text, "en", "web", 0) for i, text in enumerate(texts)]
    rows += [(None,) * 5, (None,) * 5, rows[8], (9, prose(13), None, None, None)]
    rows += [
        (None, prose(14), "de", "books", 1),
        (2**63 - 1, prose(14), "de", "books", 1),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    conflicting_cols = [
        *PASSTHROUGH_COLUMNS,
        "topic",
        "KEPT",
        *(name.upper() for name in OPERATORS if name != "text"),
    ]
    docs_df = frame(schema, *rows if request.param == "odd rows" else [])
    return docs_df.select("*", *(lit("mine").alias(name) for name in conflicting_cols))


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_populates_every_row_and_preserves_other_columns(
    docs, vocabulary, result
):
    output_df = OPERATORS[result](docs, vocabulary)
    rows = collect_dicts(output_df)
    assert [name for name in output_df.columns if name.lower() == result] == [result]
    assert Counter((row["doc_id"],) for row in rows) == Counter(
        collect_tuples(docs, "doc_id")
    )
    assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    assert all(row[result] not in (None, "mine") for row in rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES[:-1]))
def test_filter_stage_returns_unmodified_subset_of_input(spark, docs, name):
    filtered_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, docs, "")
    before = Counter(collect_tuples(docs))
    after = Counter(collect_tuples(filtered_df))
    assert filtered_df.dtypes == docs.dtypes
    assert after and after < before or not after and not before


def test_pack_stage_emits_first_piece_for_every_row(spark, docs):
    first_pieces_df = corpus_pipeline.pack(spark, docs, "").filter("piece = 0")
    assert collect_tuples(first_pieces_df, "doc_id") == collect_tuples(docs, "doc_id")
