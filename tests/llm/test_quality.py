"""Tests for the quality rules and their label model. All low-quality texts are synthetic."""

import random
from collections import Counter

import pytest

from millrace import SettingsError
from millrace.llm import plans, plans_sql
from millrace.llm.quality import RULES, fit_label_model, score_quality
from tests.llm.texts import EDGE_CASE_TEXTS, prose, split
from tests.support import assert_same_rows, run_sql, collect_tuples

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(numbered):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<b> ", " \n"], k=n)) for n in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x x x x x",
        "x x x x x x",
        "a\na\r\na",
        prose(1, 40_000) * 2,
    ]
    actual = collect_tuples(score_quality(numbered(*texts)), "doc_id", *COUNT_COLUMNS)
    assert actual == [(i, *reference_counts(text)) for i, text in enumerate(texts)]


def test_label_model_recovers_rule_accuracies_from_votes(frame):
    rng, rows = random.Random(0), []
    accuracy_on_good = (0.98, 0.95, 0.9, 0.7, 0.97)
    accuracy_on_bad = (0.9, 0.6, 0.8, 0.6, 0.7)
    for _ in range(20_000):
        label, accuracies = (
            (1, accuracy_on_good) if rng.random() < 0.7 else (-1, accuracy_on_bad)
        )
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        rows.append(([vote * (rng.random() < 0.8) for vote in votes],))
    model = fit_label_model(frame("votes array<int>", *rows), rules=5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(numbered):
    clean = [prose(seed) for seed in range(60)]
    unterminated = [prose(seed).rstrip(".") for seed in range(60, 75)]
    low_quality = ["### ".join(split(prose(seed))) for seed in range(75, 90)]
    scored_rows = collect_tuples(
        score_quality(numbered(*clean, *unterminated, *low_quality)),
        "doc_id",
        "kept",
        "votes",
    )
    assert [kept for _, kept, _ in scored_rows] == [True] * 75 + [False] * 15
    assert all(-1 in votes for *_, votes in scored_rows[60:75])


def test_clean_corpus_drops_only_documents_below_min_word_count(numbered):
    texts = [*(prose(length, length) for length in range(9, 60)), None]
    scored_df = score_quality(numbered(*texts))
    assert collect_tuples(scored_df.filter("NOT kept"), "n_words", "base_failed") == [
        (0, True),
        (9, True),
    ]


def test_rejects_too_many_rules(numbered):
    with pytest.raises(SettingsError):
        score_quality(numbered(), dict.fromkeys("abcdefghijklm", RULES["length"]))


def test_report_matches_reference_sql_and_held_out_labels(spark, sample_dir):
    report_df = plans.document_quality(spark, sample_dir)
    expected = run_sql(sample_dir, plans_sql.QUALITY_METRICS_SQL)
    assert_same_rows(report_df.drop("kept", "quality"), expected)
    labels = dict(
        collect_tuples(
            spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id", "quality"
        )
    )
    predictions = collect_tuples(report_df.filter("NOT base_failed"), "doc_id", "kept")
    matches = [
        labels[doc_id] == kept for doc_id, kept in predictions if doc_id in labels
    ]
    assert sum(matches) > 0.98 * len(matches)
