"""Tests for substring deduplication over sliding word windows."""

import random

import numpy as np
import pytest

from millrace.llm import plans, plans_sql
from millrace.llm.substring_dedup import count_min_estimates, remove_repeated_windows
from tests.llm.texts import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose, split
from tests.support import assert_same_rows, physical_plan, run_sql, collect_tuples


def reference_substring_dedup(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, deduped = set(), []
    for words in map(split, texts):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduped.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return deduped


@pytest.mark.parametrize(
    ("size", "block_bytes"), [(1, 1 << 20), (5, 200), (20, 20_000)]
)
def test_matches_sequential_reference_for_any_block_size(numbered, size, block_bytes):
    rng = random.Random(size)
    shared_passage = prose(0, 30)
    random_texts = [
        " ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)
    ]
    overlapping_texts = [
        f"{prose(seed, 25)}\n{shared_passage}\t{prose(-seed, 3)}"
        for seed in range(1, 30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *overlapping_texts,
        "echo " * 100,
        *EDGE_CASE_TEXTS,
    ]
    deduped_df = remove_repeated_windows(
        numbered(*texts), size, block_bytes=block_bytes
    )
    actual = [
        (split(text), n_words - n_removed)
        for _, text, n_words, n_removed in collect_tuples(deduped_df)
    ]
    assert actual == [
        (words, len(words)) for words in reference_substring_dedup(texts, size)
    ]


def test_preserves_whitespace_and_keeps_passage_in_lowest_doc_id(frame):
    rows = [(None, "a b c"), (7, "x\n\na b\nc y\tz"), (-3, " a  b c "), (9, None)]
    deduped_df = remove_repeated_windows(
        frame(DOCUMENT_SCHEMA, *rows, (5, "p q r"), (5, "p q r")), 3
    )
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (None, ""),
        (-3, " a  b c "),
        (5, ""),
        (5, "p q r"),
        (7, "x\n\ny\tz"),
        (9, None),
    ]


def test_count_min_sketch_never_underestimates_and_filters_most_unique_windows():
    keys = np.random.default_rng(0).integers(1 << 32, size=100_000, dtype=np.uint32)
    estimates = count_min_estimates(np.concatenate([keys, keys[:5000]]))
    assert estimates.min() == 1 and estimates[:5000].min() == 2
    assert (estimates[5000:100_000] > 1).mean() < 0.01


def test_shuffles_texts_once(numbered):
    deduped_df = remove_repeated_windows(numbered(prose(1), prose(1)))
    deduped_df.collect()
    assert (
        physical_plan(deduped_df).partition("Initial Plan")[0].count("ReusedExchange")
        == 2
    )


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, plans_sql.SUBSTRING_DEDUP_SQL)
    assert_same_rows(plans.repeated_passages(spark, sample_dir), expected)


def test_doc_id_tie_breaking_is_independent_of_block_size(frame):
    docs = frame(DOCUMENT_SCHEMA, *((7, f"own{n} a b c") for n in range(40)))
    results = [
        collect_tuples(
            remove_repeated_windows(docs, window=3, block_bytes=size),
            "n_removed",
            "text",
        )
        for size in (20, 90, 1 << 20)
    ]
    assert results[0] == results[1] == results[2]
    assert [n_removed for n_removed, _ in results[0]] == [0] + [3] * 39
