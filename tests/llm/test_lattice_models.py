"""Tests for the subword lattice and the language model and language classifier built on it."""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import plans
from millrace.llm.language_id import identify_language, train_language_classifier
from millrace.llm.language_model import score_likelihood, train_language_model
from millrace.llm.lattice import Lattice, Vocabulary, log_marginals
from tests.llm.texts import EDGE_CASE_TEXTS, lower_ascii, prose, split
from tests.support import collect_dicts, collect_tuples

WORDS = ["a", "unbelievable", "the", "größe", "漢字😀", "x\x00y", "aaaaaa"]


def enumerate_segmentations(
    remaining: bytes, piece_ids: dict[bytes, int]
) -> Iterator[list[int]]:
    if not remaining:
        yield []
    for end in range(1, len(remaining) + 1):
        if remaining[:end] in piece_ids:
            yield from (
                [piece_ids[remaining[:end]], *tail]
                for tail in enumerate_segmentations(remaining[end:], piece_ids)
            )


def test_marginals_and_expected_counts_match_brute_force(vocabulary):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces)}
    marginals, counts = [], np.zeros(len(piece_ids))
    for frequency, word in enumerate(WORDS, 1):
        paths = list(enumerate_segmentations(f" {word}".encode(), piece_ids))
        weights = [vocabulary.prior[path].prod() for path in paths]
        marginals.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights):
            np.add.at(counts, path, frequency * weight / sum(weights))
    lattice = Lattice(pa.array(WORDS), vocabulary)
    log_probs = np.log(vocabulary.prior)
    assert lattice.log_marginals(log_probs) == pytest.approx(marginals)
    assert np.allclose(
        lattice.expected_counts(log_probs, np.arange(len(WORDS)) + 1), counts
    )


def test_very_long_word_does_not_underflow():
    vocab = Vocabulary({b"a": 1, b"aa": 1})
    words = pa.array(["a" * 20_000, "a" * 20_001])
    ((shorter, longer),) = log_marginals(words, vocab, np.log(vocab.prior)[None])
    piece_prob = vocab.prior[0]
    assert longer - shorter == pytest.approx(
        math.log((piece_prob + math.sqrt(piece_prob**2 + 4 * piece_prob)) / 2)
    )


@pytest.mark.parametrize("common_words", [0, 12, 500_000])
def test_likelihood_scores_match_reference(numbered, vocabulary, common_words):
    train_texts = [
        *(prose(seed) for seed in range(8)),
        *EDGE_CASE_TEXTS,
        "THE " + "long" * 30,
    ]
    texts = [*train_texts, prose(99), "never seen never seen"]
    model = train_language_model(numbered(*train_texts), vocabulary, passes=1)
    scored_rows = collect_dicts(
        score_likelihood(numbered(*texts), model, common_words=common_words)
    )

    counts = Counter(
        token for text in train_texts for token in [*split(lower_ascii(text)), None]
    )
    for row, text in zip(scored_rows, texts, strict=True):
        words = split(lower_ascii(text))
        frequencies = [counts[token] for token in [*words, None]]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in frequencies
        )
        marginals = log_marginals(
            pa.array(words, pa.string()), vocabulary, model.log_probs[None]
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            counts.total(),
            pytest.approx(base_score),
        )
        assert row["score"] == pytest.approx(
            (marginals.sum() + model.log_end) / math.log(10)
        )
    assert np.exp(model.log_probs).sum() + math.exp(model.log_end) == pytest.approx(1)


def test_training_raises_likelihood_of_unseen_prose_above_noise(numbered, vocabulary):
    train_df = numbered(*(prose(seed, 500) for seed in range(10)))
    test_df = numbered(prose(99), prose(99)[::-1])
    models = (train_language_model(train_df, vocabulary, passes) for passes in (0, 2))
    before, after = (
        dict(collect_tuples(score_likelihood(test_df, m), "doc_id", "score"))
        for m in models
    )
    assert before[0] < after[0] < 0 and after[1] < after[0]


def test_empty_training_set_has_no_known_tokens(numbered, vocabulary):
    scored_df = score_likelihood(
        numbered("some words"), train_language_model(numbered(), vocabulary)
    )
    assert collect_tuples(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [(3, 0, 0, 0)]


def test_identifies_language_from_letters_only(frame, numbered, vocabulary):
    train_df = frame(
        "text string, lang string",
        ("the weather is nice and the children are playing in the garden " * 50, "en"),
        ("das wetter ist schön und die kinder spielen im garten " * 50, "de"),
        ("погода хорошая и дети играют в саду " * 50, "ru"),
        ("left out", None),
    )
    texts = [
        "THE CHILDREN!! are 12 | 34",
        "die Kinder",
        "1 " * 5000 + "дети",
        "12 + ́!",
        None,
    ]
    predictions_df = identify_language(
        numbered(*texts), train_language_classifier(train_df, vocabulary)
    )
    _, languages, scores = zip(
        *collect_tuples(predictions_df, "doc_id", "lang_pred", "score")
    )
    assert languages == ("en", "de", "ru", "und", "und")
    assert all(0.5 < score <= 1 for score in scores[:3]) and scores[3:] == (0, 0)

    untrained_model = train_language_classifier(
        train_df.filter("lang IS NULL"), vocabulary
    )
    assert collect_tuples(
        identify_language(numbered("words"), untrained_model), "lang_pred"
    ) == [("und",)]


def test_language_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = plans.document_language(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(plans.documents(spark, sample_dir), "doc_id")
    pairs = collect_tuples(labelled_df, "lang", "lang_pred")
    assert sum(lang == lang_pred for lang, lang_pred in pairs) > 0.98 * len(pairs) > 0
