"""Language identification with one unigram model of subword pieces per language.

All languages share a fixed public vocabulary and differ only in their piece probabilities.
A text's likelihood in a language is summed over all its segmentations, so no language is favoured
by a particular tokenization. Only lowercased runs of letters are scored, because digits and
symbols indicate the type of content more than its language.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from millrace.errors import SettingsError
from millrace.llm.batches import (
    LARGE_SLICE_BYTES,
    Words,
    map_text_batches,
    sum_segments,
)
from millrace.llm.columns import (
    unnest_row,
    nest_row,
    repartition_small_input,
    or_empty,
    deterministic_uniform,
)
from millrace.llm.lattice import Vocabulary, count_pieces, count_words, log_marginals

UNDETERMINED = "und"

# Limits the size of the broadcast model, which stores one value per piece per language.
MAX_LANGUAGES = 512


class LanguageClassifier(NamedTuple):
    """Per-language priors and piece probabilities, stored as natural logarithms."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        letters = _LetterRuns(texts)
        marginals = log_marginals(letters.runs, self.vocabulary, self.log_probs)
        log_joint = (
            np.array([letters.sum_per_text(m) for m in marginals])
            + self.log_priors[:, None]
        )
        has_letters = letters.sum_per_text(np.ones(len(letters.runs))) > 0
        best_idx = np.where(has_letters, log_joint.argmax(axis=0), len(self.languages))
        posterior = has_letters / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        return pa.array([*self.languages, UNDETERMINED]).take(best_idx), posterior


def train_language_classifier(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    docs_per_language: int = 20_000,
    passes: int = 2,
) -> LanguageClassifier:
    """Train a classifier on ``text`` and ``lang``, skipping rows with a null language.

    Args:
        docs_per_language: Languages with more documents are downsampled to about this many, using
            a hash of the text. Duplicate texts count once.
        passes: Number of expectation-maximisation iterations, starting from the vocabulary's
            scores.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), or_empty("text").alias("text")
    ).dropna()
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise SettingsError(f"The documents name more than {MAX_LANGUAGES} languages")
    model_idx = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")) - 1
    )
    sample_rates = lit([docs_per_language / n for n in doc_counts.values()]).cast(
        "array<double>"
    )
    sample_df = (
        labelled_df.select(model_idx.cast("int").alias("model"), "text")
        .filter(deterministic_uniform("text") < get(sample_rates, col("model")))
        .distinct()
    )
    piece_counts = count_pieces(
        count_words(sample_df, _count_letter_runs), vocabulary, len(doc_counts), passes
    )
    log_priors = np.log([n / sum(doc_counts.values()) for n in doc_counts.values()])
    log_probs = vocabulary.log_probabilities(piece_counts)
    return LanguageClassifier(vocabulary, list(doc_counts), log_priors, log_probs)


def identify_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Predict each row's language using only its full text, without a shuffle.

    Returns:
        The input columns plus ``lang_pred`` and its posterior probability ``score``, which replace
        any columns of the same name. Ties are broken alphabetically. Text that is null or has no
        letters gets ``und`` and 0, as does every text if the classifier has no languages.
        Duplicate rows get the same prediction, and empty input produces an empty result.
    """
    fields = {"lang_pred": "string", "score": "double"}
    prediction = map_text_batches(
        "text", classifier.classify, fields, LARGE_SLICE_BYTES
    )
    return unnest_row(
        nest_row(repartition_small_input(docs), found=prediction).select(
            "row", "found.*"
        ),
        *fields,
    )


class _LetterRuns:
    """The distinct letter runs in a batch of texts, extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        words, self._word_index, self._text_bounds = Words.of(texts).distinct()
        letters = pc.replace_substring_regex(
            pc.binary_join_element_wise("", pc.utf8_lower(words), " "),
            r"[^\pL\pM]\PL*",
            " ",
        )
        self.runs, self._run_index, self._word_bounds = Words.of(letters).distinct()

    def sum_per_text(self, run_values: np.ndarray) -> np.ndarray:
        word_sums = sum_segments(run_values[self._run_index], self._word_bounds)
        return sum_segments(word_sums[self._word_index], self._text_bounds)

    def frequencies(self) -> np.ndarray:
        run_weights = np.repeat(
            np.bincount(self._word_index), np.diff(self._word_bounds)
        )
        return np.bincount(self._run_index, run_weights).astype(np.int64)


def _count_letter_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    letters = _LetterRuns(texts)
    return letters.runs, letters.frequencies()
