"""Document likelihood scoring with a subword lattice model and a word-count baseline.

The subword pieces come from an existing vocabulary and stay fixed. Their probabilities are
initialised from its scores and re-estimated on the training texts. Only ASCII is lower-cased.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from millrace.llm.batches import (
    LARGE_SLICE_BYTES,
    Words,
    sizes_to_offsets,
    map_text_batches,
    sum_segments,
)
from millrace.llm.columns import unnest_row, nest_row, repartition_small_input, or_empty
from millrace.llm.lattice import Vocabulary, count_pieces, count_words, log_marginals
from millrace.workspace import materialize

# Longer words are never broadcast, which bounds the broadcast in bytes as well as in rows.
_MAX_COMMON_WORD_BYTES = 64

_SCORE_FIELDS = {
    "n_words": "long",
    "log_words": "double",
    "n_common": "long",
    "log_common": "double",
    "others": "array<string>",
}


class LanguageModel(NamedTuple):
    """A unigram language model over subword pieces and an end-of-text token.

    ``log_probs`` and ``log_end`` are the natural log probabilities of the pieces and the end token.
    The ``word_counts`` table grows with the corpus, so it stays distributed.
    """

    vocabulary: Vocabulary
    log_probs: np.ndarray
    log_end: float
    word_counts: DataFrame
    documents: int


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = 2
) -> LanguageModel:
    """Count the words in all documents and fit the piece probabilities to those counts.

    Duplicate rows are all counted. If ``passes`` is 0 or there are no documents, the vocabulary's
    scores are used unchanged.
    """
    texts = repartition_small_input(docs).select(
        lit(0).alias("model"), or_empty("text").alias("text")
    )
    word_counts = count_words(texts, _count_batch_words)
    n_docs = docs.count()
    (piece_counts,) = count_pieces(word_counts, vocabulary, 1, passes)
    n_tokens = (
        piece_counts.sum() if passes else word_counts.agg(F.sum("n")).first()[0] or 0
    )
    end_prob = (n_docs + 1) / (n_tokens + n_docs + 2)
    log_probs = vocabulary.log_probabilities(piece_counts) + math.log1p(-end_prob)
    return LanguageModel(vocabulary, log_probs, math.log(end_prob), word_counts, n_docs)


def score_likelihood(
    docs: DataFrame,
    model: LanguageModel,
    *,
    common_words: int = 500_000,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the log likelihood of each row's full text, without shuffling the text.

    A text's tokens are its words plus an end-of-text token, so a null or empty text has one token.
    Duplicate rows and ids are scored independently. Empty input gives empty output.

    Args:
        common_words: Maximum number of frequent words whose counts are broadcast. This keeps hot
            keys out of the lookup join for the remaining words and does not affect the results.
        keep: The input columns to return, by default all. Omit the text if it is not needed.

    Returns:
        The ``keep`` columns plus the following, which replace any of the same name: ``n_tokens``;
        ``n_known``, the number of tokens seen in training; ``train_tokens``; ``base_score``, the
        log10 probability under add-one smoothed token counts; and ``score``, the log10 probability
        marginalised over all segmentations.
    """
    total_words, n_distinct, is_common = _summarise_counts(
        model.word_counts, common_words
    )
    common_counts = (
        model.word_counts.filter(is_common)
        .select("word", "n")
        .toArrow()
        .combine_chunks()
    )
    score_batch = partial(
        _score_texts, model.vocabulary, model.log_probs, common_counts
    )
    text_stats = map_text_batches("text", score_batch, _SCORE_FIELDS, LARGE_SLICE_BYTES)
    df = nest_row(repartition_small_input(docs), keep, found=text_stats).select(
        "row", "found.*"
    )
    df = materialize(
        df.withColumn("number", monotonically_increasing_id()), "likelihood"
    )

    rare_stats = (
        df.select("number", explode("others").alias("word"))
        .join(model.word_counts.filter(~is_common), "word")
        .groupBy("number")
        .agg(count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("log_rare"))
    )
    end_is_known = int(model.documents > 0)
    train_tokens = total_words + model.documents
    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_common") + zeroifnull("log_rare") + math.log10(model.documents + 1)
    )
    log_total = math.log10(train_tokens + n_distinct + end_is_known + 1)
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": col("n_common") + zeroifnull("n_rare") + end_is_known,
        "train_tokens": lit(train_tokens).cast("bigint"),
        "base_score": log_counts - n_tokens * log_total,
        "score": (col("log_words") + model.log_end) / math.log(10),
    }
    return unnest_row(
        df.join(rare_stats, "number", "left").withColumns(output_columns),
        *output_columns,
    )


def _summarise_counts(
    word_counts: DataFrame, common_words: int
) -> tuple[int, int, Column]:
    """Return total and distinct word counts, and a filter for up to ``common_words`` top words."""
    buckets = word_counts.groupBy(floor(log2("n"))).agg(
        F.max("n"), count("*"), F.sum("n")
    )
    total_words = n_distinct = max_rare_count = 0
    for _, bucket_max, bucket_size, bucket_total in sorted(
        buckets.collect(), reverse=True
    ):
        total_words = total_words + bucket_total
        n_distinct = n_distinct + bucket_size
        if n_distinct > common_words:
            max_rare_count = max(max_rare_count, bucket_max)
    is_short = octet_length("word") <= _MAX_COMMON_WORD_BYTES
    return total_words, n_distinct, (col("n") > max_rare_count) & is_short


def _count_batch_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, counts = Words.of(pc.ascii_lower(texts)).flat.value_counts().flatten()
    return words, counts.to_numpy()


def _score_texts(
    vocabulary: Vocabulary,
    log_probs: np.ndarray,
    common_counts: pa.Table,
    texts: pa.Array,
):
    distinct_words, indices, offsets = Words.of(pc.ascii_lower(texts)).distinct()
    (marginals,) = log_marginals(distinct_words, vocabulary, log_probs[None])
    counts = (
        common_counts["n"]
        .take(pc.index_in(distinct_words, common_counts["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_uncommon = (counts == 0)[indices]
    n_words = np.diff(offsets)
    n_uncommon = sum_segments(is_uncommon, offsets)
    return (
        n_words,
        sum_segments(marginals[indices], offsets),
        n_words - n_uncommon,
        sum_segments(np.log10(counts + 1)[indices], offsets),
        pa.ListArray.from_arrays(
            sizes_to_offsets(n_uncommon), distinct_words.take(indices[is_uncommon])
        ),
    )
