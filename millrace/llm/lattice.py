"""Unigram models over subword pieces, marginalised over all segmentations (Kudo, 2018).

Each word is prefixed with a space, and no piece crosses a word boundary. A text's lattice is
therefore the concatenation of its word lattices, so each distinct word is evaluated only once.
"""

from collections.abc import Callable, Iterator, Mapping
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    LARGE_SLICE_BYTES,
    sizes_to_offsets,
    iter_slices,
    unpack,
)
from millrace.llm.columns import repartition_small_input
from millrace.workspace import materialize

_LATTICE_BYTES = 128 << 10
_ROOT = 0

# Strength of the prior, as a total pseudocount of pieces.
_PRIOR_PIECES = 1000


class Vocabulary:
    """A fixed subword vocabulary with prior probabilities and byte fallback to cover any text.

    The pieces are stored reversed in a double-array trie: the child of node ``n`` for byte
    ``b`` is ``base[n] + b``, provided that its ``parent`` is ``n``.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        single_bytes = dict.fromkeys(
            (bytes([b]) for b in range(256)), min(weights.values())
        )
        weights = single_bytes | {
            p: w for p, w in weights.items() if p and b" " not in p[1:]
        }
        self.pieces = list(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())
        self.base, self.parent, self.piece_at = _build_double_array_trie(self.pieces)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model, weighted by its scores.

        A unigram model's scores are log probabilities. A BPE model's scores are integers that only
        rank the pieces, so they are converted to weights using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        is_special = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_byte(ids)], axis=0
        )
        ids = np.flatnonzero(~is_special).tolist()
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable"))
        weights = 1 / (ranks + 10) if np.all(scores % 1 == 0) else np.exp(scores)
        pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
        return cls(dict(zip(pieces, weights.tolist())))

    def log_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Convert each row of piece counts to natural log probabilities, smoothed by the prior."""
        smoothed = counts + _PRIOR_PIECES * self.prior
        return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


class Lattice:
    """The segmentation lattice for a batch of words.

    A node is a word's prefix of ``t`` bytes, and an edge is a piece. Nodes are ordered by ``t`` and
    edges by target node, so each dynamic programming step is vectorised across all words.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        prefixed_words = pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        data, offsets = unpack(prefixed_words, np.uint8)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        level_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        level_offsets = sizes_to_offsets(level_sizes)
        node_level = np.repeat(np.arange(len(level_sizes)), level_sizes)
        node_word = np.arange(level_offsets[-1]) - level_offsets[node_level]
        byte_positions = offsets[longest_first][node_word] + node_level

        edges = []
        in_degree = np.zeros(level_offsets[-1], np.int16)
        nodes = np.arange(level_offsets[1], level_offsets[-1])
        state = np.full(len(nodes), _ROOT)
        for length in count(1):
            child = vocabulary.base[state] + data[byte_positions[nodes] - length]
            matches = np.flatnonzero(vocabulary.parent[child] == state)
            if not len(matches):
                break
            nodes, state = nodes[matches], child[matches]
            terminals = np.flatnonzero(vocabulary.piece_at[state] >= 0)
            ends = nodes[terminals]
            edges.append(
                (length, ends, in_degree[ends], vocabulary.piece_at[state[terminals]])
            )
            in_degree[ends] += 1

        self._first_edge = sizes_to_offsets(in_degree)
        self._start, self._piece = np.empty((2, self._first_edge[-1]), np.int64)
        for length, ends, edge_ranks, pieces in edges:
            idx = self._first_edge[ends] + edge_ranks
            self._start[idx], self._piece[idx] = (
                level_offsets[node_level[ends] - length] + node_word[ends],
                pieces,
            )
        self._levels = level_offsets[1:]
        self._final = level_offsets[lengths] + np.argsort(longest_first)

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over its segmentations."""
        return self._forward(log_probs[self._piece])[self._final]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies."""
        edge_weights = log_probs[self._piece]
        alpha = self._forward(edge_weights)
        ends = np.repeat(np.arange(len(alpha)), np.diff(self._first_edge))
        edge_counts = np.exp(alpha[self._start] + edge_weights - alpha[ends])
        node_counts = np.zeros(len(alpha))
        node_counts[self._final] = frequencies
        for stop, start in pairwise(self._first_edge[self._levels[::-1]]):
            edge_counts[start:stop] *= node_counts[ends[start:stop]]
            node_counts[self._start[start:stop]] += edge_counts[start:stop]
        return np.bincount(self._piece, edge_counts, len(log_probs))

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        alpha = np.zeros(self._levels[-1])
        for low, high in pairwise(self._levels):
            start = self._first_edge[low]
            stop = self._first_edge[high]
            incoming = alpha[self._start[start:stop]] + edge_weights[start:stop]
            alpha[low:high] = np.logaddexp.reduceat(
                incoming, self._first_edge[low:high] - start
            )
        return alpha


def log_marginals(
    words: pa.Array, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Compute ``Lattice.log_marginals`` for each model's ``log_probs`` row, in bounded memory."""
    marginals = np.empty((len(log_probs), len(words)))
    for start, word_slice in iter_slices(words, _LATTICE_BYTES):
        lattice = Lattice(word_slice, vocabulary)
        marginals[:, start : start + len(word_slice)] = [
            lattice.log_marginals(row) for row in log_probs
        ]
    return marginals


def count_words(
    texts: DataFrame, count_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
) -> DataFrame:
    """Return a materialized table of ``model``, ``word`` and count ``n``, pre-aggregated per task.

    Args:
        texts: A non-null ``text`` column and the index of the ``model`` to train on it.
        count_fn: Returns the distinct words in an array of texts and their counts.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id, batch in _split_by_model(batches):
            for _, text_slice in iter_slices(batch["text"], LARGE_SLICE_BYTES):
                words, counts = count_fn(text_slice)
                model_ids = np.full(len(words), model_id, np.int32)
                yield pa.record_batch({"model": model_ids, "word": words, "n": counts})

    partial_counts = texts.mapInArrow(count_batches, "model int, word string, n long")
    return materialize(
        partial_counts.groupBy("model", "word").agg(F.sum("n").alias("n")), "words"
    )


def count_pieces(
    word_counts: DataFrame, vocabulary: Vocabulary, n_models: int, passes: int
) -> np.ndarray:
    """Estimate piece counts, one row per model, by expectation-maximisation from the prior.

    Each pass runs one job over the ``count_words`` output and collects one count per piece.
    """
    counts = np.zeros((n_models, len(vocabulary.pieces)))
    for _ in range(passes):
        counts = _compute_expected_counts(
            word_counts, vocabulary, vocabulary.log_probabilities(counts)
        )
    return counts


def _compute_expected_counts(
    word_counts: DataFrame, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(log_probs.shape)
        for model_id, batch in _split_by_model(batches):
            for start, words in iter_slices(batch["word"], _LATTICE_BYTES):
                frequencies = batch["n"].to_numpy()[start : start + len(words)]
                totals[model_id] += Lattice(words, vocabulary).expected_counts(
                    log_probs[model_id], frequencies
                )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": totals.flat[nonzero_indices]}
        )

    partial_counts = repartition_small_input(word_counts).mapInArrow(
        run_e_step, "cell long, n double"
    )
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(log_probs.shape)
    counts.flat[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return counts


def _split_by_model(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        model_ids = batch["model"].unique().to_pylist()
        for model_id in model_ids:
            yield model_id, (
                batch.filter(pc.equal(batch["model"], model_id))
                if model_ids[1:]
                else batch
            )


def _build_double_array_trie(pieces: list[bytes]) -> np.ndarray:
    """Build ``base``, ``parent`` and ``piece_at``, padded so every byte lookup is in bounds."""
    children: dict[bytes, set[int]] = {}
    for piece in pieces:
        for i, byte in enumerate(piece):
            children.setdefault(piece[i + 1 :], set()).add(byte)
    size = sum(max(labels) - min(labels) + 1 for labels in children.values()) + 2 * 256
    trie = np.full((3, size), -1)
    base, parent, piece_at = trie
    base[:], nodes, next_free = 0, {b"": _ROOT}, 256
    for suffix in sorted(children, key=len):
        node, labels = nodes[suffix], children[suffix]
        base[node] = offset = next_free - min(labels)
        next_free = offset + max(labels) + 1
        for byte in labels:
            nodes[bytes([byte]) + suffix], parent[offset + byte] = offset + byte, node
    piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))
    return trie
