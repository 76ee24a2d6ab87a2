"""Segmentation lattice for scoring words against a fixed subword vocabulary."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillbook.llm.batches import to_byte_buffer

WORD_START = b" "
_DEAD_END, _ROOT = 0, 1
_BATCH_BYTES = 2**16


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Load a SentencePiece model and return the log weight of each piece, keyed by its bytes.

    Unigram scores are already log weights. BPE scores only rank the pieces, so the ranks are
    converted to weights using Zipf's law. Byte pieces rank last.
    """
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    scores = {
        model.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in reserved_checks)
    }
    if all(score.is_integer() for score in scores.values()):
        ranked = sorted(scores, key=scores.get, reverse=True)
        return {piece: -np.log(rank) for rank, piece in enumerate(ranked, 1)}
    return scores


class Lattice(NamedTuple):
    """A trie of subword pieces. ``steps[node, byte]`` is the next node, and ``log_probs[node]`` is
    the natural log probability of the piece ending at that node, or -inf if there is none.
    """

    steps: np.ndarray
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> Lattice:
        """Build the trie and normalise the scores. Single bytes missing from the vocabulary get
        the minimum score, so that every word can be segmented."""
        min_score = min(scores.values(), default=0.0)
        pieces = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        transitions = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            transitions[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        log_weights = np.array(
            [-np.inf, *(pieces.get(prefix, -np.inf) for prefix in prefixes)]
        )
        return cls(transitions, log_weights - np.logaddexp.reduce(log_weights))

    def _edges(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batch words by length and yield row indices and nodes by [start, size - 1, word]."""
        data, offsets = to_byte_buffer(words)
        order = np.argsort(np.diff(offsets), kind="stable")
        lengths, group_starts = np.unique(np.diff(offsets)[order], return_index=True)
        for length, group in zip(lengths, np.split(order, group_starts[1:])):
            batch_size = _BATCH_BYTES // (length + 1) + 1
            for rows in (
                group[i : i + batch_size] for i in range(0, len(group), batch_size)
            ):
                word_bytes = np.full((length + 1, len(rows)), WORD_START[0], np.uint8)
                word_bytes[1:] = data[offsets[rows] + np.arange(length)[:, None]]
                levels = [self.steps[_ROOT, word_bytes]]
                while (size := len(levels)) <= length and levels[-1].any():
                    level = np.full_like(levels[-1], _DEAD_END)
                    level[:-size] = self.steps[levels[-1][:-size], word_bytes[size:]]
                    levels.append(level)
                yield rows, np.stack(levels, axis=1)

    def _forward(self, edges: np.ndarray) -> np.ndarray:
        """Return the log probability of each word prefix, summed over its segmentations."""
        length, max_piece_len, n_words = edges.shape
        alpha = np.full((length + max_piece_len, n_words), -np.inf)
        alpha[0] = 0
        for start, nodes in enumerate(edges):
            next_alpha = alpha[start + 1 : start + 1 + max_piece_len]
            np.logaddexp(
                next_alpha, alpha[start] + self.log_probs.take(nodes), out=next_alpha
            )
        return alpha[: length + 1]

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's marginal log likelihood (base e), including its leading space."""
        result = np.empty(len(words))
        for rows, edges in self._edges(words):
            result[rows] = self._forward(edges)[-1]
        return result

    def expected_uses(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts per node by forward-backward, weighted by word count."""
        expected_counts = np.zeros(len(self.log_probs))
        for rows, edges in self._edges(words):
            length, max_piece_len, n_words = edges.shape
            alpha = self._forward(edges)
            alpha += np.log(counts[rows]) - alpha[-1]
            beta = np.full((length + max_piece_len, n_words), -np.inf)
            beta[length] = 0
            for start in reversed(range(length)):
                suffix_scores = (
                    self.log_probs.take(edges[start])
                    + beta[start + 1 : start + 1 + max_piece_len]
                )
                beta[start] = np.logaddexp.reduce(suffix_scores)
                np.add.at(
                    expected_counts,
                    edges[start].ravel(),
                    np.exp(alpha[start] + suffix_scores).ravel(),
                )
        return expected_counts
