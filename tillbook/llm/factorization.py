"""A factorization machine on sets of terms (Rendle, "Factorization Machines", ICDM 2010).

Each term has a linear weight and a latent vector, and each pair of terms in a row contributes the
inner product of their vectors. Rows are sparse throughout: a training step reads and updates only
the terms in its mini-batch, so the vocabulary can be arbitrarily large.

The objective is log loss with an L2 penalty on all latent vectors. Lasso penalties also shrink the
weights, and the vectors of individually uninformative terms, to exactly zero, so irrelevant terms
in a long text contribute nothing. Such a term keeps its vector if its interactions outweigh the
penalty.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

from tillbook.llm.batches import ranges

# Initial AdaGrad accumulator values. They damp the updates for terms that occur in few rows.
WEIGHT_CAUTION, FACTOR_CAUTION = 1e-4, 1e-2


@dataclass(frozen=True)
class TrainingSettings:
    factors: int = 4
    steps: int = 400
    batch_rows: int = 256
    # A row has far more pairs than terms, so vectors use a lower learning rate than weights.
    weight_rate: float = 2.0
    factor_rate: float = 0.1
    first_factor_size: float = 0.05
    # Penalties scale as 1 / sqrt(row count), like the noise they need to outweigh.
    weight_lasso: float = 0.003
    factor_lasso: float = 0.15
    factor_ridge: float = 0.003
    # Information gain (nats) that some of millions of terms reach by chance. Far below this, a
    # term's weight is learnt slower and penalised more. Below half, the lasso applies to its vector.
    chance_gain: float = 15.0
    # Initial multiplier on the weights' lasso penalty, annealed over the first half of training.
    # Otherwise rare terms would overfit the labels before any interaction had been learnt.
    first_strictness: float = 30.0


class FactorizationMachine(NamedTuple):
    """Model parameters. Row i of ``weights`` and ``factors`` is for hashed term ``terms[i]``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


class SparseRows(NamedTuple):
    """A sparse binary matrix: term ids in row order (``columns``) and row lengths (``sizes``)."""

    columns: np.ndarray
    sizes: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-term ``values`` for each row."""
        sums = np.zeros(len(self.sizes))
        is_nonempty = self.sizes > 0
        starts = (self.sizes.cumsum() - self.sizes)[is_nonempty]
        sums[is_nonempty] = np.add.reduceat(values.take(self.columns), starts)
        return sums

    def column_sums(self, values: np.ndarray, num_terms: int) -> np.ndarray:
        """Sum the per-row ``values`` for each term."""
        return np.bincount(
            self.columns, np.repeat(values, self.sizes), num_terms
        ).astype(float)

    def compacted(self) -> tuple[np.ndarray, SparseRows]:
        """Return the distinct term ids, and the rows with their terms reindexed from 0."""
        is_present = np.zeros(self.columns.max(initial=0) + 1, bool)
        is_present[self.columns] = True
        new_ids = is_present.cumsum(dtype=np.int32) - 1
        return np.flatnonzero(is_present), SparseRows(new_ids[self.columns], self.sizes)

    def pick(self, row_ids: np.ndarray) -> SparseRows:
        starts = (self.sizes.cumsum() - self.sizes)[row_ids]
        sizes = self.sizes[row_ids]
        return SparseRows(self.columns[ranges(starts, sizes)], sizes)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def predict(
    rows: SparseRows, model: FactorizationMachine
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each row's probability and factor sums, whose squares give all pair interactions."""
    factor_sums = [rows.row_sums(factor) for factor in model.factors.T]
    unary_scores = rows.row_sums(model.weights - _squared_norms(model.factors) / 2)
    logits = model.bias + unary_scores + sum(total**2 for total in factor_sums) / 2
    return (1 + np.tanh(logits / 2)) / 2, factor_sums


def information_gains(
    rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Return each term's information gain: the reduction in total label entropy, in nats."""

    def entropy(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
        counts = np.stack((positive, total - positive)).clip(1e-9)
        return (counts * np.log(counts.sum(axis=0) / counts)).sum(axis=0)

    num_terms = rows.columns.max(initial=-1) + 1
    pos_weights = sample_weights * labels
    support = rows.column_sums(sample_weights, num_terms)
    pos_support = rows.column_sums(pos_weights, num_terms)
    absent_entropy = entropy(
        pos_weights.sum() - pos_support, sample_weights.sum() - support
    )
    return (
        entropy(pos_weights.sum(), sample_weights.sum())
        - entropy(pos_support, support)
        - absent_entropy
    )


def init_factors(frequencies: np.ndarray, settings: TrainingSettings) -> np.ndarray:
    """Initialise the latent vectors randomly, with smaller values for rare terms.

    With all-zero vectors, every vector's gradient would be zero.
    """
    noise = np.random.default_rng(0).normal(size=(len(frequencies), settings.factors))
    return settings.first_factor_size * np.sqrt(frequencies)[:, None] * noise


def _adagrad_step(
    accum: np.ndarray, term_ids: np.ndarray, squared_grads: np.ndarray, lr: float
) -> np.ndarray:
    """Accumulate the given terms' squared gradients in place and return their step sizes."""
    accum[term_ids] += squared_grads
    return lr / np.sqrt(accum[term_ids])


def train(
    examples: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    settings: TrainingSettings,
) -> FactorizationMachine:
    """Minimise the loss with proximal AdaGrad, weighting rows by ``sample_weights``.

    Rows are assigned to mini-batches round-robin, and training cycles through the batches.
    """
    terms, rows = examples.compacted()
    total_weight = sample_weights.sum()
    pos_weight = sample_weights @ labels
    bias = np.log((pos_weight + 0.5) / (total_weight - pos_weight + 0.5))
    bias_accum = WEIGHT_CAUTION
    gains = information_gains(rows, labels, sample_weights)
    confidences = (gains + 1) / (gains + 1 + settings.chance_gain)
    confidences = confidences / confidences.max(initial=0)
    is_informative = gains >= settings.chance_gain / 2
    weights = np.zeros(len(terms))
    weight_accum = np.full(len(terms), WEIGHT_CAUTION)
    frequencies = rows.column_sums(sample_weights / total_weight, len(terms))
    factors = init_factors(np.where(is_informative, 1, frequencies), settings)
    factor_accum = np.full(len(terms), FACTOR_CAUTION)

    num_batches = -(-len(labels) // settings.batch_rows)
    batch_row_ids = (
        np.arange(start, len(labels), num_batches) for start in range(num_batches)
    )
    batches = [(row_ids, *rows.pick(row_ids).compacted()) for row_ids in batch_row_ids]
    # A term is only penalised in batches that contain it, so scale its penalty up to compensate.
    batches_per_term = np.zeros(len(terms))
    for _, term_ids, _ in batches:
        batches_per_term[term_ids] += 1
    penalty_scale = num_batches / batches_per_term / np.sqrt(total_weight)

    for step, (row_ids, term_ids, batch) in enumerate(
        islice(cycle(batches), settings.steps)
    ):
        weight = weights[term_ids]
        factor = factors[term_ids]
        confidence = confidences[term_ids]
        scale = penalty_scale[term_ids]
        predictions, factor_sums = predict(
            batch, FactorizationMachine(term_ids, bias, weight, factor)
        )
        error = (
            (predictions - labels[row_ids])
            * sample_weights[row_ids]
            * num_batches
            / total_weight
        )
        weight_grad = batch.column_sums(error, len(term_ids))
        factor_grad = -weight_grad[:, None] * factor
        for column, row_sums in zip(factor_grad.T, factor_sums):
            column += batch.column_sums(error * row_sums, len(term_ids))

        bias_accum += error.sum() ** 2
        bias -= settings.factor_rate * error.sum() / np.sqrt(bias_accum)

        lr = confidence * _adagrad_step(
            weight_accum,
            term_ids,
            (confidence * weight_grad) ** 2,
            settings.weight_rate,
        )
        weight -= lr * confidence * weight_grad
        lasso_multiplier = settings.first_strictness ** max(
            0, 1 - 2 * step / settings.steps
        )
        threshold = lr * scale * settings.weight_lasso * lasso_multiplier
        weights[term_ids] = weight = weight - weight.clip(-threshold, threshold)

        lr = _adagrad_step(
            factor_accum, term_ids, _squared_norms(factor_grad), settings.factor_rate
        )
        factor -= lr[:, None] * factor_grad
        threshold = lr * scale * settings.factor_lasso * ~is_informative[term_ids]
        shrinkage = (1 - threshold / np.sqrt(_squared_norms(factor)).clip(1e-12)).clip(
            0
        )
        factors[term_ids] = (
            factor * (shrinkage / (1 + lr * scale * settings.factor_ridge))[:, None]
        )

    is_nonzero = (weights != 0) | factors.any(axis=1)
    return FactorizationMachine(
        terms[is_nonzero], float(bias), weights[is_nonzero], factors[is_nonzero]
    )
