"""Tests for the quality and toxicity classifiers on held-out rows. All texts are synthetic."""

import re
from collections import Counter, defaultdict
from itertools import combinations, permutations
from math import copysign, exp, log, sqrt
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, labels, generate_text
from tillbook.llm import factorization, quality_knn, toxicity
from tillbook.llm.quality_knn import KnnSettings
from tillbook.llm.toxicity import ClassifierSettings

TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(9)),
)
QUALITY_LABELS = [(i, int(i % 4 > 0)) for i in range(300)]
QUALITY_DOCS = [
    (i, generate_text(i) if is_clean else TEXT_CORRUPTIONS[i % 3](generate_text(i)))
    for i, is_clean in QUALITY_LABELS
]


def scores(docs, score_col):
    return [row[0] for row in docs.select(score_col).collect()]


def accuracy(predicted_scores, label_rows):
    return np.mean(
        [
            (score >= 0.5) == label
            for score, (_, label) in zip(predicted_scores, label_rows)
        ]
    )


def test_knn_detects_low_quality_text_with_cosine_weighted_votes(spark):
    docs = documents(spark, QUALITY_DOCS)
    # Flip one label in twenty so that neighbour votes are not all unanimous.
    noisy_labels = [(i, label ^ (i % 20 == 1)) for i, label in QUALITY_LABELS[:200]]
    model = quality_knn.fit_neighbours(docs, labels(spark, noisy_labels))
    actual = scores(docs, quality_knn.quality_score(spark, model))
    assert accuracy(actual[200:], QUALITY_LABELS[200:]) >= 0.98

    expected = []
    for vector in np.vstack(
        [*quality_knn.embed_texts(pa.array(t for _, t in QUALITY_DOCS), model)]
    ):
        nearest = sorted(zip(model.vectors @ vector, model.labels))[-model.neighbours :]
        expected.append(
            sum(sim * label for sim, label in nearest) / sum(sim for sim, _ in nearest)
        )
    assert actual == pytest.approx(expected, abs=1e-6)
    assert any(0 < score < 1 for score in actual)


def reference_term_counts(text):
    words = text.encode().split()
    counts = np.zeros(4096)
    for pos, word in enumerate(words):
        shape = word
        for pattern, replacement in (
            (rb"[A-Z]+", b"A"),
            (rb"[a-z\x80-\xff]+", b"a"),
            (rb"[0-9]+", b"0"),
        ):
            shape = re.sub(pattern, replacement, shape)
        repeat_buckets = (
            -lag for lag in range(1, min(pos, 4) + 1) if words[pos - lag] == word
        )
        hash_buckets = (
            xxh3_64_intdigest(word) % 3584,
            3584 + xxh3_64_intdigest(shape) % 508,
        )
        counts[[*hash_buckets, *repeat_buckets]] += 1
    return counts


def test_knn_scores_match_tfidf_and_exact_svd_reference(spark):
    docs = documents(spark, QUALITY_DOCS[:90])
    label_rows = [(i, i % 3 % 2) for i in range(30)]
    model = quality_knn.fit_neighbours(
        docs, labels(spark, label_rows), KnnSettings(dimensions=24)
    )

    counts = np.array([reference_term_counts(text) for _, text in QUALITY_DOCS[:90]])
    tfidf = np.sqrt(counts) * (1 + np.log(91 / (1 + (counts > 0).sum(axis=0))))
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    embeddings = tfidf @ np.linalg.svd(tfidf[:30], full_matrices=False).Vh[:24].T
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    nearest = (
        sorted(zip(embeddings[:30] @ vector, dict(label_rows).values()))[-7:]
        for vector in embeddings
    )
    expected = [
        sum(sim * label for sim, label in votes) / sum(sim for sim, _ in votes)
        for votes in nearest
    ]
    actual = scores(docs, quality_knn.quality_score(spark, model))
    assert actual == pytest.approx(expected, abs=1e-6)


def test_knn_includes_tied_neighbours_and_caps_training_rows(spark):
    docs = documents(spark, [(i, "the same text") for i in range(8)])
    labels_df = labels(spark, [(i, int(i < 2)) for i in range(8)])
    model = quality_knn.fit_neighbours(docs, labels_df, KnnSettings(neighbours=1))
    assert set(scores(docs, quality_knn.quality_score(spark, model))) == {0.25}
    capped_model = quality_knn.fit_neighbours(
        docs, labels_df, KnnSettings(max_labelled_rows=3)
    )
    assert len(capped_model.labels) == 3


def make_labelled_comments(is_toxic, filler=lambda i: generate_text(i, 12)):
    rng, rows, label_rows = Random(6), [], []
    for i in range(900):
        is_harsh = rng.random() < 0.5
        mentions_group = rng.random() < 0.5
        comment = f"{'Vile' if is_harsh else 'Lovely'} {'Martians' if mentions_group else 'weather'}!"
        rows.append((i, f"{filler(i)} {comment}"))
        label_rows.append((i, int(is_toxic(is_harsh, mentions_group))))
    return rows, label_rows


def of_30_000_words(seed):
    word_ids = Random(seed).sample(range(30_000), 100)
    return " ".join(
        "".join(Random(word_id).choices(ascii_lowercase, k=7)) for word_id in word_ids
    )


@pytest.mark.parametrize(
    "filler", [[], [of_30_000_words]], ids=["few words", "many words"]
)
def test_factorization_machine_learns_interactions_that_linear_model_cannot(
    spark, filler
):
    rows, label_rows = make_labelled_comments(
        lambda is_harsh, mentions_group: is_harsh == mentions_group, *filler
    )
    docs = documents(spark, rows)
    labels_df = labels(spark, label_rows[:700])

    def held_out_accuracy(n_factors):
        model = toxicity.fit_machine(
            docs, labels_df, ClassifierSettings(factors=n_factors)
        )
        return accuracy(
            scores(docs, toxicity.toxicity_score(spark, model))[700:], label_rows[700:]
        )

    assert held_out_accuracy(4) >= 0.97
    assert held_out_accuracy(0) <= 0.8


def test_toxicity_score_includes_all_pairwise_interactions(spark):
    text = "Three, THREE little words"
    terms = np.array(toxicity.hash_terms(pa.array([text]))[0].as_py())
    rng = np.random.default_rng(0)
    weights = rng.normal(size=len(terms))
    factors = rng.normal(0, 0.3, (len(terms), 3))
    logit = 0.2 + weights.sum() + sum(a @ b for a, b in combinations(factors, 2))
    score_col = toxicity.toxicity_score(
        spark, toxicity.FactorizationMachine(terms, 0.2, weights, factors)
    )
    assert len(terms) == 6
    assert scores(documents(spark, [(1, text)]), score_col) == pytest.approx(
        [1 / (1 + np.exp(-logit))]
    )


def reference_train(rows, targets, sample_weights, settings):
    """Train a factorization machine on three mini-batches, looping over every row and term pair."""
    terms = sorted(set().union(*rows))
    total_weight = sum(sample_weights)
    positive_weight = np.dot(sample_weights, targets)
    examples = list(zip(rows, targets, sample_weights))

    def entropy(predicate):
        class_totals = [
            sum(w for row, y, w in examples if y == label and predicate(row))
            for label in (0, 1)
        ]
        return sum(
            class_total * log(sum(class_totals) / class_total)
            for class_total in class_totals
            if class_total
        )

    def information_gain(term):
        conditional_entropy = entropy(lambda row: term in row) + entropy(
            lambda row: term not in row
        )
        return entropy(lambda row: True) - conditional_entropy

    confidence = {
        term: (information_gain(term) + 1)
        / (information_gain(term) + 1 + settings.chance_gain)
        for term in terms
    }
    informative_terms = {
        term for term in terms if information_gain(term) >= settings.chance_gain / 2
    }
    assert 0 < len(informative_terms) < len(terms)
    term_support = [
        sum(w for row, _, w in examples if term in (*row, *informative_terms))
        for term in terms
    ]
    factors = dict(
        zip(
            terms,
            factorization.init_factors(np.array(term_support) / total_weight, settings),
        )
    )
    weights = dict.fromkeys(terms, 0.0) | {
        "bias": log((positive_weight + 0.5) / (total_weight - positive_weight + 0.5))
    }
    weight_grad_sq_sums = dict.fromkeys(weights, factorization.WEIGHT_CAUTION)
    factor_grad_sq_sums = dict.fromkeys(terms, factorization.FACTOR_CAUTION)
    batches = [examples[offset::3] for offset in range(3)]
    for step in range(settings.steps):
        weight_grads = Counter()
        factor_grads = defaultdict(lambda: np.zeros(settings.factors))
        for row, label, sample_weight in batches[step % 3]:
            interactions = sum(factors[a] @ factors[b] for a, b in combinations(row, 2))
            predicted = 1 / (
                1 + exp(-sum(map(weights.get, ["bias", *row])) - interactions)
            )
            error = (predicted - label) * sample_weight * 3 / total_weight
            weight_grads.update(dict.fromkeys(["bias", *row], error))
            for term, other_term in permutations(row, 2):
                factor_grads[term] += error * factors[other_term]
        weight_grad_sq_sums["bias"] += weight_grads["bias"] ** 2
        weights["bias"] -= (
            settings.factor_rate
            * weight_grads.pop("bias")
            / sqrt(weight_grad_sq_sums["bias"])
        )
        for term, grad in weight_grads.items():
            penalty_scale = (
                3
                / sum(any(term in row for row, *_ in batch) for batch in batches)
                / sqrt(total_weight)
            )
            l1_multiplier = settings.first_strictness ** max(
                0, 1 - 2 * step / settings.steps
            )
            relative_confidence = confidence[term] / max(confidence.values())
            weight_grad_sq_sums[term] += (relative_confidence * grad) ** 2
            learning_rate = (
                relative_confidence
                * settings.weight_rate
                / sqrt(weight_grad_sq_sums[term])
            )
            updated = weights[term] - learning_rate * relative_confidence * grad
            shrunk_magnitude = max(
                0,
                abs(updated)
                - learning_rate * penalty_scale * settings.weight_lasso * l1_multiplier,
            )
            weights[term] = copysign(shrunk_magnitude, updated)

            factor_grad_sq_sums[term] += factor_grads[term] @ factor_grads[term]
            learning_rate = settings.factor_rate / sqrt(factor_grad_sq_sums[term])
            updated = factors[term] - learning_rate * factor_grads[term]
            if term not in informative_terms and updated.any():
                updated *= max(
                    0,
                    1
                    - learning_rate
                    * penalty_scale
                    * settings.factor_lasso
                    / np.linalg.norm(updated),
                )
            factors[term] = updated / (
                1 + learning_rate * penalty_scale * settings.factor_ridge
            )
    params_by_term = {term: [weights[term], *factors[term]] for term in terms}
    return weights["bias"], {
        term: values for term, values in params_by_term.items() if any(values)
    }


def test_sparse_training_matches_pairwise_reference():
    rng = Random(3)
    settings = factorization.TrainingSettings(
        steps=60, batch_rows=30, factor_lasso=0.02, chance_gain=2
    )
    rows = [
        [t for t in range(0, 90, 3) if rng.random() < 3 / (t + 5)] for _ in range(79)
    ] + [[]]
    targets = np.array([(0 in row) != (3 in row) for row in rows], int)
    sample_weights = np.array([rng.choice([1, 1, 0.25]) for _ in rows])
    sparse_rows = factorization.SparseRows(
        np.array(sum(rows, [])), np.array(list(map(len, rows)))
    )
    model = factorization.train(sparse_rows, targets, sample_weights, settings)

    expected_bias, expected_params = reference_train(
        rows, targets, sample_weights, settings
    )
    assert (model.bias, model.terms.tolist()) == (
        pytest.approx(expected_bias),
        list(expected_params),
    )
    assert np.allclose(
        np.column_stack((model.weights, model.factors)), list(expected_params.values())
    )
    assert model.factors[0] @ model.factors[1] < -0.1


def test_only_near_duplicates_are_downweighted():
    distinct_texts = [generate_text(i, 2000) for i in range(200)]
    near_duplicates = [f"{generate_text('copied', 300)} {i}" for i in range(50)]
    signatures = toxicity.compute_min_hashes(
        pa.array(distinct_texts + near_duplicates)
    ).to_pylist()
    sample_weights = toxicity.compute_sample_weights(
        np.array(signatures), np.ones(250, int)
    )
    assert sample_weights[:200].min() >= 0.5 and sample_weights[:200].mean() > 0.99
    assert sample_weights[200:].sum() == pytest.approx(1, rel=0.1)


def test_drops_documents_scoring_exactly_at_threshold(spark):
    (term,) = toxicity.hash_terms(pa.array(["kind"]))[0].as_py()
    model = toxicity.FactorizationMachine(
        np.array([term]), 0.0, np.array([-1.0]), np.zeros((1, 2))
    )
    filtered_df = toxicity.drop_toxic(
        documents(spark, [(1, "kind"), (2, "other"), (3, None)]), model
    )
    assert to_sorted_tuples(filtered_df, "doc_id") == [(1,)]


def test_detects_insult_at_end_of_long_text_and_keeps_edge_case_rows(spark):
    rows, label_rows = make_labelled_comments(
        lambda is_harsh, mentions_group: is_harsh and mentions_group
    )
    model = toxicity.fit_machine(documents(spark, rows), labels(spark, label_rows))
    suffixes = [(1, "vile weather"), (2, "lovely Martians"), (3, "«vile» Martians")]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((i, f"{generate_text(i, 20_000)} {suffix}") for i, suffix in suffixes),
        ],
    )
    filtered_df = toxicity.drop_toxic(docs, model)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        docs.filter("NOT doc_id <=> 3")
    )


def test_duplicated_toxic_text_does_not_dominate_training(spark):
    duplicated_text = "vile " + " ".join(f"{number}word" for number in range(300))
    texts = [
        *(generate_text(i) for i in range(150)),
        *(f"{generate_text(-i)} wretch" for i in range(1, 21)),
    ]
    rows = list(enumerate([*texts, *[duplicated_text] * 200]))
    labels_df = labels(spark, [(i, int(i >= 150)) for i, _ in rows])
    model = toxicity.fit_machine(documents(spark, rows), labels_df)
    unseen_docs = documents(spark, [(1, f"{generate_text('new')} wretch")])
    assert scores(unseen_docs, toxicity.toxicity_score(spark, model))[0] > 0.5


CLASSIFIERS = {
    "quality": (quality_knn.fit_neighbours, quality_knn.quality_score),
    "toxicity": (toxicity.fit_machine, toxicity.toxicity_score),
}


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_depend_only_on_text_for_edge_case_rows_and_labels(spark, name):
    fit, score = CLASSIFIERS[name]
    docs = documents(spark, EDGE_CASE_ROWS)
    label_rows = [
        (901, 1),
        (902, 0),
        (904, None),
        (906, 1),
        (908, 0),
        (908, 1),
        (909, 0),
        (None, 1),
        (7, 1),
    ]
    actual = scores(docs, score(spark, fit(docs, labels(spark, label_rows))))
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for value in actual
    )
    assert actual[0] == actual[1] == actual[2] and actual[7] == actual[8]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_default_to_one_half_without_labels(spark, name):
    fit, score = CLASSIFIERS[name]
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert scores(docs, score(spark, fit(docs, labels(spark, [])))) == [0.5, 0.5]
