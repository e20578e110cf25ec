"""A chain of bag-of-words logistic classifiers, each using earlier predictions as extra features.

Each classifier scores overlapping windows of a text and takes the maximum as the text's score. No
amount of benign surrounding text can therefore mask an offending passage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from shipmeter.llm.arrays import lengths_to_offsets, change_mask, owners, run_starts
from shipmeter.llm.fitting import SparseRows, minimize, sigmoid
from shipmeter.llm.words import LETTER_OR_SYMBOL_RUNS, split_words

# Word prefixes of these byte lengths are also terms. They generalize to unseen word forms.
STEM_LENGTHS = (4, 5, 6, 7)

# Number of words per stride. A window spans two consecutive strides.
STRIDE_WORDS = 128

# Words added to the window length when computing a term's frequency per hundred words.
PADDING_WORDS = 100

# A classifier uses only terms that meet these lift and significance thresholds for its category.
_MIN_LIFT = 3.0
_MIN_EVIDENCE = 3.0

# Labels are per text, so training alternates between selecting each text's top window and fitting.
_TRAINING_ROUNDS = 2

_TERM_FILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class TermBags:
    """Tokenized texts: the 32-bit hash and stride index of each term, and each text's word count.

    Strides are numbered consecutively across all texts. Even an empty text has one stride.
    """

    terms: np.ndarray
    strides: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermBags:
        """Tokenize texts into terms: lowercased words, symbol runs and word prefixes."""
        words = split_words(texts, LETTER_OR_SYMBOL_RUNS, lower=True)
        text_ids = owners(words.counts)
        positions = np.arange(len(text_ids)) - words.bounds[text_ids]
        strides = (
            _stride_offsets(words.counts)[text_ids] + positions // STRIDE_WORDS
        ).astype(np.int32)
        hashed = [
            (slice(None), words.hashes()),
            *map(words.prefix_hashes, STEM_LENGTHS),
        ]
        return cls(
            np.concatenate([(hashes >> 32).astype(np.uint32) for _, hashes in hashed]),
            np.concatenate([strides[indices] for indices, _ in hashed]),
            words.counts,
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Stride offsets: text `i` spans the strides from `bounds[i]` up to `bounds[i + 1]`."""
        return _stride_offsets(self.n_words)

    @cached_property
    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct (term, text index) pairs as two parallel arrays, sorted by term."""
        pairs = np.empty((len(self.terms), 2), "<u4")
        pairs[:, 0] = owners(np.diff(self.bounds)).astype(np.uint32)[self.strides]
        pairs[:, 1] = self.terms
        packed = pairs.view("<u8").ravel()
        packed.sort()
        text_ids, terms = pairs[change_mask(packed)].T
        return terms, text_ids

    def densities(
        self, vocabulary: np.ndarray, diluted: np.ndarray | bool = False
    ) -> SparseRows:
        """Return each stride's contribution to the frequency of each term in a sorted `vocabulary`.

        Texts flagged as `diluted` are normalized as if padded to a full window.
        """
        prefilter = np.zeros(_TERM_FILTER_SIZE, bool)
        prefilter[vocabulary % _TERM_FILTER_SIZE] = True
        candidates = np.flatnonzero(prefilter[self.terms & (_TERM_FILTER_SIZE - 1)])
        columns = np.searchsorted(vocabulary, self.terms[candidates])
        in_vocab = vocabulary.take(columns, mode="clip") == self.terms[candidates]
        rows = self.strides[candidates[in_vocab]]
        shape = (self.bounds[-1], len(vocabulary))
        window_size = 2 * STRIDE_WORDS
        scale = 100 / (
            np.where(diluted, window_size, np.minimum(self.n_words, window_size))
            + PADDING_WORDS
        )
        return SparseRows(
            rows, columns[in_vocab], np.repeat(scale, np.diff(self.bounds))[rows], shape
        )

    def worst_windows(self, densities: SparseRows, weights: np.ndarray) -> SparseRows:
        """Return the `densities` of each text's highest-scoring window, taking the first on ties."""
        stride_to_text = owners(np.diff(self.bounds))
        scores = densities.times(weights)
        scores[:-1] += np.where(
            stride_to_text[1:] == stride_to_text[:-1], scores[1:], 0
        )
        top_windows = np.flatnonzero(
            scores == np.maximum.reduceat(scores, self.bounds[:-1])[stride_to_text]
        )
        text_ids = stride_to_text[densities.rows]
        offset = (
            densities.rows
            - top_windows[run_starts(stride_to_text[top_windows])][text_ids]
        )
        in_window = (offset == 0) | (offset == 1)
        shape = (len(self.n_words), len(weights))
        return SparseRows(
            text_ids[in_window],
            densities.columns[in_window],
            densities.values[in_window],
            shape,
        )


def _stride_offsets(n_words: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(np.maximum(-(-n_words // STRIDE_WORDS), 1))


@dataclass(frozen=True)
class _CategoryClassifier:
    """A classifier for one category, with weights for its terms, earlier probabilities and a bias."""

    vocabulary: np.ndarray
    term_weights: np.ndarray
    other_weights: np.ndarray

    def predict(self, bags: TermBags, prev_probs: np.ndarray) -> np.ndarray:
        features = bags.worst_windows(
            bags.densities(self.vocabulary), self.term_weights
        )
        return sigmoid(
            features.times(self.term_weights)
            + _add_bias_column(prev_probs) @ self.other_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A chain of one classifier per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[_CategoryClassifier, ...]

    @classmethod
    def fit(
        cls,
        bags: TermBags,
        categories: Sequence[str],
        labels: np.ndarray,
        folds: np.ndarray,
        l2_penalty: float,
    ) -> ClassifierChain:
        """Train on `labels`, which has one column per category with 1, 0, or NaN for unlabeled.

        Later classifiers are trained on out-of-fold probabilities. In-sample predictions are overly
        optimistic and would cause them to give too much weight to earlier classifiers.
        """
        classifiers = []
        prev_probs = np.empty((len(labels), 0))
        for targets in labels.T:
            classifiers.append(
                _fit_category_classifier(bags, prev_probs, targets, l2_penalty)
            )
            if len(classifiers) < len(categories):
                out_of_fold_probs = np.empty(len(targets))
                for fold in np.unique(folds):
                    held_out = folds == fold
                    model = _fit_category_classifier(
                        bags,
                        prev_probs,
                        np.where(held_out, np.nan, targets),
                        l2_penalty,
                    )
                    out_of_fold_probs[held_out] = model.predict(bags, prev_probs)[
                        held_out
                    ]
                prev_probs = np.column_stack([prev_probs, out_of_fold_probs])
        return cls(tuple(categories), tuple(classifiers))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text; all 0 for a text with no words."""
        bags = TermBags.of(texts)
        probs = np.empty((len(texts), 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.predict(bags, probs)])
        return probs * (bags.n_words > 0)[:, None]


def _fit_category_classifier(
    bags: TermBags, prev_probs: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> _CategoryClassifier:
    """Fit a logistic regression on terms scaled by log lift, following Wang and Manning (2012)."""
    is_positive = targets == 1
    is_labeled = ~np.isnan(targets)
    vocabulary, scales = _select_predictive_terms(bags, is_positive, targets == 0)
    # Normalize positive examples as if embedded in a long text, where they are hardest to detect.
    densities = bags.densities(vocabulary, diluted=is_positive)
    chain_features = _add_bias_column(prev_probs)
    n_terms = len(vocabulary)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            term_features.times(weights[:n_terms] * scales)
            + chain_features @ weights[n_terms:]
        )
        loss = (np.logaddexp(0, logits) - is_positive * logits) @ is_labeled
        errors = (sigmoid(logits) - is_positive) * is_labeled
        gradient = np.append(
            term_features.transposed_times(errors) * scales, errors @ chain_features
        )
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    weights = np.ones(n_terms)
    for _ in range(_TRAINING_ROUNDS):
        term_features = bags.worst_windows(densities, weights[:n_terms] * scales)
        weights = minimize(objective, n_terms + chain_features.shape[1])
    return _CategoryClassifier(
        vocabulary, weights[:n_terms] * scales, weights[n_terms:]
    )


def _select_predictive_terms(
    bags: TermBags, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms that are predictive of a category, and the log lift of each."""
    if not is_positive.any() or not is_negative.any():
        return np.empty(0, np.uint32), np.empty(0)
    all_terms, text_ids = bags.distinct
    terms, pos_counts = np.unique(all_terms[is_positive[text_ids]], return_counts=True)
    neg_terms = all_terms[is_negative[text_ids]]
    neg_counts = np.searchsorted(neg_terms, terms, "right") - np.searchsorted(
        neg_terms, terms
    )
    expected = (neg_counts + 1) * is_positive.sum() / is_negative.sum()
    lift = pos_counts / expected
    selected = (lift >= _MIN_LIFT) & (
        pos_counts * np.log(lift) - pos_counts + expected >= _MIN_EVIDENCE
    )
    return terms[selected], np.log(lift[selected])


def _add_bias_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])
