"""Reference implementation of the tag model, using dense TF-IDF features and closed-form ridge regression."""

import re
from collections import Counter
from collections.abc import Collection, Sequence
from itertools import pairwise

import numpy as np


def root_mean_square(residuals: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(residuals))))


class ExactModel:
    """Exact ridge regression solution for (tag, rating) rows."""

    def __init__(
        self,
        rows: Sequence[tuple[str, float]],
        max_terms: int = 5000,
        with_pairs: bool = True,
        stop_words: Collection[str] = (),
        penalty: float = 1e-4,
    ):
        self.with_pairs = with_pairs
        self.penalty = penalty
        self.tags = [tag for tag, _ in rows]
        self.ratings = np.array([rating for _, rating in rows])
        documents = [
            [term for term in self._terms(tag) if term not in stop_words]
            for tag in self.tags
        ]
        term_counts = Counter(term for terms in documents for term in terms)
        doc_freq = Counter(term for terms in documents for term in set(terms))
        self.terms = sorted(
            sorted(term_counts, key=lambda term: (-term_counts[term], term))[:max_terms]
        )
        self.idf = np.array(
            [np.log((1 + len(rows)) / (1 + doc_freq[term])) + 1 for term in self.terms]
        )

        features = self.features(self.tags)
        centred = features - features.mean(axis=0)
        kernel = centred @ centred.T + len(rows) * penalty * np.eye(len(rows))
        self.weights = centred.T @ np.linalg.solve(
            kernel, self.ratings - self.ratings.mean()
        )
        self.intercept = self.ratings.mean() - features.mean(axis=0) @ self.weights

    def _terms(self, tag: str) -> list[str]:
        words = re.findall(r"\w\w+", tag.lower())
        return words + [
            " ".join(bigram) for bigram in pairwise(words) if self.with_pairs
        ]

    def features(self, tags: Sequence[str]) -> np.ndarray:
        term_index = {term: i for i, term in enumerate(self.terms)}
        counts = np.zeros((len(tags), len(self.terms)))
        for row, tag in enumerate(tags):
            np.add.at(
                counts[row],
                [term_index[term] for term in self._terms(tag) if term in term_index],
                1,
            )
        tfidf = counts * self.idf
        return tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-300)

    def predict(self, tags: Sequence[str]) -> np.ndarray:
        return self.features(tags) @ self.weights + self.intercept

    def error(self, rows: Sequence[tuple[str, float]]) -> float:
        return root_mean_square(
            self.predict([tag for tag, _ in rows]) - [rating for _, rating in rows]
        )

    def training_error(self, weights: np.ndarray, intercept: float) -> float:
        return root_mean_square(
            self.features(self.tags) @ weights + intercept - self.ratings
        )

    def objective(self, weights: np.ndarray, intercept: float) -> float:
        return self.training_error(weights, intercept) ** 2 + self.penalty * float(
            np.dot(weights, weights)
        )

    def minimum(self) -> float:
        return self.objective(self.weights, self.intercept)
