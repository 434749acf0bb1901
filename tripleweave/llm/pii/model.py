"""Train a classifier on annotated texts to predict which candidate spans are PII."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, xxhash64

from tripleweave.llm.common.columns import text_or_empty
from tripleweave.llm.pii.boosting import (
    Tree,
    fit_platt,
    fit_trees,
    predict,
    sigmoid,
    to_sql,
)
from tripleweave.llm.pii.candidates import (
    KINDS,
    LOOSE_GENERATORS,
    feature_vector,
    find_candidate_spans,
)

# Texts are hashed into this many folds. One fold is held out from training for calibration.
_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with Platt scaling parameters and a probability threshold for each PII kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability_sql(self, features_column: str) -> str:
        margin = " + ".join(to_sql(tree, features_column) for tree in self.trees)
        return f"1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"


def fit_span_model(
    examples: DataFrame,
    min_precision: float = 0.98,
    *,
    max_candidates: int = 50_000,
    trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> SpanModel:
    """Fit a span classifier to ``examples``, which contain ``text`` and its PII ``spans`` (``kind, start, end``).

    A candidate is labeled positive if its kind and offsets match an annotated span. At most ``max_candidates``
    candidates, sampled by text hash, are collected to the driver. About three quarters are used to train the trees.
    The rest are used for calibration and to select each kind's threshold: the lowest probability of at least 0.5
    that meets ``min_precision``.
    """
    texts = examples.select(text_or_empty("text").alias("text"), "spans")
    is_annotated = expr(
        "exists(spans, known -> (known.kind, known.start, known.end) = (span.kind, span.start, span.end))"
    )
    sample = (
        texts.select(
            "spans",
            xxhash64("text").alias("draw"),
            explode(find_candidate_spans(col("text"), LOOSE_GENERATORS)).alias("span"),
        )
        .withColumns(
            {
                "features": feature_vector(col("span")),
                "label": is_annotated.eqNullSafe(True),
            }
        )
        .select("draw", "span.kind", "features", "label")
        .orderBy("draw", "kind", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if len({(row.draw % _FOLDS == 0, row.label) for row in sample}) < 4:
        raise ValueError(
            "the examples hold too few personal spans and look-alikes to fit and calibrate a model"
        )
    text_hashes, kinds, features, labels = map(np.array, zip(*sample))
    is_holdout = text_hashes % _FOLDS == 0

    fitted_trees = fit_trees(
        features[~is_holdout], labels[~is_holdout], trees, depth, learning_rate
    )
    margins = sum(predict(tree, features[is_holdout]) for tree in fitted_trees)
    kinds, labels = kinds[is_holdout], labels[is_holdout]
    slope, intercept = fit_platt(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: lowest_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return SpanModel(fitted_trees, slope, intercept, thresholds)


def lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets ``min_precision``, or 1.0 if none does."""
    for threshold in np.unique([0.5, *probabilities[probabilities > 0.5]]):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0
