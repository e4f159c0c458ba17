"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses page metadata. In each round (exchange), each
classifier pseudo-labels the unlabelled documents that it predicts with high confidence, and the
*other* trains on them. Finally, a logistic regression combines their calibrated log-odds. A round
is one pass over the materialized features of all documents and returns only fixed-size aggregates
to the driver.
"""

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import binary_rows, raw_bytes, split_batches
from starloom.llm.corpus import workspace
from starloom.llm.linear_models import (
    ViewModel,
    fit_logistic,
    compute_moments,
    sigmoid,
    with_intercept,
)
from starloom.llm.quality_views import (
    METADATA_WIDTH,
    TEXT_WIDTH,
    metadata_view,
    text_view,
)
from starloom.runtime import materialize

_WIDTHS = {"text": TEXT_WIDTH, "metadata": METADATA_WIDTH}
_OTHER_VIEW = {"text": "metadata", "metadata": "text"}
_CALIBRATION_MODULUS = 4
_ROWS_PER_SLICE = 2048

_Models = dict[str, ViewModel]


@dataclass(frozen=True)
class QualityModel:
    """The calibrated model for each view and the weights that combine them.

    ``taught`` holds the number of pseudo-labels that each view received in each round.
    """

    views: _Models
    combination: np.ndarray
    taught: list[dict[str, int]]

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the combined and per-view probabilities that each document is of good quality."""
        for batch in _slices(batches):
            log_odds = _log_odds(self.views, batch)
            combined = sigmoid(with_intercept(log_odds) @ self.combination)
            yield pa.record_batch(
                [batch["doc_id"], combined, *sigmoid(log_odds).T],
                ["doc_id", "score", *[f"{view}_score" for view in self.views]],
            )


def score_quality(
    docs: DataFrame, labels_df: DataFrame, min_score: float = 0.5, **options
) -> DataFrame:
    """Co-train on ``labels_df`` (``doc_id``, ``quality`` 0 or 1) and score every row of ``docs``.

    Each row gets the probability of good quality as ``score``, a score per view, and a ``kept``
    flag for ``score >= min_score``. ``options`` are passed to ``co_train``.

    A null text, source or language is treated as empty. Null labels are ignored, and ids with
    conflicting labels are treated as unlabelled. Rows with null or duplicate ids are scored
    normally, and other columns are ignored. If there are no labels, every score is 0.5.
    """
    with workspace(docs.sparkSession) as scratch:
        examples_df = scratch.keep(build_labelled_views(docs, labels_df))
        schema = "doc_id long, score double, text_score double, metadata_score double"
        scores_df = examples_df.mapInArrow(
            co_train(examples_df, **options).score, schema
        )
        return materialize(scores_df.withColumn("kept", F.col("score") >= min_score))


def build_labelled_views(docs: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``metadata`` features, and a nullable ``label`` per row."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(_slices(batches)):
            metadata = metadata_view(batch["text"], batch["source"], batch["lang"])
            views = [binary_rows(text_view(batch["text"])), binary_rows(metadata)]
            yield pa.record_batch(
                [batch["doc_id"], *views], ["doc_id", "text", "metadata"]
            )

    consistent_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    input_df = docs.select(F.col("doc_id").cast("long"), "text", "source", "lang")
    features_df = input_df.mapInArrow(
        extract_features, "doc_id long, text binary, metadata binary"
    )
    return features_df.join(consistent_labels_df, "doc_id", "left")


def co_train(
    examples_df: DataFrame,
    exchanges: int = 3,
    confidence: float = 0.95,
    pseudo_label_weight: float = 0.5,
    max_calibration_rows: int = 20_000,
) -> QualityModel:
    """Co-train a quality model on the materialized output of ``build_labelled_views``.

    A quarter of the labelled rows, capped at ``max_calibration_rows``, are held out to calibrate
    and combine the views; the rest are used for training. A view's prediction becomes a
    pseudo-label for the other view if its probability is at least ``confidence``. Pseudo-labels
    are regenerated in each round, and their total weight is capped at ``pseudo_label_weight``
    times that of the true labels.
    """
    labelled_df = examples_df.filter(F.col("label").isNotNull())
    holdout_modulus = max(
        _CALIBRATION_MODULUS, -(-labelled_df.count() // max_calibration_rows)
    )
    is_holdout = F.pmod(F.xxhash64("doc_id"), F.lit(holdout_modulus)) == 0
    holdout = (
        labelled_df.filter(is_holdout)
        .orderBy("doc_id")
        .limit(max_calibration_rows)
        .toArrow()
    )
    holdout_labels = holdout["label"].to_numpy()

    def fit_views(moments: dict[str, np.ndarray]) -> _Models:
        return {
            view: ViewModel.fit(moments[view], _features(holdout, view), holdout_labels)
            for view in moments
        }

    labelled_moments = _aggregate_moments(labelled_df.filter(~is_holdout))
    models = fit_views(labelled_moments)
    pseudo_label_counts = []
    for _ in range(exchanges):
        pseudo_moments = _aggregate_moments(
            examples_df.filter(F.col("label").isNull()), models, confidence
        )
        pseudo_label_counts.append(
            {view: _n_rows(moments) for view, moments in pseudo_moments.items()}
        )
        weights = {
            view: pseudo_label_weight
            * min(1, _n_rows(labelled_moments[view]) / max(count, 1))
            for view, count in pseudo_label_counts[-1].items()
        }
        models = fit_views(
            {
                view: labelled_moments[view] + weights[view] * pseudo_moments[view]
                for view in _WIDTHS
            }
        )
    ensemble_weights = fit_logistic(
        _log_odds(models, holdout), holdout_labels, prior=np.array([0.5, 0.5, 0])
    )
    return QualityModel(models, ensemble_weights, pseudo_label_counts)


def _aggregate_moments(
    examples_df: DataFrame,
    teacher_models: _Models | None = None,
    confidence: float = 1.0,
) -> dict[str, np.ndarray]:
    """Aggregate the moment matrix of each view.

    Uses the other view's confident predictions as labels if ``teacher_models`` is given, and the
    true labels otherwise.
    """
    matrix_dims = [width + 2 for width in _WIDTHS.values()]

    def get_training_data(
        batch: pa.RecordBatch, view: str
    ) -> tuple[np.ndarray, np.ndarray]:
        if teacher_models is None:
            return _features(batch, view), batch["label"].to_numpy()
        teacher_view = _OTHER_VIEW[view]
        probs = sigmoid(
            teacher_models[teacher_view].log_odds(_features(batch, teacher_view))
        )
        is_confident = np.maximum(probs, 1 - probs) >= confidence
        return _features(batch, view)[is_confident], probs[is_confident] > 0.5

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _slices(batches):
            sums = np.concatenate(
                [
                    compute_moments(*get_training_data(batch, view)).ravel()
                    for view in _WIDTHS
                ]
            )
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.record_batch({"sums": [total.tobytes()]})

    partial_sums_df = examples_df.mapInArrow(aggregate_partition, "sums binary")
    partial_sums_rdd = partial_sums_df.rdd.map(lambda row: np.frombuffer(row.sums))
    total = np.zeros(sum(dim**2 for dim in matrix_dims))
    total += partial_sums_rdd.treeAggregate(0.0, operator.add, operator.add, depth=4)
    flat_moments = np.split(total, [matrix_dims[0] ** 2])
    return {
        view: moments.reshape(dim, dim)
        for view, moments, dim in zip(_WIDTHS, flat_moments, matrix_dims, strict=True)
    }


def _n_rows(moments: np.ndarray) -> int:
    return round(moments[-1, -1])


def _features(batch: pa.RecordBatch | pa.Table, view: str) -> np.ndarray:
    column = (
        batch[view].combine_chunks() if isinstance(batch, pa.Table) else batch[view]
    )
    return raw_bytes(column)[0].reshape(-1, _WIDTHS[view])


def _log_odds(models: _Models, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack(
        [model.log_odds(_features(batch, view)) for view, model in models.items()]
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield batch.slice(start, _ROWS_PER_SLICE)
