"""A quality classifier learned by co-training (Blum and Mitchell, 1998).

Each defect (low quality and toxicity) has one logistic model on the content view and one on the metadata view. In
every round both score all unlabelled documents, and each is retrained with the other's high-confidence pseudo-labels.
Finally, each view is calibrated on held-out labelled rows and the two are blended.

The content view includes all terms of a text, so term weights can be learned from both labels and pseudo-labels.
Feature extraction, pseudo-labelling and scoring are Spark jobs over all documents. Each model is fitted on a bounded
number of rows in its own task, which returns only the weights to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from gondola.llm import views
from gondola.llm.arrays import Lists, slice_by_bytes, split_batches, utf8_buffers
from gondola.llm.frames import save, temp_column_name
from gondola.llm.term_weights import TermWeights, fit_term_weights, sigmoid

# Maps each label column to the value that indicates a defect.
DEFECT_LABELS = {"quality": 0, "toxic": 1}
VIEWS = ("content", "metadata")
# The features of a batch of documents and the model weights, each as a (content, metadata) pair.
ViewFeatures = tuple[Lists, np.ndarray]
Weights = tuple[TermWeights, np.ndarray]

# One model per defect and view. The "student" and "judge" columns are indices into this list.
_DEFECT_VIEW_PAIRS = [
    (defect, view) for defect in DEFECT_LABELS for view in range(len(VIEWS))
]
_BATCH_BYTES = 1 << 19
_CALIBRATION_FOLDS = 5
# L2 regularization strength per view. Term weights also have an L1 penalty, whereas metadata weights do not.
_CONTENT_RIDGE, _METADATA_RIDGE = 0.2, 2.0
# The prior assumes that a document has no defect.
_PRIOR_LOG_ODDS = -2.0
_METADATA_PRIOR = np.append(np.zeros(8 * views.METADATA_BYTES), _PRIOR_LOG_ODDS)


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are used, sampled by a hash of their id. Training runs for ``exchanges``
    rounds. In each round a view supplies about ``pseudo_labels`` more pseudo-labels per defect, sampled uniformly from
    its predictions that meet the ``confidence`` threshold.
    """

    max_labelled: int = 10_000
    exchanges: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.95
    categories: tuple[str, ...] = ("source", "lang")


@dataclass(frozen=True)
class DefectModel:
    """The calibrated weights of each view for one defect, and the weights that ``blend`` their log-odds."""

    by_view: Weights
    blend: np.ndarray

    def probabilities(self, features: ViewFeatures) -> np.ndarray:
        """Return the defect probability for each document."""
        return sigmoid(_log_odds(_score_views(features, self.by_view), self.blend))


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier. ``pseudo_labels`` counts the pseudo-labels each view supplied in the last round."""

    categories: tuple[str, ...]
    faults: dict[str, DefectModel]
    pseudo_labels: dict[str, int]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probabilities ``quality_score`` and ``toxic_score``, and a ``kept`` flag if neither defect is likely.

        Null text is scored as an empty string, and a null category as a distinct value.
        """

        @arrow_udf("quality double, toxic double")
        def predict_defects(texts: pa.Array, categories: pa.Array) -> pa.Array:
            probabilities = np.empty((len(DEFECT_LABELS), len(texts)))
            for rows in slice_by_bytes(texts, _BATCH_BYTES):
                features = views.describe(texts[rows], categories[rows])
                probabilities[:, rows] = [
                    self.faults[defect].probabilities(features)
                    for defect in DEFECT_LABELS
                ]
            return pa.StructArray.from_arrays(
                list(probabilities), names=list(DEFECT_LABELS)
            )

        temp_col = temp_column_name()
        low_quality, toxic = (col(temp_col)[defect] for defect in DEFECT_LABELS)
        scores = {
            "quality_score": 1 - low_quality,
            "toxic_score": toxic,
            "kept": greatest(low_quality, toxic) < 0.5,
        }
        # Marked as nondeterministic so that a filter on the result does not make Spark score every text twice.
        scored = docs.withColumn(
            temp_col,
            predict_defects.asNondeterministic()(
                "text", _hash_categories(self.categories)
            ),
        )
        return scored.withColumns(scores).drop(temp_col)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Co-train on ``docs``, some of whose ids have a ``quality`` or ``toxic`` label of 0 or 1 in ``labels``.

    Null labels and labels without a matching document are ignored, and conflicting labels are averaged. Labelled
    documents are deduplicated by text. A defect that has no labels is never predicted.
    """
    inputs = docs.select(
        "doc_id", "text", _hash_categories(config.categories).alias("categories")
    )
    label_sample = broadcast(_sample_labels(docs, labels, config.max_labelled))
    agg_exprs = F.min("categories").alias("categories"), *(
        avg(defect).alias(defect) for defect in DEFECT_LABELS
    )
    examples = (
        inputs.join(label_sample, "doc_id")
        .groupBy("text")
        .agg(*agg_exprs)
        .withColumn("draw", xxhash64("text"))
    )
    examples = examples.withColumn(
        "calibrates", pmod("draw", lit(_CALIBRATION_FOLDS)) == 0
    )

    labelled = save(_extract_features(examples), "examples")
    unlabelled = inputs.join(label_sample, "doc_id", "anti").select(
        xxhash64("text").alias("draw"), "text", "categories"
    )
    pool = save(_extract_features(unlabelled), "views")
    label_per_model = posexplode(
        array(*(defect for defect, _ in _DEFECT_VIEW_PAIRS))
    ).alias("student", "label")
    train_df = (
        labelled.where(~col("calibrates"))
        .select("draw", *VIEWS, label_per_model)
        .dropna(subset="label")
    )
    train_df = train_df.withColumn("is_lesson", lit(False))

    models, pseudo_counts = _refit_models(_init_models(labelled), train_df)
    for iteration in range(config.exchanges):
        pseudo_df = _select_pseudo_labels(
            pool, models, config.confidence, config.pseudo_labels * (iteration + 1)
        )
        models, pseudo_counts = _refit_models(
            models, train_df.unionByName(pseudo_df.withColumn("is_lesson", lit(True)))
        )
    return QualityModel(
        config.categories,
        _calibrate_models(models, labelled.where("calibrates")),
        pseudo_counts,
    )


def _init_models(labelled: DataFrame) -> dict[str, DefectModel]:
    """Create an untrained model per defect, with a blend that assumes the views are conditionally independent."""
    labels = labelled.select("draw", *DEFECT_LABELS).toArrow().sort_by("draw")
    models = {}
    by_view = (
        TermWeights(np.zeros(0, np.uint32), np.zeros(0), _PRIOR_LOG_ODDS),
        _METADATA_PRIOR,
    )
    for defect in DEFECT_LABELS:
        targets = labels[defect].drop_null().to_numpy()
        base_log_odds = np.log(
            (targets.sum() + 1) / ((1 - targets).sum() + np.exp(-_PRIOR_LOG_ODDS))
        )
        models[defect] = DefectModel(by_view, np.array([1.0, 1.0, -base_log_odds]))
    return models


def _refit_models(
    models: dict[str, DefectModel], train_df: DataFrame
) -> tuple[dict[str, DefectModel], dict[str, int]]:
    """Refit each model on its ``student`` partition. Also return the number of pseudo-labels each view supplied."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            model_index = table["student"][0].as_py()
            defect, view = _DEFECT_VIEW_PAIRS[model_index]
            terms, weights = _fit_view(table, view, models[defect].by_view)
            result = {
                "student": model_index,
                "lessons": table["is_lesson"].to_numpy().sum(),
                "terms": terms,
            }
            yield pa.RecordBatch.from_pylist([{**result, "weights": weights}])

    is_content_model = col("student") % len(VIEWS) == VIEWS.index("content")
    weights_df = (
        train_df.withColumn("content", when(is_content_model, col("content")))
        .repartitionById(len(_DEFECT_VIEW_PAIRS), "student")
        .sortWithinPartitions("is_lesson", "draw", "metadata")
        .mapInArrow(
            fit_partition,
            "student long, lessons long, terms array<long>, weights array<double>",
        )
    )
    by_view = {defect: list(model.by_view) for defect, model in models.items()}
    pseudo_counts = dict.fromkeys(VIEWS, 0)
    for row in save(weights_df, "weights").collect():
        defect, view = _DEFECT_VIEW_PAIRS[row.student]
        weights = np.array(row.weights)
        if VIEWS[view] == "content":
            weights = TermWeights(
                np.array(row.terms, np.uint32), weights[:-1], weights[-1]
            )
        by_view[defect][view] = weights
        pseudo_counts[VIEWS[1 - view]] += row.lessons
    return {
        defect: DefectModel(tuple(by_view[defect]), model.blend)
        for defect, model in models.items()
    }, pseudo_counts


def _fit_view(
    table: pa.Table, view: int, warm_start: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one view and return its weighted terms (empty for metadata) and its weights, with the intercept last."""
    (terms, bits), targets = _unpack_features(table), table["label"].to_numpy()
    if VIEWS[view] == "content":
        model = fit_term_weights(
            terms, targets, _PRIOR_LOG_ODDS, _CONTENT_RIDGE, warm_start[view]
        )
        return model.terms.astype(np.int64), np.append(model.weights, model.intercept)
    features = np.unpackbits(bits, axis=1)
    return np.zeros(0, np.int64), _fit_logistic(
        features, targets, _METADATA_PRIOR, _METADATA_RIDGE, warm_start[view]
    )


def _calibrate_models(
    models: dict[str, DefectModel], holdout_df: DataFrame
) -> dict[str, DefectModel]:
    """Rescale each view's log-odds and refit the blend weights on the holdout set."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["content"], _BATCH_BYTES)
        ):
            features = _unpack_features(chunk)
            log_odds = np.hstack(
                [
                    _score_views(features, models[defect].by_view)
                    for defect in DEFECT_LABELS
                ]
            )
            yield chunk.select(["draw", *DEFECT_LABELS]).append_column(
                "opinions", Lists.of_rows(log_odds).to_arrow()
            )

    def calibrate(
        model: DefectModel, log_odds: np.ndarray, targets: np.ndarray
    ) -> DefectModel:
        scales = np.array(
            [
                _fit_logistic(x[:, None], targets, np.array([1.0, 0.0]), ridge=5.0)
                for x in log_odds.T
            ]
        )
        (content, metadata), (content_scale, (slope, shift)) = model.by_view, scales
        by_view = content.rescaled(*content_scale), np.append(
            slope * metadata[:-1], slope * metadata[-1] + shift
        )
        return DefectModel(
            by_view,
            _fit_logistic(
                log_odds * scales[:, 0] + scales[:, 1], targets, model.blend, ridge=5.0
            ),
        )

    output_schema = f"{holdout_df.select('draw', *DEFECT_LABELS).schema.toDDL()}, opinions array<double>"
    scored = (
        holdout_df.mapInArrow(score_batches, output_schema).toArrow().sort_by("draw")
    )
    calibrated = {}
    for defect_index, defect in enumerate(DEFECT_LABELS):
        rows = scored.filter(scored[defect].is_valid())
        log_odds = np.reshape(
            rows["opinions"].to_pylist(), (-1, len(DEFECT_LABELS), len(VIEWS))
        )
        calibrated[defect] = calibrate(
            models[defect], log_odds[:, defect_index], rows[defect].to_numpy()
        )
    return calibrated


def _hash_categories(categories: Sequence[str]) -> Column:
    return array(*(xxhash64(lit(name), name) for name in categories)).cast(
        "array<long>"
    )


def _sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` labelled ids present in ``docs``, with the fraction of labels indicating each defect."""
    fractions = (
        avg((col(name).cast("int") == value).cast("int")).alias(name)
        for name, value in DEFECT_LABELS.items()
    )
    aggregated = (
        labels.groupBy("doc_id")
        .agg(*fractions)
        .dropna(how="all", subset=list(DEFECT_LABELS))
    )
    matched = save(
        aggregated.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    downsampled = matched.where(
        pmod(F.hash("doc_id"), lit(max(matched.count() // (2 * limit), 1))) == 0
    )
    return save(downsampled.orderBy(xxhash64("doc_id")).limit(limit), "label-sample")


def _extract_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` and ``categories`` with one binary feature column per view."""
    passthrough_schema = docs.drop("text", "categories").schema

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            content, metadata = views.describe(batch["text"], batch["categories"])
            features = np.split(content.values, content.offsets[1:-1]), metadata
            packed = [
                pa.array([row.tobytes() for row in view], pa.binary())
                for view in features
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *packed],
                names=[*passthrough_schema.names, *VIEWS],
            )

    return docs.mapInArrow(
        featurize_batches,
        f"{passthrough_schema.toDDL()}, content binary, metadata binary",
    )


def _select_pseudo_labels(
    pool: DataFrame, models: dict[str, DefectModel], confidence: float, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` documents per model (``student``), confidently pseudo-labelled by the other view.

    The blended prediction must also meet the ``confidence`` threshold. Otherwise a view with no signal for a defect,
    confident only because the defect is rare, would override what the other view has learned.
    """
    margin = np.log(confidence / (1 - confidence))
    # "draw" is a hash of the text, so the terms can be joined back for the sampled documents only.
    join_keys = ["draw", "metadata"]

    def predict_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["content"], _BATCH_BYTES)
        ):
            features, labels = _unpack_features(chunk), []
            for model in models.values():
                log_odds = _score_views(features, model.by_view)
                blended = _log_odds(log_odds, model.blend)[:, None]
                has_defect = np.minimum(log_odds, blended) >= margin
                is_clean = np.maximum(log_odds, blended) <= -margin
                labels.append(np.select([has_defect, is_clean], [1, 0], -1))
            yield chunk.select(join_keys).append_column(
                "labels", Lists.of_rows(np.hstack(labels)).to_arrow()
            )

    predictions = save(
        pool.mapInArrow(
            predict_labels, "draw long, metadata binary, labels array<long>"
        ).distinct(),
        "opinions",
    )
    confident = predictions.select(
        *join_keys, posexplode("labels").alias("judge", "label")
    ).where(col("label") >= 0)
    counts = dict(confident.groupBy("judge").count().collect())
    sample_rates = lit(
        [
            sample_size / counts.get(model_index, 1)
            for model_index in range(len(_DEFECT_VIEW_PAIRS))
        ]
    )
    sampled = confident.where(
        xxhash64("judge", *join_keys) / 2.0**64 + 0.5 < sample_rates[col("judge")]
    )
    pseudo_df = pool.join(broadcast(sampled), join_keys).distinct()
    return pseudo_df.select(
        "draw", *VIEWS, col("judge").bitwiseXOR(1).alias("student"), "label"
    )


def _unpack_features(rows: pa.Table | pa.RecordBatch) -> ViewFeatures:
    """Deserialize the features of both views from their binary columns."""
    columns = (
        rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
        for name in VIEWS
    )
    (terms, offsets), (bits, _) = (
        utf8_buffers(column) if len(rows) else (b"", np.zeros(1, np.int64))
        for column in columns
    )
    metadata = np.frombuffer(bits, np.uint8).reshape(len(rows), views.METADATA_BYTES)
    return Lists(np.frombuffer(terms, np.uint32), offsets // 4), metadata


def _score_views(features: ViewFeatures, by_view: Weights) -> np.ndarray:
    """Return the log-odds for each document, with one column per view."""
    (terms, bits), (content, metadata) = features, by_view
    return np.column_stack(
        [content.log_odds(terms), _log_odds(np.unpackbits(bits, axis=1), metadata)]
    )


def _log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", features, weights[:-1]) + weights[-1]


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    ridge: float,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized towards ``prior``, and return its weights with the intercept last.

    Uses Newton's method with a backtracking line search.
    """

    def loss(weights: np.ndarray) -> float:
        log_odds = _log_odds(features, weights)
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + ridge / 2 * (
            (weights - prior) ** 2
        ).sum()

    weights, block_size = prior if warm_start is None else warm_start, 1024
    while True:
        gradient = ridge * (weights - prior)
        hessian = ridge * np.eye(len(prior))
        for start in range(0, len(targets), block_size):
            block = np.pad(
                features[start : start + block_size].astype(float),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            probabilities = sigmoid(block @ weights)
            gradient += block.T @ (probabilities - targets[start : start + block_size])
            block *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += block.T @ block
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-3:
            return weights
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
