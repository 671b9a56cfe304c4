"""A classifier that estimates the composite grade from readings, including for ungraded rows."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dustline.functions.parsing import grade, number
from dustline.operators.cleaning import with_readings
from dustline.schema import GASES, PARTICULATES, POLLUTANTS, STATION_COLUMNS
from dustline.sources.workspace import Workspace

TEST_HOURS = (0, 6, 12, 18)

_SMOOTHED = {f"{name}_24h": f"{name}value24" for name in PARTICULATES}
_MODERATE_GRADE = 2


@dataclass(frozen=True)
class GradeEstimates:
    """One estimate per input row, and the most frequent training grade as a baseline."""

    rows: DataFrame
    commonest_grade: int

    def errors(self) -> Row:
        """Return the model and majority-class baseline error rates on labelled test rows."""
        labelled = self.rows.filter("is_test").dropna(
            subset=["actual_grade", "estimated_grade"]
        )
        return labelled.selectExpr(
            "count(*) AS test_rows",
            "avg(int(estimated_grade != actual_grade)) AS model_error",
            f"avg(int({self.commonest_grade} != actual_grade)) AS commonest_error",
        ).first()


def _feature_vector() -> Column:
    """Build a feature vector from the readings, imputing missing values.

    Hourly and 24-hour particulate values fall back to each other. Remaining nulls are filled with
    zero (clean air), since the grade is determined by the worst pollutant.
    """
    fallbacks = [(gas,) for gas in GASES]
    for name in PARTICULATES:
        fallbacks += [(name, f"{name}_24h"), (f"{name}_24h", name)]
    return array_to_vector(
        F.array(*(F.coalesce(*names, F.lit(0.0)) for names in fallbacks))
    )


def _fit_decision_tree(
    training: DataFrame,
    class_counts: dict[int, int],
    max_rows: int,
    depth: int,
    seed: int,
) -> DecisionTreeClassificationModel:
    """Fit a tree on up to ``max_rows`` sampled rows. ``class_counts`` maps grade to row count."""
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(*STATION_COLUMNS, "collected_at", F.lit(seed)), 1
    ).alias("draw")
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(class_counts) + 1}}
    label = F.col("actual_grade").cast("double").alias("label", metadata=label_metadata)
    # Pre-filter to roughly max_rows rows to keep the sort small.
    sample_fraction = max_rows / sum(class_counts.values())
    candidates = training.select("*", sample_hash).filter(
        F.col("draw") / 2.0**63 <= sample_fraction
    )
    num_partitions = training.sparkSession.sparkContext.defaultParallelism
    sample = (
        candidates.orderBy("draw").limit(max_rows).repartition(num_partitions, "draw")
    )
    tree = DecisionTreeClassifier(
        maxDepth=depth, maxBins=256, seed=seed, probabilityCol="", rawPredictionCol=""
    )
    with Workspace(training.sparkSession, "grades") as workspace:
        return tree.fit(
            workspace.store(sample).select(label, _feature_vector().alias("features"))
        )


def estimate_grades(
    measurements: DataFrame,
    depth: int = 10,
    max_training_rows: int = 60_000,
    seed: int = 7,
) -> GradeEstimates:
    """Estimate each row's grade with a decision tree, returning null for rows with no readings.

    A tree is a good fit because the index is defined by per-pollutant thresholds. Training uses a
    hash-based sample of at most ``max_training_rows`` labelled rows, holding out those collected
    in ``TEST_HOURS``. Predictions are evaluated lazily.
    """
    extra_columns = [
        *STATION_COLUMNS,
        "collected_at",
        F.hour("collected_at").isin(*TEST_HOURS).alias("is_test"),
        grade("khaigrade").alias("actual_grade"),
        *(number(column).alias(name) for name, column in _SMOOTHED.items()),
    ]
    readings = with_readings(measurements, extra_columns)
    training = readings.filter("NOT is_test AND actual_grade IS NOT NULL")
    class_counts = dict(training.groupBy("actual_grade").count().collect())
    majority_grade = max(
        sorted(class_counts), key=class_counts.get, default=_MODERATE_GRADE
    )
    if len(class_counts) > 1:
        tree = _fit_decision_tree(
            training, class_counts, max_training_rows, depth, seed
        )
        predicted = tree.transform(readings.withColumn("features", _feature_vector()))
    else:
        predicted = readings.withColumn("prediction", F.lit(majority_grade))

    has_reading = F.coalesce(*POLLUTANTS, *_SMOOTHED).isNotNull()
    estimate = F.when(has_reading, F.col("prediction").cast("int")).alias(
        "estimated_grade"
    )
    estimates = predicted.select(
        *STATION_COLUMNS, "collected_at", "is_test", "actual_grade", estimate
    )
    return GradeEstimates(estimates, majority_grade)
