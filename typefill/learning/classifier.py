"""A naive Bayes classifier that predicts types from links, as an alternative to voting.

Types form a hierarchy, so predicting each one independently wastes evidence. The class label is a
resource's most specific type (`kind`), and the features are its predicate-direction pairs (`ends`).
The probability of a type is the sum over classes of the class posterior times the fraction of that
class's resources that have the type. Training is a single counting pass, and all editions share
the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from typefill.execution.joins import LookupTable, skew_join
from typefill.execution.parallel import run_concurrently
from typefill.execution.scratch import stage
from typefill.functions.iris import hash_term
from typefill.learning.features import with_kind, with_pattern
from typefill.operators.profiles import explode_assertions, frequencies_of
from typefill.vocabulary import PREDICATE_DIRECTION_KEY, RESOURCE_TYPE_KEY, RESOURCE_KEY

_CLASS_SCHEMA = (
    "kind bigint, log_size double, log_unseen double,"
    " types array<struct<type string, share double>>"
)
_LIFT_SCHEMA = "predicate string, outin int, kind bigint, log_lift double"

# Sentinel feature added to every resource, with zero log lift for every class.
_WILDCARD_END = {"predicate": "", "outin": -1}


def _compute_class_stats(counts: DataFrame, smoothing: float) -> DataFrame:
    has_type = F.col("type").isNotNull()
    # Every resource in a class has that class as a type, so the max type count is the class size.
    class_size = F.max(F.when(has_type, F.col("n"))).over(Window.partitionBy("kind"))
    type_share = F.struct("type", (F.col("n") / F.col("size")).alias("share"))
    total_feature_count = F.sum(F.when(~has_type, F.col("n")))
    return (
        counts.withColumn("size", class_size)
        .groupBy("kind")
        .agg(
            F.log(F.max("size")).alias("log_size"),
            F.log(smoothing / (total_feature_count + smoothing)).alias("log_unseen"),
            F.collect_list(F.when(has_type, type_share)).alias("types"),
        )
    )


def _compute_log_lifts(
    feature_counts: DataFrame, total_feature_count: int, smoothing: float
) -> DataFrame:
    base_rate = (
        F.sum("n").over(Window.partitionBy(PREDICATE_DIRECTION_KEY))
        / total_feature_count
    )
    return feature_counts.select(
        *PREDICATE_DIRECTION_KEY,
        "kind",
        F.log1p(F.col("n") / (smoothing * base_rate)).alias("log_lift"),
    )


@dataclass(frozen=True)
class TypeClassifier:
    """Sparse naive Bayes classifier for resource types.

    The log odds of a class are `log_size`, plus `log_unseen` and any `log_lift` for each feature.
    Lifts are stored only for features observed with a class. No class has zero probability: a
    resource with only unseen features is scored from its feature count and the class sizes.
    """

    kinds: DataFrame
    lifts: DataFrame

    @classmethod
    def train(
        cls, typed_profiles: DataFrame, smoothing: float = 30.0
    ) -> TypeClassifier:
        """Fit with `smoothing` pseudo-counts per class, distributed by global feature frequency."""
        labelled = with_kind(typed_profiles).withColumn("kind", hash_term("kind"))
        counts = stage(
            frequencies_of(labelled, "kind")
            .unionByName(explode_assertions(labelled, "kind"), allowMissingColumns=True)
            .groupBy("kind", *PREDICATE_DIRECTION_KEY, "type")
            .agg(F.count("*").alias("n")),
            n_ends=F.sum(F.when(F.col("type").isNull(), F.col("n"))),
        )
        feature_counts = counts.rows.filter(F.col("type").isNull())
        return cls(
            _compute_class_stats(counts.rows, smoothing),
            _compute_log_lifts(
                feature_counts, counts.measures["n_ends"] or 1, smoothing
            ),
        )

    def save(self, path: str) -> None:
        run_concurrently(
            self.kinds.sparkSession,
            lambda: self.kinds.write.mode("overwrite").parquet(f"{path}/kinds"),
            lambda: self.lifts.write.mode("overwrite").parquet(f"{path}/lifts"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TypeClassifier:
        return cls(
            spark.read.schema(_CLASS_SCHEMA).parquet(f"{path}/kinds"),
            spark.read.schema(_LIFT_SCHEMA).parquet(f"{path}/lifts"),
        )

    def predict(self, profiles: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Predict `(lang, resource, type, probability, is_typed)` for all linked resources.

        Predictions depend only on a profile's features, so each distinct feature set is scored once.
        """
        resources = stage(
            with_pattern(profiles).select(*RESOURCE_KEY, "is_typed", "pattern", "ends")
        )
        predictions = self._predict_patterns(
            resources.rows.select("pattern", "ends").distinct()
        )
        confident_predictions = predictions.filter(
            F.col("probability") >= min_probability
        )
        resource_patterns = resources.rows.drop("ends")
        joined = skew_join(
            resource_patterns,
            confident_predictions,
            ["pattern"],
            at_most=resources.n_rows,
        )
        return joined.select(*RESOURCE_TYPE_KEY, "probability", "is_typed")

    def _predict_patterns(self, patterns: DataFrame) -> DataFrame:
        wildcard_cols = [
            F.lit(value).alias(name) for name, value in _WILDCARD_END.items()
        ]
        wildcard_lifts = self.kinds.select(*wildcard_cols, "kind", F.lit(0.0))
        class_stats, lifts = run_concurrently(
            patterns.sparkSession,
            lambda: LookupTable.measure(self.kinds),
            lambda: LookupTable.measure(self.lifts.union(wildcard_lifts)),
        )
        # Repartition explicitly: each pattern fans out to many rows, which AQE cannot anticipate.
        n_partitions = int(
            patterns.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        features = patterns.repartition(n_partitions, "pattern").select(
            "pattern",
            F.size("ends").alias("n_ends"),
            F.inline(F.array_append("ends", F.struct(*wildcard_cols))),
        )
        lift_totals = (
            lifts.join(features, PREDICATE_DIRECTION_KEY)
            .groupBy("pattern", "n_ends", "kind")
            .agg(F.sum("log_lift").alias("log_lift"))
        )
        pattern_window = Window.partitionBy("pattern")
        log_odds = (
            F.col("log_size")
            + F.col("n_ends") * F.col("log_unseen")
            + F.col("log_lift")
        )
        posteriors = (
            class_stats.reduced(lambda df: df.drop("types"))
            .join(lift_totals, ["kind"])
            .withColumn("log_odds", log_odds)
            .withColumn(
                "odds",
                F.exp(F.col("log_odds") - F.max("log_odds").over(pattern_window)),
            )
            .withColumn("posterior", F.col("odds") / F.sum("odds").over(pattern_window))
        )
        probability = F.least(F.sum(F.col("posterior") * F.col("share")), F.lit(1.0))
        return (
            class_stats.reduced(lambda df: df.select("kind", "types"))
            .join(posteriors, ["kind"])
            .select("pattern", "posterior", F.inline("types"))
            .groupBy("pattern", "type")
            .agg(probability.alias("probability"))
        )
