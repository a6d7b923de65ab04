"""Purchase model: Spark ML gradient-boosted trees trained on the ten pair features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cartcast.columns import FEATURE_COLUMNS
from cartcast.operators.lookup import lookup_join
from cartcast.operators.sampling import class_weight
from cartcast.settings import Settings
from cartcast.sources.locations import Location
from cartcast.sources.sinks import checkpoint_df

# Boosting runs one job per tree level, so each task needs enough rows to justify its scheduling overhead.
ROWS_PER_TASK = 100_000

_MANIFEST = "manifest.json"


def feature_array() -> Column:
    """Return the feature columns as an array of doubles."""
    return expr(f"cast(array({', '.join(FEATURE_COLUMNS)}) AS array<double>)")


def to_weighted_rows(feature_counts: DataFrame, max_copies: int = 1) -> DataFrame:
    """Convert feature vectors with ``pos_n`` and ``neg_n`` counts to (features, label, weight) training rows.

    Both classes get the same total weight. The weight for each feature vector and class is split across at
    most ``max_copies`` rows, so a leaf has at least ``max_copies`` rows if and only if it has that many pairs.
    """
    (totals,) = (
        feature_counts.selectExpr(
            "sum(pos_n) AS pos_n",
            "sum(neg_n) AS neg_n",
            f"sum(least(pos_n, {max_copies}) + least(neg_n, {max_copies})) AS n_rows",
        )
        .select(
            "n_rows",
            class_weight("pos_n", "neg_n").alias("pos"),
            class_weight("neg_n", "pos_n").alias("neg"),
        )
        .collect()
    )
    unpivot_expr = f"stack(2, 1D, pos_n, {totals.pos or 1}D, 0D, neg_n, {totals.neg or 1}D) AS (label, n, pair_weight)"
    return (
        feature_counts.select(feature_array().alias("features"), expr(unpivot_expr))
        .repartition(1 + totals.n_rows // ROWS_PER_TASK, "features")
        # Sort so that the weight sums, and therefore the trees, are reproducible across runs.
        .sortWithinPartitions("features", "label")
        .filter("n > 0")
        .withColumn("copies", expr(f"int(least(n, {max_copies}))"))
        .select(
            array_to_vector(col("features")).alias("features"),
            "label",
            expr("explode(array_repeat(pair_weight * n / copies, copies)) AS weight"),
        )
    )


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted GBT model and the settings used for feature generation and training."""

    trees: GBTClassificationModel
    settings: Settings

    @classmethod
    def fit(cls, sample: DataFrame, settings: Settings) -> PurchaseModel:
        """Train a new model on feature vectors with ``pos_n`` and ``neg_n`` counts, using balanced class weights."""
        tree_params = settings.trees
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=tree_params.n_trees,
            stepSize=tree_params.learning_rate,
            maxDepth=tree_params.max_depth,
            minInstancesPerNode=tree_params.min_leaf_rows,
            featureSubsetStrategy=str(float(tree_params.feature_fraction)),
            subsamplingRate=tree_params.row_fraction,
            minInfoGain=tree_params.min_split_gain,
            maxBins=tree_params.max_bins,
            seed=settings.seed,
        )
        return cls(
            classifier.fit(
                checkpoint_df(to_weighted_rows(sample, tree_params.min_leaf_rows))
            ),
            settings,
        )

    @staticmethod
    def is_saved_in(model_dir: Location) -> bool:
        return bool((model_dir / _MANIFEST).read_json())

    @classmethod
    def load(cls, model_dir: Location) -> PurchaseModel:
        manifest = (model_dir / _MANIFEST).read_json()
        if not manifest:
            raise FileNotFoundError(f"no complete model in {model_dir.path}")
        if manifest["features"] != FEATURE_COLUMNS:
            raise ValueError(
                f"the model in {model_dir.path} expects other features: {manifest['features']}"
            )
        trees = GBTClassificationModel.load((model_dir / "trees").path)
        return cls(trees, Settings.from_json(manifest["settings"]))

    def save(self, model_dir: Location) -> None:
        """Save the trees, settings and feature order. The manifest is populated last and acts as the commit marker."""
        manifest = model_dir / _MANIFEST
        manifest.write_json({})
        self.trees.write().overwrite().save((model_dir / "trees").path)
        manifest.write_json(
            {"features": FEATURE_COLUMNS, "settings": self.settings.to_json()}
        )

    @property
    def n_trees(self) -> int:
        return self.trees.getNumTrees

    @property
    def identity(self) -> str:
        """The unique id of this fitted model, preserved across save and load."""
        return self.trees.uid

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the purchase probability, to a DataFrame with the ten feature columns."""
        scored = self.trees.transform(
            df.withColumn("features", array_to_vector(feature_array()))
        )
        return scored.withColumn("score", vector_to_array(col("probability"))[1]).drop(
            "features", "rawPrediction", "probability", "prediction"
        )

    def score_pairs(self, pairs: DataFrame) -> DataFrame:
        """Like ``score``, but run inference once per distinct feature vector, as there are far fewer vectors than pairs."""
        pairs = checkpoint_df(pairs)
        scores = checkpoint_df(self.score(pairs.select(*FEATURE_COLUMNS).distinct()))
        return lookup_join(pairs, scores, FEATURE_COLUMNS, "inner").select(
            *pairs.columns, "score"
        )

    def importances(self) -> dict[str, float]:
        """Return normalised gain-based feature importances; all 0 if the trees have no splits."""
        return dict(
            zip(FEATURE_COLUMNS, self.trees.featureImportances.toArray().tolist())
        )

    def loss_by_tree_count(self, feature_counts: DataFrame) -> list[float]:
        """Return the log loss after each boosting iteration, macro-averaged over the classes."""
        # Spark's loss is the binomial deviance, which is twice the natural log loss.
        return [
            loss / 2
            for loss in self.trees.evaluateEachIteration(
                to_weighted_rows(feature_counts)
            )
        ]
