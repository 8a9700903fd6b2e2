"""Logistic regression on sets of text tokens, shared by the risk model and the note classifier.

Feature hashing avoids collecting a vocabulary and keeps the model size fixed.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import coalesce_zero
from gapscope.sources.scratch import checkpoint_rows

# Gradients are summed in task completion order. Rounding hides the resulting floating-point noise.
_DECIMALS = 6


@dataclass(frozen=True)
class TokenModel:
    """A fitted classifier. Predicts ``base_rate`` if either class had no training examples."""

    hasher: HashingTF
    regression: LogisticRegressionModel | None
    base_rate: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Replace the ``tokens`` column with the positive-class probability in ``output_col``."""
        passthrough_cols = df.drop("tokens").columns
        if self.regression is None:
            return df.select(*passthrough_cols, F.lit(self.base_rate).alias(output_col))
        scored = self.regression.transform(self.hasher.transform(df))
        probability = F.round(vector_to_array("probability")[1], _DECIMALS)
        return scored.select(*passthrough_cols, probability.alias(output_col))


def fit_token_model(
    examples: DataFrame, hash_bits: int, penalty: float, max_iterations: int = 40
) -> TokenModel:
    """Fit a model on rows with ``tokens``, a boolean ``label`` and a frequency ``weight``.

    ``penalty`` is the L2 regularisation strength relative to the *summed* loss, so it limits
    overfitting on small training sets and has little effect on large ones.
    """
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=2**hash_bits, binary=True
    )
    target = F.col("label").cast("double").alias("target")
    training = checkpoint_rows(
        hasher.transform(examples).select("features", target, "weight")
    )
    count, positives = training.agg(
        coalesce_zero(F.sum("weight")),
        coalesce_zero(F.sum(F.col("weight") * F.col("target"))),
    ).first()
    base_rate = (positives + 1) / (count + 2)
    if positives in (0, count):
        return TokenModel(hasher, None, base_rate)
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=penalty / count,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    return TokenModel(hasher, regression.fit(training), base_rate)
