"""Binary classifier over text ``tokens``, shared by the delivery and review models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.sources.schemas import INT, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df

# Floating-point sums across partitions vary slightly; rounding makes retraining reproducible.
PROBABILITY_PLACES = 6


def train(
    examples: DataFrame,
    label_col: str,
    model_path: str,
    penalty: float = 5.0,
    iterations: int = 15,
    num_features: int = 2**18,
) -> None:
    """Fit a logistic regression of ``label_col`` on ``tokens`` and save it to a new path.

    ``penalty`` is the precision of a Gaussian prior on each weight, so regularization weakens as
    the training set grows. Tokens are hashed into ``num_features`` buckets regardless of its size.
    ``examples`` is read several times; materialize it first if it is expensive to compute.
    """
    # Add one empty example per class so the fit is well defined even if a class is missing.
    pseudo_examples = create_literal_df(
        examples.sparkSession,
        [([], 0), ([], 1)],
        schema_of(tokens=ArrayType(TEXT), label=INT),
    )
    train_df = pseudo_examples.union(examples.select("tokens", label_col))
    num_examples = train_df.count()
    regression = LogisticRegression(
        regParam=penalty / num_examples, maxIter=iterations, standardization=False
    )
    regression.fit(_hash_features(train_df, num_features)).save(model_path)


def score(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Replace ``tokens`` with ``output_col``, the probability predicted by a saved model."""
    model = LogisticRegressionModel.load(model_path)
    probability = F.round(vector_to_array(F.col("probability"))[1], PROBABILITY_PLACES)
    passthrough_cols = [column for column in df.columns if column != "tokens"]
    predictions = model.transform(_hash_features(df, model.numFeatures))
    return predictions.select(*passthrough_cols, probability.alias(output_col))


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df)
