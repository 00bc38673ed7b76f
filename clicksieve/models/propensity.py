"""Predict a session's purchase propensity using only its first page view."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour

from clicksieve.functions import urls
from clicksieve.functions.events import channel_key, device, is_event
from clicksieve.functions.times import to_timestamp_column
from clicksieve.operators.sessions import session_starts
from clicksieve.sources.storage import materialize

_FEATURE_COLUMNS = ("channel_key", "device", "section", "day_part")

# Feature hashing keeps the model size fixed, regardless of channel and section cardinality.
_NUM_HASHED_FEATURES = 2**12

# Precision of the Gaussian prior on each weight (L2 penalty), which shrinks rare channels towards the average.
_PRIOR_PRECISION = 4.0


def session_purchase_propensity(
    events: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Return scores and actual outcomes for sessions that start with a page view at or after ``train_before``.

    A logistic regression is trained on the earlier ones and saved to a new path; scoring uses the saved model.
    """
    starts = session_starts(
        events, "event_name", "source_medium", "is_mobile", "page_location"
    )
    sessions = materialize(
        starts.filter(is_event("page_view")).select(
            "session_id",
            "purchased",
            (col("event_ts") < to_timestamp_column(train_before)).alias("is_training"),
            channel_key(),
            device(),
            urls.section("page_location").alias("section"),
            floor(hour("event_ts") / 3).cast("string").alias("day_part"),
        ),
        "session-starts",
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )

    # Aggregate identical examples into weighted rows to keep optimizer iterations cheap. One
    # pseudo-observation per class keeps the odds finite, even with little or no training data.
    examples = sessions.filter("is_training").select(
        col("purchased").cast("long").alias("label"), *_FEATURE_COLUMNS
    )
    pseudo_examples = events.sparkSession.range(2, numPartitions=1).toDF("label")
    weighted_examples = (
        examples.unionByName(pseudo_examples, allowMissingColumns=True)
        .groupBy(*examples.columns)
        .count()
    )
    training_df = materialize(weighted_examples, "training")
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / training_df.agg(F.sum("count")).first()[0],
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    regression.fit(hasher.transform(training_df)).save(model_path)

    scored_df = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(sessions.filter("NOT is_training"))
    )
    return scored_df.select(
        "session_id",
        "purchased",
        vector_to_array("probability")[1].alias("probability"),
    )
