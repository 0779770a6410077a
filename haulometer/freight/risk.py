"""Cancellation risk model based on features available at booking time."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, hour, lit, log2

from haulometer.freight.rules import CANCELLED, CLOSED, declared_grams
from haulometer.functions.expressions import all_of, alias_columns
from haulometer.functions.times import minutes_between, to_local
from haulometer.sources.workspace import stage, new_work_folder

NUM_HASHED_FEATURES = 1 << 13
REG_PARAM = 0.01
MAX_ITERATIONS = 15
DEFAULT_RISK = 0.5


def build_booking_features() -> dict[str, Column]:
    """Build categorical booking features. Amounts are bucketed on a log2 scale, and nulls get their own category."""

    def bucketize_log2(amount: Column) -> Column:
        return floor(log2(amount))

    features = {
        "route": col("route_id"),
        "part_of_day": floor(hour(to_local("created_at")) / 6),
        "notice": bucketize_log2(minutes_between("created_at", "pickup_slot_start")),
        "weight": bucketize_log2(declared_grams()),
        "quote": bucketize_log2(col("estimated_fare")),
    }
    return {
        name: coalesce(value.cast("string"), lit("missing"))
        for name, value in features.items()
    }


def predict_cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Score orders booked on or after ``cutoff`` (UTC) with a model trained on orders closed before it.

    The model is a logistic regression on the features from ``build_booking_features``. Training data is read once
    and aggregated to a count per category combination, so the cost per iteration is independent of order volume.
    If the training data contains only one class, that label is returned as the risk for every order.
    """
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat()}'"
    features = build_booking_features()
    closed_orders = orders.where(
        all_of(CLOSED, f"updated_at < {cutoff_sql}", f"created_at < {cutoff_sql}")
    )
    training_df = closed_orders.groupBy(
        *alias_columns(**features, label=f"double({CANCELLED})")
    ).agg(*alias_columns(orders="double(count(*))"))
    training_df = stage(
        training_df.sortWithinPartitions(*features, "label"), "cancellation-history"
    )
    scoring_df = orders.where(f"created_at >= {cutoff_sql}").select(
        "order_id", *alias_columns(**features)
    )

    base_rate = training_df.selectExpr("sum(label * orders) / sum(orders)").first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return scoring_df.select(
            "order_id",
            lit(DEFAULT_RISK if base_rate is None else base_rate).alias("risk"),
        )

    model = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LogisticRegression(
                weightCol="orders", regParam=REG_PARAM, maxIter=MAX_ITERATIONS
            ),
        ]
    ).fit(training_df)
    # Save and reload: a freshly fitted model serializes its SparkSession into tasks, which fails once the session
    # has observed metrics.
    model_path = new_work_folder(orders.sparkSession, "cancellation-model")
    model.save(model_path)
    predictions = PipelineModel.load(model_path).transform(scoring_df)
    return predictions.select(
        "order_id", vector_to_array("probability")[1].alias("risk")
    )
