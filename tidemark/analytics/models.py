"""Spark ML models for fleet planning, trained without sampling."""

import sys
from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.analytics.inputs import (
    VEHICLE_KEY,
    current_lines,
    current_vehicles,
    repair_system,
)
from tidemark.functions.money import is_finite, total
from tidemark.functions.rules import first_matching_rule
from tidemark.plans.settings import SOLD
from tidemark.session import checkpoint
from tidemark.sources.tables import DataDir, open_tables

SALES_TRAINING_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)
REPAIRS_TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)
USAGE_CLUSTERS = 5

_RESALE_NUMERIC_COLUMNS = ("cap_cost", "months_in_service", "odometer", "model_year")


def resale_value_model(
    spark: SparkSession,
    data_dir: DataDir,
    train_until: datetime = SALES_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each vehicle's resale value with a model trained on sales before `train_until`.

    Later sales form the held-out `test` split. Vehicles depreciate by a percentage per month and
    mile, so the model is a linear regression on log price, fitted in a single pass over the sales.
    Finite feature values and prices are used without filtering outliers.
    """
    columns = ("status_code", "sold_date", "sold_amount", "asset_type", "make_vin")
    price = F.col("sold_amount")
    has_price = is_finite(price) & (price > 0)
    is_valid_sale = (
        (F.col("status_code") == SOLD) & F.isnotnull("sold_date") & has_price
    )
    split_rules = {
        "train": is_valid_sale & (F.col("sold_date") < train_until),
        "test": is_valid_sale,
    }
    features = _resale_features()
    vehicles = checkpoint(
        current_vehicles(
            open_tables(spark, data_dir), *columns, *_RESALE_NUMERIC_COLUMNS
        ).select(
            *VEHICLE_KEY,
            first_matching_rule(split_rules, "score").alias("split"),
            F.when(is_valid_sale, price).alias("actual_amount"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    train_df = vehicles.filter(F.col("split") == "train")
    predicted_amount = F.lit(None).cast("double")
    if not train_df.isEmpty():
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=512
        )
        pipeline = Pipeline(
            stages=[hasher, LinearRegression(solver="normal", regParam=1e-3)]
        )
        model = pipeline.fit(train_df.withColumn("label", F.log("actual_amount")))
        vehicles = model.transform(vehicles)
        predicted_amount = F.least(F.exp("prediction"), F.lit(sys.float_info.max))
    return vehicles.select(
        *VEHICLE_KEY,
        "split",
        "actual_amount",
        predicted_amount.alias("predicted_amount"),
    )


def repair_system_classifier(
    spark: SparkSession,
    data_dir: DataDir,
    train_until: datetime = REPAIRS_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the repair system of PO lines from their complaint and cause text.

    Naive Bayes is trained on labelled lines repaired before `train_until` and scores all others.
    """
    columns = ("ata_code", "repair_date", "complaint", "cause")
    text = F.lower(F.concat_ws(" ", "complaint", "cause"))
    is_training = F.isnotnull("ata_code") & (F.col("repair_date") < train_until)
    lines = checkpoint(
        current_lines(open_tables(spark, data_dir), *columns).select(
            "account_id",
            "po_details_id",
            repair_system().alias("actual_system"),
            F.array_distinct(
                F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
            ).alias("words"),
            is_training.eqNullSafe(True).alias("is_training"),
        )
    )
    train_df = lines.filter("is_training")
    scoring_df = lines.filter(~F.col("is_training"))
    if train_df.isEmpty():
        predictions = scoring_df.withColumn(
            "predicted_system", F.lit(None).cast("string")
        )
    else:
        label_indexer = StringIndexer(inputCol="actual_system", outputCol="label").fit(
            train_df
        )
        stages = [
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 15),
            NaiveBayes(smoothing=0.1),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_system",
                labels=label_indexer.labels,
            ),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(label_indexer.transform(train_df))
            .transform(scoring_df)
        )
    return predictions.select(
        "account_id", "po_details_id", "actual_system", "predicted_system"
    )


def vehicle_usage_clusters(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Cluster vehicles into five groups by age, monthly mileage and maintenance spend.

    All three features are log-transformed and standardised before clustering.
    """
    tables = open_tables(spark, data_dir)
    months = F.col("months_in_service")
    odometer = F.col("odometer")
    lines = current_lines(tables, "vehicle_number")
    spend = lines.groupBy(*VEHICLE_KEY).agg(total("amount").alias("total_amount"))
    features = {
        "months_in_service": months,
        "miles_per_month": odometer / months,
        "total_amount": F.greatest("total_amount", F.lit(0.0)),
    }
    vehicles = checkpoint(
        current_vehicles(tables, "months_in_service", "odometer")
        .filter((months > 0) & (odometer > 0))
        .join(spend, VEHICLE_KEY, "left")
        .select(*VEHICLE_KEY, *(value.alias(name) for name, value in features.items()))
    )
    log_features = {f"log_{name}": F.log1p(name) for name in features}
    features_df = vehicles.withColumns(log_features)
    # K-means fails unless there are at least two distinct feature vectors.
    if not any(
        features_df.agg(*(F.min(name) < F.max(name) for name in log_features)).first()
    ):
        return vehicles.withColumn("cluster_id", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=USAGE_CLUSTERS, predictionCol="cluster_id", maxIter=50, tol=0.02, seed=1
        ),
    ]
    clustered_df = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return clustered_df.select(*vehicles.columns, "cluster_id")


def _resale_features() -> dict[str, Column]:
    """Build non-null feature columns, falling back to related inputs for missing values."""
    cost, months, miles, year = (
        F.col(name).cast("double") for name in _RESALE_NUMERIC_COLUMNS
    )
    # The source uses 0 for missing values, but 0 months in service is valid for a new vehicle.
    cost, miles, year = (
        F.when(is_finite(x) & (x != 0), x) for x in (cost, miles, year)
    )
    numeric_features = {
        "log_cost": F.asinh(cost),
        "months": _soft_clip(months, scale=120),
        "miles": _soft_clip(miles, scale=300_000),
        "log_miles": F.asinh(miles),
        "year_without_months": F.when(
            months.isNull(), _soft_clip(year - 2020, scale=20)
        ),
        "months_without_miles": F.when(miles.isNull(), _soft_clip(months, scale=120)),
    }
    categorical_features = {
        f"{name}_by_cost": F.concat_ws(":", cost.isNull().cast("string"), name)
        for name in ("asset_type", "make_vin")
    }
    return {
        **{
            name: F.coalesce(value, F.lit(0.0))
            for name, value in numeric_features.items()
        },
        **{
            f"has_{name}": value.isNotNull().cast("double")
            for name, value in numeric_features.items()
        },
        **categorical_features,
    }


def _soft_clip(value: Column, scale: float) -> Column:
    """Apply a monotonic transform that saturates beyond `scale`, so typos cannot skew the fit."""
    return F.atan(value / scale)
