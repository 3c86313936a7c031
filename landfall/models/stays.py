"""Predict a visitor's length of stay at arrival time."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expm1, greatest, lit, log1p

from landfall.functions.text import to_feature_tokens
from landfall.session import checkpoint_to_scratch

# Predictors of length of stay that are available at arrival time.
FEATURES = ["visa_type", "visa_classification", "arrival_mode", "immigrant_country"]

# Use the largest allowed size so that CountVectorizer does not truncate its vocabulary.
_MAX_VOCABULARY_SIZE = 2**31 - 1


def fit_stay_model(train_df: DataFrame, reg_param: float = 0.002) -> PipelineModel:
    """Fit a ridge regression of log(1 + `stay_days`) on the features, ignoring negative stays.

    Records are pre-aggregated to one weighted row per feature combination, which gives the same
    coefficients as fitting on every record. Every observed value gets a coefficient. The model
    supports standard MLlib persistence.
    """
    aggregated_df = checkpoint_to_scratch(
        train_df.filter("stay_days >= 0")
        .groupBy(FEATURES)
        .agg(avg(log1p("stay_days")).alias("label"), count("*").alias("stays"))
        .withColumn("traits", to_feature_tokens(FEATURES))
    )
    if aggregated_df.isEmpty():
        zero_predictor = SQLTransformer(
            statement="SELECT *, 0.0D AS prediction FROM __THIS__"
        )
        return PipelineModel([zero_predictor])
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCABULARY_SIZE
    ).fit(aggregated_df)
    regression = LinearRegression(
        weightCol="stays", regParam=reg_param, solver="l-bfgs"
    )
    return PipelineModel([encoder, regression.fit(encoder.transform(aggregated_df))])


def predict_stays(model: PipelineModel, fact: DataFrame) -> DataFrame:
    """Add `predicted_days`, which is never null or negative, to the fact rows."""
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    scored_df = model.transform(fact.withColumn("traits", to_feature_tokens(FEATURES)))
    return scored_df.select(*fact.columns, predicted_days.alias("predicted_days"))
