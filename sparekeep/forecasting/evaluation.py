"""Evaluation metrics for predictions. A metric is None when it is undefined for the input."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.numeric import Operand, as_column, squared

Metrics = dict[str, float | None]


def compute_mean_absolute_errors(
    df: DataFrame, label_col: str, **predictions: Operand
) -> Metrics:
    """Compute the mean absolute error of each named prediction over rows with a non-null label."""
    errors = [
        F.avg(F.abs(as_column(prediction) - F.col(label_col)).cast("double")).alias(
            name
        )
        for name, prediction in predictions.items()
    ]
    return df.agg(F.count(label_col).alias("rows"), *errors).first().asDict()


def compute_accuracy(df: DataFrame, label_col: str, prediction_col: str) -> Metrics:
    """Compute the fraction of labelled rows whose prediction matches the label."""
    is_correct = (F.col(label_col) == F.col(prediction_col)).cast("int")
    return (
        df.agg(F.count(label_col).alias("rows"), F.avg(is_correct).alias("agreement"))
        .first()
        .asDict()
    )


def compute_probability_metrics(
    df: DataFrame, label_col: str, probability_col: str
) -> Metrics:
    """Compute ROC AUC, the Brier score, and the Brier score of the best constant prediction."""
    labelled_df = df.withColumn("label", F.col(label_col).cast("double"))
    brier_score, baseline_brier_score = labelled_df.agg(
        F.avg(squared(F.col(probability_col) - F.col("label"))), F.var_pop("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return {
        "roc_area": evaluator.evaluate(labelled_df) if baseline_brier_score else None,
        "squared_error": brier_score,
        "constant_squared_error": baseline_brier_score,
    }
