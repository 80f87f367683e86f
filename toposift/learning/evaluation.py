"""Split labelled rows into training and holdout sets, and evaluate models on the holdout set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toposift.sources.scratch import materialize

logger = logging.getLogger(__name__)

TRAIN = "train"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"

# IDs divisible by this value are held out from training. Every row still gets a prediction.
HOLD_OUT_EVERY = 5


def row_use(label_col: str, id_col: str) -> Column:
    return (
        F.when(F.isnull(label_col), UNLABELLED)
        .when(F.col(id_col) % HOLD_OUT_EVERY == 0, HELD_OUT)
        .otherwise(TRAIN)
        .alias("row_use")
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("row_use") == TRAIN)


def holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> tuple[int, float | None]:
    """Return the number of held-out rows and their exact-match accuracy."""
    is_correct = F.col(prediction_col).eqNullSafe(F.col(label_col)).cast("int")
    held_out = predictions.filter(F.col("row_use") == HELD_OUT)
    return tuple(held_out.agg(F.count("*"), F.avg(is_correct)).first())


def report_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Materialize the predictions, log their holdout accuracy and return them."""
    predictions = materialize(predictions, "predictions")
    row_count, accuracy = holdout_accuracy(predictions, label_col, prediction_col)
    logger.info(
        "%s: accuracy %s on %d held-out rows", prediction_col, accuracy, row_count
    )
    return predictions
