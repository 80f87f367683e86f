"""ML queries. Each model trains on most labelled rows and logs its accuracy on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from toposift.learning import attributes
from toposift.learning.evaluation import report_accuracy
from toposift.learning.record_matching import match_records
from toposift.learning.romanization import romanize
from toposift.queries.inputs import QueryInputs


def predict_name_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each name's language to impute missing codes that name selection depends on."""
    predictions = attributes.predict_languages(QueryInputs(spark, folder).names)
    return report_accuracy(predictions, "lang_cd", "predicted_lang")


def predict_division_level(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each division's administrative level, as a suggestion for those marked only ADMD."""
    predictions = attributes.predict_levels(QueryInputs(spark, folder).candidates)
    return report_accuracy(predictions, "desig_cd", "predicted_level")


def predict_first_order_code(spark: SparkSession, folder: str) -> DataFrame:
    """Predict first-order codes for located divisions to fill missing, general or unknown ones."""
    inputs = QueryInputs(spark, folder)
    predictions = attributes.predict_first_order_codes(inputs.divisions, inputs.codes)
    return report_accuracy(predictions, "label", "predicted_code")


def learned_record_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each record to its most likely division using weights trained on verified records."""
    inputs = QueryInputs(spark, folder)
    matches = match_records(inputs.table("place_records"), inputs.candidates)
    return report_accuracy(matches, "label", "predicted_ufi").drop("label")


def learned_romanization(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a romanized search key for each name in a non-Latin script."""
    return report_accuracy(
        romanize(QueryInputs(spark, folder).candidates), "latin_key", "romanized"
    )
