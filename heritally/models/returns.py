"""Predict which past authors will return in an upcoming contest year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    log,
    sequence,
    when,
)

from heritally.functions.times import utc_date
from heritally.models.logistic import fit_probability
from heritally.operators.uploads import contest_entries
from heritally.scratch import materialize


def forecast_author_returns(
    uploads: DataFrame, target_year: int, training_years: int = 3
) -> DataFrame:
    """Predict the ``probability`` that each previously active author participates in ``target_year``.

    The model is trained on point-in-time snapshots taken at the start of each of the preceding
    ``training_years``, labeled by whether the author returned that year. Uploads from the target year
    onward only populate ``returned``, which can be used to evaluate the forecast.
    """
    yearly_activity = (
        contest_entries(uploads)
        .groupBy("author", "contest_year")
        .agg(
            count_distinct(utc_date("upload_date_ts")).alias("days"),
            count_distinct("monument").alias("monuments"),
        )
    )
    year = col("contest_year")
    as_of_year = col("eve_of")

    def mask_future(value: Column) -> Column:
        return when(year < as_of_year, value)

    years_active = count(mask_future(year))
    features = array(
        years_active / (as_of_year - F.min(mask_future(year))),
        log(years_active),
        log(as_of_year - F.max(mask_future(year))),
        log(avg(mask_future(col("days")))),
        log(avg(mask_future(col("monuments")))),
    )
    snapshots = materialize(
        yearly_activity.withColumn(
            "eve_of",
            explode(sequence(lit(target_year - training_years), lit(target_year))),
        )
        .groupBy("author", "eve_of")
        .agg(
            years_active.alias("years_active"),
            bool_or(year == as_of_year).alias("returned"),
            features.alias("features"),
        )
        .where(col("years_active") > 0)
    )
    probability = fit_probability(
        snapshots.where(as_of_year < target_year), "returned"
    ).alias("probability")
    return snapshots.where(as_of_year == target_year).select(
        "author", "years_active", "returned", probability
    )
