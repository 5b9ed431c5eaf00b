"""Photo coverage reports that include contest uploads. These reports count distinct ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence

from heritally.functions import codes, times
from heritally.functions.measures import percentage
from heritally.operators.lookups import flag_matches, join_lookup
from heritally.operators.monuments import image_status
from heritally.operators.ranking import with_ranking
from heritally.operators.uploads import timed_pairs, upload_pairs
from heritally.schemas import Level
from heritally.scratch import materialize


def coverage_with_uploads(
    linked: DataFrame, uploads: DataFrame, area: str = "adm3"
) -> DataFrame:
    """Count previously and newly pictured monuments per area, with coverage before and after the contest."""
    monument_count = col("monuments")
    pictured_before = col("pictured_before")
    return _picture_counts(linked, uploads, area).withColumns(
        {
            "percentage_before": percentage(pictured_before, monument_count),
            "percentage_after": percentage(
                pictured_before + col("newly_pictured"), monument_count
            ),
        }
    )


def most_wanted_settlements(
    linked: DataFrame, uploads: DataFrame, top: int = 10
) -> DataFrame:
    """Return each region's ``top`` settlements by number of unpictured monuments, including ties."""
    settlements = _picture_counts(linked, uploads, "adm4").select(
        codes.area_code("adm4", Level.REGION).alias("region_code"),
        "adm4",
        "monuments",
        (col("monuments") - col("pictured_before") - col("newly_pictured")).alias(
            "wanted"
        ),
    )
    ranked = with_ranking(
        settlements.where(col("wanted") > 0), ["region_code"], "wanted"
    )
    return ranked.where(col("ranking") <= top)


def coverage_growth(
    linked: DataFrame, uploads: DataFrame, window_days: int = times.WINDOW_DAYS
) -> DataFrame:
    """Compute cumulative contest coverage per region and time window, including windows with no new photos."""
    first_windows = (
        timed_pairs(uploads)
        .groupBy(col("monument").alias("id"))
        .agg(
            times.window_number(F.min("upload_date_ts"), window_days).alias("window_no")
        )
    )
    # Ids that were never photographed are counted under a null window.
    window_counts = materialize(
        join_lookup(linked.select("adm1", "id").distinct(), first_windows, "id", "left")
        .groupBy("adm1", "window_no")
        .agg(count("*").alias("newly_pictured"))
    )
    all_windows = window_counts.agg(
        sequence(F.min("window_no"), F.max("window_no"))
    ).scalar()
    calendar = (
        window_counts.groupBy("adm1")
        .agg(F.sum("newly_pictured").alias("monuments"))
        .withColumn("windows", all_windows)
        .select("adm1", "monuments", explode("windows").alias("window_no"))
    )
    running_total = F.sum("newly_pictured").over(
        Window.partitionBy("adm1").orderBy("window_no")
    )
    return (
        calendar.join(window_counts, ["adm1", "window_no"], "left")
        .fillna({"newly_pictured": 0})
        .select(
            "adm1",
            times.window_start(col("window_no"), window_days).alias("window_start"),
            "newly_pictured",
            running_total.alias("pictured_so_far"),
            percentage(running_total, col("monuments")).alias("percentage"),
        )
    )


def _picture_counts(linked: DataFrame, uploads: DataFrame, area: str) -> DataFrame:
    uploaded_ids = upload_pairs(uploads).select(col("monument").alias("id"))
    return (
        flag_matches(image_status(linked, area), uploaded_ids, "uploaded")
        .groupBy(area)
        .agg(
            count("*").alias("monuments"),
            count_if("has_image").alias("pictured_before"),
            count_if(col("uploaded") & ~col("has_image")).alias("newly_pictured"),
        )
    )
