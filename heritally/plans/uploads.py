"""Query plans for upload normalization, late data auditing and participation metrics."""

from pyspark.sql import DataFrame, SparkSession

from heritally.jobs import history
from heritally.operators import lateness, participation
from heritally.operators.uploads import upload_pairs
from heritally.plans.shared_sql import PAIRS
from heritally.scratch import scratch_path
from heritally.sources.tables import Tables


def normalize_uploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return one row per upload and monument, with the region and the parsed timestamp."""
    return upload_pairs(Tables(spark, table_dir).uploads)


NORMALIZE_UPLOADS_SQL = (
    f"WITH {PAIRS} SELECT author, monument, region, ts AS upload_date_ts FROM pairs"
)


def late_upload_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the late pairs that the windowed stream drops per export, for watermark delays of 1, 7 and 31 days."""
    return lateness.late_upload_audit(Tables(spark, table_dir).uploads)


LATE_UPLOAD_AUDIT_SQL = f"""
WITH {PAIRS},
exports AS (SELECT export_no, max(ts) AS latest, unnest([1, 7, 31]) AS delay_days FROM timed GROUP BY export_no),
cutoffs AS (
    SELECT export_no, delay_days,
           (SELECT max(latest) FROM exports e WHERE e.export_no < x.export_no) - to_days(delay_days) AS cutoff
    FROM exports x
)
SELECT export_no, delay_days, cutoff, count(*) AS pairs, count(*) FILTER (ts < cutoff) AS behind,
       count(*) FILTER (window_end <= cutoff) AS dropped
FROM timed JOIN cutoffs USING (export_no) GROUP BY ALL
"""


def contest_year_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count photos, authors and monuments by year and region, with subtotals and a grand total."""
    return participation.contest_year_summary(Tables(spark, table_dir).uploads)


CONTEST_YEAR_SUMMARY_SQL = f"""
WITH {PAIRS}
SELECT ['year_region', 'year', 'region', 'total'][1 + grouping(contest_year, region)] AS grain, contest_year, region,
       count(DISTINCT page_id) AS photos, count(DISTINCT author) AS authors, count(DISTINCT monument) AS monuments
FROM timed GROUP BY CUBE (contest_year, region) HAVING count(*) > 0
"""


def author_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute yearly author retention, with cohorts defined by first year of participation."""
    return participation.author_retention(Tables(spark, table_dir).uploads)


AUTHOR_RETENTION_SQL = f"""
WITH {PAIRS},
debuts AS (
    SELECT author, min(contest_year) AS first_year, count(*) OVER (PARTITION BY first_year) AS cohort_size
    FROM entries GROUP BY author
)
SELECT first_year, contest_year, count(DISTINCT author) AS authors, cohort_size,
       100 * authors / cohort_size AS percentage
FROM entries JOIN debuts USING (author) GROUP BY first_year, contest_year, cohort_size
"""


def author_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Map author names that differ only in case or spaces to their most frequent spelling."""
    return participation.author_name_variants(Tables(spark, table_dir).uploads)


AUTHOR_NAME_VARIANTS_SQL = """
SELECT author,
       first(author) OVER (PARTITION BY lower(replace(author, ' ', '')) ORDER BY count(*) DESC, author) AS usual_name,
       count(*) AS upload_rows
FROM uploads GROUP BY author QUALIFY author <> usual_name
"""


def camera_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the author count, photo count and median resolution for each camera model."""
    return participation.camera_profile(Tables(spark, table_dir).uploads)


CAMERA_PROFILE_SQL = """
WITH shots AS (SELECT *, nullif(lower(trim(camera, ' ')), '') AS camera_model FROM uploads),
sizes AS (
    SELECT DISTINCT camera_model AS model, page_id, width, height,
           TRY_CAST(width AS HUGEINT) * TRY_CAST(height AS HUGEINT) AS pixels
    FROM shots
    WHERE page_id IS NOT NULL AND regexp_full_match(width || 'x' || height, '[0-9]{1,6}x[0-9]{1,6}')
)
SELECT camera_model, count(DISTINCT page_id) AS photos, count(DISTINCT author) AS authors,
       (SELECT median(pixels) / 1000000 FROM sizes WHERE model IS NOT DISTINCT FROM camera_model AND pixels > 0)
           AS median_megapixels
FROM shots GROUP BY camera_model
"""


def capture_lag_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return approximate quantiles of the lag between photo capture and upload for each year."""
    return participation.capture_lag_quantiles(Tables(spark, table_dir).uploads)


def running_totals_from_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute running totals of pairs, monuments and authors per region from stored per-window summaries."""
    return history.summarize_windows(
        Tables(spark, table_dir).uploads, scratch_path(spark, "summaries")
    )
