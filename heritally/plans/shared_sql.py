"""DuckDB common table expressions (CTEs) and helpers shared by the reference SQL queries."""

from functools import reduce

from heritally.functions.place_names import CLEANING_REPLACEMENTS

WELL_FORMED_ID = "'[0-9]{2}-[0-9]{3}-[0-9]{4,}'"


def _literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# One SQL template per cleaning step; the placeholder takes the previous step's expression.
CLEANING_STEPS = [
    *(
        f"replace({{}}, {_literal(old)}, {_literal(new)})"
        for old, new in CLEANING_REPLACEMENTS
    ),
    r"regexp_replace({}, '(?s)\(.*', '')",
    r"regexp_replace({}, '(?s)\|.*', '')",
    r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')",
]


def clean_place_sql(column: str) -> str:
    """Build a SQL expression that applies all cleaning steps to a place name."""
    return reduce(lambda expr, step: step.format(expr), CLEANING_STEPS, column)


def parse_timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    date_re = r"\d{4}-\d\d?-\d\d?"
    hour_minute_re = r"[T ](2[0-3]|[01]?\d):[0-5]?\d"
    second_re = r":[0-5]?\d(\.\d+)?"
    timestamp_re = rf"\s*{date_re}({hour_minute_re}({second_re}(Z| UTC|[+-]\d\d(:?[0-5]\d)?)?)?)?\s*"
    local_ts = f"TRY_CAST(regexp_extract({column}, '{date_re}({hour_minute_re}({second_re})?)?') AS TIMESTAMP)"
    sign, hours, minutes = (
        rf"regexp_extract({column}, ':.*([+-])(\d\d):?(\d*)', {n})" for n in (1, 2, 3)
    )
    offset = f"({sign} || '1')::INT * (60 * ('0' || {hours})::INT + TRY_CAST('0' || {minutes} AS INT))"
    return f"CASE WHEN regexp_full_match({column}, '{timestamp_re}') THEN {local_ts} - to_minutes({offset}) END"


def window_start_sql(timestamp_expr: str) -> str:
    """Build a SQL expression for the start of the 31-day tumbling window containing a timestamp."""
    return f"time_bucket(INTERVAL 31 DAY, {timestamp_expr}, TIMESTAMP '1970-01-01')"


def linked_catalog(catalog_table: str = "monuments", language: str = "en") -> str:
    """Build the CTEs for ``keyed`` listings, ``official`` places, the ``linked`` catalog and link ``outcomes``."""
    return f"""
coded AS (
    SELECT * EXCLUDE (adm2), 'UA' || id[1:2] AS adm1,
           id[1:2] || CASE WHEN id[1:2] IN ('80', '85') THEN '000' ELSE id[4:6] END || '00000' AS old_code
    FROM {catalog_table}
),
keyed AS (SELECT *, old_code[1:5] AS old_district, {clean_place_sql("municipality")} AS place FROM coded),
official AS (SELECT koatuu[1:5] AS old_district, name AS place, katotth[1:12] AS adm4, katotth FROM code_crosswalk),
namesakes AS (
    SELECT old_district, place, count(*) AS cnt, min(adm4) AS adm4, min(katotth) AS katotth
    FROM official GROUP BY ALL
),
linked AS (
    SELECT id, name, g.label AS municipality, image, adm1, adm4[1:6] AS adm2, adm4[1:9] AS adm3, adm4, katotth
    FROM keyed
    JOIN namesakes USING (old_district, place)
    JOIN (SELECT DISTINCT adm4_pcode AS adm4, adm4_{language} AS label FROM populated_places) g USING (adm4)
    WHERE cnt = 1
),
outcomes AS (
    SELECT keyed.*, adm4,
           CASE WHEN cnt = 1 AND adm4 IN (SELECT adm4_pcode FROM populated_places) THEN 'linked'
                WHEN id IS NULL THEN 'no_id'
                WHEN coalesce(place, '') = '' THEN 'no_place'
                WHEN NOT EXISTS (FROM official o WHERE o.old_district = keyed.old_district) THEN 'unknown_district'
                WHEN cnt IS NULL THEN 'unknown_name'
                WHEN cnt > 1 THEN 'ambiguous'
                ELSE 'no_settlement' END AS outcome
    FROM keyed LEFT JOIN namesakes USING (old_district, place)
)"""


LINKED = linked_catalog()

PAIRS = f"""
pieces AS (
    SELECT *, {parse_timestamp_sql("upload_date")} AS ts, unnest(string_split(monument_id, ';')) AS monument FROM uploads
),
pairs AS (SELECT *, regexp_extract(monument, '^[0-9]+') AS region FROM pieces WHERE monument <> ''),
timed AS (
    SELECT *, year(ts)::INT AS contest_year, {window_start_sql("ts")} AS window_start,
           window_start + INTERVAL 31 DAY AS window_end
    FROM pairs WHERE ts IS NOT NULL
),
entries AS (FROM timed WHERE author IS NOT NULL)"""

REGION_NAMES = """
region_names AS (
    SELECT DISTINCT adm1_pcode[3:] AS region, adm1_en AS region_name
    FROM populated_places WHERE starts_with(adm1_pcode, 'UA')
)"""

UNPICTURED = """
unpictured AS (SELECT id FROM monuments WHERE id IS NOT NULL GROUP BY id HAVING count(image) = 0)"""

EDITED_CATALOG = """
winners AS (
    FROM monument_edits WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT *, NULL::BIGINT AS edit_id FROM monuments ANTI JOIN winners USING (id)
    UNION ALL
    SELECT id, name, municipality, image, adm2, lat, lon, edit_id FROM winners WHERE NOT removed
)"""
