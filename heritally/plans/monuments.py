"""Queries for per-monument upload statistics and the co-occurrence and author-monument graphs."""

from pyspark.sql import DataFrame, SparkSession

from heritally.operators import monuments, networks
from heritally.plans.linking import linked_rows
from heritally.plans.shared_sql import LINKED, PAIRS
from heritally.sources.tables import Tables

_NEIGHBOURS = """
shown AS (
    SELECT DISTINCT monument_id, monument FROM pairs WHERE monument IN (SELECT id FROM monuments)
),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.monument AS one, b.monument AS other FROM shown a JOIN shown b USING (monument_id)
    WHERE one <> other
)"""


def photos_per_monument(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the photo count, author count and first and last upload time for each catalog monument."""
    tables = Tables(spark, table_dir)
    return monuments.photos_per_monument(tables.catalog, tables.uploads)


PHOTOS_PER_MONUMENT_SQL = f"""
WITH {PAIRS}
SELECT id, count(image) > 0 AS has_image, count(DISTINCT page_id) AS photos, count(DISTINCT author) AS authors,
       min(ts) AS first_upload, max(ts) AS last_upload
FROM monuments LEFT JOIN pairs ON monument = id WHERE id IS NOT NULL GROUP BY id
"""


def unknown_monument_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return monument ids found in uploads but not in the catalog, with a corrected id where available."""
    tables = Tables(spark, table_dir)
    return monuments.unknown_monument_ids(tables.catalog, tables.uploads)


UNKNOWN_MONUMENT_IDS_SQL = rf"""
WITH {PAIRS}
SELECT monument, count(*) AS pairs, count(DISTINCT author) AS authors,
       (SELECT min(id) FROM monuments
        WHERE id = replace(regexp_replace(monument, '[\x00-\x20]', '', 'g'), '–', '-')) AS corrected_id
FROM pairs WHERE NOT EXISTS (FROM monuments WHERE id = monument) GROUP BY monument
"""


def most_photographed_monuments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return monuments that account for at least 0.1% of all upload-monument pairs."""
    return monuments.most_photographed(Tables(spark, table_dir).uploads)


MOST_PHOTOGRAPHED_MONUMENTS_SQL = f"""
WITH {PAIRS}
SELECT monument, count(*) AS pairs, (sum(count(*)) OVER ())::BIGINT AS total_pairs
FROM pairs GROUP BY monument QUALIFY 1000 * count(*) >= total_pairs
"""


def monument_ensembles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find connected components of catalog monuments that co-occur in photos."""
    tables = Tables(spark, table_dir)
    return networks.monument_ensembles(tables.uploads, tables.catalog)


MONUMENT_ENSEMBLES_SQL = f"""
WITH RECURSIVE {PAIRS}, {_NEIGHBOURS},
reach(id, reached) AS (
    SELECT one, one FROM neighbours UNION SELECT id, other FROM reach JOIN neighbours ON one = reached
)
SELECT id, min(reached) AS ensemble, count(*) AS members FROM reach GROUP BY id
"""


def place_from_ensemble(spark: SparkSession, table_dir: str) -> DataFrame:
    """Infer settlements for unlinked monuments from the nearest linked ones in the co-occurrence graph."""
    tables = Tables(spark, table_dir)
    return networks.place_from_ensemble(
        tables.uploads, tables.catalog, linked_rows(tables)
    )


PLACE_FROM_ENSEMBLE_SQL = f"""
WITH RECURSIVE {LINKED}, {PAIRS}, {_NEIGHBOURS},
search(id, hops, places) USING KEY (id) AS (
    SELECT id, 0, list(DISTINCT adm4) FROM linked GROUP BY id
    UNION ALL
    SELECT other, min(hops) + 1, list_distinct(flatten(list(places)))
    FROM search JOIN neighbours ON one = id
    WHERE other NOT IN (SELECT id FROM recurring.search) GROUP BY other
)
SELECT id, hops, list_min(places) AS adm4, len(places) AS candidates FROM search WHERE hops > 0
"""


def monument_prominence(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute PageRank scores on the bipartite author-monument graph."""
    tables = Tables(spark, table_dir)
    return networks.monument_prominence(tables.uploads, tables.catalog)


MONUMENT_PROMINENCE_SQL = f"""
WITH RECURSIVE {PAIRS},
edges AS (
    SELECT DISTINCT author, monument FROM pairs WHERE author IS NOT NULL AND monument IN (SELECT id FROM monuments)
),
arcs(kind, node, next_kind, next_node) AS MATERIALIZED (
    SELECT 'author', author, 'monument', monument FROM edges
    UNION ALL
    SELECT 'monument', monument, 'author', author FROM edges
),
scores(step, kind, node, neighbours, score, nodes) AS (
    SELECT 0, kind, node, count(*), 1 / count(*) OVER (), count(*) OVER () FROM arcs GROUP BY kind, node
    UNION ALL
    SELECT step + 1, next_kind, next_node, count(*), 0.15 / nodes + 0.85 * sum(score / neighbours), nodes
    FROM scores JOIN arcs USING (kind, node) WHERE step < 20 GROUP BY step, next_kind, next_node, nodes
)
SELECT kind, node, neighbours, score FROM scores WHERE step = 20
"""
