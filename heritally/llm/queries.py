"""Predefined queries that run the corpus operators on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Each query applies one operator to a whole table and returns one row per
input row. Equivalent DuckDB SQL follows the query for the columns that can be expressed in SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from heritally.llm.capture_index import build_capture_index
from heritally.llm.decontamination import find_contamination
from heritally.llm.html_extraction import extract_main_text, train_block_labeller
from heritally.llm.jaccard_join import find_near_duplicate_groups
from heritally.llm.language_id import identify_language, train_language_classifier
from heritally.llm.line_dedup import dedup_lines
from heritally.llm.mixing import cyclic_weights, plan_mix
from heritally.llm.ngram_model import score_texts, train_ngram_model
from heritally.llm.quality import REPETITION_LIMITS, evaluate_quality
from heritally.llm.suffix_dedup import dedup_substrings
from heritally.llm.warc import read_warc, write_warc
from heritally.scratch import scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

# Bitwise CRC-32; the constants are the reversed polynomial and the initial value.
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[ascii(c)::BIGINT >> place & 1 FOR place IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, digit: xor(crc >> 1, 3988292384 * xor(crc & 1, digit)), 4294967295))"""


def _build_ngrams_sql(input_sql: str) -> str:
    """Build SQL that explodes each ``row``'s ``words`` into ``n``-grams (``phrase``) with start offsets (``first``)."""
    return f"""
    SELECT * EXCLUDE (word), string_agg(word, ' ') OVER onward AS phrase
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS first FROM ({input_sql}))
    WINDOW onward AS (PARTITION BY row, n ORDER BY first ROWS BETWEEN CURRENT ROW AND n - 1 FOLLOWING)
    QUALIFY count(*) OVER onward = n
    """


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``table_dir``."""
    return spark.read.parquet(f"{table_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, table_dir, "documents"),
        read_table(spark, table_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("hit_items").cast("long").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH worded AS (
    SELECT is_item, id, row_number() OVER () AS row,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT list(DISTINCT least(len(words), 10)) AS lengths FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    {_build_ngrams_sql("SELECT *, unnest(if(is_item, [least(len(words), 10)], (FROM lengths))) AS n FROM worded")}
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT d.row, b.id::VARCHAR AS item, unnest(range(d.first, d.first + d.n)) AS word
          FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item)
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON worded.row = hits.row WHERE NOT is_item
"""


def repetition_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    evaluated = evaluate_quality(read_table(spark, table_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", failed_rules, *REPETITION_LIMITS
    )


REPETITION_COUNTS_SQL = rf"""
WITH worded AS (
    SELECT row_number() OVER () AS row, doc_id, {_TEXT_SQL} AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
), windows AS (
    {_build_ngrams_sql("SELECT row, words, 3 AS n FROM worded")}
), repeats AS (
    SELECT row, count(DISTINCT first + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1), range(3) steps(step) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(body) - length(regexp_replace(body, {_WORD_PATTERN_SQL}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (row)
"""


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_table(spark, table_dir, "documents")
    mix_plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def page_main_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, table_dir, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out a fifth of the documents from training."""
    docs = read_table(spark, table_dir, "documents").withColumn(
        "held_out", _is_held_out(5)
    )
    model = train_ngram_model(docs.where(~col("held_out")))
    baseline_cols = lit(model.tokens).cast("long").alias("train_tokens"), col(
        "unigram_score"
    ).alias("base_score")
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        *baseline_cols,
        "score",
        "perplexity",
    )


UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT row, doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}), ' end')) AS token
    FROM (SELECT row_number() OVER () AS row, *, coalesce({_ID_CRC32_SQL} % 5 = 1, false) AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
GROUP BY row, doc_id, held_out, n
"""


def archived_captures(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record from the merged capture index."""
    pages = read_table(spark, table_dir, "pages")
    captures = build_capture_index(
        read_warc(write_warc(pages, scratch_path(spark, "archives")))
    )
    page_id, refers_to = (
        col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    record_cols = "payload_bytes", "payload_digest", "record_type"
    return captures.select(
        page_id, *record_cols, refers_to, "url_key", "timestamp", "position"
    )


PAYLOAD_REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes,
    if(page_id IS NOT DISTINCT FROM largest, 'response', 'revisit') AS record_type,
    if(record_type = 'revisit', largest, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest FROM pages)
"""


def near_duplicate_components(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingle sets have Jaccard similarity of at least 0.85."""
    groups = find_near_duplicate_groups(
        read_table(spark, table_dir, "documents"), width=4, similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS row, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words, least(len(words), 4) AS n FROM documents
), sets AS (
    SELECT row AS doc_id, list_distinct(list(phrase)) AS shingles
    FROM (SELECT row FROM worded) LEFT JOIN ({_build_ngrams_sql("FROM worded")}) USING (row) GROUP BY row
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""


def repeated_substrings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining bytes."""
    deduplicated = dedup_substrings(read_table(spark, table_dir, "documents"))
    n_spans = size("removed_spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


REPEATED_SUBSTRINGS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, encode({_TEXT_SQL}) AS bytes, octet_length(bytes) AS n_bytes FROM documents
), stretches AS MATERIALIZED (
    SELECT doc_id, origin, hex(bytes[origin + 1:origin + 599]) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes, 500)) AS origin FROM texts)
), repeats AS (
    SELECT doc_id, origin + step AS first
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 99)) AS step FROM stretches)
    QUALIFY row_number() OVER (PARTITION BY md5_number(substr(digits, 2 * step + 1, 200)) ORDER BY doc_id, first) > 1
), spans AS (
    SELECT doc_id, min(first) AS first, max(first) + 100 AS stop
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY doc_id ORDER BY first) AS span
          FROM (SELECT *, first > 100 + lag(first) OVER (PARTITION BY doc_id ORDER BY first) AS opens FROM repeats))
    GROUP BY doc_id, span
), cuts AS (
    SELECT doc_id, list(first ORDER BY first) AS firsts, list(stop ORDER BY first) AS stops, sum(stop - first) AS size
    FROM spans GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(size, 0)::BIGINT AS n_removed, coalesce(len(firsts), 0) AS n_spans,
    sha256(unhex(array_to_string(
        [hex(bytes[kept[1] + 1:kept[2]]) FOR kept IN list_zip(list_prepend(0, stops), list_append(firsts, n_bytes))], ''
    ))) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc_id)
"""


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from classifier training."""
    docs = read_table(spark, table_dir, "documents").withColumn(
        "held_out", _is_held_out(3)
    )
    model = train_language_classifier(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in earlier documents."""
    return dedup_lines(read_table(spark, table_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the second of ``n_folds`` folds. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)
