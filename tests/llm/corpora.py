"""Small synthetic test corpora, including deliberately malformed and repetitive texts."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' temporary columns, plus one that needs careful quoting.
COLLIDING_COLUMNS = (
    "doc",
    "row",
    "key",
    "count",
    "number",
    "first",
    "family",
    "_work",
    "_lookup__work",
    "_work_",
    "a.b c",
)

SYLLABLES = {
    "en": "the ing tion wh ea ly sh ou nd er".split(),
    "de": "sch ung keit ä ü ß pf tz ein ich".split(),
    "uk": "ння ськ ого ї є що ов ки на ти".split(),
}


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate one line of synthetic words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank, tiny and very long texts, a duplicate row and an ID collision."""
    shared_text = prose(900, 80)
    return [
        (9001, None, "en", "a", None),
        (9002, "", None, "a", 0),
        (9003, " \t\r\n\v\f \n", "en", None, 8),
        (9004, "x", "en", "b", 1),
        (9005, "12 345 --- \x00 \x00", "en", "b", 14),
        (9006, "ÄÖ äö 😀😀 İ 中文 AB ab\r\nAB ab\r\n", "de", "b", 29),
        (9007, shared_text, "en", "a", len(shared_text)),
        (9007, shared_text, "en", "a", len(shared_text)),
        (9008, shared_text, "en", "b", len(shared_text)),
        (9008, prose(901, 60), "en", "b", None),
        (None, shared_text, None, None, None),
        (None, None, None, None, None),
        (-(2**63), prose(902, 70, "uk"), "uk", "a", None),
        (2**63 - 1, prose(903, 100_000) + "\n" + shared_text, "en", "a", None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with ``COLLIDING_COLUMNS`` added."""
    return with_colliding_columns(make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def collect_and_assert_preserved(
    result_df: DataFrame, source_df: DataFrame
) -> list[dict]:
    """Collect the result, asserting that it preserves the source's columns, row count and colliding column values."""
    rows = result_df.toArrow().to_pylist()
    assert result_df.columns[: len(source_df.columns)] == source_df.columns
    assert len(rows) == source_df.count()
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
    return rows


def sorted_distinct_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs, sorted in the operators' document order."""

    def sort_key(doc: tuple) -> tuple:
        return (
            doc[0] is None,
            doc[0] or 0,
            hashlib.sha256((doc[1] or "").encode()).hexdigest(),
        )

    return sorted({row[:2] for row in rows}, key=sort_key)
