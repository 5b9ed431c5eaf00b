"""An exact edit-distance join that avoids comparing all pairs.

Uses the partition filter of Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2012). If a name is split into
k + 1 segments, k edits leave at least one segment intact and near its original position. Names are
indexed by segment, each text probes the index with the few substrings that could be such a segment, and
only the candidate pairs are compared. The number of keys per text depends only on k, not on its length.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, levenshtein, lit, substring

_SEGMENT_KEY = ["_name_length", "_segment_no", "_segment"]


def join_similar(
    texts: DataFrame,
    names: DataFrame,
    *,
    text: str,
    name: str,
    within: Sequence[str],
    max_edits: int
) -> DataFrame:
    """Join each row of ``texts`` to the ``names`` in its group with an edit distance of at most ``max_edits``.

    ``edits`` is the Levenshtein distance in code points. A pair appears once per shared segment.
    Callers aggregate the pairs anyway, so deduplication is skipped to avoid a shuffle.
    """
    num_segments = max_edits + 1
    segment_index = _with_segments(
        names, name, num_segments, [(i, 0, 0) for i in range(num_segments)]
    )
    return (
        _with_segments(texts, text, num_segments, _probes(max_edits))
        .join(segment_index, [*within, *_SEGMENT_KEY])
        .drop(*_SEGMENT_KEY)
        .withColumn("edits", levenshtein(text, name, max_edits))
        .where(col("edits") >= 0)
    )


def _probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield the (segment number, text length minus name length, shift) probes that cover all matches.

    Every match has an intact segment i with at most i edits before it and at most ``max_edits - i`` after it.
    """
    for length_diff in range(-max_edits, max_edits + 1):
        for segment_no in range(max_edits + 1):
            for shift in range(-segment_no, segment_no + 1):
                if abs(length_diff - shift) <= max_edits - segment_no:
                    yield segment_no, length_diff, shift


def _with_segments(
    df: DataFrame, text: str, num_segments: int, probes: Iterable[tuple[int, int, int]]
) -> DataFrame:
    """Explode to one row per probe, keyed by the substring that would match that segment of a name."""
    segment_no, length_diff, shift = (col("_probe")[i] for i in range(3))
    name_length = length(text) - length_diff
    start, end = (
        (name_length * boundary / num_segments).cast("int")
        for boundary in (segment_no, segment_no + 1)
    )
    key_values = (
        name_length,
        segment_no,
        substring(text, start + shift + 1, end - start),
    )
    exploded = df.withColumn("_probe", explode(lit([list(probe) for probe in probes])))
    return exploded.withColumns(dict(zip(_SEGMENT_KEY, key_values, strict=True))).drop(
        "_probe"
    )
