"""Build a globally sorted index of the captures in a set of archives using an external merge sort.

Each task that reads archives sorts their index lines into *runs* of bounded length. Evenly spaced samples
from all runs determine the bounds of key *ranges*. Every run is split at these bounds, and the segments of each
range are merged with a loser tree. A bound can fall between any two lines, so one URL's captures may span ranges.
Each task processes consecutive ranges, so the merged output is globally ordered and needs no further sort.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    regexp_replace,
    rpad,
    size,
    spark_partition_id,
    split,
    struct,
    to_json,
    xxhash64,
)

from heritally.llm.arrays import lengths_to_offsets
from heritally.llm.frames import Columns, map_batches, stage
from heritally.session import choose_num_partitions

_CDXJ_FIELDS = (
    "file",
    "offset",
    "length",
    "url",
    "record_type",
    "payload_digest",
    "payload_bytes",
    "page_id",
    "refers_to",
)
_SAMPLES_PER_RANGE = 64
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_URL_PATTERN = re.compile(
    r"(https?)://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {("http", ":80"), ("https", ":443"), ("http", ":"), ("https", ":")}


def build_capture_index(
    records: DataFrame, *, run_lines: int = 50_000, range_lines: int = 50_000
) -> DataFrame:
    """Index the responses and revisits in WARC ``records``, sorted by ``url_key`` and then ``timestamp``.

    The sort is global across partitions, so each file of a saved index covers a contiguous key range and a
    filter on ``url_key`` can skip the other files. ``position`` is the zero-based row number; ties are broken by
    file and offset, compared as strings. The remaining columns describe each record's location and content.

    Records without a URL get the key ``-``. Duplicate records are kept, and empty input produces no rows.
    The driver collects one bound and one count for every ``range_lines`` captures.
    """
    runs_df = stage(_build_sorted_runs(records, run_lines))
    bounds = _compute_range_bounds(runs_df, range_lines)
    broadcast_bounds = records.sparkSession.sparkContext.broadcast(bounds)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for run in (run.as_py() for batch in batches for run in batch[0]):
            segments = {
                key: list(lines)
                for key, lines in groupby(
                    run, lambda line: bisect_right(broadcast_bounds.value, line)
                )
            }
            yield {"range": list(segments), "lines": list(segments.values())}

    segments_df = map_batches(runs_df, split_runs, "range int, lines array<string>")
    range_sizes = dict(segments_df.groupBy("range").agg(F.sum(size("lines"))).collect())
    broadcast_offsets = records.sparkSession.sparkContext.broadcast(
        lengths_to_offsets([range_sizes.get(n, 0) for n in range(len(bounds) + 1)])
    )

    def merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1], strict=True)
        )
        for range_id, range_rows in groupby(rows, itemgetter(0)):
            lines = list(merge_runs([segment.as_py() for _, segment in range_rows]))
            yield {
                "position": broadcast_offsets.value[range_id] + np.arange(len(lines)),
                "line": lines,
            }

    merged_df = map_batches(
        _partition_by_range(segments_df, len(bounds) + 1),
        merge_ranges,
        "position long, line string",
    )
    key, timestamp, metadata = (split("line", " ", 3)[n] for n in range(3))
    metadata = from_json(metadata, records.select(*_CDXJ_FIELDS).schema)
    return merged_df.select(
        "position",
        key.alias("url_key"),
        timestamp.alias("timestamp"),
        inline(array(metadata)),
    )


def url_key(url: str | None) -> str:
    """A URL in sort-friendly form: ``https://www.Example.org/a?z=1&b=2#top`` is ``org,example)/a?b=2&z=1``.

    Anything but a web address is only put in lower case. Keys are printable ASCII without spaces.
    """
    url = quote(url or "-", _PRINTABLE).lower()
    if not (url_match := _URL_PATTERN.fullmatch(url)):
        return url
    scheme, host, port, path, query = url_match.groups("")
    host_key = ",".join(reversed(host.split("."))) + (
        "" if (scheme, port) in _DEFAULT_PORTS else port
    )
    return f"{host_key}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def merge_runs(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """Perform a k-way merge of sorted runs with a loser tree, using one comparison per level for each line.

    Run i is leaf ``len(runs) + i``. Each internal node stores the run that lost its comparison, so
    advancing the winning run only repeats the comparisons on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run_a: int, run_b: int) -> bool:
        return heads[run_a] is not None and (
            heads[run_b] is None or heads[run_a] < heads[run_b]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = num_runs + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner


def _build_sorted_runs(records: DataFrame, run_lines: int) -> DataFrame:
    """Build lexicographically sorted runs of CDXJ ``lines``: URL key, 14-digit timestamp and JSON metadata."""

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)
        )
        lines = (f"{url_key(url)} {line_suffix}" for url, line_suffix in rows)
        while run := sorted(islice(lines, run_lines)):
            yield {"lines": [run]}

    timestamp = rpad(regexp_replace(coalesce("date", lit("")), r"\D", ""), 14, "0")
    captures_df = records.where(col("record_type").isin("response", "revisit"))
    line_suffix = concat_ws(" ", timestamp, to_json(struct(*_CDXJ_FIELDS)))
    return map_batches(
        captures_df.select("url", line_suffix), sort_runs, "lines array<string>"
    )


def _partition_by_range(segments_df: DataFrame, num_ranges: int) -> DataFrame:
    """Distribute consecutive key ranges evenly across partitions, preserving range order."""
    num_partitions = choose_num_partitions(segments_df.sparkSession, num_ranges, 1)
    partition_id = (col("range").cast("long") * num_partitions / num_ranges).cast("int")
    return segments_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("range")


def _compute_range_bounds(runs_df: DataFrame, range_lines: int) -> list[str]:
    """Sample the runs to find boundary lines that split them into ranges of about ``range_lines`` lines."""
    num_ranges = math.ceil(
        (runs_df.agg(F.sum(size("lines"))).first()[0] or 1) / range_lines
    )
    stride = max(range_lines // _SAMPLES_PER_RANGE, 1)
    # Start sampling each run at a hash-based offset, so short and long runs are sampled at the same rate.
    shifted_df = runs_df.withColumn("shift", pmod(xxhash64(col("lines")[0]), stride))
    samples_df = shifted_df.select(
        explode(F.filter("lines", lambda _, i: i % stride == col("shift"))).alias(
            "line"
        )
    )
    lower_bounds_df = (
        samples_df.repartitionByRange(num_ranges, "line")
        .groupBy(spark_partition_id())
        .agg(F.min("line").alias("line"))
    )
    return sorted(row.line for row in lower_bounds_df.collect())[1:]
