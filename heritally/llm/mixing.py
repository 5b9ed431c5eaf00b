"""Mix sources to target weights using balanced sampling.

At a sampling rate of 1.3, every document in a source is included once, and a second time with probability
0.3. Independent sampling would miss the target by a few long documents. The cube method balances the
sample so that both the word count and the document count match their expected values.

Each source is hash-partitioned into blocks that run the flight phase independently, leaving at most two
undecided documents per block. These are regrouped until each source has a single block, which then also
runs the landing phase.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from heritally.llm.corpus import Corpus, shuffle_join_results
from heritally.llm.cube import run_flight_phase, run_landing_phase
from heritally.llm.frames import (
    with_row_number,
    stage,
    apply_text_udf,
    with_struct_fields,
)
from heritally.operators.lookups import join_lookup

_MAX_UNDECIDED_PER_BLOCK = 2


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", get(weights, (col("number") % len(cycle)).cast("int")).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    block_size: int = 2048,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its sampled ``copies``.

    A budget of ``share`` times the total word count is allocated by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed to the
    other sources by weight. A source's sampled word count is within half of one document's size of its
    target. The sample depends on the rows and the ``seed``, not on row order or partitioning.

    Null is treated as a regular source. Sources without a positive weight or without words are not sampled,
    and duplicate weight entries for a source are summed. A null text has size 0. Duplicate rows all count
    towards their source's size and are sampled together as one larger document.
    """
    if block_size < 2 * _MAX_UNDECIDED_PER_BLOCK:
        raise ValueError(f"block_size must be at least {2 * _MAX_UNDECIDED_PER_BLOCK}")
    corpus = Corpus.of(docs)
    size = apply_text_udf(lambda texts: {"size": texts.words().counts()}, "size long")[
        "size"
    ]
    doc_sizes = corpus.rows.select(
        col(corpus.key).alias("doc"), "source", size.alias("size")
    )
    units = stage(
        doc_sizes.groupBy("doc", "source", "size").agg(count("*").alias("rows"))
    )
    sources, max_units = _compute_source_targets(units, weights, share, max_copies)

    sampling_rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(max_copies)
    )
    pending = join_lookup(units, sources, "source", nulls_match=True).withColumn(
        "copies", sampling_rate
    )
    decided = []
    while max_units:
        round_result = stage(_run_flight_round(pending, block_size, seed))
        is_integer = col("copies") == floor("copies")
        decided.append(round_result.where(is_integer))
        pending = round_result.where(~is_integer)
        max_units = (
            _MAX_UNDECIDED_PER_BLOCK * math.ceil(max_units / block_size)
            if max_units > block_size
            else 0
        )

    join_key = corpus.key
    plan_col = f"{corpus.key}plan"
    plan_struct = struct(
        "size", "source_size", "target", col("copies").cast("long").alias("copies")
    )
    plans = reduce(DataFrame.union, decided).select(
        col("doc").alias(join_key), "source", plan_struct.alias(plan_col)
    )
    keyed = [
        df.withColumn(join_key, struct(join_key, "source"))
        for df in (corpus.rows, plans)
    ]
    planned = shuffle_join_results(keyed[0], keyed[1].drop("source"), join_key)
    return with_struct_fields(planned, col(plan_col)).drop(join_key, plan_col)


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Replicate each row as many times as ``plan_mix`` specifies, numbering the copies from 1 in ``copy_no``."""
    planned = plan_mix(
        docs.select(struct("*").alias("row"), "doc_id", "source", "text"),
        weights,
        **options,
    )
    copies = planned.where(col("copies") > 0).select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return copies.select(
        col("row").withField("copy_no", col("col")).alias("row")
    ).select("row.*")


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Return ``units``, ``source_size`` and ``target`` per ``source``, and the maximum unit count (at least 1)."""
    word_count = F.sum(col("size") * col("rows"))
    sizes = units.groupBy("source").agg(
        count("*").alias("units"), word_count.alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = stage(
        join_lookup(sizes, source_weights, "source", "left", nulls_match=True)
    )
    weight = greatest("weight", lit(0.0))
    cap = max_copies * col("source_size")
    aggregates = F.sum("source_size"), F.sum(weight), F.max("units")
    total_words, uncapped_weight, max_units = sources.agg(
        *map(zeroifnull, aggregates)
    ).first()

    word_budget = share * total_words
    prev_n_capped = 0
    while True:
        target = (
            weight * word_budget / uncapped_weight
            if uncapped_weight
            else when(weight > 0, cap).otherwise(0.0)
        )
        is_capped = target > cap
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(
            *map(zeroifnull, aggregates)
        ).first()
        if n_capped <= prev_n_capped:
            return sources.withColumn("target", least(target, cap)).drop("weight"), max(
                max_units, 1
            )
        word_budget = share * total_words - capped_words
        prev_n_capped = n_capped


def _run_flight_round(pending: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Run the flight phase once per block. ``units`` bounds a source's pending row count in both input and output."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lot", "ascending"), ("doc", "ascending")])
        row_counts = block["rows"].to_numpy()
        copies = block["copies"].to_numpy()
        balancing_vars = np.column_stack(
            (block["size"].to_numpy() * row_counts, row_counts)
        )
        probs = run_flight_phase(
            copies % 1,
            balancing_vars,
            np.random.default_rng(abs(block["lot"][0].as_py())),
        )
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(probs, balancing_vars)
        return block.set_column(
            block.column_names.index("copies"), "copies", pa.array(copies // 1 + probs)
        )

    doc_hash = xxhash64("doc", "units", lit(seed))
    bucketed = pending.withColumns(
        {"lot": doc_hash, "blocks": ceil(col("units") / block_size)}
    )
    bucketed = bucketed.withColumn("block", pmod("lot", "blocks"))
    sampled = bucketed.groupBy("source", "block").applyInArrow(
        sample_block, bucketed.schema
    )
    return sampled.withColumn("units", _MAX_UNDECIDED_PER_BLOCK * col("blocks")).select(
        *pending.columns
    )
