"""Mix sources by target weight, interleaving them so that every contiguous range stays close to those weights.

Each source is reshuffled every epoch and split into blocks with a fixed word count. Slots are assigned by mapping the
van der Corput sequence through the sources' cumulative shares; a source's n-th slot holds its n-th block. The first
2^k points cover every multiple of 2^-k exactly once, so each source gets exactly one slot per block. For any prefix of
the mix, the deviation from the targets, in blocks, grows only logarithmically with the prefix length.

Only sizes are shuffled, never texts. Neither a single source nor the list of sources is collected on one node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.llm.corpus import WORD_PATTERN, replicate_rows, row_key, text_or_empty
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ranking import (
    with_preceding_aggregate,
    with_rank,
    with_rank_per_group,
)
from tillroll.sources.scratch import stage

BLOCK_WORDS = 1024
_POINTS_PER_CELL = 1024


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing ``documents``.

    ``pieces`` is the schedule. Each row places ``length`` words from position ``start`` of document ``doc_id``, for a
    given ``source`` and ``epoch``, at ``offset`` in the block for ``slot``. Slots ascend in mix order, with gaps.
    """

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, words ``taken``, and its source's ``source_size`` and ``target``."""
        usage = _join_on_source(self._taken(), self.targets)
        return usage.select(
            "doc.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def mixed_documents(self) -> DataFrame:
        """Return the document rows unchanged, repeated once per occurrence in the mix.

        Texts are never truncated. The document that crosses a source's target counts if at least half of it is used.
        """
        repeats = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast(
            "bigint"
        )
        copy_counts = (
            self._taken()
            .groupBy("doc")
            .agg(F.count("*").alias("copies"), F.sum(repeats).alias("wanted"))
        )
        return replicate_rows(self.documents, copy_counts)

    def _taken(self) -> DataFrame:
        sampled_words = self.pieces.groupBy("row_number").agg(
            F.sum("length").alias("taken")
        )
        return self.sizes.join(sampled_words, "row_number", "left").fillna(0, ["taken"])


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> MixPlan:
    """Allocate ``budget_share`` times the total word count in proportion to the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed to the others.
    A source contributes its target, rounded to the nearest word, and completes each epoch before starting the next.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, nor do null texts or
    texts without words. Long texts span multiple blocks. Duplicate rows and rows with null IDs are regular documents,
    and other columns are ignored. The mix is deterministic for the same rows and seed. Empty input gives an empty mix.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    row_number = F.monotonically_increasing_id().alias("row_number")
    sizes = stage(documents.select(row_key(documents), "source", size, row_number))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_on_source(
        totals, weights.groupBy("source").agg(F.sum("weight").alias("weight")), "left"
    )
    sources = stage(
        weighted.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    targets = _with_targets(sources, budget_share, max_epochs)
    quotas = targets.selectExpr(
        "source", "source_size", "bigint(round(target)) AS quota"
    ).filter("quota > 0")
    slots = schedule_slots(quotas, block_words)
    blocks = _split_into_blocks(sizes, quotas, block_words, seed)
    join_condition = blocks["source"].eqNullSafe(F.col("slot_source")) & (
        blocks["block"] == F.col("rank") - 1
    )
    pieces = blocks.join(
        slots.withColumnRenamed("source", "slot_source"), join_condition
    )
    columns = (
        "slot",
        "offset",
        "doc.doc_id",
        "source",
        "epoch",
        "start",
        "length",
        "row_number",
    )
    return MixPlan(documents, sizes, targets, pieces.select(*columns))


def cycling_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Build weights for :func:`plan_mix` by repeating ``cycle`` over the sources in code point order, nulls last."""
    ranked = with_rank(
        documents.select("source").distinct(), "rank", [F.asc_nulls_last("source")]
    )
    index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), index).alias("weight"),
    )


def schedule_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Return each used ``slot`` with its ``source`` and per-source ``rank``, given each source's word ``quota``."""
    blocks = quotas.select(
        "source", _div(F.col("quota") + block_words - 1, block_words).alias("blocks")
    )
    ranges = stage(
        with_preceding_aggregate(blocks, "first", F.sum, "blocks", ["source"]).fillna(
            0, ["first"]
        )
    )
    total_blocks = ranges.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast(
        "bigint"
    )
    points = quotas.sparkSession.range(2**bits).select(
        F.col("id").alias("slot"), bit_reversed.alias("point")
    )
    # Bin points and source ranges into cells to turn the range join into an equi-join, regardless of range size.
    last = F.col("first") + F.col("blocks") - 1
    cells = F.sequence(
        _div(F.col("first"), _POINTS_PER_CELL), _div(last, _POINTS_PER_CELL)
    )
    candidates = points.withColumn("cell", _div(F.col("point"), _POINTS_PER_CELL)).join(
        stage(ranges.withColumn("cell", F.explode(cells))), "cell"
    )
    slots = candidates.filter(F.col("point").between(F.col("first"), last)).select(
        "slot", "source"
    )
    return with_rank_per_group(slots, "rank", ["source"], ["slot"])


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute targets by water-filling: raise the allocation per unit of weight until no new source hits its cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    allocation, prev_num_capped = F.lit(0.0), -1
    while True:
        is_capped = (weight > 0) & (cap <= allocation)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(cap, allocation).alias("target")
            )
        allocation = (
            weight
            * (total_words * budget_share - (capped_words or 0))
            / uncapped_weight
        )
        prev_num_capped = num_capped


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents up to its quota, reshuffling every epoch, and split at block boundaries."""
    epochs = F.sequence(
        F.lit(0), _div(F.col("quota") - 1, F.col("source_size")).cast("int")
    )
    doc_epochs = _join_on_source(sizes.filter("size > 0"), quotas).withColumn(
        "epoch", F.explode(epochs)
    )
    hashed = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc.doc_id", "size")
    )
    doc_offsets = with_preceding_aggregate(
        hashed,
        "first",
        F.sum,
        "size",
        ["epoch", "draw", "doc", "row_number"],
        by=["source"],
    )
    doc_start = F.coalesce("first", F.lit(0))
    doc_end = F.least(doc_start + F.col("size"), "quota")
    blocks = F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    block_start = F.col("block") * block_words
    piece_start = F.greatest(doc_start, block_start)
    return (
        doc_offsets.filter(doc_start < doc_end)
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "offset": piece_start - block_start,
                "start": piece_start - doc_start,
                "length": F.least(doc_end, block_start + block_words) - piece_start,
            }
        )
    )


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    lookup = broadcast_if_small(sources.withColumnRenamed("source", "own_source"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("own_source")), how).drop(
        "own_source"
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
