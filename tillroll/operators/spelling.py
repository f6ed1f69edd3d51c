"""Fuzzy matching of user-entered terms to known product names.

Similarity is the :class:`difflib.SequenceMatcher` ratio, which has no built-in Spark equivalent. Spark deduplicates
the terms and resolves exact matches with a join. It partitions the remaining terms and the names into bounded-size
blocks, skips name blocks whose lengths cannot meet the cutoff for a term, and selects the best match across all
blocks. Each Python UDF call compares only one block of unmatched terms with one block of names.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from difflib import SequenceMatcher
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.functions.text import split_terms
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import with_rank
from tillroll.parallel import run_concurrently
from tillroll.sources.scratch import stage

TERMS_PER_BLOCK = 20_000
NAMES_PER_BLOCK = 2_000
_MIN_TERMS_PER_TASK = 1_000


def parse_cart_terms(raw_carts: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate carts and explode their text into one row per ``term``, with a 1-based ``term_no``."""
    carts = raw_carts.select("cart_id", "cart_text", *extra_columns).distinct()
    terms = carts.select(
        "cart_id",
        *extra_columns,
        F.posexplode(split_terms("cart_text")).alias("term_no", "term"),
    )
    return terms.withColumn("term_no", F.col("term_no") + 1)


def resolve_terms(terms: DataFrame, names: DataFrame, cutoff: float = 0.6) -> DataFrame:
    """Add the best case-insensitive match for each ``term`` as ``resolved_name``, with its ``similarity``.

    Ties are broken by the lexicographically greatest lowercase ``product_name`` in ``names``, then by its smallest
    original spelling. If no name meets ``cutoff``, the term resolves to itself with a null similarity.
    """
    catalog = names.groupBy(F.lower("product_name").alias("folded")).agg(
        F.min("product_name").alias("spelled")
    )
    rank_by_length = partial(
        with_rank, catalog, "place", [F.length("folded"), "folded"]
    )
    normalized_terms = terms.withColumn("typed", F.lower("term"))
    normalized_terms, catalog = run_concurrently(
        terms.sparkSession, [partial(stage, normalized_terms), rank_by_length]
    )
    exact = catalog.selectExpr("folded AS typed", "1D AS similarity", "spelled")
    unmatched = (
        normalized_terms.select("typed").distinct().join(exact, "typed", "left_anti")
    )
    matches = stage(
        _find_best_matches(unmatched, catalog, cutoff).union(
            exact.filter(F.col("similarity") >= cutoff)
        )
    )
    return lookup_join(normalized_terms, matches, ["typed"], "left").select(
        *terms.columns,
        F.coalesce("spelled", "term").alias("resolved_name"),
        "similarity",
    )


def _find_best_matches(terms: DataFrame, names: DataFrame, cutoff: float) -> DataFrame:
    names = names.withColumn(
        "name_block", F.expr(f"int((place - 1) DIV {NAMES_PER_BLOCK})")
    )
    spans = names.groupBy("name_block").agg(
        F.expr("min(length(folded)) AS low"), F.expr("max(length(folded)) AS high")
    )
    all_spans = spans.agg(F.collect_list(F.struct("*"))).scalar()
    num_terms, spans = terms.groupBy().count().select("count", all_spans).first()
    parallelism = terms.sparkSession.sparkContext.defaultParallelism
    num_term_blocks = max(
        1,
        math.ceil(num_terms / TERMS_PER_BLOCK),
        min(parallelism, num_terms // _MIN_TERMS_PER_TASK),
    )

    def group_by_task(df: DataFrame) -> GroupedData:
        task = (F.col("name_block") * num_term_blocks + F.col("term_block")).cast("int")
        return (
            df.withColumn("task", task)
            .repartitionById(num_term_blocks * max(len(spans), 1), "task")
            .groupBy("task")
        )

    def can_meet_cutoff(min_length: int, max_length: int) -> Column:
        """Check whether a term could meet the cutoff at the nearest name length if the shorter string fully matched."""
        length = F.length("typed")
        nearest_length = F.greatest(
            F.lit(min_length), F.least(F.lit(max_length), length)
        )
        return (
            F.try_divide(2 * F.least(length, nearest_length), length + nearest_length)
            >= cutoff
        )

    block_ids = F.array(
        *(F.when(can_meet_cutoff(low, high), block) for block, low, high in spans)
    ).cast("array<int>")
    left = terms.withColumn(
        "term_block", F.pmod(F.hash("typed"), F.lit(num_term_blocks))
    )
    left = group_by_task(
        left.withColumn("name_block", F.explode(F.array_compact(block_ids)))
    )
    right = group_by_task(
        names.withColumn(
            "term_block", F.expr(f"explode(sequence(0, {num_term_blocks - 1}))")
        )
    )
    schema = "typed string, similarity double, folded string, spelled string"
    block_matches = left.cogroup(right).applyInPandas(
        make_block_matcher(cutoff), schema
    )
    best_matches = block_matches.groupBy("typed").agg(
        F.max(F.struct("similarity", "folded", "spelled")).alias("best")
    )
    return best_matches.select("typed", "best.similarity", "best.spelled")


def make_block_matcher(
    cutoff: float,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return a function that finds each term's best match in a block. It is a closure, so workers need not import it.

    Matched characters form a common subsequence, so the longest common subsequence (LCS) gives an upper bound on
    similarity. LCS lengths are computed for all names at once with a bit-parallel algorithm (Hyyrö, 2004), and a name
    is scored only if it could still beat the current best match.
    """

    def match_block(terms: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        lowercase_names = list(names["folded"])
        original_names = list(names["spelled"])
        lengths = np.array([len(name) for name in lowercase_names], dtype=np.int64)
        # A guard bit after each name absorbs the carry from the addition below.
        starts = np.cumsum(lengths + 1) - lengths - 1
        width = int(np.sum(lengths + 1))
        char_masks = defaultdict(int)
        for start, name in zip(starts.tolist(), lowercase_names):
            for offset, character in enumerate(name):
                char_masks[character] |= 1 << (start + offset)
        full_mask = sum(char_masks.values())

        matches = []
        for term in terms["typed"] if lowercase_names else ():
            unmatched = full_mask
            for character in term:
                hits = unmatched & char_masks.get(character, 0)
                unmatched = ((unmatched + hits) | (unmatched ^ hits)) & full_mask
            matched = np.frombuffer(
                (full_mask ^ unmatched).to_bytes(width // 8 + 1, "little"), np.uint8
            )
            lcs_lengths = np.add.reduceat(
                np.unpackbits(matched, bitorder="little"), starts, dtype=np.int64
            )
            upper_bounds = 2 * lcs_lengths / (lengths + len(term))

            best = (cutoff,)
            scorer = SequenceMatcher(None, b=term, autojunk=False)
            for index in sorted(
                np.flatnonzero(upper_bounds >= cutoff),
                key=upper_bounds.__getitem__,
                reverse=True,
            ):
                if upper_bounds[index] < best[0]:
                    break
                scorer.set_seq1(lowercase_names[index])
                best = max(
                    best,
                    (scorer.ratio(), lowercase_names[index], original_names[index]),
                )
            if len(best) > 1:
                matches.append((term, *best))
        return pd.DataFrame(
            matches, columns=["typed", "similarity", "folded", "spelled"]
        )

    return match_block
