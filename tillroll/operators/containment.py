"""Subset and substring containment joins between two large tables, implemented as equi-joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small, measured_join
from tillroll.sources.scratch import stage

_NGRAM_SIZE = 4


def join_subsets(
    subsets: DataFrame,
    subset_col: str,
    supersets: DataFrame,
    superset_col: str,
    by: Sequence[str] = (),
    keep_whole: bool = True,
    join: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame] = measured_join,
) -> DataFrame:
    """Inner join where the array ``subset_col`` is a subset of the array ``superset_col`` and the ``by`` keys match.

    Arrays must not contain nulls or duplicates, subsets must be non-empty, and rows of ``subsets`` must be distinct.

    Each subset is indexed by its two rarest elements, so a hot key (such as a best seller in a third of all rows) is
    rarely the join key, and is salted when it is. Each superset probes the index with its elements, retrieves the
    second elements paired with each, and keeps only those it contains. With n elements across all subsets, each such
    list has at most sqrt(n) entries.

    If ``keep_whole`` is false, ``superset_col`` is dropped from the result, and candidate pairs carry only the elements
    needed to verify longer subsets. ``join`` performs the lookups; the default broadcasts small lookup tables.
    """
    elements = subsets.withColumn("_element", F.explode(subset_col))
    frequencies = elements.groupBy(*by, "_element").agg(F.count("*").alias("_uses"))
    subset_index = stage(
        join(elements, frequencies, [*by, "_element"])
        .groupBy(*subsets.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_uses, _element)))._element AS _rarest"
            )
        )
        .selectExpr(
            *subsets.columns,
            "_rarest[0] AS _first",
            "coalesce(get(_rarest, 1), _rarest[0]) AS _second",
            "slice(_rarest, 3, size(_rarest)) AS _rest",
        )
    )
    index_entries = subset_index.select(
        *by, "_first", "_second", F.explode_outer("_rest").alias("_other")
    )
    partners = index_entries.groupBy(*by, "_first").agg(
        F.collect_set("_second").alias("_partners"),
        F.collect_set("_other").alias("_others"),
    )
    candidate_pairs = (
        join(
            supersets.withColumn("_first", F.explode(superset_col)),
            partners,
            [*by, "_first"],
        )
        .withColumn("_others", F.array_intersect("_others", superset_col))
        .withColumn("_second", F.explode(F.array_intersect("_partners", superset_col)))
        .drop("_partners", *([] if keep_whole else [superset_col]))
    )
    return (
        join(candidate_pairs, subset_index, [*by, "_first", "_second"])
        .filter("size(_rest) = 0 OR size(array_except(_rest, _others)) = 0")
        .drop("_first", "_second", "_rest", "_others")
    )


def join_substrings(
    patterns: DataFrame, pattern_col: str, texts: DataFrame, text_col: str
) -> DataFrame:
    """Inner join where ``pattern_col`` is a literal substring of ``text_col``.

    Texts are indexed by their character n-grams, and each pattern is joined on its leading n-gram. Only the first
    full occurrence is kept, so each matching pair appears once.
    """
    starts = f"explode(sequence(1, if(_width = 0, 1, length({text_col}) - _width + 1)))"
    ngrams = texts.withColumn(
        "_width",
        F.expr(f"explode(sequence(0, least({_NGRAM_SIZE}, length({text_col}))))"),
    )
    ngrams = ngrams.withColumn("_start", F.expr(starts)).withColumn(
        "_gram", F.substring(text_col, "_start", "_width")
    )
    matches = ngrams.join(
        broadcast_if_small(patterns).withColumn(
            "_gram", F.substring(pattern_col, 1, _NGRAM_SIZE)
        ),
        "_gram",
    )
    return matches.filter(f"instr({text_col}, {pattern_col}) = _start").select(
        *patterns.columns, *texts.columns
    )
