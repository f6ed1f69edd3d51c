"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted and dictionary-encoded so that each distinct block gets a
unique integer ID (its ``name``). Adjacent IDs are then paired and encoded again, halving each document at every level
until a single content ID remains. Blocks are compared by value, so hash collisions cannot merge different texts.
The text is shuffled once; later levels shuffle only IDs.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.draws import SEED
from tillroll.llm.corpus import replicate_rows, row_key, text_or_empty, explode_copies
from tillroll.operators.joins import stage_lookup
from tillroll.operators.ranking import top_n
from tillroll.parallel import get_shuffle_partitions
from tillroll.sources.scratch import stage, temporary_stages

BLOCK_BYTES = 2048
# Fraction of rows sampled to detect hot values that are too frequent for one task to sort. Does not affect results.
SAMPLE_SHARE = 0.01
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_DOCUMENT_KEY = ("doc", "sha256")


def find_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256`` for each row.

    Texts of any length are compared after collapsing each run of ASCII whitespace to one space; null is treated as
    empty. Exactly one row per group is kept: the one with the smallest ID, with null IDs sorting last. Ties on the ID,
    including duplicate rows, are resolved to a single row using a content hash.
    Other columns are dropped. Empty input gives empty output.
    """
    rows = explode_copies(_find_duplicate_groups(documents, block_bytes))
    return rows.select(
        "doc.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("doc") == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all columns unchanged."""
    output_copies = (F.col("doc") == F.col("keeper")).cast("int")
    return replicate_rows(
        documents,
        _find_duplicate_groups(documents, block_bytes).withColumn(
            "wanted", output_copies
        ),
    )


def assign_content_ids(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each distinct row's key (``doc``), occurrence count (``copies``) and content ID (``identity``).

    Only equal texts share a content ID. It consists of the text's final ID pair and the level that produced it.
    """
    blocks = _split_into_blocks(documents, block_bytes)
    sample = _split_into_blocks(documents.sample(SAMPLE_SHARE, SEED), block_bytes)
    level_results = []
    with temporary_stages(documents.sparkSession) as stage_result:
        for level in count():
            pairs = stage(_pair_up(_dictionary_encode(blocks, sample)))
            content_id = F.struct(
                F.lit(level).alias("level"), "value.left", "value.right"
            ).alias("identity")
            level_results.append(
                pairs.filter(F.col("last") == 0).select(
                    *_DOCUMENT_KEY, "copies", content_id
                )
            )
            blocks = pairs.filter(F.col("last") > 0)
            if blocks.isEmpty():
                return stage_result(reduce(DataFrame.unionByName, level_results))
            sample = blocks.sample(SAMPLE_SHARE, SEED)


def _find_duplicate_groups(documents: DataFrame, block_bytes: int) -> DataFrame:
    content_ids = assign_content_ids(documents, block_bytes)
    groups = content_ids.groupBy("identity").agg(
        F.min("doc").alias("keeper"), F.sum("copies").alias("group_size")
    )
    duplicate_groups = stage_lookup(groups.filter(F.col("group_size") > 1))
    return content_ids.join(duplicate_groups, "identity", "left").withColumns(
        {
            "keeper": F.coalesce("keeper", "doc"),
            "group_size": F.coalesce("group_size", "copies"),
        }
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return a row per block with its ``position`` and the text's ``last`` position. Empty text is one empty block."""
    normalised = F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ").cast(
        "binary"
    )
    texts = documents.select(row_key(documents), normalised.alias("bytes")).withColumns(
        {
            "sha256": F.unhex(F.sha2("bytes", 256)),
            "last": F.floor(
                F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes
            ).cast("int"),
        }
    )
    block = F.substring("bytes", F.col("position") * block_bytes + 1, block_bytes)
    positions = texts.withColumn("position", F.explode(F.sequence(F.lit(0), "last")))
    return positions.select(
        *_DOCUMENT_KEY,
        "last",
        "position",
        F.lit(1).alias("copies"),
        block.alias("value"),
    )


def _dictionary_encode(blocks: DataFrame, sample: DataFrame) -> DataFrame:
    """Encode each ``value`` as an integer ID (``name``) built from its hash bucket and its dense rank in that bucket.

    To avoid skew, the most frequent values in the sample (at most two per shuffle partition) get negative IDs from a
    broadcast table instead. Their rows go through the sort with a null value, distributed by document and position.
    """
    repeated_values = sample.groupBy("value").count().filter(F.col("count") > 1)
    max_hot_values = 2 * get_shuffle_partitions(blocks.sparkSession)
    hot_values = stage(
        top_n(repeated_values, [F.desc("count")], max_hot_values).select(
            "value", "rank"
        )
    )
    is_rare = F.col("rank").isNull()
    bucket = F.when(is_rare, F.hash("value")).otherwise(
        F.hash("doc", "position", F.spark_partition_id())
    )
    bucketed = blocks.join(F.broadcast(hot_values), "value", "left").withColumns(
        {
            "bucket": bucket.bitwiseAND(2**31 - 1).cast("bigint"),
            "value": F.when(is_rare, F.col("value")),
        }
    )
    value_id = F.shiftleft("bucket", 32) + F.dense_rank().over(
        Window.partitionBy("bucket").orderBy("value")
    )
    return bucketed.withColumn(
        "name", F.when(is_rare, value_id).otherwise(-F.col("rank"))
    )


def _pair_up(named: DataFrame) -> DataFrame:
    """Combine each pair of adjacent IDs into one value and merge duplicate rows. A leftover ID is paired with null."""

    def halve(col_name: str) -> Column:
        return F.shiftright(col_name, 1).alias(col_name)

    is_left = F.col("position") % 2 == 0
    sides = named.select(
        *_DOCUMENT_KEY,
        halve("last"),
        halve("position"),
        is_left.alias("on_left"),
        "copies",
        "name",
    )
    left, right = (
        F.max(F.when(side, F.col("name")))
        for side in (F.col("on_left"), ~F.col("on_left"))
    )
    return sides.groupBy(*_DOCUMENT_KEY, "last", "position").agg(
        F.sum(F.when(F.col("on_left"), F.col("copies"))).alias("copies"),
        F.struct(left.alias("left"), right.alias("right")).alias("value"),
    )
