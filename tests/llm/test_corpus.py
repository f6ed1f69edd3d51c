"""Tests for reading documents and replicating rows that may already have duplicates."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df
from tests.support import max_partition_fraction, collect_rows
from tillroll.llm.corpus import read_documents, replicate_rows, row_key, explode_copies
from tillroll.sources.files import MissingInputError


def test_replicate_rows_produces_target_count_for_any_input_count(spark):
    cases = [
        (input_count, target_count)
        for input_count in range(1, 4)
        for target_count in range(8)
    ]
    documents_df = create_documents_df(
        spark,
        [
            (target_count, str(input_count))
            for input_count, target_count in cases
            for _ in range(input_count)
        ],
    )
    counts_df = documents_df.groupBy(row_key(documents_df)).agg(
        F.count("*").alias("copies"), F.max("doc_id").alias("wanted")
    )
    actual_counts = Counter(
        collect_rows(replicate_rows(documents_df, counts_df).select("doc_id", "text"))
    )
    assert actual_counts == {
        (target_count, str(input_count)): target_count
        for input_count, target_count in cases
        if target_count
    }


def test_explode_copies_distributes_large_counts_across_partitions(spark):
    exploded_df = explode_copies(
        spark.range(1).selectExpr("explode(array(1L, 2L, 400001L)) AS copies")
    )
    counts_df = exploded_df.groupBy("copies").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert (
        sorted(collect_rows(counts_df))
        == [(num_copies,) * 4 for num_copies in (1, 2, 400_001)]
        and max_partition_fraction(exploded_df) < 1 / 4
    )


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="documents.parquet"):
        read_documents(spark, str(tmp_path))
