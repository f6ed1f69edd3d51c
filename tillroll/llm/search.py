"""Exact top-k BM25 search for a DataFrame of queries over a sharded inverted index.

Each task indexes the documents it reads, so postings are never shuffled. Document frequencies and lengths are
aggregated across all shards to make scores comparable between shards. Each shard then streams the queries in batches
from shared storage and prunes with block-max WAND, and the per-shard top hits are merged.

Shards are searched in waves of increasing size. The current k-th best score is the initial threshold for later waves,
so each wave returns only a small multiple of k hits per query, regardless of its shard count.

Large query sets are processed in passes of bounded size. This limits task duration, and therefore the work lost on
executor failure, as well as the statistics each shard reads and the number of hits waiting to be merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import Batches, find_sorted, iter_chunks, map_batches
from tillroll.llm.corpus import doc_id, text_or_empty
from tillroll.llm.wand import SCORE_UNIT, Shard, ShardSearcher, TermCounts
from tillroll.operators.ranking import top_n_per_group
from tillroll.sources.files import estimate_size_bytes
from tillroll.sources.scratch import (
    new_scratch_path,
    create_local_dataframe,
    stage,
    temporary_stages,
)

SHARD_POSTINGS = 3_000_000
QUERIES_PER_BLOCK = 2048
QUERY_BYTES_PER_PASS = 64 * 2**20
WAVE_GROWTH = 8

_SHARD_SCHEMA = (
    "doc_count bigint, term_count bigint, doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, "
    "list_lengths array<int>, documents binary, frequencies binary"
)
# Store postings as binary because Spark's reader uses about 30 bytes of heap per array element.
_POSTING_COLUMNS = ("documents", "frequencies")
# Parquet is written and read one row group at a time, and by default a group is not flushed before 100 rows.
_SHARD_WRITE_OPTIONS = {
    "parquet.block.size": 2**16,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}
_HIT_SCHEMA = "query bigint, doc_id bigint, units bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, doc_id bigint, score double"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored as Parquet with one row per shard. Each task loads only one shard at a time."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        shard_postings: int = SHARD_POSTINGS,
    ) -> SearchIndex:
        """Index the full text of every row, writing to a new ``path`` or to scratch storage by default.

        Null or empty texts count toward corpus statistics but never match. Duplicate rows and rows with null ids are
        indexed as ordinary documents. Other columns are ignored. Empty input produces an index that returns no hits.
        """
        path = path or new_scratch_path(documents.sparkSession)
        shards = map_batches(
            documents.select(doc_id(), text_or_empty()),
            _build_index_shards,
            _SHARD_SCHEMA,
            limit=shard_postings,
        )
        shards.withColumn("split", F.spark_partition_id()).write.options(
            **_SHARD_WRITE_OPTIONS
        ).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> SearchIndex:
        """Open an existing index."""
        return cls(spark.read.schema(f"{_SHARD_SCHEMA}, split int").parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        pass_bytes: int = QUERY_BYTES_PER_PASS,
    ) -> DataFrame:
        """Return the top ``k`` hits per (``query_id``, ``text``) row as ``query_id``, ``rank``, ``doc_id``, ``score``.

        Each distinct query term counts once, with idf = ln(1 + (N - df + 0.5) / (df + 0.5)). Queries may be any
        length. A hit must share at least one term with the query, so null or empty queries return no hits. Ties are
        broken by ``doc_id``, nulls last. Each query row is evaluated independently, even if its id is null or
        duplicated. Each pass processes about ``pass_bytes`` of staged query terms; this does not affect the results.
        """
        if k < 1:
            raise ValueError("A search must ask for at least one hit.")
        spark = queries.sparkSession
        results_path = new_scratch_path(queries.sparkSession)
        doc_count, term_count, last_split = self.shards.agg(
            F.sum("doc_count"), F.sum("term_count"), F.max("split")
        ).first()
        if not term_count:
            return create_local_dataframe(spark, [], _RESULT_SCHEMA)
        texts = queries.select(F.col("query_id").cast("bigint"), text_or_empty())
        score = (F.col("units") * SCORE_UNIT).alias("score")
        with temporary_stages(spark):
            parsed = map_batches(
                texts, _extract_query_terms, "query_id bigint, terms array<bigint>"
            )
            for pass_queries in _split_into_passes(
                stage(parsed.withColumn("query", F.monotonically_increasing_id())),
                pass_bytes,
            ):
                with temporary_stages(spark):
                    top_hits = self._best_hits(
                        pass_queries,
                        doc_count,
                        last_split,
                        k,
                        k1=k1,
                        b=b,
                        mean_length=term_count / doc_count,
                    )
                    hits = top_hits.join(pass_queries, "query").select(
                        "query_id", "rank", "doc_id", score
                    )
                    hits.write.mode("append").parquet(results_path)
        return spark.read.schema(_RESULT_SCHEMA).parquet(results_path)

    def _best_hits(
        self, queries: DataFrame, doc_count: int, last_split: int, k: int, **bm25: float
    ) -> DataFrame:
        """Return the top ``k`` hits for each query in one pass, searching all shards in waves."""
        spark = queries.sparkSession
        order = [F.desc("units"), F.asc_nulls_last("doc_id")]
        scoring = {
            "k": k,
            **bm25,
            "idf_files": stage(
                self._idf(queries, doc_count).hint("rebalance")
            ).inputFiles(),
        }
        top_hits = create_local_dataframe(spark, [], f"{_HIT_SCHEMA}, rank int")
        start_split = 0
        while start_split <= last_split:
            end_split = max(
                start_split * WAVE_GROWTH, spark.sparkContext.defaultParallelism
            )
            thresholds = top_hits.filter(F.col("rank") == k).select(
                "query", F.col("units").alias("threshold")
            )
            staged_queries = stage(
                queries.join(thresholds, "query", "left").fillna(1, ["threshold"])
            )
            wave_shards = self.shards.filter(
                F.col("split").between(start_split, end_split - 1)
            )
            hits = map_batches(
                wave_shards,
                _search,
                _HIT_SCHEMA,
                query_files=staged_queries.inputFiles(),
                **scoring,
            )
            top_hits = stage(
                top_n_per_group(hits.union(top_hits.drop("rank")), ["query"], order, k)
            )
            start_split = end_split
        return top_hits

    def _idf(self, queries: DataFrame, doc_count: int) -> DataFrame:
        """Compute the inverse document frequency of each query term across all shards."""
        shard_terms = self.shards.select(
            F.inline(F.arrays_zip("terms", "list_lengths"))
        ).toDF("term", "df")
        query_terms = queries.select(
            F.explode("terms").alias("term"), F.lit(0).alias("df")
        )
        term_stats = (
            shard_terms.union(query_terms)
            .groupBy("term")
            .agg(F.sum("df").alias("df"), (F.min("df") == 0).alias("is_asked"))
        )
        idf = F.log1p((doc_count - F.col("df") + 0.5) / (F.col("df") + 0.5))
        return term_stats.filter("is_asked").select("term", idf.alias("idf"))


def _split_into_passes(staged: DataFrame, pass_bytes: int) -> Iterator[DataFrame]:
    """Distribute a staged DataFrame's files round-robin into DataFrames of about ``pass_bytes`` each."""
    files = sorted(staged.inputFiles())
    pass_count = min(len(files), math.ceil(estimate_size_bytes(staged) / pass_bytes))
    return (
        staged.sparkSession.read.schema(staged.schema).parquet(*files[i::pass_count])
        for i in range(pass_count)
    )


def _build_index_shards(batches: Batches, limit: int) -> Batches:
    """Index a partition into shards of about ``limit`` postings, merging a small remainder into the last shard."""
    term_counts, doc_ids, chunk_sizes = [], [], []
    for chunk in iter_chunks(batches):
        term_counts.append(TermCounts.of(chunk["text"]))
        doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
        chunk_sizes.append(len(term_counts[-1].terms) + len(chunk))
        if sum(chunk_sizes) >= 1.25 * limit:
            shard_end = np.searchsorted(np.cumsum(chunk_sizes), limit) + 1
            yield _serialize_shard(
                Shard.invert(term_counts[:shard_end]),
                pa.concat_arrays(doc_ids[:shard_end]),
            )
            term_counts = term_counts[shard_end:]
            doc_ids = doc_ids[shard_end:]
            chunk_sizes = chunk_sizes[shard_end:]
    if term_counts:
        yield _serialize_shard(Shard.invert(term_counts), pa.concat_arrays(doc_ids))


def _serialize_shard(shard: Shard, doc_ids: pa.Array) -> pa.RecordBatch:
    row = {"doc_count": [len(doc_ids)], "term_count": [shard.lengths.sum()]}
    for name, values in {"doc_ids": doc_ids, **vars(shard)}.items():
        if name in _POSTING_COLUMNS:
            row[name] = [
                values.astype(
                    f"<u{np.min_scalar_type(values.max(initial=0)).itemsize}"
                ).tobytes()
            ]
        else:
            row[name] = pa.ListArray.from_arrays([0, len(values)], values)
    return pa.record_batch(row)


def _deserialize_shard(row: pa.RecordBatch) -> Shard:
    arrays = {
        name: row[name].flatten().to_numpy()
        for name in ("lengths", "terms", "list_lengths")
    }
    posting_count = int(arrays["list_lengths"].sum())
    for name in _POSTING_COLUMNS:
        packed = row[name][0].as_buffer()
        arrays[name] = (
            np.frombuffer(packed, f"<u{len(packed) // posting_count}")
            if posting_count
            else np.zeros(0, np.uint8)
        )
    return Shard(**arrays)


def _extract_query_terms(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        term_counts = TermCounts.of(chunk["text"])
        terms = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(term_counts.distinct)), term_counts.terms
        )
        yield pa.record_batch({"query_id": chunk["query_id"], "terms": terms})


def _search(batches: Batches, **scoring) -> Batches:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        yield from _search_shard(
            _deserialize_shard(row), row["doc_ids"].flatten(), **scoring
        )
        pa.default_memory_pool().release_unused()


def _search_shard(
    shard: Shard,
    doc_ids: pa.Array,
    query_files: Sequence[str],
    idf_files: Sequence[str],
    k: int,
    **bm25: float,
) -> Batches:
    idf = np.zeros(len(shard.terms))
    for batch in _read_blocks(idf_files, 2**16):
        found, term_indices = find_sorted(shard.terms, batch["term"].to_numpy())
        idf[term_indices] = batch["idf"].to_numpy()[found]
    searcher = ShardSearcher(shard, idf, tie_order=pc.rank(doc_ids).to_numpy(), **bm25)
    for batch in _read_blocks(query_files, QUERIES_PER_BLOCK):
        hits, score_units = zip(
            *searcher.search(batch["terms"], k, batch["threshold"].to_pylist())
        )
        yield pa.record_batch(
            {
                "query": np.repeat(batch["query"].to_numpy(), list(map(len, hits))),
                "doc_id": doc_ids.take(np.concatenate(hits)),
                "units": np.concatenate(score_units).astype(np.int64),
            }
        )


def _read_blocks(files: Sequence[str], batch_size: int) -> Iterator[pa.RecordBatch]:
    """Read Parquet files in batches of fewer than ``2 * batch_size`` rows.

    Small files are coalesced because each batch has a fixed overhead per shard.
    """
    buffer = []
    for uri in files:
        file_system, path = fs.FileSystem.from_uri(uri)
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for batch in file.iter_batches(batch_size, use_threads=False):
                buffer.append(batch)
                if sum(map(len, buffer)) >= batch_size:
                    yield pa.concat_batches(buffer)
                    buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
