"""Resumable nightly refresh pipeline: enrichment, segmentation and rule mining, linked by stored artifacts.

After writing all its outputs, each stage writes a manifest (``_<stage>_receipt.json``) of its input fingerprints. A
stage reruns only if it was interrupted, an output is missing, or its inputs have changed.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingestion import enrich_order_lines
from tillroll.plans.mining import mine_priced_rules
from tillroll.plans.segmentation import segment_customers
from tillroll.sources.artifacts import ARTIFACTS, PRICED_LINES
from tillroll.sources.files import join_path, fingerprint, read_text, write_text
from tillroll.sources.outputs import OutputWriter
from tillroll.sources.schemas import HISTORY_TABLES
from tillroll.sources.tables import Tables

STAGES = ("enrich", "segment", "mine")

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    interim_dir: str | None = None,
    processed_dir: str | None = None,
    stages: Sequence[str] = STAGES,
) -> DataFrame:
    """Rebuild all artifacts used by the dashboards and recommenders, skipping stages that are up to date.

    Pass ``stages`` to run a subset of 'enrich', 'segment' and 'mine'. Reads raw tables from ``data_dir``, writes
    enriched lines to ``interim_dir``, and writes segments and rules to ``processed_dir``. Returns the row count of
    each output, read back from storage.
    """
    unknown_stages = [name for name in stages if name not in STAGES]
    if unknown_stages or not stages:
        raise ValueError(f"Choose stages from {', '.join(STAGES)}.")
    interim_dir, processed_dir = (
        OutputWriter(spark, folder).folder for folder in (interim_dir, processed_dir)
    )

    if "enrich" in stages:
        raw_paths = [Tables(spark, data_dir).path(name) for name in HISTORY_TABLES]
        _run_stage(
            spark, "enrich", enrich_order_lines, raw_paths, data_dir, interim_dir
        )
    for name, job in (("segment", segment_customers), ("mine", mine_priced_rules)):
        if name in stages:
            _run_stage(
                spark,
                name,
                job,
                [PRICED_LINES.require(spark, interim_dir)],
                interim_dir,
                processed_dir,
            )

    row_count_dfs = (
        artifact.read(
            spark, interim_dir if artifact.stage == "enrich" else processed_dir
        ).selectExpr(
            f"'{artifact.name}' AS artifact",
            f"'{artifact.stage}' AS stage",
            "count(*) AS row_count",
        )
        for artifact in ARTIFACTS
        if artifact.stage in stages
    )
    return reduce(DataFrame.union, row_count_dfs)


def _run_stage(
    spark: SparkSession,
    name: str,
    job: Callable,
    inputs: Sequence[str],
    input_dir: str,
    output_dir: str,
) -> None:
    manifest_path = join_path(output_dir, f"_{name}_receipt.json")
    manifest = json.dumps({path: fingerprint(spark, path) for path in inputs}, indent=2)
    outputs_exist = all(
        artifact.is_stored(spark, output_dir)
        for artifact in ARTIFACTS
        if artifact.stage == name
    )
    if outputs_exist and read_text(spark, manifest_path) == manifest:
        log.info("Stage '%s' is up to date.", name)
        return
    log.info("Running stage '%s'.", name)
    write_text(spark, manifest_path, "{}")
    job(spark, input_dir, output_dir)
    write_text(spark, manifest_path, manifest)
