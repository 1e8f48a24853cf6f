"""Restartable end-to-end pipeline from CSV exports to all reports.

Each stage writes its results to its own folder, followed by a ``finished.json`` completion marker.
A restart skips stages that have a marker and reruns the others from scratch. Their tables get new
versions, so partially written output is never read.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.profiles import profile_lines
from tillwise.plans import addon, attach, ingest, prepare, upsell
from tillwise.plans.settings import Settings
from tillwise.sizing import create_small_dataframe
from tillwise.sources.files import Location
from tillwise.sources.stored import Table, store

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "stage_no int, stage string, n_rows bigint, headline double"


class Stage(NamedTuple):
    """A pipeline stage.

    ``run`` writes to a folder and returns the main result. ``headline`` is a SQL expression that
    selects the summary metric from that result.
    """

    name: str
    run: Callable[[str], DataFrame]
    headline: str = "NULL"


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    candidates: Sequence[str],
    anchor: str,
    target: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run any incomplete stages and return one summary row for each of the seven stages."""
    run_params = {
        "input_folder": input_folder.rstrip("/"),
        "candidates": list(candidates),
        "anchor": anchor,
        "target": target,
    }
    _claim_output_folder(spark, output_folder, run_params | asdict(settings))

    def read_loaded_lines() -> DataFrame:
        lines = Table(spark, f"{output_folder}/1_load/lines").read()
        return lines.withColumnRenamed("record_no", "line_no")

    stages = (
        Stage("load", lambda folder: ingest.load(spark, input_folder, folder)),
        Stage(
            "profile",
            lambda folder: store(
                profile_lines(read_loaded_lines()), f"{folder}/profile"
            ),
        ),
        Stage(
            "baskets", lambda folder: prepare.store_baskets(read_loaded_lines(), folder)
        ),
        Stage(
            "features",
            lambda folder: prepare.store_features(read_loaded_lines(), folder),
        ),
        Stage(
            "attach",
            lambda folder: attach.run(
                read_loaded_lines(), anchor, target, folder, settings=settings
            ),
            "if(model = 'gradient_descent', accuracy, NULL)",
        ),
        Stage(
            "addon",
            lambda folder: addon.run(
                read_loaded_lines(), candidates, folder, settings=settings
            ),
            "if(k = 3, hit_rate, NULL)",
        ),
        Stage(
            "upsell",
            lambda folder: upsell.run(
                read_loaded_lines(), candidates, folder, settings=settings
            ),
            "if(k = 3 AND method = 'naive_bayes', hit_rate, NULL)",
        ),
    )
    summary = []
    for stage_no, stage in enumerate(stages, 1):
        metrics = _complete_stage(
            spark, stage, f"{output_folder}/{stage_no}_{stage.name}"
        )
        summary.append((stage_no, stage.name, metrics["n_rows"], metrics["headline"]))
    return create_small_dataframe(spark, summary, SUMMARY_SCHEMA)


def _claim_output_folder(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save or validate the folder's run settings, so a restart never mixes configurations."""
    settings_file = Location(spark, f"{folder}/settings.json")
    if not settings_file.exists():
        settings_file.create_json(settings)
    elif (saved_settings := settings_file.read_json()) != settings:
        raise ValueError(f"{folder} holds a run with other settings: {saved_settings}")


def _complete_stage(spark: SparkSession, stage: Stage, folder: str) -> dict:
    marker_file = Location(spark, f"{folder}/finished.json")
    if marker_file.exists():
        log.info("stage %s had already finished", stage.name)
    else:
        headline = F.max(F.expr(stage.headline).cast("double")).alias("headline")
        metrics = stage.run(folder).agg(F.count("*").alias("n_rows"), headline).first()
        marker_file.create_json(metrics.asDict())
        log.info("stage %s finished with %d rows", stage.name, metrics.n_rows)
    return marker_file.read_json()
