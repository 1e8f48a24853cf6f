"""Queries on the tills' CSV exports, read from files in ``data_dir`` or their landing table."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import full_run as stages
from tillwise.plans import ingest
from tillwise.queries import ANCHOR, TARGET
from tillwise.sources.exports import list_ignored_files, read_exports
from tillwise.sources.stored import store
from tillwise.sources.tables import read_candidates
from tillwise.workspace import resolve_output_dir


def csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports into a typed line table, rejecting any file with a malformed record."""
    return ingest.load(spark, data_dir, resolve_output_dir(spark, output_dir)).drop(
        "record_no"
    )


def csv_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each malformed record with its reason, so that its file can be repaired."""
    malformed_records = ingest.get_numbered_malformed_records(
        read_exports(spark, data_dir)
    )
    return store(
        malformed_records, f"{resolve_output_dir(spark, output_dir)}/quarantine"
    )


def csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and profile each file, reporting whether a load would accept or reject it."""
    return ingest.build_file_report(
        read_exports(spark, data_dir), list_ignored_files(spark, data_dir)
    )


def full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: ingestion, basket assembly, features and the three model jobs."""
    output_path = resolve_output_dir(spark, output_dir)
    candidates = read_candidates(spark, data_dir)
    return stages.run(spark, data_dir, output_path, candidates, ANCHOR, TARGET)
