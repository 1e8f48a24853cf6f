"""Ingest point-of-sale CSV exports, accepting or rejecting whole files and reporting errors."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sizing import broadcast_if_small
from tillwise.sources.exports import (
    TYPED_COLUMNS,
    list_ignored_files,
    with_record_numbers,
    parse_records,
    read_exports,
)
from tillwise.sources.stored import store

log = logging.getLogger(__name__)

NAMES_IN_LOG = 5


def load(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Overwrite the ``lines`` table with the typed records from all valid files.

    A file with any malformed record is rejected entirely and listed in ``refused_files``, so it
    can be fixed and the load rerun. A single logged error summarizes the rejected files. Each
    record is parsed once.
    """
    report_ignored_files(spark, source, folder)
    records = with_record_numbers(
        parse_records(read_exports(spark, source)).drop("raw_line")
    )
    errors_by_file = (
        records.filter("verdict = 'bad'")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_bad"),
            F.min("record_no").alias("first_record_no"),
            F.min_by("reason", "record_no").alias("first_reason"),
        )
    )
    rejected_files = _store_report(
        errors_by_file, "refused", logging.ERROR, folder
    ).select("file_name")
    accepted_records = records.join(
        broadcast_if_small(rejected_files), "file_name", "left_anti"
    )
    lines = accepted_records.filter("verdict = 'good'").select(
        "record_no", "file_name", *TYPED_COLUMNS
    )
    return store(lines, f"{folder}/lines")


def report_ignored_files(spark: SparkSession, source: str, folder: str) -> None:
    """Record files in ``source`` that are not CSV exports in ``ignored_files``, warning if any."""
    _store_report(list_ignored_files(spark, source), "ignored", logging.WARNING, folder)


def get_valid_records(exports: DataFrame) -> DataFrame:
    """Return valid, typed records. Duplicates are kept because they represent quantity."""
    return (
        parse_records(exports)
        .filter("verdict = 'good'")
        .drop("raw_line", "reason", "verdict")
    )


def get_malformed_records(exports: DataFrame) -> DataFrame:
    """Return the raw malformed records, each with its failure ``reason``."""
    return (
        parse_records(exports)
        .filter("verdict = 'bad'")
        .select(*exports.columns, "reason")
    )


def get_numbered_malformed_records(exports: DataFrame) -> DataFrame:
    """Return the raw malformed records with their ``reason`` and ``record_no``.

    The raw text of all other records is discarded before numbering.
    """
    is_malformed = F.col("reason").isNotNull()
    records = parse_records(exports).select(*exports.columns, "reason")
    return with_record_numbers(
        records.withColumn("raw_line", F.when(is_malformed, F.col("raw_line")))
    ).filter(is_malformed)


def build_file_report(exports: DataFrame, ignored_files: DataFrame) -> DataFrame:
    """Report each file's load status, record counts by verdict, basket count and time range."""
    verdict = F.col("verdict")
    valid_id, valid_ts = (
        F.when(verdict == "good", F.col(name)) for name in ("basket_id", "ts")
    )
    file_stats = (
        parse_records(exports)
        .groupBy("file_name")
        .agg(
            *(
                F.count_if(verdict == name).alias(f"n_{name}")
                for name in ("skipped", "good", "bad")
            ),
            F.count_distinct(valid_id).alias("n_baskets"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
        )
    )
    status = "CASE WHEN n_bad > 0 THEN 'refused' WHEN n_good = 0 THEN 'empty' ELSE 'loaded' END"
    parsed_report = file_stats.selectExpr(
        "file_name", f"{status} AS status", *file_stats.columns[1:]
    )
    ignored_report = ignored_files.withColumn("status", F.lit("ignored"))
    return parsed_report.unionByName(ignored_report, allowMissingColumns=True).fillna(0)


def _store_report(
    files: DataFrame, status: str, log_level: int, folder: str
) -> DataFrame:
    report = store(files, path := f"{folder}/{status}_files")
    if (
        sample_rows := report.select("file_name")
        .orderBy("file_name")
        .take(NAMES_IN_LOG)
    ):
        names = ", ".join(name for (name,) in sample_rows)
        log.log(
            log_level,
            "%s %s (%d in all, listed in %s)",
            status,
            names,
            report.count(),
            path,
        )
    return report
