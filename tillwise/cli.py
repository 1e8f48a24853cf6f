"""Command-line interface: ``python -m tillwise <command> ...``."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.hits import DEFAULT_K_VALUES
from tillwise.plans import (
    addon,
    attach,
    comparison,
    deployment,
    full_run,
    tuning,
    upsell,
)
from tillwise.plans.families import ALGORITHMS
from tillwise.plans.settings import Settings
from tillwise.queries import ANCHOR, TARGET
from tillwise.queries.catalog import all_queries
from tillwise.session import start_session
from tillwise.sources.exports import read_csv_lines
from tillwise.sources.stored import Table, store
from tillwise.sources.tables import has_table, read_candidates, read_lines, read_table
from tillwise.workspace import SHARED_DIR_ENV_VAR

RANKING_JOBS = {"addon": addon, "upsell": upsell, "compare": comparison}
JOBS = {
    "run": full_run,
    "attach": attach,
    **RANKING_JOBS,
    "tune": tuning,
    "deploy": deployment,
}
MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    if args.command == "folders":
        _print_folders(Table(start_session(), args.table), args.keep_versions)
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    if args.output:
        # Executors write results to the output path, so it also works as shared storage.
        os.environ.setdefault(SHARED_DIR_ENV_VAR, f"{args.output}/.work")
    _run(start_session(), args).show(MAX_DISPLAY_ROWS, truncate=60)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_path, output_dir = args.input, args.output
    if args.command == "query":
        query = all_queries()[args.name]
        if "output_dir" in inspect.signature(query).parameters:
            return query(spark, input_path, output_dir)
        result_df = query(spark, input_path)
        return (
            store(result_df, f"{output_dir}/{args.name}") if output_dir else result_df
        )
    if args.command == "suggest":
        recommender = deployment.load(spark, args.models, args.algorithm)
        suggestions_df = recommender.suggest_for_carts(
            read_table(spark, input_path, "open_carts")
        )
        return store(suggestions_df, f"{output_dir}/suggestions")
    return _run_job(spark, args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    command = args.command
    input_path = args.input
    output_dir = args.output
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    if args.tuned:
        settings = tuning.chosen_settings(spark, args.tuned, settings)
    if command == "attach":
        job_args = _load_lines(spark, args), args.anchor, args.target
        return attach.run(*job_args, output_dir, args.leak_free, settings)

    candidates = _resolve_candidates(spark, input_path, args.candidates)
    if command == "run":
        job_args = candidates, args.anchor, args.target
        return full_run.run(spark, input_path, output_dir, *job_args, settings)
    lines_df = _load_lines(spark, args)
    if command == "tune":
        return tuning.run(lines_df, candidates, output_dir, args.k, settings)
    ranking_args = candidates, output_dir, args.k, args.leak_free, settings
    if command == "deploy":
        return deployment.run(
            lines_df, read_table(spark, input_path, "open_carts"), *ranking_args
        )
    return RANKING_JOBS[command].run(lines_df, *ranking_args)


def _print_folders(table: Table, keep_versions: int) -> None:
    folders = {**table.live_folders(), "expirable": table.unused_folders(keep_versions)}
    for kind, paths in folders.items():
        for path in paths:
            print(f"{kind}\t{path}")


def _resolve_candidates(
    spark: SparkSession, input_path: str, names: list[str] | None
) -> list[str]:
    if names:
        return list(dict.fromkeys(names))
    if not has_table(spark, input_path, "addon_candidates"):
        raise SystemExit(
            f"tillwise: {input_path} has no addon_candidates table; pass --candidates"
        )
    return read_candidates(spark, input_path)


def _load_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.input.lower().endswith((".csv", ".csv.gz")):
        return read_csv_lines(spark, args.input, None, args.text_ids, args.line_breaks)
    return read_lines(spark, args.input)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Basket analytics and upsell ranking."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")

    query = subparsers.add_parser("query", help="Run one of the ready-made queries.")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--input", required=True, help="folder of input tables")
    query.add_argument("--output", help="folder for the tables that the query stores")

    folders = subparsers.add_parser(
        "folders", help="List a table's live and expirable folders."
    )
    folders.add_argument("table", help="path of a stored table")
    folders.add_argument(
        "--keep-versions", type=int, default=1, help="versions to keep readable"
    )

    suggest = subparsers.add_parser(
        "suggest", help="Answer carts with a deployed model family."
    )
    suggest.add_argument(
        "--input", required=True, help="folder with the table open_carts"
    )
    suggest.add_argument("--output", required=True, help="folder for the suggestions")
    suggest.add_argument(
        "--models", required=True, help="output folder of a deploy command"
    )
    suggest.add_argument(
        "--algorithm", choices=ALGORITHMS, help="by default the winner"
    )

    for name, job in JOBS.items():
        _add_job_options(
            subparsers.add_parser(name, help=job.__doc__.splitlines()[0]), name
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, name: str) -> None:
    input_help = (
        "folder of CSV exports" if name == "run" else "folder of tables, or a .csv path"
    )
    parser.add_argument("--input", required=True, help=input_help)
    parser.add_argument("--output", required=True, help="folder for the results")
    if name in ("run", "attach"):
        parser.add_argument(
            "--anchor", default=ANCHOR, help="the item that baskets hold"
        )
        parser.add_argument("--target", default=TARGET, help="the item to predict")
    else:
        k_help = "the numbers of suggestions to judge"
        parser.add_argument(
            "--k", type=int, nargs="+", default=DEFAULT_K_VALUES, help=k_help
        )
    if name != "attach":
        candidates_help = (
            "add-ons in tie-break order; by default the input's addon_candidates table"
        )
        parser.add_argument("--candidates", nargs="+", help=candidates_help)
    if name not in ("run", "tune"):
        leak_free_help = "leave the predicted item out of the basket totals too"
        parser.add_argument("--leak-free", action="store_true", help=leak_free_help)
    if name != "run":
        parser.add_argument(
            "--text-ids", action="store_true", help="the CSV has ids as text"
        )
        parser.add_argument(
            "--line-breaks", action="store_true", help="CSV fields span lines"
        )

    group = parser.add_argument_group("split and model settings")
    group.add_argument(
        "--tuned", help="output folder of a tune command, whose sizes then apply"
    )
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        description = field.metadata["meaning"]
        help_text = f"{description} (default {field.default})"
        group.add_argument(flag, type=field.type, default=field.default, help=help_text)
