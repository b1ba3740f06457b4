"""Command-line interface with one subcommand per job. Options map to the job's parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pixelvet.functions.paths import SPLITS
from pixelvet.jobs import (
    audit,
    evaluate,
    evaluate_runs,
    explain,
    follow,
    infer,
    split,
    train,
)
from pixelvet.operators.splitting import Ratios
from pixelvet.plans import (
    curation,
    evaluation,
    explanations,
    images,
    models,
    runs,
    streams,
)
from pixelvet.runtime import build_session
from pixelvet.sources.collections import LAYOUTS
from pixelvet.sources.releases import publish

_COLLECTION_HELP = (
    "a folder of images, a .parquet table of files, or the output of an earlier job"
)
_CHECKPOINT_HELP = "an .npz checkpoint or a .parquet table of linear models"


def get_named_queries() -> dict[str, Callable]:
    """Return the built-in queries, keyed by name."""
    return {
        name: query
        for module in (
            curation,
            images,
            evaluation,
            runs,
            models,
            explanations,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a built-in query against a folder of the standard tables and publish the result as Parquet.

    Any reports, models and quarantined records are written to the ``job`` folder next to the result.
    """
    query = get_named_queries()[name]
    with publish(spark, output) as release_dir:
        query_kwargs = (
            {"output": f"{release_dir}/job"}
            if "output" in inspect.signature(query).parameters
            else {}
        )
        query(spark, tables, **query_kwargs).write.parquet(
            f"{release_dir}/{name}.parquet"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_subcommand(
    subparsers, name: str, job: Callable, reads_collection: bool = True
) -> argparse.ArgumentParser:
    """Add a subcommand for ``job``. Unset options are suppressed so the job's own defaults apply."""
    subparser = subparsers.add_parser(
        name,
        help=_get_docstring_summary(job),
        description=inspect.getdoc(job).replace("``", ""),
        argument_default=argparse.SUPPRESS,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    if reads_collection:
        subparser.add_argument(
            "--input", dest="source", required=True, help=_COLLECTION_HELP
        )
    subparser.add_argument("--output", required=True, help="the folder for the results")
    return subparser


def _add_curation_commands(subparsers) -> None:
    audit_parser = _add_subcommand(subparsers, "audit", audit.audit_collection)
    audit_parser.add_argument(
        "--check-images",
        action=argparse.BooleanOptionalAction,
        help="find unreadable files",
    )
    inventory_parser = _add_subcommand(
        subparsers, "inventory", audit.take_inventory, reads_collection=False
    )
    inventory_parser.add_argument(
        "--folder", required=True, help="the top of a tree of real files"
    )
    dedup_parser = _add_subcommand(
        subparsers, "deduplicate", audit.deduplicate_collection
    )
    split_parsers = [
        _add_subcommand(subparsers, "split", split.split_dataset),
        _add_subcommand(subparsers, "curate", split.curate_dataset),
    ]
    for subparser in (audit_parser, inventory_parser, dedup_parser, *split_parsers):
        subparser.add_argument(
            "--extensions", nargs="*", help="the extensions that mark an image"
        )
    for subparser in (dedup_parser, *split_parsers):
        subparser.add_argument(
            "--layout",
            choices=LAYOUTS,
            help="store a Parquet table or a tree of real files",
        )
    for subparser in split_parsers:
        subparser.add_argument(
            "--ratios", nargs=3, type=float, metavar=("TRAIN", "VAL", "TEST")
        )
        subparser.add_argument("--seed", type=int)
        subparser.add_argument(
            "--overwrite",
            action="store_true",
            help="replace the result of an earlier run",
        )


def _add_model_commands(subparsers) -> None:
    train_parser = _add_subcommand(subparsers, "train", train.train_classifier)
    train_parser.add_argument("--test-at-end", action=argparse.BooleanOptionalAction)
    for subparser in (
        train_parser,
        _add_subcommand(subparsers, "experiment", train.train_then_evaluate),
    ):
        subparser.add_argument(
            "--config", required=True, help="a YAML or JSON file of run settings"
        )
        subparser.add_argument(
            "--resume", help="a checkpoint of the same shape to start from"
        )
        subparser.add_argument(
            "--steps-per-epoch",
            type=int,
            help="the updates that an epoch's images are dealt into",
        )

    evaluate_parser = _add_subcommand(
        subparsers, "evaluate", evaluate.evaluate_checkpoint
    )
    evaluate_parser.add_argument("--split", choices=SPLITS)
    evaluate_parser.add_argument("--batch-size", type=int)
    evaluate_parser.add_argument(
        "--use-class-weights", action=argparse.BooleanOptionalAction
    )
    evaluate_parser.add_argument(
        "--config",
        help="a YAML or JSON file of run settings, by default the checkpoint's own",
    )
    evaluate_runs_parser = _add_subcommand(
        subparsers, "evaluate-runs", evaluate_runs.evaluate_under_configs
    )
    evaluate_runs_parser.add_argument(
        "--config",
        required=True,
        help="a YAML or JSON file, or a .parquet table of run configs",
    )
    evaluate_runs_parser.add_argument("--splits", nargs="+", choices=SPLITS)
    infer_parser = _add_subcommand(
        subparsers, "infer", infer.infer, reads_collection=False
    )
    input_group = infer_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--image", help="a single image file")
    input_group.add_argument("--folder", help=_COLLECTION_HELP)
    infer_parser.add_argument("--top-k", type=int)
    infer_parser.add_argument(
        "--default-classes", nargs="+", help="class names for models that carry none"
    )
    for subparser in (evaluate_parser, infer_parser, evaluate_runs_parser):
        subparser.add_argument("--checkpoint", required=True, help=_CHECKPOINT_HELP)

    explain_parser = _add_subcommand(subparsers, "explain", explain.explain_images)
    activation_source_group = explain_parser.add_mutually_exclusive_group(required=True)
    activation_source_group.add_argument(
        "--checkpoint", help="an .npz checkpoint to take activations and gradients from"
    )
    activation_source_group.add_argument(
        "--captures",
        help="a .parquet table of activations and gradients recorded elsewhere",
    )
    explain_parser.add_argument(
        "--classes", nargs="+", help="class names, by default the checkpoint's"
    )
    explain_parser.add_argument(
        "--run-configs",
        help="a .parquet table of configs that name the captures' models",
    )
    explain_parser.add_argument(
        "--target-class",
        type=int,
        help="the class to explain, by default the predicted one",
    )
    explain_parser.add_argument("--saliency", action=argparse.BooleanOptionalAction)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pixelvet", description="Curate image collections and judge classifiers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_curation_commands(subparsers)
    _add_model_commands(subparsers)
    follow_parser = _add_subcommand(
        subparsers, "follow", follow.follow, reads_collection=False
    )
    follow_parser.add_argument("name", choices=follow.SOURCE_TABLE_BY_QUERY)
    follow_parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files arrive"
    )
    follow_parser.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '1 minute'",
    )
    follow_parser.add_argument(
        "--num-classes", type=int, help="the number of logits, for the metric streams"
    )
    follow_parser.add_argument(
        "--checkpoint", help=f"{_CHECKPOINT_HELP}, for latest-predictions"
    )
    follow_parser.add_argument(
        "--default-classes", nargs="+", help="class names for models that carry none"
    )
    query_parser = _add_subcommand(
        subparsers, "query", run_query, reads_collection=False
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="the folder of the standard tables"
    )
    query_parser.epilog = "\n".join(
        f"{name}: {_get_docstring_summary(query)}"
        for name, query in get_named_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    if "ratios" in options:
        options["ratios"] = Ratios(*options["ratios"])
    options.pop("job")(SparkSession.getActiveSession() or build_session(), **options)
    print(f"The results are in {options['output']}")
