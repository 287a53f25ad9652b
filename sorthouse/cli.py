"""The command line for the end-to-end jobs and the named queries."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sorthouse.jobs import (
    picture_scoring,
    picture_training,
    segment_scoring,
    segment_training,
)
from sorthouse.jobs.segment_training import SplitSettings
from sorthouse.learning.logistic import LogisticOptions
from sorthouse.learning.search import C_GRID, BoostingGrids
from sorthouse.operators.pictures import IMAGE_SEED, InputFormat
from sorthouse.session import local_session
from sorthouse.sources import picture_models, registry
from sorthouse.sources.tables import write_table

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# The jobs report unusable input with exactly these errors. Subclasses keep their traceback.
_USER_ERRORS = (ValueError, LookupError, FileExistsError, FileNotFoundError)


def _dataclass_from_args[T](kind: type[T], args: argparse.Namespace) -> T:
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def train_logistic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a logistic segment model from CSV exports and publish it."""
    return segment_training.train_logistic_model(
        spark,
        args.exports,
        args.registry,
        args.output,
        model_key=args.model_key,
        settings=_dataclass_from_args(SplitSettings, args),
        metric=args.metric,
        c_grid=args.c_grid,
        options=_dataclass_from_args(LogisticOptions, args),
    ).metrics


def train_boosted(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a boosted-tree segment model from CSV exports and publish it."""
    return segment_training.train_boosted_model(
        spark,
        args.exports,
        args.registry,
        args.output,
        model_key=args.model_key,
        settings=_dataclass_from_args(SplitSettings, args),
        metric=args.metric,
        grids=_dataclass_from_args(BoostingGrids, args),
    ).metrics


def list_models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the version that is served for each model key."""
    return registry.current_versions(registry.read_registry(spark, args.registry))


def score_customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a Parquet table of customers with the newest model of a key."""
    customers = spark.read.parquet(args.customers)
    artifacts = registry.read_registry(spark, args.registry)
    return segment_scoring.score_table(
        customers, artifacts, args.model_key, args.output
    )


def answer_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of JSON scoring requests."""
    requests = spark.read.parquet(args.requests)
    artifacts = registry.read_registry(spark, args.registry)
    return segment_scoring.answer_requests(requests, artifacts, args.output).accepted


def train_pictures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a picture classifier on top of a pretrained ONNX network and export it."""
    run = picture_training.train_picture_classifier(
        spark,
        args.pictures,
        picture_models.load_onnx_network(spark, args.network),
        args.models,
        args.output,
        augment=args.augment,
        input_format=_dataclass_from_args(InputFormat, args),
        epochs=args.epochs,
        seed=args.seed,
    )
    return run.reports["metrics"]


def score_pictures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify a picture, or all in a folder tree, with the newest exported model."""
    model = picture_models.load_image_model(
        picture_models.read_exports(spark, args.models)
    )
    return picture_scoring.score_folder(
        spark, args.pictures, model, args.output, args.k
    ).accepted


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query, such as evaluation.confusion_matrix, over the standard tables."""
    return write_table(_resolve_query(args.name)(spark, args.tables), args.output)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = f"sorthouse.plans.{name}".rpartition(".")
    try:
        return getattr(import_module(module), function)
    except (ModuleNotFoundError, AttributeError) as error:
        raise LookupError(
            f"There is no query {name!r}; the README lists them."
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("sorthouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, positional: str, **defaults: object) -> None:
        own = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        own.set_defaults(command=command)
        for name in positional.split():
            own.add_argument(name)
        for name, default in defaults.items():
            if isinstance(default, bool):
                kind = {"action": "store_true"}
            elif isinstance(default, tuple):
                kind = {"type": type(default[0]), "nargs": "+"}
            else:
                kind = {"type": type(default)}
            flag = "--" + name.replace("_", "-")
            own.add_argument(flag, default=default, help="default: %(default)s", **kind)

    add(
        train_logistic,
        "exports registry output",
        model_key=registry.LOGISTIC_KEY,
        metric="balanced_accuracy",
        c_grid=C_GRID,
        **asdict(SplitSettings(segment_training.LOGISTIC_SEED)),
        **asdict(LogisticOptions()),
    )
    add(
        train_boosted,
        "exports registry output",
        model_key=registry.BOOSTED_KEY,
        metric="accuracy",
        **asdict(SplitSettings(segment_training.BOOSTED_SEED)),
        **asdict(BoostingGrids()),
    )
    add(list_models, "registry")
    add(score_customers, "customers registry output", model_key=registry.BOOSTED_KEY)
    add(answer_requests, "requests registry output")
    add(
        train_pictures,
        "pictures network models output",
        augment=False,
        epochs=picture_training.EPOCHS,
        seed=IMAGE_SEED,
        **asdict(InputFormat()),
    )
    add(score_pictures, "pictures models output", k=3)
    add(query, "name tables output")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sorthouse").setLevel(logging.INFO)
    if spark is None:
        is_submitted = "PYSPARK_GATEWAY_PORT" in os.environ
        spark = SparkSession.builder.getOrCreate() if is_submitted else local_session()
    try:
        result = args.command(spark, args)
    except _USER_ERRORS as error:
        if type(error) not in _USER_ERRORS:
            raise
        parser.exit(1, f"{parser.prog}: {error}\n")
    result.show(truncate=80)
