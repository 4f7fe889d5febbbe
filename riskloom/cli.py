"""Command-line interface. Each command prints a JSON summary, or exits with 1 if its input or model is invalid."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from riskloom.errors import InputError, ModelError
from riskloom.jobs.scoring import load_scoring_model, score_posts, score_table
from riskloom.jobs.training import TrainingConfig, train_best, train_int8
from riskloom.jobs.uploads import export_results, score_uploads
from riskloom.model import RiskModel
from riskloom.operators.neighbors import neighbor_information
from riskloom.operators.selection import FEATURE_K, binned_information
from riskloom.plans.catalog import discover_queries
from riskloom.schema import FIELDS, TARGET, VISIT_COLUMNS, Target
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import read_stream
from riskloom.streaming import monitoring, scoring

log = logging.getLogger(__name__)

FEATURE_SCORERS = {"binned": binned_information, "neighbors": neighbor_information}

# Stream name -> (table that defines the input schema, function that starts the stream).
SCORING_STREAMS = {
    "posts": ("form_posts", scoring.score_arriving_posts),
    "uploads": ("uploads", scoring.score_arriving_uploads),
    "patients": ("intake_records", scoring.track_patient_risk),
    "daily-tiers": ("intake_records", scoring.count_daily_tiers),
}
MONITORING_STREAMS = {
    "faults": ("screenings", monitoring.count_faults),
    "metrics": ("past_scores", monitoring.track_metrics),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskloom {options.command}").getOrCreate()
    try:
        summary = options.run(spark, options)
    except (InputError, ModelError) as error:
        log.error("%s", error)
        return 1
    print(json.dumps(summary, ensure_ascii=False))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Train and apply health-screening risk models."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: tuple[str, str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, help_text in path_args:
            subparser.add_argument(flag, required=True, help=help_text)
        return subparser

    input_arg = (
        "--input",
        "records as a Parquet table, or an ORC, JSON lines, CSV or workbook file",
    )
    store_arg = "--store", "the model store"
    output_arg = "--output", "the folder for the results"

    for name, handler in (("train", _train), ("quantize", _quantize)):
        train_parser = add_command(
            name,
            handler,
            input_arg,
            ("--model-dir", "where to save"),
            ("--report-dir", "where to report"),
        )
        train_parser.add_argument(
            "--feature-k",
            type=int,
            default=FEATURE_K,
            help="how many features to keep at most",
        )
        train_parser.add_argument(
            "--selection",
            choices=FEATURE_SCORERS,
            default="binned",
            help="how features are scored",
        )
        train_parser.add_argument(
            "--strict", action="store_true", help="stop if a row has no valid label"
        )
        train_parser.add_argument(
            "--missing-category",
            help="learn missing text as this category instead of filling it",
        )
        train_parser.add_argument(
            "--extra-field",
            action="append",
            default=[],
            help="a further column to learn from",
        )
        train_parser.add_argument(
            "--all-columns",
            action="store_true",
            help="learn from every column but ids and times",
        )
        train_parser.add_argument(
            "--exclude",
            action="append",
            default=[],
            help="a column that --all-columns leaves out",
        )
        train_parser.add_argument(
            "--target", default=TARGET, help="the column to predict"
        )
        train_parser.add_argument(
            "--positive-label",
            help="a target text that means 1, besides 1 and Positive",
        )
        train_parser.add_argument(
            "--negative-label",
            help="a target text that means 0, besides 0 and Negative",
        )
        train_parser.add_argument(
            "--quantiles",
            type=int,
            help="let trees split at only this many quantiles per field",
        )
        train_parser.add_argument(
            "--chinese", action="store_true", help="write the reports in Chinese"
        )

    score_parser = add_command("score", _score, input_arg, store_arg, output_arg)
    score_parser.add_argument(
        "--keep-columns",
        action="store_true",
        help="keep the input columns beside the result",
    )
    score_parser.add_argument(
        "--chinese",
        action="store_true",
        help="write headers, tiers and notes in Chinese",
    )

    uploads_parser = add_command(
        "score-uploads",
        _score_uploads,
        ("--input", "a Parquet table of uploads"),
        store_arg,
        output_arg,
    )
    uploads_parser.add_argument(
        "--workbooks", action="store_true", help="read .xlsx and .xlsm uploads as well"
    )
    uploads_parser.add_argument(
        "--chinese",
        action="store_true",
        help="store one Chinese CSV file per upload instead",
    )

    posts_parser = add_command(
        "score-posts",
        _score_posts,
        ("--input", "a Parquet table of form posts"),
        store_arg,
        output_arg,
    )
    posts_parser.add_argument(
        "--chinese",
        action="store_true",
        help="write headers, tiers and notes in Chinese",
    )

    stream_parser = add_command(
        "stream",
        _stream,
        ("--input", "the folder in which Parquet files arrive"),
        output_arg,
    )
    stream_parser.add_argument("name", choices=[*SCORING_STREAMS, *MONITORING_STREAMS])
    stream_parser.add_argument(
        "--store", help="the model store, for a stream that scores"
    )
    stream_parser.add_argument(
        "--every", help='keep running and take a batch this often, such as "1 minute"'
    )

    for command_parser in (score_parser, uploads_parser, posts_parser, stream_parser):
        command_parser.add_argument(
            "--model",
            help="the saved model; by default the best one, or the artifact's own",
        )
        command_parser.add_argument(
            "--artifact", help="an int8 artifact as JSON, or a table of artifacts"
        )
        command_parser.add_argument(
            "--artifact-name", help="the artifact to take from a table of them"
        )

    query_parser = add_command(
        "query", _query, ("--data-dir", "the folder that holds the tables"), output_arg
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def _build_training_config(options: argparse.Namespace) -> TrainingConfig:
    return TrainingConfig(
        fields=None if options.all_columns else (*FIELDS, *options.extra_field),
        target=Target(options.target, options.positive_label, options.negative_label),
        excluded=(*VISIT_COLUMNS, *options.exclude),
        strict=options.strict,
        missing_category=options.missing_category,
        feature_k=options.feature_k,
        scorer=FEATURE_SCORERS[options.selection],
        quantiles=options.quantiles,
        chinese=options.chinese,
    )


def _load_model_from_options(
    spark: SparkSession, options: argparse.Namespace
) -> RiskModel:
    return load_scoring_model(
        spark, options.store, options.model, options.artifact, options.artifact_name
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Tune three model families, and save and report the best model."""
    return train_best(
        spark,
        options.input,
        options.model_dir,
        options.report_dir,
        _build_training_config(options),
    ).metrics


def _quantize(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Train a logistic model and export its weights as int8."""
    return train_int8(
        spark,
        options.input,
        options.model_dir,
        options.report_dir,
        _build_training_config(options),
    ).metrics


def _score(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Give every record a risk tier, a probability and a note."""
    run = score_table(
        spark,
        options.input,
        options.store,
        options.output,
        model_name=options.model,
        artifact_path=options.artifact,
        artifact_name=options.artifact_name,
        keep_columns=options.keep_columns,
        chinese=options.chinese,
    )
    return {"output": run.output_path, "row_count": run.row_count}


def _score_uploads(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Check uploaded files and score the rows of the accepted ones."""
    model = _load_model_from_options(spark, options)
    job = export_results if options.chinese else score_uploads
    job(spark.read.parquet(options.input), model, options.output, options.workbooks)
    return {"output": options.output}


def _score_posts(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Score the valid posts of the entry form and quarantine the others."""
    score_posts(
        spark.read.parquet(options.input),
        _load_model_from_options(spark, options),
        options.output,
        options.chinese,
    )
    return {"output": options.output}


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a stream; it resumes where its last run stopped."""
    if options.name in MONITORING_STREAMS:
        (table, start_stream), model_args = MONITORING_STREAMS[options.name], []
    elif options.store:
        (table, start_stream), model_args = SCORING_STREAMS[options.name], [
            _load_model_from_options(spark, options)
        ]
    else:
        raise ModelError(f"The stream {options.name} needs a --store")
    stream = start_stream(
        read_stream(spark, options.input, table),
        *model_args,
        options.output,
        options.every,
    )
    stream.query.awaitTermination()
    return {"output": stream.table.path}


def _query(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a named query and write its rows as the Parquet table result."""
    query = discover_queries()[options.name]
    query_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result_df = write_table(
        query(spark, options.data_dir, **query_kwargs), options.output, "result"
    )
    return {"output": f"{options.output}/result", "row_count": result_df.count()}
