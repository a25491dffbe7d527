"""The command line: translate one split of a dataset, resumably, and publish the result."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklingo.errors import IncompleteResultError, MissingSplitError
from sparklingo.functions.prompts import DEFAULT_TEMPLATE
from sparklingo.models import STAND_IN, model_for
from sparklingo.operators.runs import RUN_DEFAULTS, filter_valid_templates
from sparklingo.operators.translate import Translator
from sparklingo.plans.job import ERROR_POLICIES, TranslationJob
from sparklingo.plans.result import RunResult
from sparklingo.plans.takeover import read_arrow_chunks
from sparklingo.session import build_session
from sparklingo.sources import splits
from sparklingo.sources.formats import FILE_ORDER_COLUMNS, validate_writable
from sparklingo.sources.publish import validate_destination

EXIT_INCOMPLETE = 1
EXIT_REJECTED = 2
_USER_ERRORS = (
    AnalysisException,
    FileExistsError,
    FileNotFoundError,
    MissingSplitError,
    ValueError,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Option names match the translation_runs columns; some have aliases."""
    parser = argparse.ArgumentParser(
        prog="sparklingo", description=__doc__, allow_abbrev=False
    )
    parser.set_defaults(**RUN_DEFAULTS)

    add = parser.add_argument_group("source").add_argument
    add(
        "--dataset",
        "--dataset_name",
        help="a folder of splits, or with --table a dataset name",
    )
    add(
        "--table",
        help="a Parquet table with the columns dataset, config, split and row_id",
    )
    add("--subset", help="the split to translate (default: %(default)s)")
    add("--config", help="the configuration of the dataset")
    add(
        "--format",
        choices=splits.SPLIT_FORMATS,
        default="parquet",
        help="of a dataset folder",
    )
    add(
        "--schema",
        help='of a dataset folder, as in "id bigint, text string"; default: inferred',
    )
    add(
        "--snapshot_dir",
        "--download_dataset_dir",
        help="work from a copy kept in this folder",
    )
    add(
        "--column_names",
        "--column_name",
        nargs="+",
        required=True,
        help="what to translate",
    )

    add = parser.add_argument_group("model").add_argument
    add(
        "--model_id",
        required=True,
        help=f"a model id or path; {STAND_IN} for a dry run",
    )
    add("--src_language", required=True, help="such as English")
    add("--trg_language", required=True, help="such as Vietnamese")
    add(
        "--template_id",
        type=int,
        help="a prompt from --templates instead of the built-in one",
    )
    add("--templates", help="a Parquet table with the columns template_id and body")
    add(
        "--max_length_token",
        type=int,
        help="for prompt plus completion (default: %(default)s)",
    )
    add("--batch_size", type=int, help="prompts per model call (default: %(default)s)")
    add("--use_4bit", action="store_true", help="load the weights in 4 bits")
    add(
        "--use_8bit",
        action="store_true",
        help="load the weights in 8 bits; wins over --use_4bit",
    )
    add(
        "--compatibility", action="store_true", help="clean and fail by the older rules"
    )

    add = parser.add_argument_group("progress").add_argument
    add(
        "--checkpoint_dir",
        "--translated_dataset_dir",
        required=True,
        help="a shared folder",
    )
    add(
        "--start_inter",
        type=int,
        help="the first chunk to visit (default: %(default)s)",
    )
    add("--writer_batch_size", type=int, help="rows per chunk (default: %(default)s)")
    add("--wave_rows", type=int, help="save progress after about this many rows")
    add(
        "--on_error",
        choices=ERROR_POLICIES,
        help="default: row, or chunk with --compatibility",
    )
    add(
        "--retry_errors",
        action="store_true",
        help="redo chunks saved with untranslated cells",
    )
    add(
        "--skip_corrupt",
        action="store_true",
        help="redo chunks whose files cannot be read",
    )
    add(
        "--adopt",
        help="take over the chunk_<number> folders of Arrow files in this folder",
    )

    add = parser.add_argument_group("result").add_argument
    add("--repo_id", help="the folder to publish to")
    add(
        "--push",
        type=_parse_bool,
        nargs="?",
        const=True,
        default=True,
        help="false: do not publish",
    )
    add("--output_format", choices=("parquet", "jsonl", "csv"), default="parquet")
    add(
        "--allow_partial",
        action="store_true",
        help="accept a result with missing chunks",
    )
    add(
        "--warning_skip",
        type=_parse_bool,
        default=True,
        help="false: show Spark's warnings",
    )
    return parser


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments and reject invalid option combinations."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if not (options.dataset or options.table):
        parser.error("name the source with --dataset, --table or both")
    if options.push and not options.repo_id:
        parser.error("name a destination with --repo_id, or pass --push false")
    if options.template_id is not None and not options.templates:
        parser.error("--template_id needs --templates")
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> RunResult:
    """Run the configured translation job. All validation happens before the first model call."""
    quantization = (
        "8bit" if options.use_8bit else "4bit" if options.use_4bit else "none"
    )
    translator = Translator(
        model_for(options.model_id, quantization),
        options.src_language,
        options.trg_language,
        template=_load_template(spark, options),
        max_tokens=options.max_length_token,
        batch_size=options.batch_size,
        compatibility=options.compatibility,
    )
    source_parts = (options.table, options.dataset, options.config, options.subset)
    job = TranslationJob(
        options.column_names,
        translator,
        options.checkpoint_dir,
        order_by=["row_id"] if options.table else FILE_ORDER_COLUMNS,
        within=[] if options.dataset else ["dataset"],
        name="/".join(part for part in source_parts if part),
        chunk_size=options.writer_batch_size,
        on_error=options.on_error or ("chunk" if options.compatibility else "row"),
        on_corrupt="skip" if options.skip_corrupt else "fail",
    )
    df = (
        _load_table_split(spark, options)
        if options.table
        else _load_folder_split(spark, options)
    )
    if options.push:
        validate_writable(df, options.output_format)
        validate_destination(spark, options.repo_id)
    return job.run(
        df,
        start_chunk=options.start_inter,
        retry_errors=options.retry_errors,
        wave_rows=options.wave_rows,
        adopt=read_arrow_chunks(spark, options.adopt, job) if options.adopt else None,
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command and return its exit status."""
    options = parse_options(argv)
    logging.basicConfig(level=logging.WARNING)
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR" if options.warning_skip else "WARN")
    try:
        result = run(spark, options)
    except _USER_ERRORS as error:
        print(f"sparklingo: {error}", file=sys.stderr)
        return EXIT_REJECTED
    result.report().orderBy("status").show()
    try:
        _publish_or_validate(result, options)
    except IncompleteResultError as error:
        print(
            f"sparklingo: {error} Run again, or pass --allow_partial.", file=sys.stderr
        )
        return EXIT_INCOMPLETE
    return 0


def _publish_or_validate(result: RunResult, options: argparse.Namespace) -> None:
    """Publish the result, or only check for missing chunks if publishing is disabled."""
    partial = options.allow_partial
    if options.push:
        result.publish(
            options.repo_id, allow_partial=partial, file_format=options.output_format
        )
    else:
        result.merged(allow_partial=partial)


def _load_table_split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    df = spark.read.parquet(options.table)
    if options.dataset:
        df = df.filter(F.col("dataset") == options.dataset)
    split_args = (
        options.subset,
        options.config or splits.DEFAULT_CONFIG,
        options.dataset,
    )
    if not options.snapshot_dir:
        return splits.require_split(df, *split_args)
    snapshot_path = splits.snapshot_path(
        options.snapshot_dir, options.table, options.dataset
    )
    splits.snapshot_dataset(df, snapshot_path)
    return splits.read_saved_split(spark, snapshot_path, *split_args)


def _load_folder_split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    split_args = (
        options.dataset,
        options.subset,
        options.config,
        options.format,
        options.schema,
    )
    if not options.snapshot_dir:
        return splits.read_split(spark, *split_args)
    return splits.snapshot_folder(spark, options.snapshot_dir, *split_args)


def _load_template(spark: SparkSession, options: argparse.Namespace) -> str:
    if options.template_id is None:
        return DEFAULT_TEMPLATE
    templates = filter_valid_templates(spark.read.parquet(options.templates))
    row = templates.filter(F.col("template_id") == options.template_id).first()
    if row is None:
        raise ValueError(
            f"There is no template {options.template_id} with a place for {{text}}."
        )
    return row.body


def _parse_bool(word: str) -> bool:
    if word.lower() not in ("true", "false"):
        raise argparse.ArgumentTypeError(f"{word!r} is neither true nor false")
    return word.lower() == "true"
