"""Command-line interface: `python -m crawlshelf JOB INPUT_DIR [options]`. Options are derived from job parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence

from crawlshelf.functions.patterns import InvalidPattern
from crawlshelf.jobs import Job, get_all_jobs
from crawlshelf.operators.keys import DuplicateKeyError
from crawlshelf.session import create_session
from crawlshelf.sources.scratch import scratch_scope
from crawlshelf.streaming.runner import TriggerConfig


def _get_cli_parameters(target: Job | type) -> dict[str, tuple[type, object]]:
    """Return the type and default of each optional parameter that can be exposed as a CLI option."""
    cli_parameters = {}
    for name, parameter in inspect.signature(target).parameters.items():
        param_type = (typing.get_args(parameter.annotation) or (parameter.annotation,))[
            0
        ]
        if parameter.default is not parameter.empty and param_type in (
            str,
            int,
            float,
            bool,
        ):
            cli_parameters[name] = (param_type, parameter.default)
    return cli_parameters


def _accepts_pace(job: Job) -> bool:
    return "pace" in inspect.signature(job).parameters


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crawlshelf", description="Crawl-data analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        subparser.description = description
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        options = _get_cli_parameters(job) | (
            _get_cli_parameters(TriggerConfig) if _accepts_pace(job) else {}
        )
        for option, (param_type, default) in options.items():
            option_kwargs = (
                {"action": "store_true"}
                if param_type is bool
                else {"type": param_type, "default": default}
            )
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                help="default: %(default)s" if default else None,
                **option_kwargs,
            )
        subparser.add_argument(
            "--partitions",
            type=int,
            help="shuffle and state partitions; on one machine, its cores",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="NEW_FOLDER",
            help="write the whole result there instead of printing",
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "json", "csv"),
            default="parquet",
            help="for --save",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    parser = _build_parser(jobs or get_all_jobs())
    args = parser.parse_args(argv)

    def get_kwargs(target: Job | type) -> dict[str, object]:
        return {name: getattr(args, name) for name in _get_cli_parameters(target)}

    options = get_kwargs(args.job) | (
        {"pace": TriggerConfig(**get_kwargs(TriggerConfig))}
        if _accepts_pace(args.job)
        else {}
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crawlshelf").setLevel(logging.INFO)
    spark = create_session()
    if args.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", args.partitions)
    try:
        with scratch_scope(spark):
            result_df = args.job(spark, args.input_dir, **options)
            if args.save:
                result_df.write.save(args.save, args.format, header=True)
            else:
                result_df.show(args.show, truncate=60)
    except (DuplicateKeyError, FileNotFoundError, InvalidPattern) as error:
        parser.exit(1, f"crawlshelf: {error}\n")
