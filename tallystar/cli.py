"""CLI that exposes each job and report as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallystar import jobs, models, quality, reports, streaming
from tallystar.session import build_session

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, streaming, reports, models, quality)
    for name in package.__all__
}

_HELP = {
    "source": "folder that holds the input tables",
    "target": "folder to publish to (default: a new one below spark.checkpoint.dir)",
    "date_format": "how order dates are written (default: %(default)s)",
    "files_per_batch": "most input files per micro-batch (default: as many as make 64 GB)",
    "product_line": "product line to report on (default: the first in sorted order)",
    "job": "the one daily job to run (default: all three)",
    "table": "the one table to list (default: all)",
    "model_folder": "folder that segment_new_customers published its model to",
}


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    common.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="tallystar", description="Run one job or report."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=int if parameter.annotation in (int, int | None) else str,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=_HELP.get(parameter.name, "default: %(default)s"),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, output, num_rows = map(options.pop, ("command", "output", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)

    spark = build_session(options.pop("local"), dict(options.pop("conf")))
    result = COMMANDS[command](spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(num_rows, truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
