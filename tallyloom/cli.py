"""Command-line interface: ``python -m tallyloom JOB --input DIR [--output DIR] [job options]``.

Each public function in the job modules becomes a subcommand, and its keyword-only parameters become options.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyloom.plans.api import jobs as api
from tallyloom.plans.leagues import jobs as leagues
from tallyloom.plans.payments import jobs as payments
from tallyloom.plans.payments import table_jobs as payment_tables
from tallyloom.plans.quality import jobs as quality
from tallyloom.plans.routes import jobs as routes
from tallyloom.plans.sales import jobs as sales
from tallyloom.plans.scoring import jobs as scoring
from tallyloom.plans.staff import jobs as staff
from tallyloom.plans.staff import summary_jobs as staff_summaries
from tallyloom.session import build_session
from tallyloom.sources.store import Outputs
from tallyloom.streaming import jobs as streams

Job = Callable[..., DataFrame]

JOB_MODULES = (
    payment_tables,
    payments,
    sales,
    quality,
    staff,
    staff_summaries,
    scoring,
    leagues,
    routes,
    api,
    streams,
)
JOBS_BY_NAME: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS_BY_NAME
) -> None:
    """Run a job and write its result to ``results/<job>`` under ``--output``, or print it if no output is set."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir, write_result = (
        options.pop(key) for key in ("job", "input", "output", "result")
    )
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        options["output_dir"] = output_dir
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    spark = build_session()
    result_df = jobs[name](spark, input_dir, **options)
    if not output_dir:
        result_df.show(truncate=40)
    elif write_result:
        Outputs(spark, output_dir).table(f"results/{name}").replace(result_df)


def build_parser(jobs: Mapping[str, Job] = JOBS_BY_NAME) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="tallyloom", description="Take messy business tables to finished reports."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", help="the folder for all outputs; without it nothing is kept"
        )
        subparser.add_argument(
            "--no-result",
            dest="result",
            action="store_false",
            help="keep only the tables that the job itself writes",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    base_type = typing.get_origin(param.annotation) or param.annotation
    type_args = typing.get_args(param.annotation)
    if base_type is bool:
        kwargs = {"action": "store_true"}
    elif base_type is typing.Literal:
        kwargs = {"choices": type_args}
    elif base_type is Sequence:
        kwargs = {"type": _get_type_parser(type_args[0]), "nargs": "*"}
    elif base_type is Mapping:
        kwargs = {
            "type": lambda text: _parse_json_mapping(text, key_type=type_args[0]),
            "metavar": "JSON",
        }
    else:
        kwargs = {"type": _get_type_parser(base_type)}
    required = param.default is param.empty
    help_text = (
        None
        if required
        else f"default: {json.dumps(param.default, default=str, ensure_ascii=False)}"
    )
    parser.add_argument(
        "--" + param.name.replace("_", "-"),
        required=required,
        default=argparse.SUPPRESS,
        help=help_text and help_text.replace("%", "%%"),
        **kwargs,
    )


def _get_type_parser(value_type: type) -> Callable[[str], object]:
    return {date: date.fromisoformat, int: int, float: float, Decimal: Decimal}.get(
        value_type, str
    )


def _parse_json_mapping(text: str, key_type: type) -> dict:
    return {
        key_type(key): value
        for key, value in json.loads(text, parse_float=Decimal).items()
    }
