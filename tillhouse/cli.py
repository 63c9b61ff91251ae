"""Command-line interface. Each job is a subcommand, and its parameters are exposed as options.

The exit status is 0 on success, 1 if the job failed and 2 for invalid arguments.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from pathlib import Path
from types import ModuleType, UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse import clock
from tillhouse.intake import files, forms, to_warehouse, uploads
from tillhouse.partitions import archive, layout, upkeep
from tillhouse.privacy import copies
from tillhouse.privacy.policy import ROLE_MASKS, mask_for_role
from tillhouse.quality import cleanup, integrity, profile, validation
from tillhouse.questions import (
    answers,
    catalog,
    chat,
    classifier,
    context,
    generated_sql,
    narration,
    routing,
)
from tillhouse.questions.language_model import Model, http_model
from tillhouse.reports import (
    coverage,
    dashboards,
    geography,
    leaders,
    products,
    returns,
    trends,
)
from tillhouse.session import build_session
from tillhouse.sources.csv import write_csv
from tillhouse.sources.jdbc import Connection
from tillhouse.streaming import landing, sync
from tillhouse.streaming.feed import Feed
from tillhouse.warehouse import commands, database, jobs, monitoring

logger = logging.getLogger(__name__)

# A job is a public function in these modules that takes `spark` and returns a DataFrame or None.
JOB_MODULES = (
    *(commands, jobs, monitoring, database, landing, sync),
    *(files, uploads, forms, to_warehouse),
    *(validation, integrity, profile, cleanup, copies),
    *(layout, upkeep, archive),
    *(coverage, geography, products, trends, returns, leaders, dashboards),
    *(catalog, routing, answers, context, classifier, generated_sql, narration, chat),
)
TIME_PARAMETERS = ("now", "run_at", "loaded_at", "merged_at")


def _json_file_option(factory: Callable) -> dict:
    """Define an option that loads kwargs from a JSON file, keeping secrets off the command line."""

    def settings_file(path: str) -> object:
        return factory(**json.loads(Path(path).read_text()))

    return {"type": settings_file, "metavar": "JSON_FILE"}


OPTION_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[int]: {"type": int, "nargs": "*"},
    Connection: _json_file_option(Connection),
    Feed: _json_file_option(Feed),
    Model: _json_file_option(http_model),
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> Iterator[Callable]:
    """Yield the job functions to expose as subcommands."""
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            returns_df_or_none = signature.return_annotation in (DataFrame, None)
            if (
                is_public_api
                and returns_df_or_none
                and next(iter(signature.parameters), None) == "spark"
            ):
                yield function


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, named after its function in kebab-case."""
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in discover_jobs(modules):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.partition("\n")[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )
        result_group = subparser.add_argument_group("result")
        result_group.add_argument(
            "--output", help="write the result to this new folder"
        )
        result_group.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        result_group.add_argument(
            "--mask-for", choices=list(ROLE_MASKS), help="mask it for this role"
        )
        result_group.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser(modules).parse_args(argv))
    job = arguments.pop("job")
    output_options = [
        arguments.pop(name) for name in ("output", "format", "mask_for", "show")
    ]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = job(spark or build_session(), **arguments)
        if result_df is not None:
            _write_output(result_df, *output_options)
    except Exception:
        logger.exception("%s failed", job.__name__)
        return 1
    return 0


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Build argparse kwargs for a job parameter. Optional run times default to the current time."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    option_kwargs = OPTION_KWARGS_BY_TYPE.get(param_type, {"type": param_type})
    if parameter.default is parameter.empty:
        return option_kwargs | {"required": True}
    now = clock.now()
    time_defaults = {"today": now.date(), **dict.fromkeys(TIME_PARAMETERS, now)}
    default = time_defaults.get(parameter.name, parameter.default)
    return option_kwargs | {"default": default, "help": "default: %(default)s"}


def _write_output(
    df: DataFrame,
    output_dir: str | None,
    file_format: str,
    role: str | None,
    num_rows: int,
):
    if role:
        df = mask_for_role(df, role)
    if output_dir is None:
        df.show(num_rows, truncate=False)
    elif file_format == "csv":
        write_csv(df, output_dir)
    else:
        df.write.parquet(output_dir)
