"""Command-line interface: ``python -m reelwise JOB DATA_DIR [options]``.

Every job in ``reelwise.plans`` is a subcommand, and its keyword parameters are the options.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from reelwise import plans
from reelwise.session import build_session

# Supported input directory parameters and their help text.
_FOLDER_HELP = {
    "data_dir": "the folder that holds the input tables or, for a model job, a published preparation",
    "saved": "the output folder of an earlier job",
}
_LEADING_PARAMETERS = [["spark", folder] for folder in _FOLDER_HELP]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take a session and a data or saved-run directory and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name == "inputs" or module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and build_parser(function)
            ):
                jobs[name] = function
    return jobs


def build_parser(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] in _LEADING_PARAMETERS
        and signature.return_annotation is DataFrame
    )


def parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    root = argparse.ArgumentParser(
        prog="reelwise",
        description="Ratings analytics and movie recommendation on Spark.",
    )
    subparsers = root.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        _, folder, *parameters = inspect.signature(job).parameters.values()
        command.add_argument(folder.name, help=_FOLDER_HELP[folder.name])
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder as Parquet",
        )
        for parameter in parameters:
            _add_option(command, parameter)
    return root


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    kwargs = {
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    if arg_type is bool:
        command.add_argument(flag, action="store_true")
    elif get_origin(arg_type) is Sequence:
        command.add_argument(flag, type=get_args(arg_type)[0], nargs="+", **kwargs)
    elif arg_type in (int, float, str):
        command.add_argument(flag, type=arg_type, **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(40, truncate=60)
