"""Command-line interface with one subcommand per job. Options are derived from each job's function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from chargelake.jobs import discover_jobs
from chargelake.session import build_session
from chargelake.sources.raw_files import land_files
from chargelake.storage.tables import publish

PREVIEW_ROWS = 20

# argparse settings for each non-string parameter type.
_OPTION_STYLES = {
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"nargs": "+"},
}

_ARGUMENT_HELP = {
    "data_dir": "the folder of input tables, or a lake",
    "output_dir": "the lake to write to or resume in (default: a new scratch folder)",
    "hospital": "the hospital_key of the only hospital to take (default: all)",
    "run_name": "the same name resumes a run, a new one starts over (default: %(default)s)",
    "runs": "how many parts to apply one after another (default: %(default)s)",
    "files_per_batch": "the most input files in one batch (default: all)",
}


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargelake", description="Load and analyse hospitals' charge files."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in {"land_files": land_files, **discover_jobs()}.items():
        description = inspect.getdoc(function).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(function=function)
        for param in _get_job_parameters(function):
            arg_kwargs = {
                "help": _ARGUMENT_HELP.get(param.name),
                **_OPTION_STYLES.get(param.annotation, {}),
            }
            if param.default is param.empty:
                command.add_argument(param.name, **arg_kwargs)
            else:
                command.add_argument(
                    "--" + param.name.replace("_", "-"),
                    default=param.default,
                    **arg_kwargs
                )
        if function is not land_files:
            command.add_argument(
                "--save-result",
                metavar="PATH",
                help="write the whole result instead of a preview",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("chargelake").setLevel(logging.INFO)

    job_kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_job_parameters(args.function)
    }
    result_df = args.function(build_session(args.master), **job_kwargs)
    if result_df is None:
        return
    if args.save_result:
        publish(result_df, args.save_result)
    else:
        result_df.show(PREVIEW_ROWS)
