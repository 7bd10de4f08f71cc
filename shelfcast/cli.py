"""Command-line interface: ``python -m shelfcast <job> <input_dir> <out_dir> [options]``.

Options are generated from each job's keyword-only parameters, with dataclasses expanded into their fields.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date
from typing import Any

from shelfcast.jobs import JOBS
from shelfcast.session import build_session
from shelfcast.sources.results import write_table


def _parse_id_pair(text: str) -> tuple[str, str]:
    """Parse a pair of ids in the format ``first,second``."""
    first, second = text.split(",", 1)
    return first, second


_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    tuple: _parse_id_pair,
}


def _get_keyword_defaults(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, Any]) -> None:
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if is_dataclass(default):
            _add_options(parser, vars(default))
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                nargs="+",
                type=_PARSERS[type(default[0])] if default else _parse_id_pair,
                **common_kwargs,
            )
        elif type(default) in _PARSERS:
            parser.add_argument(flag, type=_PARSERS[type(default)], **common_kwargs)


def _resolve_options(
    defaults: dict[str, Any], args: argparse.Namespace
) -> dict[str, Any]:
    def resolve_option(name: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(default, **_resolve_options(vars(default), args))
        value = getattr(args, name, default)
        return tuple(value) if isinstance(value, list) else value

    return {name: resolve_option(name, default) for name, default in defaults.items()}


def build_parser(jobs: Mapping[str, Callable], program: str) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a Spark job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="folder with the input tables")
        subparser.add_argument("out_dir", help="folder for everything the job writes")
        subparser.add_argument(
            "--skip-result",
            action="store_true",
            help="do not save the returned rows as 'result'",
        )
        _add_options(subparser, _get_keyword_defaults(job))
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    program: str = "shelfcast",
) -> None:
    """Run a job, write its output to ``<out_dir>/result`` and show the first rows."""
    args = build_parser(jobs, program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)

    job = jobs[args.job]
    job_kwargs = _resolve_options(_get_keyword_defaults(job), args)
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = args.out_dir
    result_df = job(build_session(), args.input_dir, **job_kwargs)
    if not args.skip_result:
        result_df = write_table(result_df, f"{args.out_dir}/result")
    result_df.show()
