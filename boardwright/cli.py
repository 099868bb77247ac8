"""Command-line interface: ``python -m boardwright JOB SOURCE [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from types import ModuleType

from boardwright import jobs
from boardwright.session import build_session
from boardwright.sources.layers import LayeredSource
from boardwright.sources.workspace import temporary_results


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


# Maps a job parameter's type annotation to its argparse settings.
_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "DataFrame | str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "date | None": {"type": date.fromisoformat},
    "datetime | None": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "*"},
    "Mapping[str, Source] | None": {
        "type": _parse_key_value,
        "nargs": "+",
        "metavar": "URL=LOCATION",
    },
}

# In the CLI these default to the current date or time, unlike in a direct Python call.
_DEFAULT_TO_NOW_PARAMS = ("as_of", "now")


def build_parser(catalogue: ModuleType = jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand for each job exported by ``catalogue``."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "source", help="a folder of TABLE.parquet, or catalog:DATABASE"
    )
    common_parser.add_argument(
        "--after",
        nargs="+",
        metavar="OUTPUT",
        help="earlier outputs, whose tables take precedence",
    )
    common_parser.add_argument(
        "--save", help="a new folder for the result, instead of showing it"
    )
    common_parser.add_argument(
        "--master", help="where Spark runs; default: as spark-submit says"
    )
    common_parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(prog=catalogue.__package__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name in catalogue.__all__:
        job = getattr(catalogue, name)
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.split("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _spark, _source, *params = inspect.signature(job).parameters.values()
        for param in params:
            settings = {"default": param.default, **_OPTIONS_BY_TYPE[param.annotation]}
            if param.name in _DEFAULT_TO_NOW_PARAMS:
                settings.update(default=None, help="default: the present")
            elif param.default:
                settings["help"] = "default: %(default)s"
            subparser.add_argument(f"--{param.name.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None, catalogue: ModuleType = jobs) -> None:
    """Run a job, then show its first rows or save the full result as Parquet."""
    options = vars(build_parser(catalogue).parse_args(argv))
    job = getattr(catalogue, options.pop("job"))
    output_path = options.pop("save")
    if options.get("mounts"):
        options["mounts"] = dict(options["mounts"])
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("boardwright").setLevel(logging.INFO)

    spark = build_session(options.pop("master"), dict(options.pop("conf") or []))
    if upstream_outputs := options.pop("after"):
        options["source"] = LayeredSource(spark, options["source"], upstream_outputs)
    with temporary_results():
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(50, truncate=60)
