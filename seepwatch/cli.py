"""CLI that exposes each job in `plans` as a subcommand, with keyword-only parameters as options."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from seepwatch import plans
from seepwatch.session import build_session

Job = Callable[..., DataFrame]

# Help text is shared because an option has the same meaning in every job that accepts it.
OPTION_HELP = {
    "as_of": "work on the day before this date",
    "audit_dirs": "folders of outputs to search for known values",
    "buckets": "the number of hash buckets of repositories",
    "catalog_path": "a table or JSON array to use in place of target_repos",
    "cursor": "the position to start from",
    "day": "the date of the scans",
    "descending": "sort from the greatest",
    "files_per_batch": "the most files in one micro-batch",
    "find_renames": "tell renames and copies in bundles from additions",
    "first_as_of": "the day after the first to report on",
    "first_cursor": "the position to start from if none is saved",
    "force_scan_all": "run rules even on texts without their keywords",
    "held_out_from": "the first day that is not learned from",
    "include_pii": "look for personal data too",
    "keywords": "the words searched for",
    "languages": "the languages, in catalogue order",
    "last_as_of": "the day after the last to report on",
    "mask_mode": "synthetic or redact",
    "mask_repeats": "in contexts, also mask a value where no rule matches it",
    "min_percent": "the least share of all findings",
    "min_repos": "the fewest repositories that a pattern must occur in",
    "min_similarity": "the least share of equal lines, in percent",
    "min_values": "the fewest different values that make a dump",
    "mode": "balanced, or deep to add the entropy rules",
    "old_groups": "the rule groups of the first scan",
    "one_in": "sample one object in this many",
    "output_dir": "where to write, and to find what earlier runs wrote",
    "regions": "the regions whose personal data to look for",
    "retired": "the rules that no longer apply",
    "runs": "the number of runs",
    "runs_per_pass": "save the cursor after this many runs",
    "sample_size": "the items drawn from each search",
    "seed": "fixes all random choices",
    "size": "the length of each list",
    "slots": "the entries scanned in each run",
    "sort": "updated_at or stars",
    "stale_hours": "the age from which a last good scan is stale",
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the `plans` modules, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = member
    return dict(sorted(jobs.items()))


def build_parser(
    jobs: Mapping[str, Job] | None = None, option_help: Mapping[str, str] = OPTION_HELP
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the jobs in `plans`."""
    parser = argparse.ArgumentParser(
        "seepwatch", description="Find and report exposed secrets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result", help="a new folder for the result as Parquet"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, option_help[parameter.name])
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        arg_type = next(
            member for member in typing.get_args(arg_type) if member is not NoneType
        )
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(arg_type) is Sequence:
        kwargs = {"nargs": "*"}
    else:
        kwargs = {
            "type": (
                datetime.date.fromisoformat if arg_type is datetime.date else arg_type
            )
        }
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        subparser.add_argument(flag, required=True, help=help_text, **kwargs)
    else:
        help_text += "" if parameter.default is None else " (default: %(default)s)"
        subparser.add_argument(
            flag, default=parameter.default, help=help_text, **kwargs
        )


def main(
    arguments: Sequence[str] | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> None:
    """Run the selected job, then show its result or write it as Parquet."""
    options = vars((parser or build_parser()).parse_args(arguments))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("seepwatch").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=60)
