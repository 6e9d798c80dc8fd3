"""Run a job from the command line. Options are derived from the job's function signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from playshelf.jobs import JOBS
from playshelf.plans.games import TODAY_VARIABLE
from playshelf.session import create_session
from playshelf.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Default --fail-if predicates for jobs that report failures as result rows instead of raising.
FAILURE_PREDICATES = {
    "source_load": "status = 'failed'",
    "source_load_from_store": "status = 'failed'",
    "model_checks": "NOT passed",
    "incoming_load_check": "shrunk",
    "source_freshness": "state != 'fresh'",
}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the selected job and return the exit status."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playshelf").setLevel(logging.INFO)
    job = jobs[args.job]
    job_kwargs = {name: getattr(args, name) for name in _get_job_parameters(job)}
    spark = create_session(args.master)
    with scratch_scope(spark):
        result = job(spark, args.data_dir, **job_kwargs)
        if args.save:
            result.write.parquet(args.save)
            result = spark.read.parquet(args.save)
        if args.show:
            result.show(args.show, truncate=60)
        if args.fail_if and not result.where(args.fail_if).isEmpty():
            log.error("%s returned rows where %s", args.job, args.fail_if)
            return 1
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playshelf", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "data_dir", help="input tables, or the nightly run's output folder"
        )
        for parameter in _get_job_parameters(job).values():
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        command.add_argument(
            "--master", help="such as local[8]; default: that of spark-submit"
        )
        command.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
        command.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="default: 20"
        )
        command.add_argument(
            "--fail-if",
            metavar="CONDITION",
            default=FAILURE_PREDICATES.get(name),
            help="exit with status 1 if a result row meets this SQL; default: %(default)s",
        )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.name == "output_dir":
        return {
            "required": True,
            "help": "the folder in which the job keeps its tables",
        }
    if parameter.name == "today":
        return {
            "type": date.fromisoformat,
            "help": f"default: {TODAY_VARIABLE}, else the UTC date",
        }
    arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    kwargs = {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)r",
    }
    if typing.get_origin(parameter.annotation) is Sequence:
        kwargs["nargs"] = "+"
    return kwargs
