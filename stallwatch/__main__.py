"""CLI for the three end-to-end jobs: ``python -m stallwatch score | feed | explore``."""

from __future__ import annotations

import argparse
import logging
import os
import tempfile
from collections.abc import Sequence
from pathlib import Path

from stallwatch.cluster.workspace import LOCAL_SCRATCH_ENV_VAR
from stallwatch.jobs.dashboard_feed import build_feed
from stallwatch.jobs.exploratory_run import run_exploration
from stallwatch.jobs.scoring_run import run_scoring
from stallwatch.session import build_session
from stallwatch.sources.schemas import TABLE_SCHEMAS

DIR_OPTION_HELP = {
    "data_dir": "folder with the CSV exports",
    "output_dir": "folder for the metrics, scores, segments and driver models",
    "dashboard_dir": "folder for the dashboard table and the intervention list",
    "feed_dir": "folder for the JSON record sets",
    "report_dir": "folder for the exploratory scores and reports",
}
JOBS = {
    "score": (run_scoring, ("data_dir", "output_dir", "dashboard_dir")),
    "feed": (build_feed, ("output_dir", "dashboard_dir", "feed_dir")),
    "explore": (run_exploration, ("data_dir", "report_dir")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and its directories as required options."""
    parser = argparse.ArgumentParser(
        prog="stallwatch", description="Seller health analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (job, dir_params) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        for dir_param in dir_params:
            option = f"--{dir_param.replace('_', '-')}"
            subparser.add_argument(
                option, required=True, help=DIR_OPTION_HELP[dir_param]
            )
        if "data_dir" in dir_params:
            subparser.add_argument(
                "--file",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "NAME"),
                help="read TABLE from the file NAME instead of TABLE.csv; may be repeated",
            )
            subparser.add_argument(
                "--single-line",
                nargs="+",
                action="extend",
                default=[],
                choices=list(TABLE_SCHEMAS),
                metavar="TABLE",
                help="tables with no line break inside a field, whose files many tasks may share",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, _ = JOBS[options.pop("job")]
    if "file" in options:
        options["file_names"] = dict(options.pop("file"))
    os.environ.setdefault(
        LOCAL_SCRATCH_ENV_VAR, Path(tempfile.gettempdir()).resolve().as_uri()
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stallwatch").setLevel(logging.INFO)
    job(build_session(), **options)


if __name__ == "__main__":
    main()
