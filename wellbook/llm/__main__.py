"""Run one operator over a folder of corpus tables and save its report as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wellbook.llm import jobs
from wellbook.session import build_session
from wellbook.storage.workspace import discarding_intermediates


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
    }
    parser = argparse.ArgumentParser(prog="python -m wellbook.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("data_dir", help="the folder of corpus tables")
    parser.add_argument("report", help="a new folder for the job's report")
    options = parser.parse_args(argv)
    with discarding_intermediates():
        jobs_by_name[options.job](build_session(), options.data_dir).write.parquet(
            options.report
        )


if __name__ == "__main__":
    main()
