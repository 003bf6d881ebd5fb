"""Command line: ``python -m canvasflow <job> <input> <output> [tables]``.

Jobs: color_usage, top_pixels, top_users, busiest_hours, top_colors_hourly,
top_colors_csv, ingest, event_reports (the first five together), validate (which also needs the folder holding the
palette and canvas phase tables).
"""

from __future__ import annotations

import sys

from canvasflow.plans.jobs import JOBS, validate_placements_job
from canvasflow.session import submitted_session


def main(argv: list[str]) -> int:
    if len(argv) < 3 or (argv[0] not in JOBS and argv[0] != "validate"):
        print(__doc__)
        return 2
    spark = submitted_session("canvasflow-" + argv[0])
    if argv[0] == "validate":
        if len(argv) < 4:
            print(__doc__)
            return 2
        validate_placements_job(spark, argv[1], argv[2], argv[3])
    else:
        JOBS[argv[0]](spark, argv[1], argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
