"""``python -m deskpulse.llm`` runs a corpus job."""

import sys

from deskpulse.catalog import discover_jobs
from deskpulse.cli import main
from deskpulse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered=discover_jobs(jobs)))
