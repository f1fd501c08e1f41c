"""Run a job: ``python -m kithweave.jobs <job> ...`` (see ``--help``)."""

import sys

from kithweave.jobs.cli import main

sys.exit(main())
