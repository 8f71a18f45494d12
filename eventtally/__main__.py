"""``python -m eventtally``: the daily counts job's command line."""

import sys

from eventtally.plans.job import main

sys.exit(main())
