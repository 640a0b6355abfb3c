"""Default run settings for named queries."""

from __future__ import annotations

import logging
import os
from datetime import date

from seatgauge.settings import RunSettings

log = logging.getLogger(__name__)


def default_run_settings() -> RunSettings:
    """Return the settings for today's run, with each country's full number of trees.

    A scheduler or notebook can set ``SEATGAUGE_RUN_DATE`` to override the run date and ``SEATGAUGE_ROUNDS`` to override
    the tree count for a quick trial. Environment variables are inherited silently, so each override logs a warning.
    """
    run = RunSettings()
    run_date = os.environ.get("SEATGAUGE_RUN_DATE")
    rounds = os.environ.get("SEATGAUGE_ROUNDS")
    if run_date:
        log.warning(
            "SEATGAUGE_RUN_DATE is set: working for %s and not for today", run_date
        )
        run = run.on(date.fromisoformat(run_date))
    if rounds:
        log.warning(
            "SEATGAUGE_ROUNDS is set: any models are trials of %s trees, and unfit to publish",
            rounds,
        )
        run = run.with_trees(rounds=int(rounds))
    return run
