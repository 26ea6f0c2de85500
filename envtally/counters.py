"""Jobs report their counters as one JSON object per line on the ``envtally`` logger."""

import json
import logging

LOGGER = logging.getLogger("envtally")


def log_counters(job: str, **counters: object) -> None:
    """Log the counters of a finished job."""
    LOGGER.info(json.dumps({"job": job, **counters}, sort_keys=True, default=str))
