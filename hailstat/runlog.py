"""Structured logging of job progress, in the JSON Lines format that `operators.logs` analyses."""

import json
import logging
import time
from typing import TextIO

LOGGER = logging.getLogger("hailstat")


def record(
    stage: str, message: str, level: int = logging.INFO, **fields: object
) -> None:
    """Log one JSON line with the job stage, the message and any extra `fields`."""
    entry = dict(
        ts=time.time(), level=logging.getLevelName(level), stage=stage, message=message
    )
    LOGGER.log(level, json.dumps(entry | fields, default=str))


def configure_logging(stream: TextIO) -> None:
    """Send log records to `stream`, unless the application has already configured logging."""
    if not LOGGER.hasHandlers():
        LOGGER.addHandler(logging.StreamHandler(stream))
        LOGGER.setLevel(logging.INFO)
