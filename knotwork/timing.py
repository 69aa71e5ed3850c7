"""Measure the elapsed time of job steps."""

import logging
from collections.abc import Callable
from time import perf_counter

log = logging.getLogger(__name__)


def timed[Result](
    name: str, step: Callable[..., Result], *arguments
) -> tuple[Result, float]:
    """Run `step`, log its duration, and return its result with the elapsed seconds."""
    start = perf_counter()
    result = step(*arguments)
    elapsed_seconds = round(perf_counter() - start, 2)
    log.info("%s took %.2f s", name, elapsed_seconds)
    return result, elapsed_seconds
