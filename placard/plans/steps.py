"""Retry and concurrency helpers for pipeline steps."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """The maximum number of retries for a failed step and the delay in seconds. Steps must be idempotent."""

    times: int = 1
    wait_s: float = 30.0

    def run(self, step: Callable[..., Result], *args: object) -> Result:
        for _ in range(self.times):
            try:
                return step(*args)
            except Exception:
                log.exception(
                    "Step %s failed; trying again in %g seconds",
                    step.__name__,
                    self.wait_s,
                )
                time.sleep(self.wait_s)
        return step(*args)


NO_RETRY = Retry(times=0)


def run_concurrently(
    spark: SparkSession, step: Callable[[str], object], names: Iterable[str]
) -> None:
    """Run ``step`` concurrently for all ``names``. If one fails, the others finish before its error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step), name) for name in names
        ]
    for future in futures:
        future.result()
