"""Submit independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def execute_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently and return their results. Errors are raised only after all finish.

    Executors can work on one action while another is being planned or waiting for its last task.
    The actions inherit the caller's job group, so cancelling the group cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
