"""Persistent log of a job's runs, used to resume interrupted runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from time import sleep, time

from pitchworks.sources.files import JsonRecordStore
from pitchworks.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunActiveError(RuntimeError):
    """The job is already running on this warehouse."""


@dataclass(frozen=True)
class Retries:
    """Maximum number of retries for a failed task and the delay between them."""

    times: int = 3
    delay_seconds: float = 300


class RunLog:
    """Tracks the attempts and completed tasks of one run under `_runs` in the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        job: str,
        run_id: str | None = None,
        retries: Retries | None = None,
    ):
        self.job = job
        self.run_id = run_id or uuid.uuid4().hex
        self.retries = retries or Retries()
        self._turns = JsonRecordStore(warehouse.spark, f"{warehouse.path}/_runs/{job}")
        self._run = JsonRecordStore(
            warehouse.spark, f"{warehouse.path}/_runs/{job}/{self.run_id}"
        )

    @contextmanager
    def started(self, take_over: bool = False) -> Iterator[RunLog]:
        """Record a new run attempt and hold the job's exclusive lock for the duration of the block.

        A killed process never releases its lock; pass `take_over` once it is known to be dead.
        """
        last_lock_no = self._turns.last_number("taken")
        if (
            last_lock_no
            and not take_over
            and not self._turns.has(f"returned-{last_lock_no}")
        ):
            active_run_id = self._turns.read(f"taken-{last_lock_no}")["run_id"]
            raise RunActiveError(f"Run {active_run_id} of {self.job} is still active")
        try:
            self._turns.add(f"taken-{last_lock_no + 1}", {"run_id": self.run_id})
        except FileExistsError as error:
            raise RunActiveError(
                f"Another run of {self.job} has just started"
            ) from error
        try:
            self._run.add(f"start-{self.starts() + 1}", {"at": time()})
            log.info("Start %d of run %s of %s", self.starts(), self.run_id, self.job)
            yield self
        finally:
            self._turns.add(f"returned-{last_lock_no + 1}", {"at": time()})

    def starts(self) -> int:
        """Return the number of times this run has been started."""
        return self._run.last_number("start")

    def finished_in(self, task_name: str) -> int | None:
        """Return the 1-based run attempt in which a task completed, or None if it has not."""
        record_name = f"task-{task_name}"
        return (
            self._run.read(record_name)["start"] if self._run.has(record_name) else None
        )

    def once(self, task_name: str, task_fn: Callable[[], object]) -> None:
        """Run a task unless it has already completed. It must be idempotent, since it may be retried."""
        if self.finished_in(task_name):
            return
        for retries_left in range(self.retries.times, -1, -1):
            try:
                task_fn()
                break
            except Exception as error:
                if not retries_left:
                    error.add_note(
                        f"Task {task_name} failed; start run {self.run_id} again to resume"
                    )
                    raise
                log.warning(
                    "Task %s failed, %d retries left: %s",
                    task_name,
                    retries_left,
                    error,
                )
                sleep(self.retries.delay_seconds)
        self._run.add(f"task-{task_name}", {"start": self.starts(), "at": time()})
