"""Run test modules in parallel processes, because one session's small jobs leave most cores idle.

Every worker collects the same tests and claims one module or class at a time. Set ``TEST_WORKERS=1`` to run serially.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, groupby, pairwise
from pathlib import Path
from tempfile import TemporaryDirectory
from threading import Lock

import pytest

_ASSIGNMENT = "TEST_WORKER_ASSIGNMENT"
_STOP = "stop"


def pytest_runtestloop(session: pytest.Session) -> bool | None:
    groups = [
        list(items) for _, items in groupby(session.items, lambda item: item.parent)
    ]
    if _ASSIGNMENT in os.environ:
        work_dir, write_fd = json.loads(os.environ.pop(_ASSIGNMENT))
        _run_worker(session, groups, Path(work_dir), write_fd)
        return True
    num_workers = min(
        len(groups), int(os.environ.get("TEST_WORKERS", min(4, os.cpu_count() // 2)))
    )
    if num_workers < 2 or session.testsfailed or session.config.option.collectonly:
        return None
    with TemporaryDirectory() as work_dir, ThreadPoolExecutor(num_workers) as pool:
        report_lock = Lock()
        list(
            pool.map(
                lambda i: _spawn_worker_and_relay_reports(
                    session, Path(work_dir), i, report_lock
                ),
                range(num_workers),
            )
        )
    return True


class _ReportForwarder:
    def __init__(self, config: pytest.Config, write_fd: int) -> None:
        self._config = config
        self._pipe = os.fdopen(write_fd, "w")

    def pytest_runtest_logreport(self, report: pytest.TestReport) -> None:
        payload = self._config.hook.pytest_report_to_serializable(
            config=self._config, report=report
        )
        print(json.dumps(payload, default=str), file=self._pipe, flush=True)


def _run_worker(
    session: pytest.Session,
    groups: list[list[pytest.Item]],
    work_dir: Path,
    write_fd: int,
) -> None:
    def claim_items() -> Iterator[pytest.Item]:
        for group_id, items in reversed(list(enumerate(groups))):
            try:
                (work_dir / f"claim-{group_id}").mkdir()
            except FileExistsError:
                continue
            yield from (item for item in items if not (work_dir / _STOP).exists())

    session.config.pluginmanager.register(_ReportForwarder(session.config, write_fd))
    for item, next_item in pairwise(chain(claim_items(), [None])):
        item.ihook.pytest_runtest_protocol(item=item, nextitem=next_item)


def _spawn_worker_and_relay_reports(
    session: pytest.Session, work_dir: Path, worker_id: int, report_lock: Lock
) -> None:
    """Start a worker process and relay its test reports to the parent session."""
    config, (read_fd, write_fd) = session.config, os.pipe()
    command = [
        sys.executable,
        "-m",
        "pytest",
        *config.invocation_params.args,
        f"--basetemp={work_dir}/worker-{worker_id}",
    ]
    environment = os.environ | {_ASSIGNMENT: json.dumps([str(work_dir), write_fd])}
    worker = subprocess.Popen(
        command,
        cwd=config.invocation_params.dir,
        env=environment,
        pass_fds=[write_fd],
        stdout=subprocess.DEVNULL,
    )
    os.close(write_fd)
    with os.fdopen(read_fd) as lines:
        for line in lines:
            with report_lock:
                report = config.hook.pytest_report_from_serializable(
                    config=config, data=json.loads(line)
                )
                config.hook.pytest_runtest_logreport(report=report)
            if session.shouldfail:
                (work_dir / _STOP).touch()
    if worker.wait() not in (pytest.ExitCode.OK, pytest.ExitCode.TESTS_FAILED):
        raise session.Failed(f"A test process ended with exit code {worker.returncode}")
