"""Run test modules in parallel worker processes, each with its own Spark session.

On tables this small, Spark spends most of its time on single-threaded query planning, leaving other cores idle.
"""

import multiprocessing
import os
from itertools import chain, groupby, pairwise
from multiprocessing.connection import wait

import pytest
from _pytest.runner import runtestprotocol


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session):
    modules = [
        list(items) for _, items in groupby(session.items, key=lambda item: item.path)
    ]
    num_workers = min(
        int(os.environ.get("TEST_PROCESSES", min(os.cpu_count() // 2, 4))), len(modules)
    )
    if (
        num_workers < 2
        or session.testsfailed
        or session.config.option.collectonly
        or session.config.option.usepdb
    ):
        return None

    context = multiprocessing.get_context("fork")
    workers = {}
    next_module_index = context.Value("i", 0)
    for _ in range(num_workers):
        reader, writer = context.Pipe(duplex=False)
        workers[reader] = context.Process(
            target=_run_modules,
            args=(session.config, modules, next_module_index, writer),
        )
        workers[reader].start()
        writer.close()
    while workers:
        for reader in wait(list(workers)):
            try:
                report = session.config.hook.pytest_report_from_serializable(
                    config=session.config, data=reader.recv()
                )
                session.config.hook.pytest_runtest_logreport(report=report)
            except EOFError:
                (worker := workers.pop(reader)).join()
                if worker.exitcode:
                    session.shouldfail = (
                        f"a test process ended with code {worker.exitcode}"
                    )
        if session.shouldfail:
            next_module_index.value = len(modules)
    if session.shouldfail:
        raise session.Failed(session.shouldfail)
    return True


def _run_modules(config, modules, taken, reports):
    def claim_next_module():
        with taken.get_lock():
            taken.value += 1
            return modules[taken.value - 1] if taken.value <= len(modules) else None

    # Restart output capture: the capture files inherited on fork must not be shared with other processes.
    capture = config.pluginmanager.getplugin("capturemanager")
    capture.stop_global_capturing()
    capture.start_global_capturing()
    for item, next_item in pairwise(
        chain(chain.from_iterable(iter(claim_next_module, None)), [None])
    ):
        for report in runtestprotocol(item, log=False, nextitem=next_item):
            reports.send(
                config.hook.pytest_report_to_serializable(config=config, report=report)
            )
