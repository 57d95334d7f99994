"""Calling a function on untrusted input without putting the task at risk."""

import multiprocessing
from collections.abc import Callable
from multiprocessing.connection import Connection
from typing import Any, Self


class IsolatedCall:
    """Runs a function in a child process, which is reused until it hangs or crashes.

    A timer could not interrupt native code, and nothing in the task itself would survive a
    segmentation fault. Calling the object gives ``(result, None)`` or ``(None, error message)``.
    """

    def __init__(self, function: Callable[[Any], Any], timeout: float):
        self._function = function
        self._timeout = timeout
        self._child = None
        self._pipe = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._stop()

    def __call__(self, argument: Any) -> tuple[Any, str | None]:
        if self._child is None:
            self._start()
        try:
            self._pipe.send(argument)
            if self._pipe.poll(self._timeout):
                return self._pipe.recv()
            problem = f"gave up after {self._timeout:g} seconds"
        except (EOFError, ConnectionError):
            problem = "the process crashed"
        self._stop()
        return None, problem

    def _start(self) -> None:
        processes = multiprocessing.get_context("fork")
        self._pipe, far_end = processes.Pipe()
        self._child = processes.Process(
            target=self._answer_calls, args=(far_end,), daemon=True
        )
        self._child.start()
        far_end.close()

    def _stop(self) -> None:
        if self._child is not None:
            self._child.kill()
            self._child.join()
            self._pipe.close()
            self._child = None

    def _answer_calls(self, pipe: Connection) -> None:
        # Without its copy of the task's end, the child sees the pipe close when the task dies.
        self._pipe.close()
        while True:
            argument = pipe.recv()
            try:
                pipe.send((self._function(argument), None))
            except Exception as error:
                pipe.send((None, repr(error)))
