"""Helpers for continuing a run after a step fails and for formatting error messages."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException


def run_all_steps(*steps: Callable[[], Any]) -> list[Any]:
    """Run all steps and return their results. If any fail, raise the first error after every step has run."""
    results, errors = [], []
    for step in steps:
        try:
            results.append(step())
        except Exception as error:
            errors.append(error)
    for later_error in errors[1:]:
        errors[0].add_note(
            f"A later step failed too: {format_error_message(later_error)}"
        )
    if errors:
        raise errors[0]
    return results


def format_error_message(error: Exception) -> str:
    """Return a single-line error message without the stack traces that Spark adds."""
    text = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    lines = text.strip().splitlines() or [type(error).__name__]
    return lines[-1] if isinstance(error, PythonException) else lines[0]
