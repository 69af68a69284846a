"""Exceptions that report job failures to the caller or scheduler."""

from collections.abc import Mapping, Sequence


class CartlakeError(Exception):
    """Base class for errors raised by this library."""


class StepsFailed(CartlakeError):
    """Raised when some of a job's independent steps fail. The others still run to completion."""

    def __init__(
        self, job: str, failures: Mapping[str, Exception], skipped: Sequence[str] = ()
    ):
        self.failures = dict(failures)
        self.skipped = list(skipped)
        lines = [f"{job} failed for {', '.join(failures)}"]
        lines += [f"{name}: {error}" for name, error in failures.items()]
        lines += [f"{name}: skipped" for name in skipped]
        super().__init__("\n".join(lines))


class ChecksFailed(CartlakeError):
    """Raised when stored data fails its data quality checks."""
