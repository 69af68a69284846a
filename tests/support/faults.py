"""Fault injection helpers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    pass


@contextmanager
def failing(
    owner: object, method: str, when: Callable[..., bool], times: int = 1000
) -> Iterator[list[tuple]]:
    """Fail the first ``times`` calls whose arguments satisfy ``when``; yield the failed calls."""
    original = getattr(owner, method)
    failed_calls = []

    def maybe_fail(*args: object, **kwargs: object) -> object:
        if len(failed_calls) < times and when(*args):
            failed_calls.append(args)
            raise InjectedFailure(method)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, maybe_fail)
        yield failed_calls
