"""Fault injection that fails a job just before or just after it commits a version."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from deskpulse.sources.versioned import VersionStore


@contextmanager
def interrupted(at_write: int, completed: bool = False) -> Iterator[None]:
    """Inject a failure into version write number ``at_write`` (1-based) and assert that the block raises it."""
    original_writing = VersionStore.writing
    write_counter = itertools.count(1)

    @contextmanager
    def write_with_failure(store: VersionStore, version: int, revision: int = 0):
        should_fail = next(write_counter) == at_write
        with original_writing(store, version, revision) as folder:
            yield folder
            if should_fail and not completed:
                raise RuntimeError("simulated power cut")
        if should_fail:
            raise RuntimeError("simulated power cut")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated power cut"
    ):
        monkeypatch.setattr(VersionStore, "writing", write_with_failure)
        yield
