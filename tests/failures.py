"""Fault injection for warehouse writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.sources.warehouse import Warehouse

INJECTED_FAILURE_MESSAGE = "power cut staged by the test"


@contextmanager
def stop_at(method_name: str, table: str, after_write: bool = True) -> Iterator[None]:
    """Inject a failure when the given `Warehouse` method writes `table`, and assert it is raised."""
    original_write = getattr(Warehouse, method_name)

    def write_with_failure(self, name, *args, **kwargs):
        if name != table:
            return original_write(self, name, *args, **kwargs)
        if after_write:
            original_write(self, name, *args, **kwargs)
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Warehouse, method_name, write_with_failure)
        yield
