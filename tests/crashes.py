"""Fault injection for streaming jobs. Each context manager asserts that its block raises the injected failure."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from editlake.sources.tables import BatchTable
from editlake.streaming.job import StreamJob

_CRASH_MESSAGE = "staged crash"


@contextmanager
def crash_at_table(failing: BatchTable):
    """Fail just before a batch is appended to the given table."""
    original_append = BatchTable.append

    def append_or_fail(table, *args):
        if table.path == failing.path:
            raise OSError(_CRASH_MESSAGE)
        return original_append(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match=_CRASH_MESSAGE
    ):
        patch.setattr(BatchTable, "append", append_or_fail)
        yield


@contextmanager
def crash_after_batch(job: StreamJob):
    """Fail after a batch is fully written but before it is committed to the checkpoint."""
    original_write = job.write

    def write_and_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise OSError(_CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match=_CRASH_MESSAGE
    ):
        patch.setattr(job, "write", write_and_fail)
        yield
