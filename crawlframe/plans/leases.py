"""File-based leases that prevent concurrent updates to a collection and expire if the holder crashes."""

import logging
import posixpath
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from crawlframe.sources.folders import HadoopFolder

LEASE_SECONDS = 300.0

_RELEASED_SUFFIX = ".released"

log = logging.getLogger(__name__)


class UpdateInProgress(RuntimeError):
    """Raised when another process is updating the collection."""


@contextmanager
def exclusive_update(
    spark: SparkSession, path: str, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Hold the lease on ``path`` for the duration of the block, or raise :class:`UpdateInProgress`.

    Leases are sequentially numbered files, and only one process can create the next one. A new lease can
    be acquired once the previous one is released or has not been renewed for ``lease_seconds``.
    """
    lease_dir = HadoopFolder(spark, f"{path}/_leases")
    latest_lease = max(
        map(posixpath.basename, lease_dir.matching("*")), default=f"0{_RELEASED_SUFFIX}"
    )
    if (
        not latest_lease.endswith(_RELEASED_SUFFIX)
        and time.time() - lease_dir.modified_at(latest_lease) < lease_seconds
    ):
        raise UpdateInProgress(f"{path} is being updated")
    lease = f"{int(latest_lease.removesuffix(_RELEASED_SUFFIX)) + 1:08d}"
    try:
        lease_dir.write_text(lease, "")
    except FileExistsError as error:
        raise UpdateInProgress(f"{path} is being updated") from error

    stop_event = threading.Event()

    def renew_until_stopped() -> None:
        while not stop_event.wait(lease_seconds / 5):
            try:
                lease_dir.touch(lease)
            except Py4JJavaError:
                log.exception("could not renew the lease on %s; trying again", path)

    heartbeat_thread = threading.Thread(target=renew_until_stopped, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_dir.write_text(lease + _RELEASED_SUFFIX, "")
