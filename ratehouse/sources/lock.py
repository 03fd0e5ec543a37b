"""Lease-based single-writer lock that needs no lock service and expires if its holder crashes."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from ratehouse.sources.location import Location
from ratehouse.sources.store import ConcurrentWriteError

LEASE_SECONDS = 60


@contextmanager
def writer_lock(root: Location, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Hold a directory's write lock, or raise ``ConcurrentWriteError`` if another job holds it.

    Each job writes its lease file before checking for others, so if two start concurrently, at least
    one detects the conflict. A heartbeat renews the holder's lease; a killed job's lease expires.
    """
    locks_dir = root / "locks"
    lease_id = uuid.uuid4().hex
    lease_file = locks_dir / lease_id
    app_id = root.spark.sparkContext.applicationId
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 4):
            lease_file.write_text(app_id, overwrite=True)

    lease_file.write_text(app_id)
    heartbeat_thread = threading.Thread(
        target=renew_lease, name="writer-lock", daemon=True
    )
    heartbeat_thread.start()
    try:
        expiry_cutoff = lease_file.modified_at() - lease_seconds
        for other_id in locks_dir.names():
            if other_id != lease_id and _renewed_after(
                locks_dir / other_id, expiry_cutoff
            ):
                raise ConcurrentWriteError(
                    f"another job is writing to {root.path}, or was killed in the last {lease_seconds} s"
                )
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove()


def _renewed_after(lease_file: Location, cutoff: float) -> bool:
    try:
        return lease_file.modified_at() > cutoff
    except Py4JJavaError:
        if lease_file.exists():
            raise
        return False
