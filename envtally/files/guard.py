"""Lease-based lock that limits a directory to one writer across processes and machines.

Each writer creates its own lease file before checking for others, so at least one of two
concurrent writers detects the conflict. The holder renews its lease with a heartbeat and deletes
the file on release. A killed job stops renewing, and its lease is ignored once it expires.
"""

import os
import random
import socket
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from envtally.files.location import Location

LEASE_SECONDS = 120


class WriterLockError(RuntimeError):
    """Another job is writing."""


class _Lease(Location):
    def __init__(self, lock_dir: Location, lease_seconds: float) -> None:
        name = f"{socket.gethostname()}-{os.getpid()}-{uuid.uuid4().hex}.claim"
        super().__init__(lock_dir.spark, f"{lock_dir.uri}/{name}")
        self._folder = lock_dir
        self._lease = lease_seconds
        self._renewed_at = time.monotonic()

    def take(self, wait_seconds: float) -> None:
        deadline = time.monotonic() + wait_seconds
        while conflicting_leases := self._announce():
            self.withdraw()
            if time.monotonic() >= deadline:
                raise WriterLockError(
                    f"another job is writing, see {self._folder.display_path}/{conflicting_leases[0]}; "
                    f"if that job was killed, its claim lapses within {self._lease} seconds"
                )
            time.sleep(random.uniform(0.1, 1))

    def renew_until(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(self._lease / 8) and not self.has_lapsed():
            self._touch()

    def has_lapsed(self) -> bool:
        return time.monotonic() - self._renewed_at >= self._lease

    def withdraw(self) -> None:
        self._fs.delete(self._path, False)

    def _touch(self) -> None:
        self._fs.create(self._path, True).close()
        self._renewed_at = time.monotonic()

    def _announce(self) -> list[str]:
        """Write this lease file and return the names of the other unexpired leases.

        Lease age is measured using only the file system's clock, to avoid clock skew.
        """
        self._touch()
        mtimes = self._folder.modification_times("*.claim")
        now = mtimes.pop(self.name)
        return [name for name, mtime in mtimes.items() if now - mtime < self._lease]


class WriterLock:
    """An exclusive write lock backed by lease files in ``lock_dir``."""

    def __init__(
        self, lock_dir: Location, lease_seconds: float = LEASE_SECONDS
    ) -> None:
        self._folder = lock_dir
        self._lease = lease_seconds
        self._held: dict[int, _Lease] = {}

    @contextmanager
    def hold(self, wait_seconds: float = 0) -> Iterator[None]:
        """Hold the lock for the block, or raise ``WriterLockError``. Reentrant per thread."""
        thread_id = threading.get_ident()
        if lease := self._held.get(thread_id):
            if lease.has_lapsed():
                raise WriterLockError(
                    f"{lease.display_path} has lapsed, so another job may be writing"
                )
            yield
            return

        lease = _Lease(self._folder, self._lease)
        stop_event = threading.Event()
        lease.take(wait_seconds)
        heartbeat = threading.Thread(
            target=lease.renew_until, args=(stop_event,), daemon=True
        )
        heartbeat.start()
        self._held[thread_id] = lease
        try:
            yield
        finally:
            stop_event.set()
            heartbeat.join()
            self._held.pop(thread_id).withdraw()
