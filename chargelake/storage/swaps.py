"""Replace multiple table or partition directories in a single commit.

A swap is a hidden directory next to its tables. It moves through three locations, one rename per transition:

``_staging``
    Data is being written. A failure here leaves every table unchanged.
``_incoming``
    The data is fully written and is being moved into place. If the run is interrupted, the next run to open any
    of the tables completes the whole swap, so no job reads a mix of old and new data.
``_replaced``
    The swap is complete and retains the previous table versions, so a bad load can be rolled back.
"""

import threading
import uuid
from datetime import UTC, datetime

from chargelake.storage.folders import Folder

# Prevents a job's threads from completing the same swap twice.
_swap_lock = threading.RLock()


def new_staging_folder(base_dir: Folder) -> Folder:
    return (
        base_dir
        / "_staging"
        / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


class TableSwap:
    """Staged changes to tables in ``base_dir`` that take effect together on :meth:`commit`."""

    def __init__(self, base_dir: Folder):
        self._home = base_dir
        self._folder = new_staging_folder(base_dir)

    def whole(self, table: Folder) -> Folder:
        """Return the staging directory for a full table overwrite."""
        return self._folder / "tables" / table.name

    def parts(self, table: Folder) -> Folder:
        """Return the staging directory for partitions to add to the table or overwrite by name."""
        return self._folder / "parts" / table.name

    def drop(self, table: Folder, partition: str) -> None:
        """Mark a partition to be dropped on commit."""
        (self._folder / "dropped" / table.name / partition).create()

    def commit(self) -> None:
        incoming = self._home / "_incoming" / self._folder.name
        with _swap_lock:
            self._folder.move_to(incoming)
            _complete_swap(incoming)

    def forget(self, relative_path: str) -> None:
        """Delete this swap's backup of a table or ``table/partition``. Use only for data written by the current run."""
        backup_dir = self._home / "_replaced" / self._folder.name
        (backup_dir / "old" / relative_path).remove()
        if not any(
            (backup_dir / "old" / table).names()
            for table in (backup_dir / "old").names()
        ):
            backup_dir.remove()


def recover_swaps(table: Folder) -> None:
    """Complete any swaps of the table left unfinished by an interrupted run."""
    incoming = table.parent / "_incoming"
    with _swap_lock:
        for swap in (incoming / name for name in incoming.names()):
            if any(
                (swap / kind / table.name).exists()
                for kind in ("tables", "parts", "dropped", "old")
            ):
                _complete_swap(swap)


def _complete_swap(swap: Folder) -> None:
    """Apply the remaining moves. Each is a single rename, so this is safe to retry after an interruption."""
    base_dir = swap.parent.parent

    def list_partitions(kind: str) -> list[tuple[str, str]]:
        return [
            (kind, f"{table}/{part}")
            for table in (swap / kind).names()
            for part in (swap / kind / table).names()
        ]

    tables = [("tables", table) for table in (swap / "tables").names()]
    for kind, relative_path in (
        tables + list_partitions("parts") + list_partitions("dropped")
    ):
        if (base_dir / relative_path).exists():
            (base_dir / relative_path).move_to(swap / "old" / relative_path)
        if kind != "dropped":
            (swap / kind / relative_path).move_to(base_dir / relative_path)
    swap.move_to(base_dir / "_replaced" / swap.name)
