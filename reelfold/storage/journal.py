"""Commit journal that atomically switches readers from one output version to the next."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession

from reelfold.storage import files


class Journal:
    """A log of versioned JSON entries under `root/journal`; the latest defines the current state.

    A writer writes a new directory under `root/data`, then commits an entry that references it.
    Readers ignore directories left by uncommitted runs. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen = 0

    def latest(self) -> dict:
        """Return the latest entry, including its `version`, or `{"version": 0}` if there is none."""
        # Versions are contiguous, so exponential search needs few probes even for a long journal.
        step = 1
        while step:
            if files.exists(self.spark, self._entry_path(self._seen + step)):
                self._seen, step = self._seen + step, step * 2
            else:
                step //= 2
        if self._seen == 0:
            return {"version": 0}
        return json.loads(files.read_text(self.spark, self._entry_path(self._seen)))

    def append(self, previous: dict, **changes) -> dict:
        """Commit `previous` plus `changes` as the next entry; fail if another writer committed first."""
        entry = {**previous, **changes, "version": previous["version"] + 1}
        files.create_text_atomically(
            self.spark, self._entry_path(entry["version"]), json.dumps(entry)
        )
        return entry

    @staticmethod
    def new_id() -> str:
        return uuid4().hex

    def folder(self, data_id: str) -> str:
        return f"{self.root}/data/{data_id}"

    def data_ids(self) -> list[str]:
        """List the IDs of all data directories, including uncommitted ones."""
        data_dir = f"{self.root}/data"
        return (
            files.list_names(self.spark, data_dir)
            if files.exists(self.spark, data_dir)
            else []
        )

    def _entry_path(self, version: int) -> str:
        return f"{self.root}/journal/{version:010d}.json"
