"""Persist job progress across runs."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession

from dustline.sources import files

_ENTRY_PATTERN = re.compile(r"(?P<sequence>\d{10})\.(?P<unit>[^.]+)\.(?P<step>\w+)")
ENTRIES_PER_VOLUME = 200


class ProgressJournal:
    """A journal of the steps completed for each unit of work, such as a day or a batch.

    Each entry is an empty file named ``<sequence>.<unit>.<step>``. Entries are immutable and are
    created atomically on any file system, and one directory listing reads the entire journal.

    Setting ``final_step`` keeps the active journal small: it periodically rolls over to a new
    volume, copying only the latest entries of unfinished units.
    """

    def __init__(
        self, spark: SparkSession, location: str, final_step: str | None = None
    ):
        self.spark = spark
        self.location = str(location)
        self.final_step = final_step

    def _volume(self) -> int:
        started_volumes = files.list_names(
            self.spark, files.join(self.location, "started")
        )
        return max(map(int, started_volumes), default=0)

    def _folder(self, volume: int) -> str:
        return (
            files.join(self.location, f"volume-{volume}") if volume else self.location
        )

    def _entries(self) -> list[re.Match]:
        names = files.list_names(self.spark, self._folder(self._volume()))
        return [entry for entry in map(_ENTRY_PATTERN.fullmatch, names) if entry]

    def last_steps(self) -> dict[str, str]:
        """Return the latest step for each unit. Finished units may be missing after a rollover."""
        return {entry["unit"]: entry["step"] for entry in self._entries()}

    def units_at(self, step: str) -> list[str]:
        """Return the units whose latest recorded step is ``step``."""
        return [
            unit
            for unit, latest_step in self.last_steps().items()
            if latest_step == step
        ]

    def record(self, units: Iterable[object], step: str) -> None:
        """Mark ``step`` as complete for ``units``."""
        volume, entries = self._volume(), self._entries()
        latest_entries = {entry["unit"]: entry for entry in entries}.values()
        unfinished = [
            entry for entry in latest_entries if entry["step"] != self.final_step
        ]
        if self.final_step and len(entries) - len(unfinished) >= ENTRIES_PER_VOLUME:
            volume += 1
            for entry in unfinished:
                files.touch(self.spark, files.join(self._folder(volume), entry[0]))
            files.touch(self.spark, files.join(self.location, "started", str(volume)))
        sequence = 1 + max((int(entry["sequence"]) for entry in entries), default=0)
        for unit in units:
            name = f"{sequence:010d}.{unit}.{step}"
            files.touch(self.spark, files.join(self._folder(volume), name))
