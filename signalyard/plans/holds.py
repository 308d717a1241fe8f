"""Hold markers that block ingestion for a site until a migration or rollback completes."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from signalyard.settings import IngestSettings
from signalyard.sources.storage import Storage


class SiteOnHoldError(RuntimeError):
    """Raised when an unfinished migration or rollback must be completed first."""


@dataclass(frozen=True)
class HoldMarkers:
    """Marker files in `<staging_path>/holds`, each named after the job that created it."""

    spark: SparkSession
    settings: IngestSettings

    def names(self) -> list[str]:
        return self._storage.names(self._folder)

    def place(self, name: str) -> None:
        self._storage.touch(f"{self._folder}/{name}")

    def lift(self, name: str, completion_path: str) -> None:
        """Release a hold by moving its marker file to `completion_path`."""
        self._storage.move(f"{self._folder}/{name}", completion_path)

    def require_none(self) -> None:
        if names := self.names():
            raise SiteOnHoldError(
                f"{self.settings.lake_path} awaits the end of {', '.join(names)}"
            )

    @property
    def _folder(self) -> str:
        return f"{self.settings.staging_path}/holds"

    @property
    def _storage(self) -> Storage:
        return Storage(self.spark, self._folder)
