"""Readers for the contest's raw data, stored as a directory of Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heritally import schemas


@dataclass(frozen=True)
class Tables:
    """A directory with one ``<name>.parquet`` file or subdirectory per table.

    Tables are read with explicit schemas, which avoids a schema inference job.
    """

    spark: SparkSession
    folder: str

    @property
    def catalog(self) -> DataFrame:
        """The monument listings."""
        return self._read("monuments", schemas.CATALOG)

    @property
    def catalog_edits(self) -> DataFrame:
        """Changes to listings since the catalog snapshot."""
        return self._read("monument_edits", schemas.CATALOG_EDITS)

    @property
    def crosswalk(self) -> DataFrame:
        """The mapping between legacy and current administrative codes."""
        return self._read("code_crosswalk", schemas.CROSSWALK)

    @property
    def gazetteer(self) -> DataFrame:
        """Current settlements with their parent administrative areas."""
        return self._read("populated_places", schemas.GAZETTEER)

    @property
    def uploads(self) -> DataFrame:
        """Uploaded photos, one row per photo and export."""
        return self._read("uploads", schemas.UPLOADS)

    @property
    def upload_lines(self) -> DataFrame:
        """Unparsed lines of the upload export files."""
        return self._read("upload_lines", schemas.UPLOAD_LINES)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
