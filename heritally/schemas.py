"""Input table schemas, and the administrative levels and languages used in reports.

All columns sourced from CSV stay strings: codes have leading zeros, and numbers, timestamps
and coordinates are too dirty to cast on read.
"""

from enum import IntEnum, StrEnum

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class Language(StrEnum):
    """A language used for area names in the gazetteer."""

    EN = "en"
    UK = "uk"


class Level(IntEnum):
    """A level of the current administrative hierarchy."""

    COUNTRY = 0
    REGION = 1
    DISTRICT = 2
    COMMUNITY = 3
    SETTLEMENT = 4

    @property
    def code_column(self) -> str:
        """The gazetteer column that holds this level's code."""
        return f"adm{self.value}_pcode"

    def name_column(self, language: Language) -> str:
        """Return the gazetteer column that holds this level's name in ``language``."""
        return f"adm{self.value}_{Language(language)}"


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


# One row per monument listing.
CATALOG = StructType(
    _string_fields("id", "name", "municipality", "image", "adm2", "lat", "lon")
)

# One row per change to a listing. A delete populates only the id of the listing.
CATALOG_EDITS = StructType(
    [
        StructField("edit_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("removed", BooleanType()),
        *CATALOG.fields,
    ]
)

# One row per administrative unit, with its current code (katotth) and its legacy code (koatuu).
CROSSWALK = StructType(_string_fields("katotth", "koatuu", "category", "name"))

# One row per settlement, with the code and both names of every level, and the coordinates of its centre.
GAZETTEER = StructType(
    _string_fields(
        *(
            column
            for level in reversed(Level)
            for column in (level.code_column, *map(level.name_column, Language))
        ),
        "lat",
        "lon",
    )
)

# The columns of an upload export file. They are matched by position, so the order is part of the format.
UPLOAD_FILE = StructType(
    _string_fields(
        "title",
        "author",
        "upload_date",
        "monument_id",
        "page_id",
        "width",
        "height",
        "size_bytes",
        "mime",
        "camera",
        "exif_date",
        "categories",
        "special_nominations",
        "url",
        "page_url",
    )
)

# Stored uploads: the file columns plus the number of the row's source export.
UPLOADS = StructType([*UPLOAD_FILE.fields, StructField("export_no", IntegerType())])

# Unparsed upload export files, one row per line. Line 1 is the header.
UPLOAD_LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)
