"""Column expressions for monument IDs and the two territorial code systems.

* A monument ID has the format ``RR-DDD-NNNN``: old region, old district, serial number.
* An old code (KOATUU) has ten digits: the first two are the region, the first five the district.
* A current code (KATOTTH) is the country code followed by 17 digits. Every ancestor area's code
  is a prefix of the unit's code, so the hierarchy can be resolved without a recursive join.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

from heritally.schemas import Level

COUNTRY_CODE = "UA"

# Regions that consist of a single city. Their IDs encode a borough instead of a district.
CITY_REGIONS = ("80", "85")

# Crosswalk categories for settlements: city region, city, town, village, hamlet.
SETTLEMENT_CATEGORIES = ("K", "M", "T", "C", "X")

# Length of the KATOTTH code prefix that identifies the area at each level.
CODE_LENGTH = {
    Level.COUNTRY: 2,
    Level.REGION: 4,
    Level.DISTRICT: 6,
    Level.COMMUNITY: 9,
    Level.SETTLEMENT: 12,
}

_MONUMENT_ID_PATTERN = "[0-9]{2}-[0-9]{3}-[0-9]{4,}"


def region_code(region_digits: Column | str) -> Column:
    """Build a region's KATOTTH code. The administrative reform did not change region numbers."""
    return concat(lit(COUNTRY_CODE), region_digits)


def old_region(id_or_old_code: Column | str) -> Column:
    """Extract the two-character region prefix from a monument ID or KOATUU code."""
    return substring(id_or_old_code, 1, 2)


def old_district(old_code: Column | str) -> Column:
    """Extract the five-character district or city prefix from a KOATUU code."""
    return substring(old_code, 1, 5)


def old_code_of_id(monument_id: Column | str) -> Column:
    """Derive the district's KOATUU code from fixed positions in a monument ID, without validation."""
    region = old_region(monument_id)
    district = when(region.isin(*CITY_REGIONS), "000").otherwise(
        substring(monument_id, 4, 3)
    )
    return concat(region, district, lit("00000"))


def area_code(current_code: Column | str, level: Level) -> Column:
    """Truncate ``current_code`` to the code of its enclosing area at ``level``."""
    return substring(current_code, 1, CODE_LENGTH[level])


def leading_digits(monument_id: Column | str) -> Column:
    """Extract all leading ASCII digits of an ID, or an empty string if there are none."""
    return regexp_extract(monument_id, "^[0-9]*", 0)


def is_well_formed_id(monument_id: Column) -> Column:
    """Check whether the entire string matches ``RR-DDD-NNNN``, with four or more serial digits."""
    return monument_id.rlike(rf"\A{_MONUMENT_ID_PATTERN}\z")


def contains_malformed_id(id_list: Column) -> Column:
    """Check whether any non-empty item of a ``;``-separated list is a malformed ID."""
    return id_list.isNotNull() & ~id_list.rlike(
        rf"\A(?:;|{_MONUMENT_ID_PATTERN}(?![^;]))*+\z"
    )


def normalize_id(monument_id: Column | str) -> Column:
    """Fix two common ID typos by removing whitespace and replacing en dashes with hyphens."""
    return translate(
        regexp_replace(monument_id, r"[\x00-\x20]", ""), "\N{EN DASH}", "-"
    )


def is_settlement(category: Column) -> Column:
    """Check whether a crosswalk category denotes a settlement rather than a larger area or a borough."""
    return category.isin(*SETTLEMENT_CATEGORIES)
