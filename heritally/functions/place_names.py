"""Normalization of free-form wikitext place values into plain settlement names."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
)

from heritally.functions.text import strip_blanks

Replacements = Sequence[tuple[str, str]]

# The catalog's cleaning rules: literal, case-sensitive replacements of abbreviations, settlement
# types, wiki markup and punctuation. They determine which rows are linked. Order matters because
# one removal can create a match for a later rule. The rules also match inside words.
CLEANING_REPLACEMENTS: Replacements = (
    ("р-н", "район"),
    ("сільська рада", ""),
    ("селищна рада", ""),
    ("[[", ""),
    ("]]", ""),
    ("&nbsp;", " "),
    ("\u00a0", " "),
    ("м.", ""),
    ("місто", ""),
    ("с.", ""),
    ("С.", ""),
    (".", ""),
    ("село", ""),
    ("сел.", ""),
    ("смт", ""),
    ("Смт", ""),
    ("с-ще", ""),
    ("с-щ", ""),
    ("'''", ""),
    ("''", ""),
    (",", ""),
    ("’", "'"),
    ("”", "'"),
)

# Text after these delimiters is a note or a link label, not part of the name.
TRUNCATION_DELIMITERS = ("(", "|")


def cleaning_steps(
    replacements: Replacements = CLEANING_REPLACEMENTS,
) -> list[Callable[[Column], Column]]:
    """Return the cleaning steps in order: apply replacements, truncate at delimiters, then trim."""
    return [
        *(
            partial(replace, search=lit(old), replace=lit(new))
            for old, new in replacements
        ),
        *(
            partial(substring_index, delim=delimiter, count=1)
            for delimiter in TRUNCATION_DELIMITERS
        ),
        strip_blanks,
    ]


def clean_place_name(
    place: Column, replacements: Replacements = CLEANING_REPLACEMENTS
) -> Column:
    """Apply all cleaning steps to a place name. Nulls are preserved, and the result may be empty."""
    return reduce(lambda text, step: step(text), cleaning_steps(replacements), place)


def type_word(place: Column | str) -> Column:
    """Extract the settlement type prefix, such as ``с.`` or ``смт``, or an empty string if absent."""
    return regexp_extract(place, r"\A\s*(\p{L}[\p{Ll}.-]{0,5})(?=[\h.&]\S)", 1)


def loose_spelling(place: Column | str) -> Column:
    """Normalize a cleaned name so that visually similar spellings match.

    Ignores case, apostrophes, composed and decomposed diacritics, Latin homoglyphs of Cyrillic
    letters, and differences in word separators.
    """
    folded = translate(lower(place), "aceiopxyйї", "асеіорхуиі")
    without_marks = regexp_replace(folded, r"[\p{M}'`ʼ]", "")
    return trim(regexp_replace(without_marks, r"[^\p{L}\p{N}]+", " "))
