"""Location text: folding, splitting into country candidates and country tagging."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# European countries a location part may name (compared in lower case).
EUROPEAN_COUNTRIES = [
    "Albania", "Andorra", "Armenia", "Austria", "Azerbaijan", "Belarus", "Belgium",
    "Bosnia and Herzegovina", "Bosnia & Herzegovina", "Bulgaria", "Croatia", "Cyprus",
    "Czech Republic", "Czechia", "Denmark", "England", "Estonia", "Finland", "France",
    "Georgia", "Germany", "Greece", "Hungary", "Iceland", "Ireland", "Italy", "Kosovo",
    "Latvia", "Liechtenstein", "Lithuania", "Luxembourg", "Malta", "Moldova", "Monaco",
    "Montenegro", "Netherlands", "North Macedonia", "Northern Ireland", "Norway", "Poland",
    "Portugal", "Romania", "Russia", "San Marino", "Scotland", "Serbia", "Slovakia",
    "Slovenia", "Spain", "Sweden", "Switzerland", "Turkey", "Turkiye", "Ukraine",
    "United Kingdom", "Vatican City", "Wales",
]
# Short forms read as the United Kingdom.
UK_ALIASES = ["uk", "u.k.", "gb", "great britain"]

# Country names recognized inside free text, spelled as they are reported.
KNOWN_COUNTRIES = [
    "Argentina", "Armenia", "Australia", "Austria", "Bangladesh", "Belgium", "Brazil",
    "Bulgaria", "Canada", "Chile", "Colombia", "Croatia", "Czech Republic", "Czechia",
    "Denmark", "Egypt", "Estonia", "Finland", "France", "Georgia", "Germany", "Greece",
    "Hungary", "India", "Indonesia", "Ireland", "Israel", "Italy", "Kenya", "Latvia",
    "Lithuania", "Mexico", "Moldova", "Netherlands", "Nigeria", "Norway", "Pakistan",
    "Philippines", "Poland", "Portugal", "Romania", "Serbia", "Singapore", "Slovakia",
    "Slovenia", "South Africa", "Spain", "Sri Lanka", "Sweden", "Switzerland", "Turkey",
    "Turkiye", "UAE", "Ukraine", "United Arab Emirates", "United Kingdom", "United States",
    "USA", "Vietnam",
]


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    """Arrow-batched compatibility decomposition, of which the ASCII characters stay."""
    return texts.map(lambda t: t and unicodedata.normalize("NFKD", t).encode("ascii", "ignore").decode())


def fold_ascii(text: Column) -> Column:
    """Unicode compatibility decomposition reduced to ASCII: accents fall away and other
    characters are dropped. Plain ASCII, which is most text, isn't sent to Python."""
    other = text.rlike(r"[^\x00-\x7F]")
    return F.when(other, _decomposed(F.when(other, text))).otherwise(text)


def normalize_location(text: Column) -> Column:
    """Folded to ASCII, white space collapsed, trimmed, lowercased, dots stripped from
    both ends."""
    t = fold_ascii(F.coalesce(text, F.lit("")))
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.lower(F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.regexp_replace(t, r"^\.+|\.+$", "")


def location_parts(text: Column) -> Column:
    """Country candidates of a location: split on ',', ';', '/', '|' or the word
    'and'; a trailing '+N' removed; UK short forms mapped. Empty parts are kept."""
    parts = F.split(normalize_location(text), r",|;|/|\||\band\b", -1)
    parts = F.transform(parts, lambda p: F.trim(F.regexp_replace(p, r"\s*\+\d+$", "")))
    return F.transform(parts, lambda p: F.when(p.isin(*UK_ALIASES), F.lit("united kingdom")).otherwise(p))


def is_blank(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(?U)^\s+|\s+$", "") == ""


def is_european(text: Column) -> Column:
    """True when any part of the location names a European country."""
    names = F.array(*[F.lit(n.lower()) for n in EUROPEAN_COUNTRIES])
    return ~is_blank(text) & F.coalesce(F.arrays_overlap(location_parts(text), names), F.lit(False))


def country_pattern() -> str:
    """Lower-case pattern of all known countries, longer names first."""
    names = sorted(KNOWN_COUNTRIES, key=lambda n: (-len(n), n))
    alternatives = "|".join(n.lower() for n in names)
    return rf"(?<![A-Za-z])({alternatives})(?![A-Za-z])"


_TAG_PATTERN = "(?iu)" + country_pattern()


def country_tag(text: Column) -> Column:
    """The longest known country named in a text (ties to the alphabetically first),
    spelled as listed; ``''`` when none is named."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TAG_PATTERN), 1)
    found = F.transform(found, lambda x: F.lower(x))
    best = F.array_sort(
        F.array_distinct(found),
        lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).otherwise(
            F.when(a < b, F.lit(-1)).when(a > b, F.lit(1)).otherwise(F.lit(0))
        ),
    )
    spelling = F.create_map(*[x for n in KNOWN_COUNTRIES for x in (F.lit(n.lower()), F.lit(n))])
    first = F.try_element_at(best, F.lit(1))
    return F.coalesce(F.try_element_at(spelling, first), F.lit(""))
