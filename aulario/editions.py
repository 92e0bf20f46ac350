"""Configuration for each yearly edition of the data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from aulario.schemas import PRIVATE, PUBLIC

# Textbooks for the alternative activity offered instead of religious instruction.
LISTED_ISBNS = (
    "9788809971035",
    "9788809971042",
    "9788842632900",
    "9788842632917",
    "9788842633150",
    "9788842633167",
    "9788846830173",
    "9788846830180",
    "9788846844910",
    "9788846844927",
    "9788847239838",
    "9788847239845",
)


@dataclass(frozen=True)
class Edition:
    """Build configuration for one school year.

    Attributes:
        year: The school year, such as 202425.
        school_kinds: The school types whose registries are loaded.
        kept_subjects: The subject labels used for alternative-activity books.
            They are matched exactly, including leading and trailing spaces.
        isbn_corrections: A mapping from wrong ISBNs in the published lists to the correct ones.
        has_enrolment: Whether the edition has a table of enrolment counts.
    """

    year: int
    school_kinds: tuple[str, ...]
    kept_subjects: tuple[str, ...]
    isbn_corrections: Mapping[str, str] = field(default_factory=dict)
    has_enrolment: bool = False


EDITION_2024 = Edition(
    year=202425,
    school_kinds=(PUBLIC, PRIVATE),
    kept_subjects=(
        "ADOZIONE ALTERNATIVA ART. 156 D.L. 297/94 ",
        "IRC O ATTIVITA ALTERNATIVE",
    ),
    isbn_corrections={"9788867227990": "9788842632900"},
    has_enrolment=True,
)
EDITION_2025 = Edition(
    year=202526,
    school_kinds=(PUBLIC,),
    kept_subjects=(
        "ADOZIONE ALTERNATIVA ART. 156 D.L. 297/94",
        "RELIGIONE CATTOLICA/ATTIVITA' ALTERNATIVA",
    ),
)
EDITIONS = (EDITION_2024, EDITION_2025)
