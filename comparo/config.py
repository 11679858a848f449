"""Defaults: cleaning profiles, size bands, verdict thresholds, validation
bounds and keyword lexicons.

Every value here is a parameter of some operator; the defaults reproduce the
rules the analysis was designed around.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CleaningProfile:
    """How registry lots collapse into sales, and which unit prices are kept."""

    name: str
    min_eur_m2: float
    max_eur_m2: float
    resale_nature: str = "Vente"
    apartment_type: str = "Appartement"


#: Market analysis trims unit prices to 5,000-30,000 EUR/m2 (both inclusive).
ANALYSIS = CleaningProfile("analysis", 5_000.0, 30_000.0)
#: Listing scoring and price distributions keep 5,000-40,000 EUR/m2.
SCORING = CleaningProfile("scoring", 5_000.0, 40_000.0)

#: The eleven columns a registry file must carry (any order, exact case).
REGISTRY_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "adresse_nom_voie",
    "adresse_numero",
    "code_postal",
    "code_commune",
)

#: A registry file must be larger than this many bytes to be usable.
MIN_REGISTRY_FILE_BYTES = 200

#: Surface buckets: label, inclusive lower bound, exclusive upper bound (None = open).
SURFACE_BUCKETS = (
    ("<50", 0.0, 50.0),
    ("50-80", 50.0, 80.0),
    ("80-120", 80.0, 120.0),
    ("120-200", 120.0, 200.0),
    ("200+", 200.0, None),
)

#: Comparables bands used to score listings.
SMALL_BAND = "<80 m²"
WIDE_BAND = "80-250 m²"
BAND_SPLIT_M2 = 80.0
WIDE_BAND_MAX_M2 = 250.0

#: The subject's surface band [120, 200) and the wide comparables band [80, 250].
SUBJECT_BAND = (120.0, 200.0)
WIDE_COMPS_BAND = (80.0, 250.0)

#: Subject unit price used for the share of sales above it.
SUBJECT_EUR_M2 = 10_750.0


@dataclass(frozen=True)
class VerdictRules:
    """Verdict thresholds relative to the band's quartiles."""

    under_factor: float = 0.92
    over_factor: float = 1.08


@dataclass(frozen=True)
class ValidationRules:
    """Rules an incoming candidate listing must pass."""

    required: tuple[str, ...] = ("id", "price_eur", "surface_m2", "arr", "arr_name")
    arr_pattern: str = r"^751[0-9]{2}\z"
    min_price: float = 50_000.0
    max_price: float = 50_000_000.0
    min_surface: float = 10.0
    max_surface: float = 1_000.0


#: Configured district codes look like this.
DISTRICT_CODE_PATTERN = r"^751[0-9]{2}\z"

#: Years the registry download folder is expected to cover.
REGISTRY_YEARS = tuple(range(2019, 2027))

#: The street-cluster label of a sale that matches no keyword.
DEFAULT_CLUSTER = "Other"

#: The district the street-cluster analysis looks at by default.
HOT_DISTRICT = "75115"


@dataclass(frozen=True)
class TagLexicon:
    """Renovation-tag keywords, matched as lower-case substrings of the
    listing's condition, signals, features and notes joined by spaces."""

    # Period features preserved.
    period: tuple[str, ...] = (
        "moulure", "molding", "boiserie", "cheminée", "fireplace",
        "point de hongrie", "versailles parquet", "versailles/herringbone",
        "herringbone parquet", "haussmannien", "haussmannian",
        "pierre de taille", "stuc", "hauteur sous plafond", "high ceiling",
        "ceiling molding", "ceiling rosette", "rosette",
        "casement window", "espagnolette",
    )
    # Move-in ready condition.
    renovated: tuple[str, ...] = (
        "rénové", "renove", "renovated", "refait à neuf", "refait a neuf",
        "parfait état", "perfect condition", "très bon état", "tres bon etat",
        "entièrement rénové", "entierement renove",
        "clé en main", "cle en main", "turnkey", "move-in ready", "move in ready",
        "récemment rénové", "recemment renove", "fraîchement rénové",
        "showcase", "designer-staged", "designer staged", "high-end",
        "haut de gamme", "premium", "boffi", "fresh white paint",
        "renovated common areas",
    )
    # Renovation required.
    needs_work: tuple[str, ...] = (
        "à rénover", "a renover", "à rafraîchir", "a rafraichir",
        "travaux à prévoir", "travaux a prevoir", "à moderniser", "a moderniser",
        "needs work", "needs refresh", "dated finishes", "1970s",
        "rénovation à prévoir", "renovation a prevoir", "fixer", "fixer-upper",
        "cosmetic refresh", "cosmetic work needed",
    )


@dataclass(frozen=True)
class ConditionWords:
    """Lower-case substrings of ``condition`` that mark a state."""

    dated: tuple[str, ...] = ("dated", "needs work", "average")
    good: tuple[str, ...] = ("perfect", "renovated", "showcase", "good,")
    unknown: tuple[str, ...] = ("unknown",)


#: Energy classes that count as a concern (exact, upper case).
POOR_ENERGY_CLASSES = ("D", "E", "F", "G")

#: Web-search site filters by source name (lower-case substring, first match wins).
SITE_FILTERS = (
    ("green acres", "site:green-acres.fr OR site:green-acres.com"),
    ("barnes", "site:barnes-paris.com"),
    ("daniel féau", "site:danielfeau.com"),
    ("daniel feau", "site:danielfeau.com"),
    ("sotheby", "site:parissothebysrealty.com OR site:sothebysrealty.com"),
    ("nouvelle vague", "site:nouvellevague-paris.fr OR site:ap.immo"),
    ("le figaro", "site:immobilier.lefigaro.fr OR site:properties.lefigaro.com"),
)

#: A link to one advert contains this, or matches the deep-link pattern below.
SPECIFIC_LINK_MARKER = "/annonce-"
SPECIFIC_LINK_PATTERN = r"^https://properties\.lefigaro\.com/announces/[^/]+/\d+/?$"


@dataclass(frozen=True)
class SearchWindow:
    """Narrow search window around a listing."""

    price_lo: float = 0.98
    price_hi: float = 1.02
    surface_lo: float = 0.95
    surface_hi: float = 1.05
    default_rooms: int = 4


#: Single-row rate kinds of the scenario table.
RATE_KINDS = (
    "notary_rate",
    "exit_fee_rate",
    "maintenance_rate",
    "wealth_tax_rate",
    "vacancy_rate",
    "management_rate",
    "rental_tax_rate",
    "opportunity_rate",
)

#: Multi-row scenario dimensions.

#: The rent ordinal used as the middle rent in the buy-versus-rent comparison.
MID_RENT_ORDINAL = 1

#: Histogram and density grid sizes.
HISTOGRAM_BINS = 35
HISTOGRAM_RANGE = (0.02, 0.99)
DENSITY_POINTS = 100


@dataclass(frozen=True)
class Defaults:
    verdict: VerdictRules = field(default_factory=VerdictRules)
    validation: ValidationRules = field(default_factory=ValidationRules)
    tags: TagLexicon = field(default_factory=TagLexicon)
    condition: ConditionWords = field(default_factory=ConditionWords)
    window: SearchWindow = field(default_factory=SearchWindow)


DEFAULTS = Defaults()
