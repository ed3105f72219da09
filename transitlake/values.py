"""Domain values of the transit feeds: labels, markers and column aliases.

These are data values that must match what the feeds carry, so they are kept
verbatim (French labels included) in one place.
"""

# Network modes: rail ("fer") and bus/tram ("surface").
RAIL = "FER"
SURFACE = "SURFACE"

# Raw feed names: count or hourly-profile feed, for each network mode.
NB_FER = "NB_FER"
NB_SURFACE = "NB_SURFACE"
PROFIL_FER = "PROFIL_FER"
PROFIL_SURFACE = "PROFIL_SURFACE"
FEEDS = (NB_FER, NB_SURFACE, PROFIL_FER, PROFIL_SURFACE)

# Table of the landing folder holding each feed's rows.
FEED_TABLES = {
    NB_FER: "rail_day_counts",
    NB_SURFACE: "surface_day_counts",
    PROFIL_FER: "rail_hour_profiles",
    PROFIL_SURFACE: "surface_hour_profiles",
}

# The seven known fare categories, as the cleaned feeds spell them.
FARE_CATEGORIES = (
    "NAVIGO", "IMAGINE R", "AMETHYSTE", "TST", "FGT", "AUTRE TITRE", "NON DEFINI",
)

# The fare dimension: each known category with its published description.
FARE_DESCRIPTIONS = (
    ("IMAGINE R", "Abonnement annuel des élèves et étudiants"),
    ("NAVIGO", "Abonnement tout public, à la semaine, au mois ou à l'année"),
    ("AMETHYSTE", "Abonnement d'aide aux seniors et aux personnes handicapées"),
    ("TST", "Tarif réduit pour les faibles revenus"),
    ("FGT", "Transport gratuit pour les bénéficiaires de minima sociaux"),
    ("AUTRE TITRE", "Tout autre titre connu"),
    ("NON DEFINI", "Catégorie absente ou illisible dans les données"),
)

# Cleaned fare labels that mean another category.
FARE_SYNONYMS = {"AUTRES TITRES": "AUTRE TITRE"}

# Marker of a withheld count (true value below five), once spaces are removed
# and the text is lower-cased.
SUPPRESSED_MARKER = "moinsde5"
SUPPRESSED_MAX = 4

# Characters removed from counts before they are read: space, no-break space
# and narrow no-break space.
NUMBER_SPACES = " \u00a0\u202f"

# Key origins: which alias gave the rail stop key.
ORIGIN_STOP = "ARRET"
ORIGIN_INTERCHANGE = "ZDC_A_CONFIRMER"
ORIGIN_UNKNOWN = "INCONNU_2025"

# Stop-key aliases of the rail feeds, in coalesce order, with the origin each
# one implies and whether the value arrives as a stringified number.
RAIL_COUNT_KEY_ALIASES = (
    ("id_refa_lda", ORIGIN_STOP, False),
    ("id_zdc", ORIGIN_INTERCHANGE, False),
    ("ida", ORIGIN_UNKNOWN, True),
)
RAIL_PROFILE_KEY_ALIASES = (
    ("id_refa_lda", ORIGIN_STOP, False),
    ("lda", ORIGIN_STOP, False),
    ("id_zdc", ORIGIN_INTERCHANGE, False),
    ("ida", ORIGIN_UNKNOWN, True),
)
SURFACE_COUNT_GROUP_ALIASES = ("id_groupoflines",)
SURFACE_PROFILE_GROUP_ALIASES = ("id_groupofligne",)
SHARE_ALIASES = ("pourc_validations", "pourcentage_validations")

# Null-key audit status values.
STATUS_OK = "OK"
STATUS_INVESTIGATE = "A INVESTIGUER"

# Line status preferred when several snapshots disagree.
ACTIVE_STATUS = "ACTIVE"

# Granularity tags of the stop-or-interchange dimension.
GRANULARITY_STOP = ORIGIN_STOP
GRANULARITY_INTERCHANGE = ORIGIN_INTERCHANGE

# Default calendar bounds and the default year of file names without one.
CALENDAR_START = "2015-01-01"
DEFAULT_FILE_YEAR = 2025

# Working-day hourly profile day type and its 24 hour bands.
WORKING_DAY = "JOHV"
HOUR_BANDS = tuple(f"{h}H-{h + 1}H" for h in range(24))

# Every column any raw feed has carried, in the order raw tables list them.
RAW_FEED_COLUMNS = (
    "jour", "code_stif_trns", "code_stif_res", "code_stif_arret", "libelle_arret", "code_stif_ligne",
    "libelle_ligne", "id_refa_lda", "lda", "id_zdc", "ida", "id_groupoflines", "id_groupofligne",
    "categorie_titre", "nb_vald", "cat_jour", "trnc_horr_60", "pourc_validations", "pourcentage_validations",
    "code_tlb_trns", "code_tlb_res", "code_tlb_lign",
)

# Kinds of period in the holiday calendar, and the school zone of the Paris region.
SCHOOL_HOLIDAY, PUBLIC_HOLIDAY, BRIDGE_DAY = "VACANCES", "FERIE", "PONT"
SCHOOL_ZONE = "C"
