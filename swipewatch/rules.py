"""Business rules: the rates, lookups, weights and dates that the jobs use by default."""

from dataclasses import dataclass
from datetime import date
from math import inf
from typing import NamedTuple

SEED = 42
USD_TO_CAD = 1.37
KM_PER_DEGREE = 111.0

# Placeholder for missing values in bin labels and encoded string features.
MISSING_TEXT = "nan"


class Bins(NamedTuple):
    """Labelled intervals that exclude their lower edge and include their upper one."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    include_lowest: bool = False


@dataclass(frozen=True)
class Calendar:
    """The reporting period (start and end inclusive) and its fixed (month, day) holidays."""

    start: date = date(2019, 1, 1)
    end: date = date(2020, 6, 21)
    holidays: tuple[tuple[int, int], ...] = (
        (1, 1),
        (7, 1),
        (11, 11),
        (12, 25),
        (12, 26),
    )


CALENDAR = Calendar()

# US states mapped to each province. Unlisted states map to DEFAULT_PROVINCE.
STATES_BY_PROVINCE = {
    "BC": ("AK", "CA", "HI", "NV", "OR", "WA"),
    "AB": ("AL", "AZ", "CO", "ID", "MT", "NM", "OK", "TX", "UT", "WY"),
    "MB": ("AR", "IA", "MN", "WI"),
    "SK": ("KS", "NE", "ND", "SD"),
    "QC": ("LA", "MS"),
    "NB": ("DE", "ME", "VT"),
    "NS": ("NH", "RI", "SC"),
}
DEFAULT_PROVINCE = "ON"

# Latitude and longitude of each province's centre, and the spread of masked coordinates around it.
PROVINCE_CENTRES = {
    "BC": (55.001251, -125.002441),
    "AB": (55.001251, -115.002136),
    "MB": (55.001251, -97.001038),
    "SK": (55.532126, -106.141224),
    "ON": (50.000678, -86.000977),
    "QC": (52.476089, -71.825867),
    "NB": (46.500283, -66.750183),
    "NS": (45.196040, -63.165379),
}
DEFAULT_CENTRE = (50.0, -95.0)
CUSTOMER_SPREAD_DEGREES = 2.0
MERCHANT_SPREAD_DEGREES = 3.0

# Minimum population of each city tier, in descending order.
CITY_TIER_MIN_POPULATION = {
    "Metro": 1_000_000,
    "Large City": 100_000,
    "Mid City": 30_000,
}
DEFAULT_CITY_TIER = "Small Town"

GENERIC_MERCHANT = "Generic Canadian Merchant"
ACCOUNT_TYPE = "credit"

# Time bins span six hours, with the last hour as the upper edge. Amounts are in Canadian dollars.
TIME_OF_DAY_BINS = Bins(
    (0, 5, 11, 17, 23), ("Late Night", "Morning", "Afternoon", "Evening"), True
)
AMOUNT_BINS = Bins(
    (0, 20, 50, 100, 200, 500, inf),
    ("$0-20", "$20-50", "$50-100", "$100-200", "$200-500", "$500+"),
)
OUTLIER_IQR_FACTOR = 1.5

# Ages are computed as of a fixed date so that age groups are stable across reruns.
AGE_AS_OF = date(2020, 12, 31)
AGE_BINS = Bins((0, 25, 35, 50, 65, 120), ("18-25", "26-35", "36-50", "51-65", "65+"))
MIN_PLAUSIBLE_AGE = 18
MAX_PLAUSIBLE_AGE = 100

# Merchant categories by channel and by associated fraud type.
ONLINE_CATEGORIES = ("shopping_net", "misc_net", "grocery_net")
ATM_CATEGORIES = ("grocery_pos", "gas_transport", "misc_pos")
CATEGORIES_BY_FRAUD_TYPE = {
    "card_not_present": ONLINE_CATEGORIES,
    "atm_skimming": ATM_CATEGORIES,
    "identity_theft": ("shopping_pos", "food_dining", "entertainment", "kids_pets"),
    "account_takeover": ("home", "travel", "health_fitness", "personal_care"),
}
OTHER_FRAUD = "other_fraud"
NO_FRAUD = "none"


class AlertType(NamedTuple):
    """One row of the alert dimension."""

    alert_key: int
    fraud_type: str
    fraud_label: str
    severity: str
    description: str


# The key, label and severity of each fraud type.
ALERT_TYPES = (
    AlertType(
        1, "card_not_present", "Card Not Present", "HIGH", "Card details used remotely."
    ),
    AlertType(
        2,
        "atm_skimming",
        "ATM Skimming",
        "CRITICAL",
        "A copied card used at a terminal or pump.",
    ),
    AlertType(
        3,
        "identity_theft",
        "Identity Theft",
        "HIGH",
        "Someone shops while posing as the holder.",
    ),
    AlertType(
        4,
        "account_takeover",
        "Account Takeover",
        "CRITICAL",
        "Someone else controls the account.",
    ),
    AlertType(
        5,
        OTHER_FRAUD,
        "Other Fraud",
        "MEDIUM",
        "Fraud in a category that no rule covers.",
    ),
)

# Weights and limits for the 0-100 rule-based score.
ZSCORE_LIMIT = 3.0
AMOUNT_POINTS = 35.0
TIME_POINTS = {"Late Night": 25.0, "Evening": 12.5, "Morning": 5.0, "Afternoon": 2.5}
DISTANCE_POINTS = 20.0
DISTANCE_QUANTILE = 0.99
CITY_POINTS = {"Metro": 10.0, "Large City": 7.0, "Mid City": 4.0}
DEFAULT_CITY_POINTS = 2.0
WEEKEND_POINTS = 10.0
MIN_SCORE_CORRELATION = 0.1

# Risk tiers for the rule-based score and for model probabilities.
RISK_TIERS = ("LOW", "MEDIUM", "HIGH")
UNKNOWN_TIER = "UNKNOWN"
RULE_TIER_BINS = Bins((0, 33, 66, 100), RISK_TIERS, True)
MODEL_TIER_BINS = Bins((0, 0.3, 0.6, 1), RISK_TIERS, True)

# Minimum probability that raises an alert, and the cost of reviewing a false positive.
DECISION_THRESHOLD = 0.5
FALSE_ALERT_COST_CAD = 25.0

# Published model versions, simplest first. The first is the baseline, and list order breaks ties.
MODEL_VERSIONS = ("logistic_v1", "forest_v1", "boosted_v1")
DEPLOYED_VERSION = "boosted_v1"
