"""Column expressions for amounts, fraud types, the rule score and risk tiers."""

from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.literals import map_to_group, map_values
from swipewatch.functions.numeric import bin_label, clip, flag, round_half_even


def to_cad(usd: Column, rate: float = rules.USD_TO_CAD) -> Column:
    """Convert US dollars to Canadian dollars, rounded to the cent."""
    return round_half_even(usd * rate, 2)


def amount_zscore(amount: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score to 4 decimal places, clipped to +/- `rules.ZSCORE_LIMIT`, or 0 if undefined."""
    zscore = F.coalesce(
        round_half_even(F.try_divide(amount - mean, stddev), 4), F.lit(0.0)
    )
    return clip(zscore, -rules.ZSCORE_LIMIT, rules.ZSCORE_LIMIT)


def is_mapped_category(category: Column) -> Column:
    """Return whether the category is mapped to a fraud type."""
    return category.isin(*chain.from_iterable(rules.CATEGORIES_BY_FRAUD_TYPE.values()))


def fraud_type(is_fraud: Column, category: Column) -> Column:
    """Return the fraud type for the category, or ``none`` for a legitimate transaction."""
    mapped_type = map_to_group(
        category, rules.CATEGORIES_BY_FRAUD_TYPE, rules.OTHER_FRAUD
    )
    return F.when(is_fraud == 1, mapped_type).otherwise(rules.NO_FRAUD)


def alert_key(is_fraud: Column, fraud_type_name: Column) -> Column:
    """Return the alert dimension key for a fraud type, or null for legitimate transactions and unknown types."""
    keys = {alert.fraud_type: alert.alert_key for alert in rules.ALERT_TYPES}
    return F.when(is_fraud == 1, map_values(fraud_type_name, keys))


def transaction_type(category: Column) -> Column:
    """Return the purchase channel: ``online``, ``atm`` or ``in-store``."""
    return map_to_group(
        category,
        {"online": rules.ONLINE_CATEGORIES, "atm": rules.ATM_CATEGORIES},
        "in-store",
    )


def score_components(distance_cap: float | None) -> dict[str, Column]:
    """Return the points that each of the five signals contributes to a transaction's rule score.

    Distances at or above `distance_cap` get maximum points. If the cap is None or zero, distance scores 0.
    Otherwise a null distance yields null, because the score would not be comparable with others.
    """
    scaled_distance = (
        clip(F.col("dist_km"), 0.0, distance_cap) / distance_cap
        if distance_cap
        else F.lit(0.0)
    )
    scaled_amount = (
        clip(F.col("amount_zscore"), 0.0, rules.ZSCORE_LIMIT) / rules.ZSCORE_LIMIT
    )
    return {
        "amount": scaled_amount * rules.AMOUNT_POINTS,
        "time": map_values(F.col("time_of_day"), rules.TIME_POINTS, 0.0),
        "distance": scaled_distance * rules.DISTANCE_POINTS,
        "city": map_values(
            F.col("city_tier"), rules.CITY_POINTS, rules.DEFAULT_CITY_POINTS
        ),
        "weekend": F.coalesce("is_weekend", F.lit(0)) * rules.WEEKEND_POINTS,
    }


def fraud_score(distance_cap: float | None) -> Column:
    """Sum `score_components` and round to 2 decimal places. The maximum score is 100."""
    return round_half_even(reduce(add, score_components(distance_cap).values()), 2)


def rule_tier(score: Column) -> Column:
    """Map a rule score to LOW, MEDIUM or HIGH, or UNKNOWN if it is null or out of range."""
    return bin_label(score, rules.RULE_TIER_BINS, rules.UNKNOWN_TIER)


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def model_decision(
    fraud_prob: Column, threshold: float = rules.DECISION_THRESHOLD
) -> dict[str, Column]:
    """Return the fraud flag and risk tier. Pass an unrounded probability, as rounding could change either."""
    return {
        "ml_fraud_flag": flag(fraud_prob >= threshold),
        "ml_risk_tier": bin_label(fraud_prob, rules.MODEL_TIER_BINS),
    }
