"""Column expressions for provinces, city tiers and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions.literals import first_match, map_to_group, map_values
from swipewatch.functions.numeric import round_half_even


def state_to_province(state: Column) -> Column:
    """Map a US state code to its substitute province, using an exact match."""
    return map_to_group(state, rules.STATES_BY_PROVINCE, rules.DEFAULT_PROVINCE)


def province_centre(province: Column) -> tuple[Column, Column]:
    """Return the latitude and longitude of the province's centre."""
    latitudes = {code: lat for code, (lat, _) in rules.PROVINCE_CENTRES.items()}
    longitudes = {code: long for code, (_, long) in rules.PROVINCE_CENTRES.items()}
    default_lat, default_long = rules.DEFAULT_CENTRE
    return map_values(province, latitudes, default_lat), map_values(
        province, longitudes, default_long
    )


def city_tier(population: Column) -> Column:
    """Return the city tier for a population. Null maps to the smallest tier."""
    cases = [
        (population >= threshold, tier)
        for tier, threshold in rules.CITY_TIER_MIN_POPULATION.items()
    ]
    return first_match(cases, rules.DEFAULT_CITY_TIER)


def distance_km(
    lat: Column, long: Column, other_lat: Column, other_long: Column
) -> Column:
    """Return the equirectangular distance to 2 decimal places, scaling longitude at the first point's latitude."""
    north_km = (lat - other_lat) * rules.KM_PER_DEGREE
    east_km = (long - other_long) * rules.KM_PER_DEGREE * F.cos(F.radians(lat))
    return round_half_even(F.sqrt(north_km * north_km + east_km * east_km), 2)
