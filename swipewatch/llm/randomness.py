"""Statistical tests for whether a token is a uniform random sample from its encoding's alphabet.

Keys and tokens pass these tests; words, identifiers and paths fail them. All tests are Column expressions.
"""

from collections.abc import Callable
from math import sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from swipewatch.functions.literals import array_literal, first_match, map_values
from swipewatch.llm.expressions import let, array_sum

# The alphabet of each encoding, ordered by symbol value and split into character classes.
ALPHABETS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
}

# Scale and polynomial coefficients of the erfc approximation in Abramowitz and Stegun, formula 7.1.26.
_ERFC_SCALE = 0.3275911
_ERFC_POLYNOMIAL = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def detect_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet in `ALPHABETS` matching a token of letters, digits and ``+/-_``.

    A single-case alphabet is inferred only if letters and digits alternate more than once. Words, numbers and
    numbered names are therefore tested against a larger alphabet, where their low coverage looks non-random.
    """
    is_mixed = token.rlike("[0-9][A-Za-z]") & token.rlike("[A-Za-z][0-9]")
    matches = {
        name: token.rlike(rf"\A[{''.join(classes)}]+\z")
        for name, classes in ALPHABETS.items()
    }
    cases = [
        (is_match & is_mixed if len(ALPHABETS[name]) == 2 else is_match, name)
        for name, is_match in matches.items()
    ]
    return first_match(cases, "base64")


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with the token's ``encoding``, each test's p-value and the combined ``p_value``.

    ``symbols`` and ``classes`` are chi-squared goodness-of-fit tests on symbol and character class frequencies.
    ``runs`` tests how often the token switches between the halves of the alphabet, and ``serial`` tests the
    correlation of adjacent values. The tests are not independent, so they are combined with a Bonferroni
    correction. The token must have at least two characters.
    """
    normalized = F.translate(token, "-_", "+/")

    def run_tests(encoding: Column) -> Column:
        classes = map_values(
            encoding,
            {name: array_literal(parts, "string") for name, parts in ALPHABETS.items()},
        )
        return let(
            let(classes, lambda parts: _compute_p_values(normalized, parts)),
            lambda results: combine(encoding, results),
        )

    def combine(encoding: Column, results: Column) -> Column:
        p_values = [
            results[test].alias(test)
            for test in ("symbols", "classes", "runs", "serial")
        ]
        p_value = F.least(len(p_values) * F.least(*p_values), F.lit(1.0))
        return F.struct(encoding.alias("encoding"), *p_values, p_value.alias("p_value"))

    return let(detect_encoding(token), run_tests)


def _compute_p_values(token: Column, classes: Column) -> Column:
    def compute_for_alphabet(alphabet: Column) -> Column:
        values = F.transform(
            F.split(token, ""), lambda symbol: F.instr(alphabet, symbol) - 1
        )
        return let(
            F.length(alphabet),
            lambda size: let(
                values, lambda bound_values: compute_for_values(bound_values, size)
            ),
        )

    def compute_for_values(values: Column, alphabet_size: Column) -> Column:
        return F.struct(
            _symbol_uniformity_p_value(values, alphabet_size).alias("symbols"),
            _class_uniformity_p_value(token, classes, alphabet_size).alias("classes"),
            _runs_p_value(values, alphabet_size).alias("runs"),
            _serial_correlation_p_value(values, alphabet_size).alias("serial"),
        )

    return let(F.array_join(classes, ""), compute_for_alphabet)


def _symbol_uniformity_p_value(values: Column, alphabet_size: Column) -> Column:
    n = F.size(values)
    squared_counts = F.transform(
        F.array_distinct(values),
        lambda value: F.pow(n - F.size(F.array_remove(values, value)), 2),
    )
    return _chi_squared_tail(
        array_sum(squared_counts) * alphabet_size / n - n, alphabet_size - 1
    )


def _class_uniformity_p_value(
    token: Column, classes: Column, alphabet_size: Column
) -> Column:
    n = F.length(token)

    def chi_squared_term(class_chars: Column) -> Column:
        observed = n - F.length(
            F.call_function("translate", token, class_chars, F.lit(""))
        )
        expected = F.length(class_chars) / alphabet_size * n
        return F.pow(observed - expected, 2) / expected

    return _chi_squared_tail(
        array_sum(F.transform(classes, chi_squared_term)), F.size(classes) - 1
    )


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = F.size(values) - 1
    return array_sum(
        F.zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), pair_fn)
    )


def _runs_p_value(values: Column, alphabet_size: Column) -> Column:
    # Under the null hypothesis, each adjacent pair starts a new run with probability 0.5.
    in_lower_half = F.transform(values, lambda value: 2 * value < alphabet_size)
    excess_transitions = _sum_adjacent_pairs(
        in_lower_half, lambda left, right: F.when(left == right, -1).otherwise(1)
    )
    return 2 * _normal_tail(F.abs(excess_transitions) / F.sqrt(F.size(values) - 1))


def _serial_correlation_p_value(values: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    product_sum = _sum_adjacent_pairs(
        values, lambda left, right: (left - mean) * (right - mean)
    )
    return 2 * _normal_tail(F.abs(product_sum) / variance / F.sqrt(F.size(values) - 1))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    def survival_function(z: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE / sqrt(2) * F.abs(z))
        polynomial = F.lit(0.0)
        for coefficient in reversed(_ERFC_POLYNOMIAL):
            polynomial = (polynomial + coefficient) * t
        return let(
            polynomial * F.exp(-z * z / 2) / 2,
            lambda tail: F.when(z >= 0, tail).otherwise(1 - tail),
        )

    return let(z_score, survival_function)
