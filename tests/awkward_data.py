"""Edge-case variants of the sample tables that still satisfy their data contracts.

All injected values are synthetic.
"""

import random
from datetime import datetime
from decimal import Decimal

from swipewatch import schemas
from tests.helpers import read_rows, write_rows

# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2020, 3, 8, 2, 30)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "NULL",
    "Travel",
    "travel ",
    "é",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    'a,"b"\n\\',
]
FILES_PER_TABLE = 3


def _inject_values(rows, rng, fraction, **values_by_column):
    """In about `fraction` of the rows, set each given column to a random value from its list."""
    for row in rows:
        if rng.random() < fraction:
            row.update(
                {
                    column: rng.choice(values)
                    for column, values in values_by_column.items()
                }
            )


def _randomise_ids(rows, rng, column):
    """Assign sparse random IDs, including negative and very large ones, unrelated to event time."""
    ids = [
        start + offset
        for start in (-(2**40), 7, 2**62)
        for offset in rng.sample(range(10**6), len(rows))
    ]
    for row, value in zip(rows, rng.sample(ids, len(rows))):
        row[column] = value


def _lengthen_trans_nums(rows):
    """Give every 40th row a ``trans_num`` at or just over the maximum length."""
    for i, row in enumerate(rows[::40]):
        row["trans_num"] = str(i).rjust(50 + i % 2, "x")


def _mutate_raw(rows, rng):
    _randomise_ids(rows, rng, "src_row")
    _inject_values(rows, rng, 1 / 3, trans_num=["re-sent"])
    _inject_values(rows, rng, 1 / 3, cc_num=["000000000000001"])
    _inject_values(rows, rng, 0.1, trans_date_trans_time=[DST_GAP_TIMESTAMP])
    _lengthen_trans_nums(rows)
    dirty_strings = [
        "\N{IDEOGRAPHIC SPACE}TRAVEL\N{EM SPACE}\n",
        *EDGE_CASE_STRINGS,
        None,
    ]
    _inject_values(
        rows,
        rng,
        0.1,
        category=dirty_strings,
        gender=dirty_strings,
        merchant=dirty_strings,
        state=["tx", " TX", "TX", None],
    )
    _inject_values(
        rows,
        rng,
        0.1,
        amt=[None, 0.0, -0.0, -5.0, 0.5, 72992700.72, 72992700.73, 1e15],
        city_pop=[None, 30_000],
    )


def _mutate_stage(rows, rng):
    _randomise_ids(rows, rng, "transaction_id")
    _inject_values(
        rows,
        rng,
        1 / 3,
        cc_num_masked=["busy"],
        trans_date_trans_time=[DST_GAP_TIMESTAMP],
    )
    _inject_values(rows, rng, 0.1, cc_num_masked=["busy"])
    _inject_values(rows, rng, 1 / 3, merchant_ca=["busy"], dist_km=[12.5])
    _inject_values(
        rows,
        rng,
        0.1,
        category=[*EDGE_CASE_STRINGS, None],
        gender=[*EDGE_CASE_STRINGS, None],
        time_of_day=EDGE_CASE_STRINGS,
    )
    _inject_values(
        rows,
        rng,
        0.1,
        amount_cad=[None, 0.0, -0.0, -7.25, 1.005, 2.675],
        dist_km=[None, -1.0, 0.0],
    )
    _inject_values(rows, rng, 0.002, amount_cad=[99999999.99, 99999999.995, 1e9])
    _inject_values(rows, rng, 0.02, cc_num_masked=["steady"], amount_cad=[0.1])
    _inject_values(rows, rng, 0.01, cc_num_masked=["blank"], amount_cad=[None])


def _mutate_localised(rows, rng):
    _mutate_stage(rows, rng)
    _inject_values(
        rows,
        rng,
        0.1,
        dob=[
            "1990-1-5",
            " 1990-01-05",
            "1990-01-05\n",
            "1990",
            "2021-06-01",
            "2030-01-01",
            "",
        ],
    )


def _mutate_features(rows, rng):
    _mutate_stage(rows, rng)
    _inject_values(
        rows,
        rng,
        0.1,
        fraud_score=[None, -0.01, 0.0, 10.0, 100.0, 100.01, 999.994, 999.995],
        risk_tier=EDGE_CASE_STRINGS,
    )
    _inject_values(
        rows,
        rng,
        0.1,
        amount_zscore=[-3.02, -3.01, -1.0, 0.0, 2.0, 3.01, 3.02],
        age_group=[*EDGE_CASE_STRINGS, None],
    )
    _inject_values(rows, rng, 0.005, amount_zscore=[9999.99994, -9999.99995, 1e5])
    _lengthen_trans_nums(rows)


def _mutate_fact(rows, rng):
    _inject_values(
        rows, rng, 1 / 3, customer_key=[rows[0]["customer_key"]], date_key=[20200229]
    )
    _inject_values(
        rows,
        rng,
        0.05,
        is_fraud=[1],
        amount_cad=[Decimal("-0.01"), Decimal("99999999.99")],
        alert_key=[None, 5, 9],
    )
    _inject_values(rows, rng, 0.05, risk_tier=EDGE_CASE_STRINGS)


def _mutate_staging(rows, rng):
    _inject_values(rows, rng, 1 / 3, transaction_key=[-1])
    _inject_values(rows, rng, 0.1, alert_key=[0.0, 1.5, 5.0, 6.0, 1e12])
    _inject_values(
        rows,
        rng,
        0.1,
        amount_cad=[1.005, -2.675, 99999999.994, 99999999.995],
        transaction_hour=[-1, 24, 255, 256],
    )
    _inject_values(
        rows,
        rng,
        0.05,
        is_fraud=["true", " 1", "1.0", ""],
        date_key=[20190229, 20200229, 0],
    )
    _inject_values(
        rows, rng, 0.05, transaction_type=["\N{GRINNING FACE}" * 20, "x" * 21, ""]
    )
    rows += [rows[5]] * 300 + [dict.fromkeys(rows[0])] * 2


def _mutate_predictions(rows, rng):
    _inject_values(rows, rng, 1 / 3, ml_fraud_prob=[Decimal("0.5")])
    _inject_values(
        rows, rng, 0.1, ml_fraud_prob=[Decimal(step) / 200 for step in range(201)]
    )
    deployed_model_rows = [row for row in rows if row["model_version"] == "boosted_v1"]
    _inject_values(
        deployed_model_rows[:20],
        rng,
        1,
        model_version=["007"],
        is_fraud=[0],
        is_test_set=[1],
        ml_fraud_prob=[Decimal(0)],
    )
    _inject_values(
        deployed_model_rows[20:40],
        rng,
        1,
        model_version=["a/b=c %"],
        is_fraud=[1],
        is_test_set=[1],
    )
    _inject_values(
        deployed_model_rows[40:60], rng, 1, model_version=[""], is_test_set=[0]
    )


def _mutate_scores(rows, rng):
    rows[:] = {(row["model_version"], row["trans_num"]): row for row in rows}.values()
    _inject_values(
        rows,
        rng,
        0.1,
        fraud_prob=[0.0, 1.0, 0.3, 0.6, 0.4999996, 0.0000005, 0.0000015, -1e-9, None],
    )
    rows += [
        {**rows[0], "model_version": "logistic_v1", "fraud_prob": 2.0},
        *[rows[1]] * 300,
    ]


def _mutate_customers(rows, rng):
    _inject_values(rows, rng, 0.5, city_ca=EDGE_CASE_STRINGS)


_MUTATORS_BY_TABLE = {
    "raw_transactions": _mutate_raw,
    "localised_transactions": _mutate_localised,
    "feature_transactions": _mutate_features,
    "dim_customer": _mutate_customers,
    "fact_transaction": _mutate_fact,
    "fact_staging": _mutate_staging,
    "ml_predictions": _mutate_predictions,
    "score_batch": _mutate_scores,
}
INPUT_TABLES = [
    table for table in schemas.TABLES if table not in ("dim_date", "dim_alert_type")
]


def write_edge_case_tables(source_dir, target_dir):
    """Copy the input tables, injecting hot keys, ties and edge cases, and shuffling rows across several files."""
    for table in INPUT_TABLES:
        rows = read_rows(source_dir, table)
        rng = random.Random(table)
        if table in _MUTATORS_BY_TABLE:
            _MUTATORS_BY_TABLE[table](rows, rng)
        rng.shuffle(rows)
        for part in range(FILES_PER_TABLE):
            write_rows(target_dir, table, rows[part::FILES_PER_TABLE], part)
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    """Copy ``model_trees`` and write every other input table with no rows."""
    for table in INPUT_TABLES:
        write_rows(
            target_dir,
            table,
            read_rows(source_dir, table) if table == "model_trees" else [],
        )
    return str(target_dir)
