"""Tests for CUSIP check digits, market caps and delisting returns."""

from __future__ import annotations

from capweave.functions import caps
from capweave.functions.delisting import return_treatments
from capweave.functions.identifiers import cusip9
from tests.support import assert_rows_equal, table


def test_cusip_check_digits(spark):
    cases = {
        "03783310": "037833100",
        "59491810": "594918104",
        "38259P50": "38259P508",
        "0000*@#0": "0000*@#09",
        **dict.fromkeys(
            ["38259p50", "0378331", "037833100", "0378331 ", "0378331商", "", None]
        ),
    }
    df = table(spark, "code string", [(code,) for code in cases])
    assert_rows_equal(df.select("code", cusip9("code")), cases.items())


def test_cap_definitions_differ_on_midpoint_prices_and_unequal_adjustment_factors(
    spark,
):
    schema = "prc double, altprc double, shrout double, cfacshr double, cfacpr double, iwf double"
    df = table(spark, schema, [(-10, -10, 3, 2, 2.5, 0.5), (10, None, 3, 1, 0, None)])
    cap_columns = caps.signed_cap(), caps.plain_cap(), caps.adjusted_cap()
    assert_rows_equal(
        df.select(*cap_columns, caps.free_float_cap(caps.plain_cap())),
        [(-30.0, 30.0, 24.0, 15.0), (None, 30.0, None, 30.0)],
    )


def test_delisting_treatments(spark):
    # Inputs (ret, dlret, dlstcd), then expected returns (none, performance, imputed, additive).
    cases = [
        *(
            (None, None, code, None, -0.3, -0.3, None)
            for code in (500, 520, 551, 574, 580, 584)
        ),
        *((None, None, code, None, None, -1.0, None) for code in (200, 231, 550, 575)),
        *((None, None, code, None, None, None, None) for code in (100, 199, None)),
        (None, -0.2, 500, None, -0.2, -0.2, -0.2),
        (None, 0.0, 501, None, 0.0, 0.0, None),
        (0.1, -0.2, 500, 0.1, 0.1, 0.1, -0.1),
    ]
    df = table(spark, "ret double, dlret double, dlstcd int", cases)
    assert_rows_equal(df.select("*", *return_treatments().values()), cases)
