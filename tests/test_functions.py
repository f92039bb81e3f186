"""Column functions on small hand-built rows, edge cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shipsync.config import StagingConfig
from shipsync.functions.dates import date_from_key
from shipsync.functions.decode import agent_type_label, flag_label, source_system_code
from shipsync.functions.text import (
    blank_fallback, escape_quotes, fold, key_concat_strict, key_concat_tolerant, strip_quotes, strip_sentinel,
    trim_spaces, zero_pad,
)
from shipsync.plans.shipments import office_number, rep_key

CFG = StagingConfig()


def one_column(spark, values, name="v", kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_fold_ignores_case_and_trailing_spaces_only(spark):
    df = one_column(spark, ["ABC  ", "abc", " abc", "abc\t", None])
    assert values(df, fold("v")) == ["abc", "abc", " abc", "abc\t", None]


def test_trim_removes_spaces_not_tabs(spark):
    df = one_column(spark, ["  a b  ", "\ta\t", "   ", None])
    assert values(df, trim_spaces("v")) == ["a b", "\ta\t", "", None]


def test_blank_name_falls_back_but_null_stays(spark):
    df = spark.createDataFrame([(" Acme ", "1"), ("   ", "2"), ("", "3"), (None, "4")], "name string, num string")
    assert values(df, blank_fallback("name", "num")) == ["Acme", "2", "3", None]


def test_zero_pad_never_truncates(spark):
    df = one_column(spark, ["12", "1234", "12345", "1", None, "12 "])
    assert values(df, zero_pad("v", 4)) == ["0012", "1234", None, "0001", None, "0012 "]


def test_strip_token_removes_every_substring(spark):
    df = one_column(spark, [-1, -12, -101, 31, None], kind="bigint")
    assert values(df, strip_sentinel("v", "-1")) == ["", "2", "01", "31", None]


def test_quotes_double_and_strip(spark):
    df = one_column(spark, ['6" Pipe', '""', "plain", None])
    assert values(df, escape_quotes("v")) == ['6"" Pipe', '""""', "plain", None]
    assert values(df, strip_quotes("v")) == ["6 Pipe", "", "plain", None]


def test_strict_key_is_null_when_any_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("", "")], "x string, y string")
    assert values(df, key_concat_strict(["x", "y"], "J-")) == ["J-ab", None, "J-"]


def test_tolerant_key_voids_only_on_required_parts(spark):
    df = spark.createDataFrame([("1 Main", None, "C1"), (None, "x", "C2"), ("1 Main", "x", None)],
                               "a1 string, a2 string, id string")
    out = values(df, key_concat_tolerant(["a1"], ["a2"], "D-", suffix=["id"]))
    assert out == ["D-1 MainC1", None, None]


def test_ship_date_key(spark):
    df = one_column(spark, [20261122, -1, 20260230, 20240229, None], kind="int")
    assert values(df, date_from_key("v")) == [dt.date(2026, 11, 22), None, None, dt.date(2024, 2, 29), None]


def test_source_codes_fold_and_default(spark):
    df = one_column(spark, ["ERP107", "erp107 ", "ERPR12", "erpr12", "LEGACY", None, " ERP107"])
    assert values(df, source_system_code("v", CFG)) == ["1", "1", "2", "2", "0", "0", "0"]


def test_agent_labels_have_no_default(spark):
    df = one_column(spark, ["REP", "DIS", "PRT", "SVC", "OEM", "UPL", None])
    out = values(df, agent_type_label("v", CFG))
    assert out == ["Independent Rep", "Independent Rep", "Parts Distributor", "Factory Service", "OEM", None, None]


def test_active_flag_null_counts_as_active(spark):
    df = one_column(spark, [0, 1, None], kind="int")
    assert values(df, flag_label("v", "No", "Yes")) == ["No", "Yes", "Yes"]


def test_rep_key_blanks_house_and_unknown(spark):
    df = spark.createDataFrame(
        [("0", "C1"), ("7", "Unknown"), ("7", "UNKNOWN"), ("7", "Unknown "), ("10", "C1"), (None, "C1"), ("5", None)],
        "n string, office string",
    )
    assert values(df, rep_key(F.col("n"), F.col("office"))) == ["", "", "", "7-Unknown ", "10-C1", None, None]


def test_unknown_office_blanks_only_the_sentinel(spark):
    df = one_column(spark, ["Unknown", "UNKNOWN", "Unknown ", " Unknown", "R001", None])
    assert values(df, office_number(F.col("v"), CFG)) == ["", "", "", " Unknown", "R001", None]
