"""Tests for amount repair suggestions and resent file diffs, using synthetic senders and formats."""

from datetime import timedelta

from meterline.records.repairs import suggest_amount_repairs
from meterline.records.resends import diff_resent_files
from meterline.schemas import RECORD_FILES
from meterline.sources.csv_sources import DeliveryTableSource
from tests.support import NOON, assert_same_rows, make_delivery, make_df


def test_repairs_are_suggested_only_for_unambiguous_amounts(spark):
    repairable = [
        ("$1,200.50", "$", 1200.5),
        ("1.200,50 EUR", "EUR", 1200.5),
        ("1,000,000", None, 1e6),
        ("10 074", None, 10074.0),
        ("1,64", None, 1.64),
        ("(10.66)", None, -10.66),
        ("10.31-", None, -10.31),
        ("\N{MINUS SIGN}3", None, -3.0),
    ]
    unrepairable = [
        "1,000",
        "1,2345",
        "10.332.36",
        "$5 EUR",
        "--10",
        "(5)-",
        "10%",
        "N/A",
        "",
        None,
    ]
    rows = [
        ("Ada", text)
        for text in [*unrepairable, "12.50", *(row[0] for row in repairable)]
    ]
    records = make_df(spark, "name string, amount string", [*rows, ("", "$5")])
    assert_same_rows(suggest_amount_repairs(records).drop("name"), repairable)


def test_resent_file_is_diffed_by_value_against_previous_delivery(spark):
    csv_contents = [
        "name,amount\nAda,1\nBo,2",
        'amount,name\r\n2,"Bo"\r\n1,Ada',
        "name,amount\nBo,2\nBo,2",
    ]
    files = [
        make_delivery(9 - day, text, "a.csv", NOON + timedelta(day))
        for day, text in enumerate([*csv_contents, ""])
    ]
    deliveries = DeliveryTableSource(
        make_df(spark, RECORD_FILES, [*files, make_delivery(1, csv_contents[0])])
    )
    assert_same_rows(
        diff_resent_files(deliveries).drop("file_path"),
        [(2, 8, 9, 0, 0, 2), (3, 7, 8, 1, 1, 1), (4, 6, 7, 0, 2, 0)],
    )
