from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from greffe.functions.amounts import parse_amount
from greffe.functions.dates import day_first_date, iso_date
from greffe.functions.display import money_text, number_text, format_percentage
from greffe.functions.identifiers import digits_only, format_dotted_number
from greffe.functions.json_values import nullify_non_finite, parse_json_object
from greffe.functions.paths import parse_filing_keys, is_filing_csv_path
from greffe.functions.text import (
    filing_fields,
    fold,
    has_line_after_first,
    letters_only,
    split_lines,
)

CASES = {
    "amount": (
        parse_amount,
        {
            "12,5": Decimal("12.5"),
            " 12.505 ": Decimal("12.51"),
            "-12.505": Decimal("-12.51"),
            "+1.2E+05": 120_000,
            ".5": Decimal("0.5"),
            "5.": 5,
            "999999999999999999.995": 10**18,
            "1e-999999999": 0,
            **dict.fromkeys(
                [
                    "1e18",
                    "1e999999",
                    "1.234,56",
                    "1 000",
                    "1\n",
                    "\t1",
                    "1d",
                    "NaN",
                    "٣",
                    "-",
                    "",
                    None,
                ]
            ),
        },
    ),
    "day_first_date": (
        day_first_date,
        {
            "09-08-1960": date(1960, 8, 9),
            "1-2-2020": date(2020, 2, 1),
            "29-02-2024": date(2024, 2, 29),
            **dict.fromkeys(
                [
                    "31-02-2020",
                    "01-01-0000",
                    "2020-01-01",
                    "1-1-20",
                    " 1-1-2020",
                    "1-1-2020\n",
                    "",
                    None,
                ]
            ),
        },
    ),
    "iso_date": (
        iso_date,
        {
            "2020-02-29": date(2020, 2, 29),
            **dict.fromkeys(["2021-02-29", "2020-2-1", "2020"]),
        },
    ),
    "number": (
        lambda text: format_dotted_number(digits_only(text)),
        {"BE 0200.000.001": "0200.000.001", "12345": "1234.5.", "x": ".."},
    ),
    "money": (
        money_text,
        {
            "999999": "1000.00 k",
            "-2500000": "-2.50 M",
            "1005": "1.01 k",
            "1e9": "1.00 Md",
            "100": "100,00",
            None: "-",
        },
    ),
    "grouped": (
        number_text,
        {
            "-1234.5": "-1\u202f234,5",
            "100": "100",
            "0.005": "0,01",
            "-0.001": "0",
            None: None,
        },
    ),
    "percent": (
        lambda text: format_percentage(text, F.lit(2_000_000_000)),
        {
            "400000000": "20.0 %",
            "245000000": "12.3 %",
            "244999999.99": "12.2 %",
            "-1": "0.0 %",
            None: "-",
        },
    ),
    "path_keys": (
        lambda text: F.struct(*parse_filing_keys(text)),
        {
            "csv/0200000001/2023_a_b.csv": ("0200000001", 2023, "a_b"),
            "csv/2020_x/None_.csv": (None, None, ""),
            "csv/02000000011/2023.csv": (None, None, None),
        },
    ),
    "safe_path": (
        is_filing_csv_path,
        {"csv/a/b.csv": True, "csv/../b.csv": False, "csv/a/b.csv\n": False},
    ),
    "lines": (
        split_lines,
        {"a\r\nb\rc\n\n": ["a", "b\rc", "", ""], "a\r\r\nb": ["a\r", "b"]},
    ),
    "body": (
        has_line_after_first,
        {"a": False, "a\r\n\r\n\n": False, "\n ": True, "a\n\nb": True},
    ),
    "fields": (
        filing_fields,
        {
            '"a ""b""","1,5",x': ('a "b"', "1,5"),
            '"",': (None, None),
            " a": (" a", None),
        },
    ),
    "many_fields": (
        filing_fields,
        {'"a,""b",c' + ",x" * 30_000: ('a,"b', "c"), "," * 30_000: (None, None)},
    ),
    "fold": (
        fold,
        {" HO\u0302TEL\u00a0\n du  Lac ": "hôtel du lac", " ": "", None: None},
    ),
    "letters": (letters_only, {"D'Été-Van Roy": "detevanroy"}),
    "json": (
        lambda text: parse_json_object(text, "items array<string>"),
        {
            ' {"items": [1, {"a": 2}]}\n': (["1", '{"a":2}'],),
            '{"items": 5}': (None,),
            **dict.fromkeys(
                [
                    '{"items": []',
                    '{"items": []} x',
                    "{}{}",
                    "{'items': []}",
                    "[{}]",
                    "null",
                    "",
                    None,
                ]
            ),
            **dict.fromkeys(
                [
                    '{"items": [1]},"total":1',
                    '{"items": [1]},"intact":true}',
                    '{"items": [1]}]',
                ]
            ),
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    function, expected = CASES[name]
    input_df = spark.createDataFrame(zip(expected), "text string")
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == expected


def test_non_finite_numbers_become_null_at_any_depth(spark):
    nested_df = spark.sql(
        "SELECT map(1, array(struct(double('nan') AS a, double('-inf') AS b, 2d AS c), NULL)) AS value"
    )
    actual = nested_df.select(
        nullify_non_finite(F.col("value"), nested_df.schema["value"].dataType)
    ).first()[0]
    assert actual == {1: [Row(a=None, b=None, c=2.0), None]}
