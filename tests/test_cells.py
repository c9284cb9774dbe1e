"""Test parsing cells as timestamps and numbers. The malformed cells are synthetic."""

import math
from functools import partial
from random import Random

from pyspark.sql import functions as F

from tests import plain
from tests.support import parse_ts, create_df, collect_tuples
from weirline.functions.cells import is_missing, parse_measure, parse_timestamp
from weirline.functions.text import decode_body, normalize_name


def apply_to_cells(spark, column_func, cells):
    df = create_df(spark, [(cell,) for cell in cells], "cell string")
    return dict(collect_tuples(df.select("cell", column_func(F.col("cell")))))


def test_missing_cells(spark):
    missing = [
        None,
        "",
        "NA",
        "n/a",
        "#N/A N/A",
        "<NA>",
        "null",
        "None",
        "-nan",
        "-1.#QNAN",
    ]
    present = ["-", " ", "Null", "na", " NA", "0"]
    expected = dict.fromkeys(missing, True) | dict.fromkeys(present, False)
    assert apply_to_cells(spark, is_missing, expected) == expected


def test_valid_timestamps(spark):
    expected = {
        "05/01/2024 10:00:00": parse_ts("2024-01-05 10:00"),
        "5/1/2024 1:2:3": parse_ts("2024-01-05 01:02:03"),
        "29/02/2024 \t\r\n\x0b\x0c 23:59:60": parse_ts("2024-03-01"),
        "04/11/2018 00:30:00": parse_ts("2018-11-04 00:30"),
        "10/10/1582 00:00:00": parse_ts("1582-10-10"),
        "01/01/0001 00:00:00": parse_ts("0001-01-01"),
    }
    assert apply_to_cells(spark, parse_timestamp, expected) == expected


def test_invalid_timestamps(spark):
    cells = [
        None,
        "now",
        "29/02/2023 10:00:00",
        "1/13/2024 10:00:00",
        "0/1/2024 10:00:00",
    ]
    cells += [
        "1/1/2024 24:00:00",
        "1/1/2024 10:60:00",
        "1/1/2024 10:00:61",
        "1/1/2024 10:00",
    ]
    cells += [
        "1/1/24 10:00:00",
        "2024-01-01 10:00:00",
        " 1/1/2024 10:00:00",
        "1/1/0000 10:00:00",
    ]
    cells += ["1/1/2024 10:00:00\n", "1/1/2024\xa010:00:00", "١/1/2024 10:00:00"]
    assert apply_to_cells(spark, parse_timestamp, cells) == dict.fromkeys(cells)


def test_valid_numbers(spark):
    expected = {
        "212.37": 212.37,
        "+2.10": 2.1,
        ".4": 0.4,
        "5.": 5.0,
        "2E+3": 2000.0,
        "5.e-1": 0.5,
    }
    expected |= {"1,234.5": 1234.5, "12,5": 125.0, "7,": 7.0, "-Inf": -math.inf}
    expected |= {"INFINITY": math.inf, "1e999": math.inf, "1," * 50_000: math.inf}
    assert apply_to_cells(spark, parse_measure, expected) == expected


def test_invalid_numbers(spark):
    cells = [
        None,
        "",
        "-",
        ".",
        "1.5d",
        "2f",
        "0x1p3",
        "1_000",
        "1.204,50",
        ",5",
        "1,,2",
        "1e",
    ]
    cells += ["1e1,0", " 1", "1\n", "NAN", "infinit", "١", "9" * 100_000 + "x"]
    assert apply_to_cells(spark, parse_measure, cells) == dict.fromkeys(cells)


def test_decimal_commas(spark):
    expected = {"12,5": 12.5, "1.234,5": 1234.5, "12.5": 125.0, "1,234.5": None}
    assert (
        apply_to_cells(spark, partial(parse_measure, decimal_comma=True), expected)
        == expected
    )


def test_parsers_match_python_reference_on_random_cells(spark):
    rng = Random(0)
    numbers = {
        "".join(rng.choices("0019.,,e+-", k=rng.randint(1, 6))) for _ in range(20_000)
    }
    assert apply_to_cells(spark, parse_measure, numbers) == {
        c: plain.parse_number(c) for c in numbers
    }

    def sample_field(max_value):
        return str(rng.randint(0, max_value)).zfill(rng.randint(1, 2))

    timestamps = {
        f"{sample_field(32)}/{sample_field(13)}/{rng.randint(1890, 2110)} {sample_field(24)}:{sample_field(60)}:{sample_field(61)}"
        for _ in range(20_000)
    }
    assert apply_to_cells(spark, parse_timestamp, timestamps) == {
        c: plain.parse_time(c) for c in timestamps
    }


def test_normalizes_names(spark):
    expected = {"  AÇUDE   São João ": "acude sao joao", "São": "sao", "Ø\t1": "ø\t1"}
    expected |= {"": "", None: None}
    assert apply_to_cells(spark, normalize_name, expected) == expected


def test_decodes_body_using_content_type_charset(spark):
    cases = [
        ("é".encode(), None, "é"),
        ("é".encode(), "text/html; charset=nonsense", "é"),
        ("é".encode(), "text/html; charset=base64", "é"),
        ("é".encode(), "text/html; xcharset=latin-1", "é"),
        (b"\xef\xbb\xbf a ", "text/html; charset=utf-8", "﻿ a "),
        (b"\xe9", "text/html; CHARSET=iso-8859-1", "é"),
        (b"\x80", 'text/html;charset="Windows-1252"; a=b', "€"),
        (b"\x81", "text/html; charset=windows-1252", None),
        (b"\xe9", "text/html", None),
        (b"", None, ""),
    ]
    df = create_df(spark, cases, "body binary, content_type string, expected string")
    decoded_df = df.select(
        decode_body(F.col("body"), F.col("content_type")), "expected"
    )
    assert [
        actual for actual, expected in collect_tuples(decoded_df) if actual != expected
    ] == []
