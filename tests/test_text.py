"""Tests for delimited line parsing and name normalization. All malformed input is synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from annals.functions.text import fold_name, inches, looks_mistyped, whole_number
from annals.sources.delimited import parse_lines
from tests.helpers import to_multiset, create_df


def apply_to_texts(spark, column_fn, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_lines_assigns_status_to_every_line(spark):
    null_fields = (None, None, None)
    long_name = 'x,"' * 100_000
    cases = {
        None: ("blank", *null_fields),
        "": ("blank", *null_fields),
        "name,year,pts": ("header", *null_fields),
        " a ,007,1.5": ("loaded", " a ", 7, 1.5),
        '"a,""b""","1",""': ("loaded", 'a,"b"', 1, None),
        '"""",1,': ("loaded", '"', 1, None),
        '"' + long_name.replace('"', '""') + '",1,2': ("loaded", long_name, 1, 2.0),
        '"",1,2': ("no_key", *null_fields),
        "a,,2": ("no_key", *null_fields),
    }
    malformed = [
        "a,1",
        "a,1,2,",
        '"a,1,2',
        'a"b,1,2',
        '"a" ,1,2',
        "a, 1,2",
        "a,1,2.",
        "a,1,2\n",
    ]
    malformed += [",x,2", "a,1234567890,2", "a,1,-2", "a,1,NaN", '"name",year,pts']
    malformed += ['"' + "x" * 300_000]
    cases |= dict.fromkeys(malformed, ("malformed", *null_fields))
    schema = StructType.fromDDL("name string, year int, pts float")
    lines_df = create_df(spark, [(line,) for line in cases], "line string")
    parsed_df = parse_lines(lines_df, "line", schema, ["name", "year"])
    assert to_multiset(parsed_df) == to_multiset(
        (line, *result) for line, result in cases.items()
    )


def test_name_normalization_preserves_accents(spark):
    cases = {
        "\tZOE\u0301\xa0 Ash ": "zo\xe9 ash",
        "Zoe": "zoe",
        "ØST": "øst",
        " ": "",
        None: None,
    }
    assert apply_to_texts(spark, fold_name, cases) == cases


def test_detects_mistyped_names(spark):
    mistyped = [
        "ana ash",
        "ANA ASH",
        " Ana Ash",
        "Ana  Ash",
        "Ana\xa0Ash",
        "Zoe\u0301 Ash",
    ]
    cases = dict.fromkeys(mistyped, True) | {"Zo\xe9 Ash, Jr.": False, None: None}
    assert apply_to_texts(spark, looks_mistyped, cases) == cases


def test_integer_parsing_accepts_only_ascii_digits(spark):
    invalid_inputs = [" 1", "1\n", "+1", "٣", "", "1" * 10]
    cases = {"07": 7, "999999999": 999999999} | dict.fromkeys(invalid_inputs)
    assert apply_to_texts(spark, whole_number, cases) == cases


def test_parses_height_to_inches(spark):
    cases = {"6-7": 79, "5-11": 71} | dict.fromkeys(
        ["6", "tall", "6-7-8", "99999999999-1", None]
    )
    assert apply_to_texts(spark, inches, cases) == cases
