"""Edge-case tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.functions import arrays, dates, documents, numbers, text
from tallyloom.functions.bands import Bands


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dict to its value."""

    def assert_expression(expression, data_type, expected):
        df = spark.createDataFrame([(value,) for value in expected], f"v {data_type}")
        results = df.select(expression(col("v"))).toArrow()[0].to_pylist()
        assert dict(zip(expected, results)) == expected

    return assert_expression


def test_to_number_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys(
        ["1e3", "NaN", "Infinity", "$1", "1,000", "1\n", "1d", "", ".", None]
    )
    check(
        numbers.to_number, "string", {" 1.50 ": 1.5, "-.5": -0.5, "+3.": 3.0, **invalid}
    )


def test_finite_nulls_non_finite_values_and_clip_preserves_null(check):
    check(
        numbers.finite, "double", {float("nan"): None, float("-inf"): None, -1.0: -1.0}
    )
    check(
        lambda v: numbers.clip(v, 0.0, 5.0),
        "double",
        {-1.0: 0, 2.5: 2.5, 7.0: 5, None: None},
    )


def test_rounding_applies_to_scaled_double(check):
    check(
        numbers.round_half_even,
        "double",
        {0.125: 0.12, 0.375: 0.38, 1.005: 1.0, None: None},
    )
    check(
        numbers.round_half_up,
        "double",
        {0.125: 0.13, 0.375: 0.38, 1.005: 1.0, None: None},
    )


def test_exact_ratio_is_rounded_only_once(check):
    just_below_half = Decimal("49999.99")
    half = Decimal("50000.00")
    check(
        lambda total: numbers.exact_ratio(total, lit(10**7).cast("bigint"), 2),
        "decimal(22,2)",
        {
            just_below_half: 0,
            half: Decimal("0.01"),
            -half: Decimal("-0.01"),
            None: None,
        },
    )


def test_parse_instant_requires_valid_timestamp_with_time_zone(check):
    instant = datetime(2024, 2, 1, 4, 30, tzinfo=UTC)
    valid = [
        "2024-02-01T04:30:00.000Z",
        "2024-01-31T23:30:00-05:00",
        "2024-02-01T10:00:00+0530",
    ]
    valid += ["2024-02-01T04:30Z", "2024-02-01T10:00+05:30", "2024-01-31T23:30-05"]
    invalid = [
        "2024-02-01T04:30:00",
        "2023-02-29T04:30:00Z",
        "2024-02-01T24:00:00Z",
        "2024",
        "now",
    ]
    check(
        dates.parse_instant,
        "string",
        dict.fromkeys(valid, instant) | dict.fromkeys(invalid),
    )


def test_day_first_dates(check):
    invalid = dict.fromkeys(
        ["30/2/2020", "1/13/2020", "1/2/20", "2020-02-01", " 1/2/2020"]
    )
    check(dates.parse_day_first, "string", {"1/02/2020": date(2020, 2, 1), **invalid})


def test_utc_date_and_hour_before_and_after_epoch(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    post_epoch = datetime(2024, 3, 1, tzinfo=UTC)
    check(
        dates.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2024, 3, 1)},
    )
    check(dates.utc_hour, "timestamp", {pre_epoch: 23, post_epoch: 0, None: None})


def test_contains_any_substring_ignores_word_boundaries(check):
    expected = {"Nothing": True, "another": True, "no t": False, None: False}
    check(lambda v: text.contains_any_substring(v, ["not"]), "string", expected)


def test_comma_separated_list_counts_and_stats(check):
    check(text.token_count, "string", {"a, b": 2, ",": 2, "": 1, None: 1})
    check(lambda v: text.number_list_stats(v)[0], "string", {"1, x": 2, "": 0, None: 0})
    check(
        lambda v: text.number_list_stats(v)[1],
        "string",
        {"1, 2": 1.5, "1, x": None, None: 0},
    )


def test_csv_lines_must_be_well_formed(check):
    valid = [",", '"a,b",c', '"""",""', '"' + 'x""' * 100_000 + '",']
    invalid = ["", "a,b,c", '"a,b', '"a"b,c', 'a"b,c', ' "a",b']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(lambda v: text.is_csv_record(v, 2), "string", expected)


def test_base64_must_be_standard_and_padded(check):
    invalid = dict.fromkeys(
        ["YWI", "YW\nI=", "YWI=\n", "Y===", "-_-_", "YQ==YQ==", None]
    )
    check(text.strict_unbase64, "string", {"YWI=": b"ab", "": b"", **invalid})


def test_data_urls_round_trip(check):
    def round_trip(content):
        return text.strict_unbase64(
            text.extract_data_url_payload(text.to_data_url(content, "image/png"))
        )

    check(round_trip, "binary", {bytes(range(256)): bytes(range(256)), None: None})


def test_parse_json_object_requires_exactly_one_complete_object(check):
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}, {}",
        "[{}]",
        "{'a': 1}",
        "null",
        "",
        None,
    ]
    invalid += ['{"a": 1},null]xx', '{"a": 1},{"_seal": 0}]', '{"a": 1},']
    expected = dict.fromkeys([" {} ", '{"b": {"a": 1}}'], True) | dict.fromkeys(
        invalid, False
    )
    check(
        lambda v: documents.parse_json_object(v, ["a"]).isNotNull(), "string", expected
    )


def test_json_field_types_are_not_coerced(check):
    def make_extractor(data_type):
        return lambda v: documents.typed_value(
            documents.parse_json_object(v, ["a"])["a"], data_type
        )

    invalid = dict.fromkeys(['{"a": "12"}', '{"a": 12.0}', '{"a": true}', '{"A": 12}'])
    check(make_extractor("bigint"), "string", {'{"a": 12}': 12, **invalid})
    check(
        make_extractor("string"),
        "string",
        {'{"a": " \\u00e9"}': " é", '{"a": 12}': None, '{"a": []}': None},
    )


def test_band_upper_bounds_are_inclusive(check):
    bands = Bands((0, 20, 20), ("low", "empty", "high"))
    check(
        bands.label,
        "double",
        {0.0: None, 0.1: "low", 20.0: "low", 20.1: "high", None: None},
    )
    with pytest.raises(ValueError, match="rising order"):
        Bands((5, 0), ("a", "b"))


def test_argmax_and_label_encoding(check):
    check(arrays.argmax, "array<double>", {(0.1, 0.45, 0.45): 1, (1.0,): 0})
    check(
        lambda v: arrays.class_index(v, ["cat", "dog"]),
        "string",
        {"dog": 1, "Dog": None},
    )
    check(lambda v: arrays.one_hot(v, 3), "int", {2: [0, 0, 1], None: None})
