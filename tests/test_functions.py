"""URI, integer, time and message functions. The odd texts are made up for the tests."""

from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.building import utc_datetime
from tests.odd_rows import EDGE_CASE_URIS, USERS
from windrow.functions import messages, text, times, uri
from windrow.operators.hits import Target, with_key, with_path, with_query

# Maps each URI to its expected (path, first id value, key).
URI_CASES = {
    "/p?id=1": ("/p", "1", 1),
    "/P/Q?id=1": ("/P/Q", "1", 1),
    "/p?x=2&id=7&id=8": ("/p", "7", 7),
    "/p?id": ("/p", "", None),
    "/p?id=": ("/p", "", None),
    "/%70?id=3": ("/p", "3", 3),
    "/p?%69d=4": ("/p", "4", 4),
    "/p?id=5#f": ("/p", "5", 5),
    "/p#f?id=5": ("/p", None, None),
    "/p?a=1;id=6": ("/p", "6", 6),
    "/p?id=%2B5": ("/p", "+5", 5),
    "/p?id=+5": ("/p", " 5", None),
    "/p": ("/p", None, None),
    "http://h/p?id=9": ("http://h/p", "9", 9),
    "/p?q=a b{&id=10": ("/p", "10", 10),
    "/p?id=%zz": ("/p", None, None),
    "/p%?id=2": (None, "2", 2),
    "/a+b?id=1": ("/a+b", "1", 1),
    "/%FF?id=1": ("/\N{REPLACEMENT CHARACTER}", "1", 1),
    "/p?id=99999999999": ("/p", "99999999999", None),
    "/p?=id=1": ("/p", "1", 1),
    "/p?id=1=2": ("/p", "1=2", None),
    None: (None, None, None),
}


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def split(spark, uris):
    return with_query(
        with_path(spark.createDataFrame([(value,) for value in uris], "uri string"))
    )


def test_extracts_path_and_key_from_uri(spark):
    keyed_df = with_key(
        split(spark, URI_CASES), uri.raw_value(F.col("raw_query"), "id")
    )
    assert {
        row.uri: (row.path, row.key_text, row.key) for row in keyed_df.collect()
    } == URI_CASES


@pytest.mark.parametrize(
    "name", ["id", "i d", "é", "=", "+", "?", "\N{REPLACEMENT CHARACTER}"]
)
def test_uri_parsing_matches_reference_on_random_input(spark, name):
    tokens = [
        *"??&&;==#+%/ \né7",
        "id",
        "id",
        "i",
        "d",
        "i+d",
        "%69",
        "%20",
        "%3d",
        "%2B",
        "%26",
    ]
    tokens += ["%C3%a9", "%C3", "%FF", "\N{GRINNING FACE}"]
    rng = Random(name)
    uris = [
        "/p?" + "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(4000)
    ]
    uris += ["".join(rng.choices(tokens, k=9)) for _ in range(1000)] + EDGE_CASE_URIS[
        1:
    ]
    query_col = F.col("raw_query")
    parsed_df = with_key(
        split(spark, uris), uri.raw_value(query_col, name)
    ).withColumns(
        {
            "names": uri.parse_parameters(query_col)["name"],
            "by_column": uri.decode_component(
                uri.raw_value_by_column(query_col, F.lit(name))
            ),
        }
    )
    rows = parsed_df.collect()
    assert sum(row.has_key for row in rows) > 10
    for row in rows:
        path, parameters = by_hand.split_uri(row.uri)
        first_values = dict(reversed(parameters))
        assert (row.path, row.names) == (
            path,
            [param_name for param_name, _ in parameters],
        ), row.uri
        assert row.has_key == (name in first_values), row.uri
        assert row.key_text == row.by_column == first_values.get(name), row.uri


def test_finds_parameter_at_end_of_long_uri(spark):
    long_uri_df = split(spark, ["/p?" + "x=1&" * 200_000 + "=" * 50_000 + "id=5"])
    assert (
        with_key(long_uri_df, uri.raw_value(F.col("raw_query"), "id")).first().key == 5
    )


def test_integer_parsing_is_strict(spark):
    assert apply(spark, text.to_int, ["7", "+007", "-2147483648"]) == [7, 7, -(2**31)]
    invalid_values = ["2147483648", " 7", "7\n", "7.0", "1e3", "", "-", "７", None]
    assert apply(spark, text.to_int, invalid_values) == [None] * len(invalid_values)
    assert apply(spark, text.to_bigint, [str(2**63 - 1), str(2**63)]) == [
        2**63 - 1,
        None,
    ]


def test_parse_seconds_accepts_only_integers_with_magnitude_below_ten_billion(spark):
    raw_values = [
        "9999999999",
        "-9999999999",
        "000000000001",
        "0",
        "10000000000",
        "1.0",
        "-",
    ]
    expected = [10**10 - 1, 1 - 10**10, 1, 0, None, None, None]
    assert apply(spark, times.parse_seconds, raw_values) == expected


def test_timestamps_are_floored_before_and_after_epoch(spark):
    timestamps = [
        utc_datetime(-60.5),
        utc_datetime(-0.000001),
        utc_datetime(0),
        utc_datetime(59.999999),
        utc_datetime(60),
    ]
    assert apply(spark, times.epoch_seconds, timestamps, "timestamp_ntz") == [
        -61,
        -1,
        0,
        59,
        60,
    ]
    window_starts = apply(
        spark, lambda s: times.floor_to_window(s, 60), [-61, -1, 0, 59, 60], "bigint"
    )
    assert window_starts == [-120, -60, 0, 0, 60]


def test_from_seconds_supports_values_beyond_32_bits(spark):
    assert apply(spark, times.from_seconds, [10**10 - 1, -1], "bigint") == [
        utc_datetime(10**10 - 1),
        utc_datetime(-1),
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_datetime = datetime(2019, 5, 18, 8, tzinfo=timezone(timedelta(hours=8)))
    (converted,) = (
        spark.range(1).select(times.timestamp_literal(aware_datetime)).first()
    )
    assert converted == datetime(2019, 5, 18)


def test_index_document_has_four_string_fields_in_fixed_order(spark):
    columns = ["path", "key", "count", "timestamp"]
    counts_df = spark.createDataFrame([('/é"', 123, 456, 1556453445000)], columns)
    expected = '{"path":"/é\\"","count":"456","key":"123","timestamp":"1556453445000"}'
    assert counts_df.select(messages.format_index_document()).first()[0] == expected


def test_topic_line_serialization_round_trip(spark):
    totals = [0, -20, 2**63 - 1, -(2**63)]
    pairs = [(user, total) for user in [*USERS, "a\n,1)"] for total in totals]
    line_col = messages.format_topic_line(F.col("user"), F.col("total"))
    df = spark.createDataFrame(pairs, "user string, total bigint")
    rows = df.select(
        line_col, messages.parse_line_user(line_col), messages.parse_line_sum(line_col)
    ).collect()
    expected_pairs = [
        ("null" if user is None else user, total) for user, total in pairs
    ]
    assert list(map(tuple, rows)) == [
        (f"({user},{total})", user, total) for user, total in expected_pairs
    ]


@pytest.mark.parametrize("arguments", [(None,), ("",), ("/p", "")])
def test_target_requires_path_and_parameter(arguments):
    with pytest.raises(ValueError, match="path|parameter"):
        Target(*arguments)
