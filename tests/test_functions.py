"""Tests for hashing and masking functions. Names and email addresses are synthetic test data."""

import hashlib
from datetime import UTC, date, datetime
from itertools import product

import pytest

from tests.support import settings, collect_sorted_tuples
from vaultloom.functions.hashing import fingerprint, hash_key
from vaultloom.functions.instants import timestamp_literal
from vaultloom.functions.masking import Mask, mask
from vaultloom.functions.text import normalize_text


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_hash_key_is_sha256_of_unnormalized_key(spark):
    keys = ["", " ", "C1", "a||b", "c1", "é", "é"]
    df = spark.createDataFrame([(key,) for key in [None, *keys]], "id string")
    hashed_df = df.withColumn("hash", hash_key(df, ["id"]))
    assert collect_sorted_tuples(hashed_df) == [
        (None, None),
        *[(key, sha256(key)) for key in keys],
    ]


def test_composite_hash_key_is_null_if_any_column_is_null(spark):
    df = spark.createDataFrame([("DE", None), ("DE", 7)], "country string, number int")
    assert collect_sorted_tuples(df.select(hash_key(df, df.columns).alias("hash"))) == [
        (None,),
        (sha256("DE||7"),),
    ]


def test_fingerprint_concatenates_values_with_double_pipe_delimiter(spark):
    df = spark.createDataFrame(
        [("C1", date(2025, 1, 2), -3)], "id string, day date, n int"
    )
    assert df.select(fingerprint(df, df.columns)).first()[0] == sha256(
        "C1||2025-01-02||-3"
    )


def test_distinct_strings_have_distinct_fingerprints(spark):
    values = [
        None,
        *("".join(chars) for n in range(4) for chars in product("|\\N", repeat=n)),
    ]
    df = spark.createDataFrame(
        list(product(values, repeat=2)), "one string, other string"
    )
    assert df.select(fingerprint(df, df.columns)).distinct().count() == len(values) ** 2


def test_fingerprints_of_doubles_follow_spark_equality(spark):
    amounts = [
        0.0,
        -0.0,
        float("nan"),
        float("nan"),
        0.001,
        0.002,
        0.1 + 0.2,
        0.3,
        1e300,
        float("inf"),
        None,
    ]
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    hashed_df = df.withColumn("hash", fingerprint(df, ["amount"]))
    assert (
        hashed_df.select("hash").distinct().count() == hashed_df.distinct().count() == 9
    )


def test_fingerprint_is_independent_of_session_time_zone(spark):
    def compute_fingerprint(time_zone: str) -> str:
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            df = spark.sql(
                "SELECT timestamp_seconds(0) AS seen, TIMESTAMP_NTZ '2025-03-30 02:30' AS loaded"
            )
            return df.select(fingerprint(df, df.columns)).first()[0]

    assert compute_fingerprint("UTC") == compute_fingerprint("Europe/Berlin")


def test_timestamp_literal_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2025, 1, 1, tzinfo=UTC))


@pytest.mark.parametrize(
    ("rule", "masked_value", "masked_null"),
    [
        ("redact", "REDACTED", "REDACTED"),
        (Mask("redact", keep_null=True), "REDACTED", None),
        ("hash", sha256(" Box@madeup.example"), None),
        (Mask("hash", salt="pepper:"), sha256("pepper: Box@madeup.example"), None),
    ],
)
def test_masking_methods(spark, rule, masked_value, masked_null):
    df = spark.createDataFrame(
        [(1, " Box@madeup.example"), (2, None)], "id int, Email string"
    )
    assert collect_sorted_tuples(mask(df, {"email": rule})) == [
        (1, masked_value),
        (2, masked_null),
    ]


def test_unknown_masking_method_raises_even_for_missing_column(spark):
    with pytest.raises(ValueError, match="scramble"):
        mask(spark.range(1), {"phone": "scramble"})


def test_masking_rule_for_missing_column_is_skipped_with_warning(spark, caplog):
    assert collect_sorted_tuples(mask(spark.range(1), {"phone": "redact"})) == [(0,)]
    assert "phone" in caplog.text


def test_normalize_text_affects_only_spaces_and_ascii_letters(spark):
    df = spark.createDataFrame([(" ÉCHANGE ",), ("\tA",), ("  ",)], "text string")
    assert collect_sorted_tuples(df.select(normalize_text("text").alias("text"))) == [
        (None,),
        ("\ta",),
        ("Échange",),
    ]
