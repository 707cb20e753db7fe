"""Test column functions against hand-computed or standard library results. All text is synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from brackish.functions import text
from brackish.functions.csv import (
    fails_to_convert,
    unquote_field,
    is_well_quoted,
    split_fields,
    split_records,
)
from brackish.functions.emoji import MAX_EMOJI, EmojiSet
from brackish.functions.nulls import null_sentinel
from brackish.functions.numbers import label_by_sign, rounded_abs_diff, rounded_mean
from brackish.functions.readings import (
    is_period,
    is_sensor_label,
    longer_than,
    split_period,
    split_sensor,
)
from brackish.functions.times import in_year
from tests.support import evaluate_expression, make_df, collect_rows

EMOJI = EmojiSet({"👍": "up", "👍🏽": "up_tan", "1️⃣": "key_$1", "🌊": "wave👍"})


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.lowercase, {"CAFÉ": "café", "İ": "i\u0307", "ΟΔΟΣ": "οδος"}),
        (
            text.strip_links,
            {"like the ocean": "like the ocean", "bit-ly/x [link]": " "},
        ),
        (text.strip_links, {"a xhttp://b c http": "a x c http"}),
        (partial(text.strip_links, edge_trim=True), {"like the ocean": "e the ocea"}),
        (text.strip_html, {"<b>x</b> &lt;i&gt;": "x &lt;i&gt;", "<$1 \\": "<$1 \\"}),
        (text.strip_html, {"<a\n<b>>": "<a\n>", "<a\rb>c": "c"}),
        (partial(text.strip_html, escaped=True), {"&lt;i&gt;x&lt;/i&gt;": "x"}),
        (text.blank_punctuation, {"café,a_b": "café a_b", "e\u0301²𝐀🌊": "e ²𝐀 "}),
        (text.strip_underscores, {"a__b_": "ab"}),
        (text.extract_hashtags, {"#a #b_C x#a #": ["a", "b_C", "a"], "none": []}),
        (text.distinct_hashtags, {"#Sea #sea #b": ["sea", "b"]}),
        (text.strip_hashtags, {"a #b_c! ##d": "a ! #"}),
        (text.strip_forum_handles, {"menu/items u/x": "men u/x"}),
        (text.strip_mentions, {"me@example.org @4x": "me.org @4x"}),
        (text.ascii_only, {"café🌊!": "caf!"}),
        (partial(text.blank_literal, literal="&gt"), {"a&gt;b": "a ;b"}),
        (text.split_words, {" a\u00a0b\x85c\u200bd": ["a", "b", "c\u200bd"]}),
        (text.is_number, {"12²": True, "3rd": False, "1\n": False}),
        (EMOJI.blank, {"a👍🏽👍b1️⃣1🐙": "a  b 1🐙"}),
        (EMOJI.to_words, {"👍🏽👍x🌊1️⃣🐙": "up_tanupxwave👍key_$1🐙", "": ""}),
        (EmojiSet({}).blank, {"👍": "👍"}),
        (null_sentinel, {"NA": None, "na": "na"}),
        (partial(longer_than, limit=2), {"éé": False, "abc": True}),
        (
            is_period,
            {
                "2020-02-29 to 2019-01-01": True,
                "2019-02-29 to 2019-03-01": False,
                "2018 to 2019": False,
            },
        ),
        (
            lambda period: F.array(*split_period(period))[1],
            {"2018-01-02 to 2019-03-04": date(2019, 3, 4)},
        ),
        (
            is_sensor_label,
            {
                "probe-007-x": True,
                "-1": True,
                "probe": False,
                "a-b-1": False,
                "a-" + "1" * 19: False,
            },
        ),
        (lambda label: split_sensor(label)[0], {"probe-007-x": "probe"}),
        (lambda label: split_sensor(label)[1], {"probe-007-x": 7}),
    ],
)
def test_text_function_returns_expected_result_and_preserves_null(
    spark, function, cases
):
    *results, null_result = evaluate_expression(spark, function, [*cases, None])
    assert results == list(cases.values())
    assert null_result is None


def test_lowercase_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate_expression(spark, text.lowercase, ["PLASTIC é"]) == [
            "plastic é"
        ]
    finally:
        locale.setDefault(original_locale)


def test_long_strings_avoid_stack_overflow_and_quadratic_time(spark):
    unclosed_tags = "<" * 300_000
    assert evaluate_expression(spark, text.strip_html, [unclosed_tags]) == [
        unclosed_tags
    ]
    record = '"' + 'a"",\n' * 100_000 + '",b'
    assert evaluate_expression(
        spark, lambda content: F.size(split_fields(split_records(content)[0])), [record]
    ) == [2]


def test_emoji_set_handles_realistic_size_and_rejects_oversized_table(spark):
    base_emoji = [chr(code) for code in range(0x1F300, 0x1FA00, 2)]
    skin_tone_variants = [
        base + chr(tone) for base in base_emoji for tone in range(0x1F3FB, 0x1F3FF)
    ]
    emoji_set = EmojiSet(dict.fromkeys(base_emoji + skin_tone_variants, "x"))
    assert evaluate_expression(
        spark, emoji_set.blank, [f"a{skin_tone_variants[-1]}{base_emoji[0]}b"]
    ) == ["a  b"]
    with pytest.raises(ValueError, match="at most"):
        EmojiSet.from_table(
            spark.range(MAX_EMOJI + 1).selectExpr("string(id) AS emoji", "'x' AS name")
        )


def test_csv_parser_round_trips_stdlib_output(spark):
    rng = random.Random(3)
    tables, contents = [], []
    for _ in range(200):
        table = [
            ["".join(rng.choices('ab,"\n\r\\ é', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        content = io.StringIO()
        csv.writer(content, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        tables.append(table)
        contents.append(content.getvalue())

    def parse_csv(content):
        unquote_fields = partial(
            F.transform, f=lambda field: F.coalesce(unquote_field(field), F.lit(""))
        )
        return F.transform(
            split_records(content), lambda record: unquote_fields(split_fields(record))
        )

    assert evaluate_expression(spark, parse_csv, contents) == tables


def test_stray_quote_corrupts_one_record_and_unclosed_quote_consumes_the_rest(spark):
    assert evaluate_expression(spark, split_records, ['\na"b,c\n\r\nd,"e\nf,g\n']) == [
        ['a"b,c', 'd,"e\nf,g\n']
    ]
    records = ['a,"b""c",', 'a"b', '"a"b', '"a', ""]
    results = evaluate_expression(
        spark, lambda record: is_well_quoted(record, split_fields(record)), records
    )
    assert results == [True, False, False, False, True]


def test_decimal_conversion_accepts_only_in_range_plain_notation(spark):
    cases = {
        "+1.2345": False,
        None: False,
        "99999.9995": True,
        "1e2": True,
        " 1": True,
        "": True,
        ".5": True,
    }
    assert evaluate_expression(
        spark, partial(fails_to_convert, data_type="decimal(8,3)"), list(cases)
    ) == list(cases.values())


def test_rounded_mean_rounds_once_half_away_from_zero(spark):
    rng = random.Random(1)
    cases = [
        (Decimal("499.99"), 100_000),
        (Decimal("-0.01"), 2),
        (Decimal("4999999999.999"), 10**12),
    ]
    cases += [
        (Decimal(rng.randint(-9999, 9999)).scaleb(-3), rng.randint(1, 9))
        for _ in range(300)
    ]
    totals = make_df(spark, [*cases, (None, 0)], "total decimal(18,3), n bigint")
    result = totals.withColumn("mean", rounded_mean(totals.total, totals.n))
    means = {(total, n): mean for total, n, mean in collect_rows(result)}
    assert means == {(None, 0): None} | {
        (t, n): (t / n).quantize(Decimal("0.01"), ROUND_HALF_UP) for t, n in cases
    }


def test_label_by_sign_uses_zero_label_only_for_exact_zero(spark):
    labels = evaluate_expression(
        spark,
        lambda score: label_by_sign(score, "-", "0", "+"),
        [-0.01, 0.0, 0.01, None],
        "double",
    )
    assert labels == ["-", "0", "+", None]


def test_rounded_abs_diff_rounds_before_subtracting(spark):
    values = [Decimal("10.004"), Decimal("10.005")]
    diffs = evaluate_expression(
        spark,
        lambda value: rounded_abs_diff(F.lit(Decimal("10.001")), value),
        values,
        "decimal(8,3)",
    )
    assert diffs == [Decimal("0.00"), Decimal("0.01")]


def test_in_year_uses_half_open_interval(spark):
    timestamps = [
        datetime(2018, 1, 1),
        datetime(2018, 12, 31, 23, 59, 59, 999_999),
        datetime(2019, 1, 1),
    ]
    assert evaluate_expression(
        spark, partial(in_year, year=2018), timestamps, "timestamp_ntz"
    ) == [True, True, False]
