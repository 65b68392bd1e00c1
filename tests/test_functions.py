import json
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import array, col, to_json

from gondola.functions import strict_json, times
from gondola.functions.keys import register_content_key
from gondola.functions.prices import is_usable_price, package_size, price_from_text
from gondola.functions.text import fold, words
from tests import plain
from tests.support import utc_timestamp, make_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values and maps each input to its result."""

    def apply(column_fn, values, data_type="string"):
        values = list(values)
        df = make_dataframe(
            spark, list(enumerate(values)), f"place int, value {data_type}"
        )
        results = (
            df.sort("place")
            .select(column_fn(col("value")))
            .toArrow()
            .column(0)
            .to_pylist()
        )
        return dict(zip(values, results))

    return apply


def test_fold_matches_unicode_decomposition_for_every_character(evaluate):
    excluded_categories = ("Cn", "Cs", "Co")
    chars = [
        char
        for char in map(chr, range(0x10000))
        if unicodedata.ucd_3_2_0.category(char) not in excluded_categories
    ]
    texts = ["x".join(chars[start : start + 50]) for start in range(0, len(chars), 50)]
    assert evaluate(fold, texts) == {text: plain.normalize_text(text) for text in texts}


def test_words_returns_normalized_tokens(evaluate):
    expected = {" Pão  de\xa0PÃO! ": ["pao", "de", "pao"], "🔥": [], "": [], None: None}
    assert evaluate(words, expected) == expected


def test_strict_json_accepts_exactly_standard_json(spark, evaluate):
    # Fuzz the parser with valid JSON mutated by randomly inserting or removing characters.
    rng = random.Random(1)
    seed_texts = [
        '{"a": [1, -2.5e3, true, null], "b": {"c": "x\\"\\u00e9"}}',
        ' [{"a": 1}, 0]\n',
        '"text"',
        "10",
        "null",
    ]
    texts = [
        "",
        "NaN",
        "[1,]",
        "{'a': 1}",
        "1 2",
        "1,2",
        '{"a":1}]',
        "1],[2",
        "﻿{}",
        "{}\f",
        '"a\tb"',
        "01",
        "{}//",
    ]
    for _ in range(3000):
        text = rng.choice(seed_texts)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'[]{},:"\\ 0.e-+\n'])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    is_json = evaluate(lambda text: strict_json.parse(spark, text).isNotNull(), texts)
    assert is_json == {
        text: plain.parse_strict_json(text) is not plain.NOT_JSON for text in texts
    }


def test_duplicate_json_keys_keep_last_value(spark, evaluate):
    text = '{"a": 1, "A": 2, "a": "last"}'
    fields = evaluate(
        lambda value: to_json(strict_json.fields(strict_json.parse(spark, value))),
        [text],
    )
    assert json.loads(fields[text]) == {"a": "last", "A": 2}


def test_infers_json_value_types(spark, evaluate):
    expected = {
        "null": "null",
        '"1"': "string",
        "false": "boolean",
        "-0": "long",
        "9223372036854775807": "long",
        "9223372036854775808": "double",
        "1.0": "double",
        "1e2": "double",
        "{}": "struct",
        '[1, "a"]': "array",
    }
    assert (
        evaluate(
            lambda text: strict_json.kind(strict_json.parse(spark, text)), expected
        )
        == expected
    )


def test_quote_scalars_preserves_strings_of_any_length(evaluate):
    texts = [
        '[1.50, -0, 1E+3, null, "a 1 \\" true\\\\", {"3": 4}]',
        json.dumps(['"7\\' * 200_000, *range(20_000)]),
    ]
    for text, quoted in evaluate(strict_json.quote_scalars, texts).items():
        assert json.loads(quoted) == json.loads(text, parse_int=str, parse_float=str)
    assert evaluate(strict_json.quote_scalars, ["[true,null,false]"]) == {
        "[true,null,false]": '["true",null,"false"]'
    }


def test_parses_iso_timestamps(evaluate):
    noon = utc_timestamp("2024-05-01T12:00:00")
    expected = {
        "2024-05-01T12:00:00Z": noon,
        "2024-05-01T09:00:00-03:00": noon,
        "2024-05-01T09:00:00-0300": noon,
        "2024-05-01T09:00-03": noon,
        "20240501T173000+0530": noon,
        "2024-05-01T12:00:00,25Z": noon.replace(microsecond=250_000),
        "2024-05-01T12:00:00.123456789Z": noon.replace(microsecond=123_456),
    }
    invalid = [
        "2024-05-01T12:00:00",
        "2024-05-01 12:00:00Z",
        "2024-05-01",
        "2023-02-29T12:00:00Z",
        "",
        None,
    ]
    invalid += [
        "2024-05-01T25:00:00Z",
        "2024-05-01T12:00:00+25:00",
        "2024-05-01T12:00:00Z\n",
        "01/05/2024 12:00",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(times.iso_instant, expected) == expected


def test_parses_timestamps_from_file_names(evaluate):
    scraped_at = utc_timestamp("2024-05-01T09:30:00")
    expected = dict.fromkeys(
        [
            "a-20240501-093000.json",
            "a-b-20240501-093000999.json",
            "-20240501093000.json",
        ],
        scraped_at,
    )
    expected |= dict.fromkeys(
        [
            "20240501093000.json",
            "a-20240501-093060.json",
            "a-2024050١-093000.json",
            "-.json",
        ]
    )
    assert evaluate(times.time_in_file_name, expected) == expected


def test_date_truncation_uses_utc_regardless_of_session_time_zone(evaluate):
    def truncate_to_periods(timestamp):
        return array(
            times.utc_day(timestamp),
            times.utc_week(timestamp),
            times.utc_month(timestamp),
        )

    expected = {
        utc_timestamp("2024-04-01T00:00:00"): [date(2024, 4, 1)] * 3,
        utc_timestamp("1969-12-31T23:59:59.5"): [
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ],
    }
    assert evaluate(truncate_to_periods, expected, "timestamp") == expected


def test_usable_prices_are_positive_and_finite(evaluate):
    prices = [0.01, 0.0, -1.0, float("inf"), float("nan"), None]
    assert list(evaluate(is_usable_price, prices, "double").values()) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_parses_prices_from_text(evaluate):
    expected = {
        "R$ 1.234,50": 1234.5,
        "R\xa0$7": 7.0,
        "1234,5": 1234.5,
        "1.234.567": 1234567.0,
        "0,00": 0.0,
    }
    expected |= dict.fromkeys(
        ["1.5", "1234.567", "1,234", ",5", "-1", "2 por R$ 3", "R$", "1\n", None]
    )
    assert evaluate(price_from_text, expected) == expected


def test_parses_package_sizes(evaluate):
    valid_sizes = {
        "6 x 350ml": (2.1, "l"),
        "1,5L": (1.5, "l"),
        "200GR": (0.2, "kg"),
        "2X12 Unidades": (24.0, "un"),
    }
    expected = {
        text: {"quantity": quantity, "base_unit": unit}
        for text, (quantity, unit) in valid_sizes.items()
    }
    expected |= dict.fromkeys(
        ["0g", "0x1l", "kg", "c/ 12", "aprox. 800g", "1\xa0kg", "1kg\n", None]
    )
    assert evaluate(package_size, expected) == expected


def test_content_key_is_callable_from_sql(spark):
    register_content_key(spark)
    keys = spark.sql(
        "SELECT content_key('Pão'), content_key(''), content_key(NULL)"
    ).first()
    assert tuple(keys) == (plain.md5("Pão"), plain.md5(""), None)
