"""Tests for column expressions against hand-computed expected values."""

import csv
import io
import math
import random
from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql.functions import bool_or, col, substring_index, transform, when

from heritally.functions import codes, csv_lines, geo, place_names, times
from tests.support import make_df


def assert_maps(spark, column_fn, cases: dict):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(df.select("text", column_fn(col("text"))).collect()) == cases


def test_clean_place_name_strips_markup_and_place_types(spark):
    cases = {
        "[[Kyiv]]": "Kyiv",
        "[[Dnipro (city)|Dnipro]]": "Dnipro",
        "[[Зоря|тут (там)]]": "Зоря",
        "м. Київ": "Київ",
        "смт&nbsp;Ворохта": "Ворохта",
        "с-ще\N{NO-BREAK SPACE}Гай,": "Гай",
        "Гайська сільська рада": "Гайська",
        "Одеський р-н": "Одеський район",
        "'''Кам’янка'''": "Кам'янка",
        "\t Яр \r\n": "Яр",
        None: None,
    }
    assert_maps(spark, place_names.clean_place_name, cases)


def test_cleaning_steps_are_literal_and_ordered(spark):
    cases = {
        "сел. Зоря": "сел Зоря",
        "Новоселове": "Новове",
        "с[[. Яр": "Яр",
        "се.ло Яр": "Яр",
        "СЕЛО Яр": "СЕЛО Яр",
        "’’Яр": "''Яр",
        "\N{EM SPACE}Яр": "\N{EM SPACE}Яр",
        "(": "",
        "||": "",
    }
    assert_maps(spark, place_names.clean_place_name, cases)


def test_cases_cover_every_cleaning_step(spark):
    cases = {
        "Яр р-н": "Яр район",
        "Яр сільська рада": "Яр",
        "Яр селищна рада": "Яр",
        "[[Яр": "Яр",
        "Яр]]": "Яр",
        "Білий&nbsp;Яр": "Білий Яр",
        "Білий\N{NO-BREAK SPACE}Яр": "Білий Яр",
        "м.Яр": "Яр",
        "місто Яр": "Яр",
        "с.Яр": "Яр",
        "С.Яр": "Яр",
        "Яр.": "Яр",
        "село Яр": "Яр",
        "смт Яр": "Яр",
        "Смт Яр": "Яр",
        "с-ще Яр": "Яр",
        "с-щ Яр": "Яр",
        "'''Яр": "Яр",
        "''Яр": "Яр",
        "Яр,": "Яр",
        "В’язи": "В'язи",
        "В”язи": "В'язи",
        "Яр(2)": "Яр",
        "Яр|тут": "Яр",
        "\tЯр\n": "Яр",
    }
    assert_maps(spark, place_names.clean_place_name, cases)

    steps = place_names.cleaning_steps()
    leave_one_out = (steps[:n] + steps[n + 1 :] for n in range(len(steps)))
    cleaned_cols = (
        reduce(lambda text, step: step(text), remaining_steps, col("text"))
        for remaining_steps in leave_one_out
    )
    cases_df = make_df(spark, "text string, wanted string", cases.items())
    # Run one query per variant: in a single query, Spark's generated code would double with every shared step.
    step_required = [
        cases_df.agg(bool_or(cleaned_col != col("wanted"))).first()[0]
        for cleaned_col in cleaned_cols
    ]
    # Only one step is redundant, because all dots are removed before it runs.
    assert [
        place_names.CLEANING_REPLACEMENTS[n]
        for n, required in enumerate(step_required)
        if not required
    ] == [("сел.", "")]


def test_clean_place_name_accepts_custom_rules(spark):
    rules = [("сел.", "")]
    assert_maps(
        spark,
        lambda text: place_names.clean_place_name(text, rules),
        {"сел. Новоселове (2)": "Новоселове"},
    )


def test_loose_spelling_normalizes_case_punctuation_diacritics_and_homoglyphs(spark):
    variants = ["Кам'яний Гай", "КАМʼЯНИЙ-ГАЙ", "Кaм'янии\N{COMBINING BREVE}  Гaй!"]
    assert_maps(
        spark, place_names.loose_spelling, dict.fromkeys(variants, "камянии гаи")
    )


def test_type_word_extracts_place_type_prefix(spark):
    cases = {
        "м. Київ": "м.",
        "с.&nbsp;[[Яр]]": "с.",
        " смт Яр": "смт",
        "[[Яр]]": "",
        "Кам'янка": "",
        None: None,
    }
    assert_maps(spark, place_names.type_word, cases)


def test_old_code_is_extracted_by_position(spark):
    cases = {
        "51-101-0001": "5110100000",
        "80-391-0001": "8000000000",
        "85-364-0001": "8500000000",
        " 51-101-0001": " 5-1000000",
        "51-1": "51100000",
        "": "00000",
        None: None,
    }
    assert_maps(spark, codes.old_code_of_id, cases)


def test_well_formed_ids(spark):
    malformed = [
        "14-101-001",
        "14-101-0001\n",
        " 14-101-0001",
        "１4-101-0001",
        "14–101–0001",
        "",
    ]
    cases = {"14-101-0001": True, "14-101-000123": True} | dict.fromkeys(
        malformed, False
    )
    assert_maps(spark, codes.is_well_formed_id, cases)


def test_iso_timestamps_default_to_midnight_and_utc(spark):
    cases = {
        "2022-10-01T10:00:00Z": datetime(2022, 10, 1, 10),
        "2022-10-01 10:00:00": datetime(2022, 10, 1, 10),
        "2022-10-01": datetime(2022, 10, 1),
        "2022-10-01T01:00:00+02:30": datetime(2022, 9, 30, 22, 30),
        "2022-10-01T10:00:00.9999999999Z": datetime(2022, 10, 1, 10, 0, 0, 999999),
        "\t2024-02-29T10:00:00-05:00 \n": datetime(2024, 2, 29, 15),
        "2022-1-5 9:30": datetime(2022, 1, 5, 9, 30),
        "2022-10-01T10:00:00-0130": datetime(2022, 10, 1, 11, 30),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    unparseable = [
        None,
        "",
        "2022",
        "10:00:00",
        "now",
        "2023-02-29",
        "2022-10-01T24:00:00Z",
        "2022-10-01Z",
    ]
    assert_maps(spark, times.parse_iso_time, cases | dict.fromkeys(unparseable))


def test_years_and_windows_are_utc(spark):
    def get_year(text):
        return times.utc_year(times.parse_iso_time(text))

    def get_window_start(text):
        return times.window_start(times.window_number(times.parse_iso_time(text)))

    assert_maps(
        spark, get_year, {"2023-01-01T00:00:00Z": 2023, "1969-12-31T23:59:59.5Z": 1969}
    )
    expected_starts = {
        "2022-10-16T23:59:59.999999Z": datetime(2022, 9, 16),
        "2022-10-17": datetime(2022, 10, 17),
        "1969-12-31": datetime(1969, 12, 1),
    }
    assert_maps(spark, get_window_start, expected_starts)


def test_parse_point_requires_plain_decimals_within_range(spark):
    def is_valid_point(text):
        return geo.parse_point(
            substring_index(text, "/", 1), substring_index(text, "/", -1)
        ).isNotNull()

    valid_points = ["48.5/30", "-90/180.0", "0/0.1"]
    invalid_points = [
        "0/-0.0",
        "90.01/30",
        "48/-181",
        "48,5/30",
        "48./30",
        "+48/30",
        "48/30\n",
        "4e1/30",
        "NaN/1",
    ]
    assert_maps(
        spark,
        is_valid_point,
        dict.fromkeys(valid_points, True) | dict.fromkeys(invalid_points, False),
    )


def test_distances_are_great_circle(spark):
    rows = [
        ("0", "1", "90", "0"),
        ("0", "179.5", "0", "-179.5"),
        ("10", "20", "-10", "-160"),
        ("1", "1", None, "1"),
    ]
    pairs_df = make_df(spark, "a string, b string, c string, d string", rows)
    distance_km = geo.distance_km(
        geo.parse_point(pairs_df.a, pairs_df.b), geo.parse_point(pairs_df.c, pairs_df.d)
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    assert [row[0] for row in pairs_df.select(distance_km).collect()] == pytest.approx(
        [90 * km_per_degree, km_per_degree, 180 * km_per_degree, None]
    )


def test_csv_fields_round_trip(spark):
    rng = random.Random(3)
    records = [
        ["".join(rng.choices('a,"\\ я', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    records += [['"' * 50_000, "x"], ["y"] * 20_000]
    cases = {}
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        cases[buffer.getvalue()] = [field or None for field in record]

    def parse_line(line):
        return when(
            csv_lines.has_valid_quoting(line),
            transform(csv_lines.split_raw_fields(line), csv_lines.field_value),
        )

    assert_maps(
        spark,
        parse_line,
        cases | dict.fromkeys(['a"b', '"a', '"a"b,c', ' "a"', '"a" ', '"""', '"a"\n']),
    )
