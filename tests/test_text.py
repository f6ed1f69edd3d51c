"""Tests for parsing names from rule text, free-text carts and CSV lines. All malformed input is synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate
from tillroll.functions import text

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
edge_case_text = st.text("ab ,'\"\\[]{}()\n\t.$é抹🌶", max_size=8)


def parse_rule_sides(spark, sides: list) -> list:
    return evaluate(
        spark, F.when(text.is_name_set("value"), text.parse_name_set("value")), sides
    )


def test_valid_rule_sides_parse_to_sorted_sets(spark):
    sides = {
        "frozenset({'Plum', \"Cook's Tart\"})": ["Cook's Tart", "Plum"],
        "  [ 'b' ,'a',  'b' ]  ": ["a", "b"],
        "['Rye, Seeded', ' Oat ']": [" Oat ", "Rye, Seeded"],
        r"['6\" \'Tart\'', 'Back\\slash', '\n']": ["6\" 'Tart'", "Back\\slash", "n"],
        "[\"a', 'b\"]": ["a', 'b"],
        "['']": [""],
        "['🌶', 'Ａ']": ["Ａ", "🌶"],
    }
    assert parse_rule_sides(spark, list(sides)) == list(sides.values())


def test_malformed_rule_sides_are_rejected(spark):
    sides = [
        None,
        "",
        "[]",
        "frozenset()",
        "frozenset({})",
        "Plum",
        "[Plum]",
        "['a',]",
        "['a' 'b']",
        "['a'",
        "['a\\']",
    ]
    sides += [
        "{'a'}",
        "frozenset(['a'])",
        "['a'})",
        "\t['a']",
        "['a']\n",
        "['a'] + ['b']",
        "[str(1)]",
    ]
    assert parse_rule_sides(spark, sides) == [None] * len(sides)


def test_very_long_rule_sides_parse_without_truncation(spark):
    names = sorted(f"name {i}" for i in range(20_000))
    sides = [
        str(names),
        str(names)[:-1],
        "['" + "\\'" * 100_000 + "']",
        "[" + " " * 200_000,
    ]
    assert parse_rule_sides(spark, sides) == [names, None, ["'" * 100_000], None]


@hypothesis_settings
@given(
    st.lists(st.lists(edge_case_text, min_size=1, max_size=4), min_size=40, max_size=60)
)
def test_name_lists_round_trip(spark, name_lists):
    formatted = evaluate(
        spark, text.format_name_list("value"), name_lists, "array<string>"
    )
    assert parse_rule_sides(spark, formatted) == [
        sorted(set(names)) for names in name_lists
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(edge_case_text, min_size=1, max_size=5), min_size=40, max_size=60
    ),
    st.booleans(),
)
def test_split_csv_line_parses_csv_writer_output(spark, records, quote_all):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, text.split_csv_line("value"), list(map(to_csv_line, records)))
        == records
    )


def test_split_terms_trims_whitespace_and_drops_empty_terms(spark):
    carts = {
        " plum ,\toat  milk\n,, ,plum": ["plum", "oat  milk", "plum"],
        "\u00a0rye\u2003,\u3000,a;b": ["rye", "a;b"],
        "": [],
        None: None,
    }
    assert evaluate(spark, text.split_terms("value"), list(carts)) == list(
        carts.values()
    )


def test_is_similar_name_matches_case_insensitive_substrings(spark):
    names = {
        "Net of PLUMS": True,
        "lu": True,
        "": True,
        "Pl.m": False,
        "Plüm": False,
        None: None,
    }
    assert evaluate(
        spark, text.is_similar_name("value", F.lit("Plum")), list(names)
    ) == list(names.values())
