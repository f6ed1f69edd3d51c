"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import zip_longest

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.scratch import create_local_dataframe

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ki", "ro", "ta", "mu", "ne", "sho", "ri"],
    "ül": ["ül", "sch", "ber", "gen", "ta", "ung", "ach", "öl"],
    "zh": ["жи", "ра", "но", "ско", "ве", "ду", "ri", "ль"],
}

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    "row doc key weight part rows_before weight_before copies wanted copy value name bytes position last rank bucket "
    "node component keeper keep_id kept n_shingles ids start length offset first block epoch quota target taken "
    "source_size row_number own_source count gram query terms split content a.b c`d"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new random words."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_edge_case_rows() -> list[tuple]:
    """Build regular document rows followed by edge cases such as nulls, duplicates, Unicode and very long texts."""
    rng, languages = random.Random(1), list(SYLLABLES)
    rows = [
        (
            doc_id,
            generate_text(rng, rng.randint(20, 120), languages[doc_id % 3]),
            languages[doc_id % 3],
            f"s{doc_id % 4}",
            1,
        )
        for doc_id in range(10, 70)
    ]
    long_text = generate_text(rng, 60_000)
    return [
        *rows,
        *[rows[0]] * 2,
        (11, generate_text(rng, 30), "ka", "s0", 2),
        (12, rows[2][1], None, "other", None),
        (None, rows[3][1], "ül", None, 3),
        *[(None, generate_text(rng, 25), None, None, None)] * 2,
        (None, None, None, None, None),
        (-5, rows[4][1].replace(" ", " \t\r\n", 3), "zh", "s1", 4),
        (2**63 - 1, rows[5][1].upper(), "ka", "s1", 5),
        (0, None, "ka", "s2", 0),
        *[(1, "", "ka", "s2", 0)] * 2,
        (2, " \n\x0b\x0c", "ka", "", 4),
        (3, "kaki", "ka", "Ä", 4),
        (4, " Ka ki é ́ΟΔΟΣ İ 🌶 \x00 a\x1cb it's <|endoftext|>x ", None, "🌶", 9),
        (5, "12345 +++ 678", "ka", "￿", 13),
        (6, long_text, "ka", "s3", None),
        (7, long_text + " ka", "ka", "s3", None),
        (8, long_text.replace(" ", "  "), "ka", "s3", None),
    ]


EDGE_CASE_ROWS = build_edge_case_rows()


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls."""
    padded_rows = ([value for _, value in zip_longest(COLUMNS, row)] for row in rows)
    return create_local_dataframe(spark, padded_rows, SCHEMA).repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add map columns (a type Spark cannot order) whose names collide with the operators' internal columns."""
    map_col = F.create_map(F.lit("extra"), F.lit(1))
    return df.withColumns(
        {
            name: map_col
            for name in (*CLASHING_NAMES, *extra_names)
            if name not in df.columns
        }
    )


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents table in ``data_dir`` as tuples, without using Spark."""
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=list(COLUMNS))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(query: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(query).fetchall()


def nulls_last(value) -> tuple:
    return (1, 0) if value is None else (0, value)
