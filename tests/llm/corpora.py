"""Small test corpora. All texts, words and insults in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tun", "ser", "pa", "ri", "olk", "ne", "vit"],
    "bb": ["zé", "gou", "bra", "èch", "dy", "ço", "aux", "fli", "jé", "ôm"],
    "cc": ["жу", "ка", "мо", "при", "ен", "ст", "вы", "ло", "ды", "щи"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 345 ?!",
    "naïve café 😀👩‍👩‍👧 漢字かな ｆｕｌｌ é",
    "nul\x00byte and <|endoftext|> as plain words",
    "it's  they'LL  go  　 on,.\n\n  indented.\r\n\u0085 end  ",
    "long" * 5_000,
    "a long text goes on. " * 120_000,
]

# Names that collide with the operators' internal columns or need special handling.
CONFLICTING_COLUMNS = (
    "id ID_ digest rank winner place row size side kept label vector score language component"
    " score_vote raw fold draw weight features prediction probability ids a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_schema}"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add passthrough columns that an operator must neither read nor modify."""
    return df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, output_col: str | None = None
) -> list:
    """Assert that the passthrough columns are unchanged, and return the collected rows."""
    assert [c for c in result_df.columns if c != output_col] == [
        c for c in input_df.columns if c != output_col
    ]
    rows = result_df.collect()
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name != output_col
    } <= {"mine"}
    return rows


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with IDs from 9000, a duplicate row and two rows with null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, 9000))
    return [*rows, rows[5], (None, "no id here"), (None, None)]
