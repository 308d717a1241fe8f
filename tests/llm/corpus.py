"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.deployment import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "ra", "ne", "so", "pa"),
    "bb": ("sch", "ür", "ein", "zu", "berg", "öl", "ach", "tz"),
    "cc": ("да", "ми", "ро", "ку", "ле", "ня", "во", "си"),
}
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row key shard slot position size rate copies node other count words place shingle value kind "
    "start end id leaks lang_pred toxicity n_tokens unit _fields _found _plan _row _guess _origin"
).split()


def random_words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) or 1)
        edited[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return edited


def documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(num_partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and long texts, and a duplicate."""
    rng = random.Random(5)
    duplicate_row = (7, " ".join(random_words(rng, 30)), "aa", "web")
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n ", "aa", "books"),
        (4, "12 + 30 = 42 \x00 😀", "bb", "books"),
        (5, " ".join(random_words(rng, 120_000)), "aa", "web"),
        (6, "ka" * 300_000, "aa", None),
        duplicate_row,
        duplicate_row,
        (None, " ".join(random_words(rng, 40, "bb")), "bb", "web"),
        (None, None, None, None),
    ]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return `edge_case_rows` as a DataFrame, with `CONFLICTING_COLUMNS` as extra columns."""
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMNS}
    return (
        frame(spark, edge_case_rows(), DOCUMENT_SCHEMA)
        .withColumns(extra_columns)
        .repartition(2)
    )


def assert_extra_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and the extra columns are unchanged.

    Checks the columns added by `edge_case_documents`, except those in `overwritten`.
    """
    assert len(set(result.columns)) == len(result.columns)
    names = [name for name in CONFLICTING_COLUMNS if name not in overwritten]
    assert result.select(*names).distinct().collect() == [
        tuple(f"own {name}" for name in names)
    ]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
