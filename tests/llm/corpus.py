"""Small test corpora. All words and texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlake.schemas import INT, LONG, STRING, columns
from tests.builders import table

DOCUMENTS = columns(doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG)
LABELS = columns(doc_id=LONG, toxic=INT)
BENCHMARK = columns(item_id=LONG, text=STRING)

# Names of the operators' temporary columns, plus two names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"key row id digest order first node label result lost lost_key line site number others repeats matches".split(),
    *"other use size target weight draw count copies _chunk".split(),
    "with.dot",
    "with`tick",
)


def random_words(
    rng: Random, count: int, letters: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: Random, count: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join(random_words(rng, count, letters))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema=DOCUMENTS) -> DataFrame:
    """Create a DataFrame with three partitions. Rows may omit trailing columns."""
    return table(
        spark, (dict(zip(schema.names, row)) for row in rows), schema
    ).repartition(3, schema.names[0])


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text, using its index as ``doc_id``."""
    return make_df(spark, enumerate(texts))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts and words, and duplicate ids and rows."""
    rng = Random(5)
    duplicate_row = (7, random_text(rng, 40), "aa", "s1", 1)
    return [
        (1, None, "aa", "s1", None),
        (2, "", None, "s2", 0),
        (3, " \t\n\r\n", "aa", None, 5),
        (4, "?! 12 …", "bb", "", 7),
        (None, random_text(rng, 30), "bb", "s1", 1),
        (None, None, None, None, None),
        (5, random_text(rng, 30), "aa", "s2", 1),
        (5, random_text(rng, 30), "aa", "s2", 1),
        (6, random_text(rng, 60_000), "aa", "s1", 1),
        duplicate_row,
        duplicate_row,
        (8, "x" * 300_000, "bb", "s3", 1),
        (-(2**63), "İstanbul ẞ 𝒳 \U0001f332 日本語 nul\0byte", "bb", "\U0001f332", 1),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMN_NAMES`` columns and a map column, which Spark can neither sort nor hash."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
        F.expr("map(1, 2) AS tags"),
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
