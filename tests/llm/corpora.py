"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.execution import create_local_df
from tests.helpers import get_physical_plan

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row size digest kept rank root start count _slice".split()
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate text from a synthetic vocabulary with skewed word frequencies."""
    rng = random.Random(seed)
    syllables = "ba ke mi no ru sa te li on ar ü é".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 3, 4))))
        return word + rng.choice(("",) * 10 + (",", "."))

    return " ".join(generate_word() for _ in range(num_words))


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Create a near-duplicate by randomly replacing, deleting or inserting words."""
    rng, words = random.Random(seed), text.split()
    for edit_index in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"new{seed}x{edit_index}"
        words[pos : pos + 1] = rng.choice(([new_word], [], [new_word, words[pos]]))
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` rows."""
    return create_local_df(
        spark, "doc_id long, text string, source string", rows
    ).coalesce(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and randomised row order."""
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return table(spark, rows)


def make_edge_case_rows() -> list[tuple]:
    """Return sorted rows covering nulls, empty and very long texts, and duplicate rows and IDs."""
    duplicate_text = generate_text(80, 1)
    return [
        (-(2**63), generate_text(40, 2), "a"),
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n ", "b"),
        (4, duplicate_text, "b"),
        (4, duplicate_text, "b"),
        (5, "a " + generate_text(50, 3), None),
        (5, "b " + generate_text(50, 4), "a"),
        (6, generate_text(30_000, 5), "b"),
        (7, "x" * 20_000, "é"),
        (8, "naïve 中文 😀\x00 e\u0301\r\n", "é"),
        (2**63 - 1, duplicate_text.replace(" ", "  "), "a"),
        (None, generate_text(60, 6), "a"),
    ]


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of edge-case rows with extra columns that collide with internal names."""
    return table(spark, make_edge_case_rows()).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def has_shuffle(df: DataFrame, capsys) -> bool:
    """Return whether the physical plan contains a shuffle. Broadcast exchanges do not count."""
    return ") Exchange" in get_physical_plan(df, capsys)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows), "a document appears twice"
    return rows_by_id


def to_sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to sorted tuples, for comparing results that may contain duplicate IDs."""
    if isinstance(rows, DataFrame):
        rows = zip(*rows.toArrow().to_pydict().values())
    return sorted(map(tuple, rows), key=repr)
