"""Small synthetic test corpora. Texts are generated from random syllables or written by hand."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": ["sk", "or", "vik", "en", "fj", "ård", "hei", "m"],
    "south": ["la", "mi", "ño", "ca", "tu", "es", "pa", "dí"],
    "east": ["ми", "ра", "то", "ску", "же", "вы", "на", "л"],
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key row found count hash words node unit number digest rank_ of _order _lane _start _keys"
    " _mix _overlap _exception _prediction a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in each column, wordless and very long texts, and a duplicate."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\n",
        "123 ?!",
        "é",
        "Ab\x0bCD\u00a0e \U0001f600\x00",
        generate_text(rng, 30_000),
    ]
    rows = [(first_id + i, text, "north", "odd") for i, text in enumerate(texts)]
    duplicate_row = (first_id + 20, generate_text(rng, 40), "north", "odd")
    null_rows = [
        (None, generate_text(rng, 30), "north", "odd"),
        (first_id + 21, generate_text(rng, 30), None, None),
    ]
    return [*rows, duplicate_row, duplicate_row, *null_rows]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``rows`` and add the conflicting columns."""
    return with_conflicting_columns(create_dataframe(spark, DOCUMENT_SCHEMA, rows))


def texts_as_documents(spark: SparkSession, texts) -> DataFrame:
    return documents(spark, [(i, text, "north", "web") for i, text in enumerate(texts)])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    values = df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first()
    assert set(values) == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())
