"""Helpers for building small test corpora. All text, insults and addresses in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloft.llm.corpus import TABLE_SCHEMAS
from starloft.sources.literals import create_literal_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fi": "ka ki ku la lä mi tu vo ss yö".split(),
    "ru": "на по ст ро ко ли де жи вы ть".split(),
    "uk": "її ці ґа ня ві ти щ є ук ах".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "12 34 !?",
    "́",
    "\0",
    "x",
    "📦\xa0É é",
    "a\r\nb\n\na\r\n",
    "w" * 70_000,
]


def generate_text(seed: int, word_count: int, lang: str = "en") -> str:
    """Generate ten-word sentences, drawing every third word from a small set of short words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=1 if i % 3 == 1 else 4))
        for i in range(word_count)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, word_count, 10)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that could cause name collisions or quoting errors, each with its name as its value."""
    return df.select(
        "*", *[lit(name).alias(name) for name in ("given", "odd.name", *names)]
    )


def assert_extra_columns_preserved(rows: Sequence, *names: str) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in ("given", "odd.name", *names)
    )


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and omitted trailing columns are null."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
