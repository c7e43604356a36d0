"""Synthetic texts and helpers for building corpus tables from rows."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.llm.tables import SCHEMAS

_SYLLABLES = "ba ke li mo nu ra se ti vo wu an el".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random synthetic words, with shorter words recurring more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "One",
    " one\n",
    "Éa ÉA éa İ ΟΔΟΣ é 🙂 漢字 a\xa0b c\x1cd\x00e\x85f",
    "a b c a b c\na b c a b c\n\n\n \n \na b c a b c\r\n#*$%&|<> <|endoftext|> it's",
    "x " * 300,
    "y" * 30_000,
    generate_text(1, 40_000),
    generate_text(2, 80),
    generate_text(2, 80),
    generate_text(2, 80).upper() + " more",
    generate_text(3, 50) + "\n" + generate_text(3, 20),
]
EDGE_CASE_DOCUMENTS = [
    (
        doc_id,
        text,
        None,
        ["a", "B", None, "é", ""][doc_id % 5],
        len(text) if text else None,
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
]
# Rows with null or duplicate document IDs.
INVALID_KEY_DOCUMENTS = [
    (None, generate_text(4, 60)),
    (None, None),
    *[(77, generate_text(5, 60), "en", "a")] * 3,
    (77, generate_text(6, 60)),
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    band bands cell component copies copy count fingerprint first gain group height hub id ids index item key kept label
    length level n n_chars n_known n_tokens n_words node offset part phase piece position rank rate root row rows score
    sequence_id size slot start target trusted value weight word findings redacted digest body code radius""".split()


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to Arrow using the table's schema, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from rows, adding placeholder columns to expose column name collisions."""
    df = spark.createDataFrame(to_arrow_table(table_name, rows)).coalesce(2)
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def write_table(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    pq.write_table(to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet")


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the documents table in ``data_dir`` and any extra tables."""
    with duckdb.connect() as connection:
        for name, table in {
            "documents": pq.read_table(f"{data_dir}/documents.parquet"),
            **extra_tables,
        }.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
