"""Small synthetic corpora for tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import get_sample_dir

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}
_SYLLABLES = "ba ke lo mi nu ra se ti vo zu é ß ñ 語".split()


def prose(seed: int, n_words: int = 120, syllables: list[str] = _SYLLABLES) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(n_words)
    ]
    sentences = [" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10)]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edge_case_documents() -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate IDs and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "One"),
        (904, "TWO Wörds\0É"),
        (905, "no break here\x1c\x85 😀 İ"),
        (906, prose(906, 70_000)),
        (907, "x" * 30_000),
        (None, prose(908)),
        (None, None),
        (909, prose(909)),
        (909, prose(909)),
        (910, prose(910)),
        (910, prose(911)),
        (-(2**63), prose(912)),
        (2**63 - 1, prose(913)),
    ]


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, padding short rows with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], r)) for r in rows], pa.schema(SCHEMAS[name])
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)


def write_tables(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table as a Parquet file, leaving unspecified tables empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def sample_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns set to their own names, including one whose name needs quoting."""
    return df.withColumns({name: F.lit(name) for name in (*names, "a.b`c")})


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
