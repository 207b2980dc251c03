"""Add derived columns to a DataFrame of texts using built-in expressions or Arrow UDFs."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import curbpulse
from curbpulse.llm.arrays import slice_by_size
from curbpulse.storage import SharedPath, new_folder

# Takes a binary array of non-null texts and returns one column per output field.
BlockFunction = Callable[[pa.Array], Mapping[str, object]]

_contexts_with_library = weakref.WeakSet()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is wrapped in a generator so that it is evaluated once per row, no matter how often
    downstream filters and lambda functions reference its fields.
    """
    fields = F.inline(F.array(struct_col))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, other_columns), fields)


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to avoid collisions with input columns or files."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs. Duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def map_texts(
    docs: DataFrame,
    function: BlockFunction,
    schema: str,
    text: Column | None = None,
    block_bytes: int = 1_000_000,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``text`` (``sanitized_text`` by default).

    ``function`` receives one block at a time, so its memory use is independent of the session's
    batch size. Only the text is serialized to Python; other columns stay in the JVM.
    """
    ship_library(docs.sparkSession)
    spark_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(spark_type))

    def process_block(block: pa.Array) -> pa.StructArray:
        columns = function(block)
        arrays = [pa.array(columns[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_block(block) for block in text_blocks(texts, block_bytes)]
        )

    batch_udf = F.arrow_udf(process_batch, spark_type)
    return with_struct_fields(
        docs, batch_udf(sanitized_text() if text is None else text)
    )


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.BinaryArray]:
    """Batch texts into binary blocks of at most ``block_bytes``. A longer text gets its own block."""
    texts = texts.cast(pa.binary())
    return (
        texts[part]
        for part in slice_by_size(pc.binary_length(texts).to_numpy(), block_bytes)
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    package = Path(curbpulse.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = SharedPath(spark, new_folder(spark, "library")).absolute()
    folder.add_bytes(name := f"{unique_name(package.name)}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri)
    _contexts_with_library.add(spark.sparkContext)
