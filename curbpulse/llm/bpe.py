"""Encode texts to byte-level BPE token ids and decode them, without a shuffle.

The tokenizer file is read once on the driver and broadcast; its size scales with the vocabulary.
Token ids match those produced by the ``tokenizers`` library.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import to_list_array
from curbpulse.llm.bpe_transducer import BpeTransducer
from curbpulse.llm.texts import map_texts, ship_library

# Number of characters or token ids passed to the transducer per chunk.
_CHUNK_SIZE = 16_384


def encode_texts(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Add a ``token_ids`` column and, with ``round_trip``, decode it into ``decoded_text``.

    Special tokens in the text map to their ids, and no extra tokens are inserted. Null or empty text
    produces an empty array. Each row is encoded independently, including duplicates. Input columns
    pass through unless they share a name with an output column.
    """
    transducer_bc = docs.sparkSession.sparkContext.broadcast(
        BpeTransducer(tokenizer_path)
    )

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = _encode_batch(transducer_bc.value, texts)
        return {
            "token_ids": ids,
            "decoded_text": round_trip and _decode_batch(transducer_bc.value, ids),
        }

    schema = "token_ids ARRAY<INT>" + (", decoded_text STRING" if round_trip else "")
    return map_texts(docs, encode, schema)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``decoded_text`` by decoding ``token_ids``, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    ship_library(df.sparkSession)
    transducer_bc = df.sparkSession.sparkContext.broadcast(
        BpeTransducer(tokenizer_path)
    )

    @F.arrow_udf("STRING")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_batch(transducer_bc.value, ids)

    return df.withColumn("decoded_text", decode(F.coalesce("token_ids", F.array())))


def _encode_batch(transducer: BpeTransducer, texts: pa.Array) -> pa.ListArray:
    packed_ids = [
        b"".join(transducer.encode(_chunks(text.decode())))
        for text in texts.to_pylist()
    ]
    values = np.frombuffer(b"".join(packed_ids), np.int32)
    return to_list_array(
        values, [len(packed) // values.itemsize for packed in packed_ids]
    )


def _decode_batch(transducer: BpeTransducer, id_lists: pa.ListArray) -> pa.Array:
    texts = ["".join(transducer.decode(_chunks(ids.values))) for ids in id_lists]
    return pa.array(texts, pa.string())


def _chunks(values: Sequence) -> Iterator[Sequence]:
    return (
        values[start : start + _CHUNK_SIZE]
        for start in range(0, len(values), _CHUNK_SIZE)
    )
