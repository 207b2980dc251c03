"""Train a small causal self-attention language model on a corpus, and score texts with it.

Each text is split into words, ASCII-lowercased and encoded as subword ids followed by an
end-of-sequence (EOS) token. Every subword seen in training has its own embedding and output, and is
predicted from the preceding subwords. Unseen subwords map to a single unknown token and share its
probability equally.

Training runs one epoch of local SGD. The corpus is sharded by content hash. In each phase, a subset
of the shards trains independently from the current weights, and Spark averages the results. The
model is therefore independent of input partitioning and task retries.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbpulse.llm.arrays import group_sums, lengths_to_offsets
from curbpulse.llm.attention import (
    FIRST_SYMBOL,
    AttentionNetwork,
    NetworkConfig,
    TokenizedTexts,
)
from curbpulse.llm.texts import map_texts, quoted, ship_library, text_blocks
from curbpulse.llm.word_counts import (
    BLOCK_BYTES,
    BASE_SCORES_SCHEMA,
    UnigramModel,
    TokenizedWords,
)
from curbpulse.storage import stored

_ID_DTYPE = np.dtype("<u2")
# Matches a word and its leading space. Long words are chunked to keep BPE merging linear in time.
_WORD_PART = r" ?[^ ]{1,64}"
_ID_BLOCK_BYTES = 2_000_000
# Weights are summed as fixed-point integers so the result does not depend on shard order.
_WEIGHT_UNIT = 2.0**-24


class SubwordVocabulary:
    """A byte-level BPE vocabulary loaded from a ranks file (a base64 token and its id per line)."""

    def __init__(self, ranks_file: str) -> None:
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        # The EOS token takes the last id.
        self.tokens = [*sorted(self._ranks, key=self._ranks.get), b""]
        if len(self.tokens) > np.iinfo(_ID_DTYPE).max + 1:
            raise ValueError("the ids of the vocabulary must fit 16 bits")
        self._starts_word = np.array([token.startswith(b" ") for token in self.tokens])

    def spell(self, words: pa.Array | pa.ChunkedArray) -> pa.BinaryArray:
        """Encode each word as packed subword ids."""
        joined_words = " ".join(["", *words.to_pylist()])
        ids = self._encoding.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(_ID_DTYPE)
        offsets = np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        return _pack_ids(ids, offsets * _ID_DTYPE.itemsize)

    def encode(
        self, words: TokenizedWords, cached_ids: pa.BinaryArray | None = None
    ) -> pa.BinaryArray:
        """Encode each text as packed ids. BPE only runs on distinct words not in ``cached_ids``."""
        cached_ids = (
            pa.nulls(len(words.distinct), pa.binary())
            if cached_ids is None
            else cached_ids
        )
        is_uncached = cached_ids.is_null()
        encoded_words = pc.replace_with_mask(
            cached_ids, is_uncached, self.spell(words.distinct.filter(is_uncached))
        )
        eos = np.array(len(self.tokens) - 1, _ID_DTYPE).tobytes()
        encodings = pa.concat_arrays([encoded_words, pa.array([eos])])
        indices_with_eos = np.insert(
            words.numbers, np.cumsum(words.counts), len(words.distinct)
        )
        _, offsets, data = encodings.take(indices_with_eos).buffers()
        return _pack_ids(
            data, np.frombuffer(offsets, np.int32)[lengths_to_offsets(words.counts + 1)]
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "words", pat_str=_WORD_PART, mergeable_ranks=ranks, special_tokens={}
        )


@dataclass(frozen=True)
class ScoringModel:
    """A network with lookup tables indexed by subword id.

    ``tokens`` maps each subword to its network token. ``shares`` holds the subword's fraction of
    that token's probability, which is 1 for subwords seen in training.
    """

    network: AttentionNetwork
    tokens: np.ndarray
    shares: np.ndarray

    def scores(self, packed_ids: pa.Array) -> np.ndarray:
        """Return the log10 probability of each text."""
        ids, texts = self.inputs(packed_ids)
        probabilities = self.network.chances(texts) * self.shares.take(ids)
        return group_sums(np.log10(probabilities), texts.lengths)

    def inputs(self, packed_ids: pa.Array) -> tuple[np.ndarray, TokenizedTexts]:
        ids = _unpack_ids(packed_ids)
        lengths = pc.binary_length(packed_ids).to_numpy() // _ID_DTYPE.itemsize
        tokens = self.tokens.take(ids)
        return ids, TokenizedTexts(tokens + FIRST_SYMBOL, tokens, lengths)


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    vocabulary: SubwordVocabulary,
    max_frequent: int = 500_000,
    **options,
) -> DataFrame:
    """Train on the rows matching ``is_training``, then replace every ``text`` with its scores.

    - ``score`` is the log10 probability of the whole text under a network from ``train_model``, to
      which ``options`` are forwarded.
    - ``base_score`` is the unigram log10 probability; see ``UnigramModel``. ``n_tokens`` counts the
      words plus EOS, ``n_known`` those seen in training, and ``train_tokens`` all training tokens.

    A null text is treated as empty and contains only EOS. Duplicate rows are each scored. Other
    columns pass through, unless an output column overwrites them.
    """
    # A placeholder for the first output column ensures that the passthrough struct is never empty.
    docs = docs.withColumn("n_tokens", F.lit(0))
    passthrough = F.struct(*map(quoted, docs.drop("text").columns)).alias("others")
    docs = docs.select(passthrough, is_training.alias("is_training"), "text")
    unigram_model = UnigramModel(docs.filter("is_training"), max_frequent)
    score_words = unigram_model.first_scorer()
    frequent_words = unigram_model.frequent_words().combine_chunks()
    frequent_words = frequent_words.append_column(
        "ids", vocabulary.spell(frequent_words["word"])
    )
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, frequent_words)
    )

    def tokenize_and_score(texts: pa.Array) -> dict:
        words, (worker_vocabulary, word_table) = (
            TokenizedWords(texts),
            broadcast_lookups.value,
        )
        cached = word_table.drop_columns("word").take(
            pc.index_in(words.distinct, word_table["word"])
        )
        ids = worker_vocabulary.encode(words, cached["ids"].combine_chunks())
        return {**score_words(words, cached["count"]), "subword_ids": ids}

    schema = f"{BASE_SCORES_SCHEMA}, subword_ids BINARY"
    tokenized = map_texts(
        docs, tokenize_and_score, schema, block_bytes=BLOCK_BYTES
    ).drop("text")
    # Materialize so the row ids are stable across task retries.
    tokenized = stored(tokenized.withColumn("row", F.monotonically_increasing_id()))
    model = train_model(tokenized.filter("is_training"), vocabulary, **options)
    scored = score_texts(tokenized, model).join(
        unigram_model.rare_gains(tokenized), "row", "left"
    )
    output_columns = {
        "n_tokens": F.col("n_tokens"),
        "n_known": F.col("n_known") + F.zeroifnull("rare_known"),
        "train_tokens": F.lit(unigram_model.n_tokens).cast("bigint"),
        "base_score": F.col("base_score") + F.zeroifnull("rare_gain"),
        "score": F.col("score"),
    }
    row = reduce(
        lambda acc, field: acc.withField(*field),
        output_columns.items(),
        F.col("others"),
    )
    return scored.select(row.alias("row")).select("row.*")


def train_model(
    tokenized: DataFrame,
    vocabulary: SubwordVocabulary,
    config: NetworkConfig = NetworkConfig(),
    phases: int = 3,
    shard_tokens: int = 1_000_000,
    learning_rate: float = 0.04,
) -> ScoringModel:
    """Train on every token in ``subword_ids``, halving the learning rate after each phase.

    Token counts include every row, but the network trains on deduplicated texts, so duplicates
    neither skew a shard nor dominate the weights. Empty input returns the randomly initialized
    model. ``config.symbols`` and ``config.classes`` are adjusted to the number of observed subwords.
    """
    ship_library(tokenized.sparkSession)
    texts = tokenized.select("subword_ids")
    counts = _sum_vectors(
        texts, partial(_count_ids, size=len(vocabulary.tokens)), len(vocabulary.tokens)
    )
    model = _init_model(counts, config)
    n_shards = phases * max(1, math.ceil(counts.sum() / shard_tokens / phases))
    sharded = texts.withColumn("shard", F.pmod(F.xxhash64("subword_ids"), n_shards))
    for phase in range(phases):
        shards = sharded.filter(F.col("shard") % phases == phase).groupBy("shard")
        distinct_texts = shards.agg(
            F.sort_array(F.collect_set("subword_ids")).alias("texts")
        )
        train_fn = partial(_train_shards, model=model, rate=learning_rate / 2**phase)
        sums = _sum_vectors(distinct_texts, train_fn, len(model.network.weights) + 1)
        if n_trained_shards := sums[-1]:
            mean_weights = sums[:-1] * _WEIGHT_UNIT / n_trained_shards
            model = replace(
                model, network=AttentionNetwork(model.network.shape, mean_weights)
            )
    return model


def score_texts(tokenized: DataFrame, model: ScoringModel) -> DataFrame:
    """Replace ``subword_ids`` with ``score``, the log10 probability of the text including EOS.

    Rows are scored independently, including duplicates. An existing ``score`` is overwritten, and
    other columns pass through.
    """
    broadcast_model = tokenized.sparkSession.sparkContext.broadcast(model)

    def score_block(packed_ids: pa.Array) -> dict[str, np.ndarray]:
        return {"score": broadcast_model.value.scores(packed_ids)}

    scored = map_texts(
        tokenized, score_block, "score DOUBLE", F.col("subword_ids"), _ID_BLOCK_BYTES
    )
    return scored.drop("subword_ids")


def _init_model(counts: np.ndarray, config: NetworkConfig) -> ScoringModel:
    """Initialize a model over the observed subwords, most frequent first, plus an unknown token."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    tokens = np.minimum(ranks, np.count_nonzero(counts)).astype(np.int32)
    subwords_per_token = np.bincount(tokens)
    # Scale the class count with the square root of the vocabulary size to keep both levels of the
    # output hierarchy small.
    n_classes = min(
        len(subwords_per_token),
        max(config.classes, math.isqrt(len(subwords_per_token)) // 2),
    )
    config = replace(
        config, symbols=FIRST_SYMBOL + len(subwords_per_token), classes=n_classes
    )
    network = AttentionNetwork.from_counts(config, np.bincount(tokens, counts + 0.01))
    return ScoringModel(network, tokens, 1 / subwords_per_token[tokens])


def _sum_vectors(df: DataFrame, batch_to_vectors, size: int) -> np.ndarray:
    """Sum the integer vectors from ``batch_to_vectors``, collecting only the total to the driver."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (v for batch in batches for v in batch_to_vectors(batch)),
            np.zeros(size, np.int64),
        )
        yield pa.record_batch(
            {"index": np.flatnonzero(total), "value": total[total != 0]}
        )

    sums = (
        df.mapInArrow(sum_partition, "index BIGINT, value BIGINT")
        .groupBy("index")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in sums.toArrow().columns)
    vector = np.zeros(size, np.int64)
    vector[indices] = values
    return vector


def _count_ids(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for packed_ids in text_blocks(batch["subword_ids"], _ID_BLOCK_BYTES):
        yield np.bincount(_unpack_ids(packed_ids), minlength=size)


def _train_shards(
    batch: pa.RecordBatch, model: ScoringModel, rate: float
) -> Iterator[np.ndarray]:
    """Train on each shard and yield its fixed-point weights, with a trailing 1 to count shards."""
    for shard in batch["texts"]:
        network = AttentionNetwork(model.network.shape, model.network.weights)
        network.learn(model.inputs(shard.values)[1], rate)
        yield np.append(np.rint(network.weights / _WEIGHT_UNIT).astype(np.int64), 1)


def _pack_ids(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_ids(packed_ids: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed_ids.to_pylist()), _ID_DTYPE)
