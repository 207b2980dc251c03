"""Find all duplicate byte windows using a sparse suffix array sampled at minimizers.

Each window is assigned to the suffix that starts at its minimizer: its n-gram with the smallest hash
(Roberts et al., 2004). Equal windows have their minimizers at the same offset, so their suffixes share
a prefix and sort together. Each suffix is truncated at the end of its last window and stored with its
*lead*: the preceding bytes back to the start of its first window, in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from curbpulse.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_size,
    sliding_window_argmin,
)
from curbpulse.llm.suffix_runs import merge_runs, compute_lcp, build_sort_keys

# These two columns define the document sort order.
DOCUMENT_KEYS = ["place", "variant"]
GRAM_SCHEMA = "place BIGINT, variant INT, gram BIGINT, count BIGINT"
RUN_SCHEMA = "bucket BIGINT, headers BINARY, tails BINARY, leads BINARY, spans BINARY"
SPAN_SCHEMA = "place BIGINT, variant INT, start INT, end INT"

_POSITION_FIELDS = [("place", "<i8"), ("variant", "<i4"), ("start", "<i4")]
_SPAN_DTYPE = np.dtype([*_POSITION_FIELDS, ("end", "<i4")])
_HEADER_DTYPE = np.dtype(
    [*_POSITION_FIELDS, ("size", "<i2"), ("lead_size", "<i2"), ("shared", "<i2")]
)
MAX_WINDOW = np.iinfo(_HEADER_DTYPE["size"]).max
_BLOCK_BYTES = 250_000
_SUFFIXES_PER_SORT = 100_000

Batches = Iterable[pa.RecordBatch]


class _SampledSuffixes(NamedTuple):
    """Suffixes of a text block, with offsets of their ``start`` and ``first`` and ``last`` windows.

    Add ``shift`` to convert a block offset to an offset in the text of ``row``.
    """

    row: np.ndarray
    shift: np.ndarray
    gram: np.ndarray
    start: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, mask: np.ndarray) -> _SampledSuffixes:
        return _SampledSuffixes(*(column[mask] for column in self))


@dataclass(frozen=True)
class SuffixSampler:
    """Executor-side steps of duplicate detection. ``window`` and ``gram`` are sizes in bytes."""

    window: int
    gram: int

    def gram_counts(self, documents: Batches) -> Batches:
        """Count each document's sampled suffixes by the hash of their leading n-gram (``gram``)."""
        for batch in documents:
            for _, samples in self._blocks(batch["text"]):
                grams = pa.table(batch.select(DOCUMENT_KEYS).take(samples.row))
                grams = grams.append_column("gram", pa.array(samples.gram))
                counts = grams.group_by(grams.column_names, False).aggregate(
                    [([], "count_all")]
                )
                yield from counts.rename_columns({"count_all": "count"}).to_batches()

    def sorted_runs(self, documents: Batches, buckets: int) -> Batches:
        """Yield sorted runs of suffixes that start with a ``repeated`` or ``crowded`` (hot) n-gram."""
        buffer, count = [], 0
        for suffixes in self._wanted_suffixes(documents):
            buffer.append(suffixes)
            count += len(suffixes)
            if count >= _SUFFIXES_PER_SORT:
                yield _build_front_coded_runs(np.concatenate(buffer), buckets)
                buffer, count = [], 0
        if count:
            yield _build_front_coded_runs(np.concatenate(buffer), buckets)

    def repeated_spans(self, runs: pa.Table) -> pa.Table:
        """Merge one bucket's runs and return the spans covered by its duplicate windows."""
        buffers = {
            name: b"".join(runs[name].to_pylist()) for name in runs.column_names[1:]
        }
        headers = np.frombuffer(buffers["headers"], _HEADER_DTYPE)
        bounds = (
            lengths_to_offsets(pc.binary_length(runs["headers"]).to_numpy())
            // _HEADER_DTYPE.itemsize
        )
        tails = _split_at_offsets(
            buffers["tails"], lengths_to_offsets(headers["size"] - headers["shared"])
        )
        order, lcp = merge_runs(headers["shared"].tolist(), tails, bounds.tolist())

        leads = np.zeros((len(headers), self._lead_width), np.uint8)
        leads[_prefix_mask(headers["lead_size"], leads)] = np.frombuffer(
            buffers["leads"], np.uint8
        )
        duplicates = self._later_windows(headers[order], leads[order], lcp)
        spans = _merge_overlapping_spans(
            np.concatenate([duplicates, np.frombuffer(buffers["spans"], _SPAN_DTYPE)])
        )
        return pa.table(
            {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
        )

    @property
    def _lead_width(self) -> int:
        return self.window - self.gram + 1

    def _blocks(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, _SampledSuffixes]]:
        """Yield byte blocks and their sampled suffixes, splitting long texts into overlapping chunks."""
        texts = texts.cast(pa.binary())
        n_windows = np.maximum(pc.binary_length(texts).to_numpy() - self.window + 1, 0)
        n_chunks = -(-n_windows // _BLOCK_BYTES)
        rows = np.repeat(np.arange(len(texts)), n_chunks)
        starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * _BLOCK_BYTES
        sizes = np.minimum(n_windows[rows] - starts, _BLOCK_BYTES) + self.window - 1
        for block in slice_by_size(sizes, _BLOCK_BYTES):
            chunks = zip(rows[block], starts[block], sizes[block])
            content = b"".join(
                texts[row].as_buffer().slice(offset, size)
                for row, offset, size in chunks
            )
            data = np.frombuffer(content, np.uint8)
            offsets = lengths_to_offsets(sizes[block])[:-1]
            hashes = SpanHashes(data).rolling(self.gram)
            window_starts = concat_ranges(offsets, sizes[block] - self.window + 1)
            minimizers = sliding_window_argmin(hashes, self._lead_width)[window_starts]
            is_first = run_start_mask(minimizers)
            start = minimizers[is_first]
            first = window_starts[is_first]
            last = window_starts[np.roll(is_first, -1)]
            chunk_idx = np.searchsorted(offsets, first, "right") - 1
            shift = (starts[block] - offsets)[chunk_idx]
            gram = hashes[start].view(np.int64)
            yield data, _SampledSuffixes(
                rows[block][chunk_idx], shift, gram, start, first, last
            )

    def _wanted_suffixes(self, documents: Batches) -> Iterator[np.ndarray]:
        for batch in documents:
            for data, samples in self._blocks(batch["text"]):
                block_docs = batch[samples.row[0] : samples.row[-1] + 1]
                repeated, hot = (
                    samples.take(
                        np.isin(samples.gram, block_docs[column].flatten().to_numpy())
                    )
                    for column in ("repeated", "crowded")
                )
                yield self._suffixes(batch, data, repeated)
                if len(hot.row):
                    yield self._suffixes(batch, data, self._one_per_window(data, hot))

    def _one_per_window(
        self, data: np.ndarray, samples: _SampledSuffixes
    ) -> _SampledSuffixes:
        """Expand the samples to one suffix per window, bucketed by the hash of the full window."""
        counts = samples.last - samples.first + 1
        start = concat_ranges(samples.first, counts)
        gram = SpanHashes(data).of(start, start + self.window).view(np.int64)
        row = np.repeat(samples.row, counts)
        shift = np.repeat(samples.shift, counts)
        return _SampledSuffixes(row, shift, gram, start, start, start)

    def _suffixes(
        self, batch: pa.RecordBatch, data: np.ndarray, samples: _SampledSuffixes
    ) -> np.ndarray:
        """Build suffix records: header fields, ``gram``, and zero-padded ``text`` and ``lead``."""
        payload_fields = [
            ("gram", "i8"),
            ("text", "u1", (self.window,)),
            ("lead", "u1", (self._lead_width,)),
        ]
        suffixes = np.zeros(len(samples.row), _HEADER_DTYPE.descr + payload_fields)
        for name in DOCUMENT_KEYS:
            suffixes[name] = batch[name].to_numpy()[samples.row]
        suffixes["start"], suffixes["gram"] = (
            samples.start + samples.shift,
            samples.gram,
        )
        suffixes["size"] = samples.last + self.window - samples.start
        suffixes["lead_size"] = samples.start - samples.first
        windows = sliding_window_view(np.pad(data, self.window), self.window)
        text = windows[samples.start + self.window]
        lead = windows[samples.start][:, ::-1][:, : self._lead_width]
        suffixes["text"] = text * _prefix_mask(suffixes["size"], text)
        suffixes["lead"] = lead * _prefix_mask(suffixes["lead_size"], lead)
        return suffixes

    def _later_windows(
        self, headers: np.ndarray, leads: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Given sorted suffixes, return the spans of windows that also occur earlier in the corpus.

        Two windows starting ``offset`` bytes before their suffixes are equal if the leads share
        ``offset`` bytes and the suffixes share the rest of the window. Each condition holds within
        contiguous runs of a sorted order, so the pair of run IDs identifies the window's content.
        """
        lead_order = np.argsort(build_sort_keys(np.cumsum(lcp < self.gram), leads))
        lead_lcp = compute_lcp(leads[lead_order])
        corpus_order = _corpus_order(headers)
        headers = headers[corpus_order]
        lead_rank = np.argsort(lead_order)[corpus_order]
        position = np.cumsum(run_start_mask(headers[[*DOCUMENT_KEYS, "start"]]))
        min_offset = self.window - headers["size"]
        max_offset = headers["lead_size"].copy()

        min_dup_offset = np.full(len(headers), self.window)
        max_dup_offset = np.full(len(headers), -1)
        for offset in range(self._lead_width):
            candidates = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            suffix_run = np.cumsum(lcp < self.window - offset)[corpus_order[candidates]]
            lead_run = np.cumsum(lead_lcp < offset)[lead_rank[candidates]]
            window_ids = suffix_run * (len(headers) + 1) + lead_run
            _, first_idx, inverse = np.unique(
                window_ids, return_index=True, return_inverse=True
            )
            dup_idx = candidates[
                position[candidates] > position[candidates[first_idx]][inverse]
            ]
            min_dup_offset[dup_idx], max_dup_offset[dup_idx] = (
                np.minimum(min_dup_offset[dup_idx], offset),
                offset,
            )
        return _build_spans(headers, max_dup_offset, self.window - min_dup_offset)[
            max_dup_offset >= 0
        ]


def _build_front_coded_runs(suffixes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Build one sorted, front-coded run per bucket, keeping only the first of identical suffixes.

    The rest are exact duplicates that need no further comparison, so they are emitted as ``spans``.
    """
    suffixes = suffixes[_corpus_order(suffixes)]
    key_columns = (suffixes[name] for name in ("text", "size", "lead", "lead_size"))
    keys = build_sort_keys(suffixes["gram"] % buckets, *key_columns)
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    position = np.cumsum(run_start_mask(suffixes[[*DOCUMENT_KEYS, "start"]]))
    spans = _build_spans(suffixes, suffixes["lead_size"], suffixes["size"])
    spans = _merge_overlapping_spans(spans[position > position[first_idx][inverse]])

    suffixes = suffixes[first_idx]
    text = suffixes["text"]
    size = suffixes["size"]
    lead = suffixes["lead"]
    bucket, run_start = np.unique(suffixes["gram"] % buckets, return_index=True)
    suffixes["shared"] = np.minimum(
        compute_lcp(text), np.minimum(size, np.roll(size, 1))
    )
    suffixes["shared"][run_start] = 0
    bounds = np.append(run_start, len(suffixes))
    headers = suffixes[list(_HEADER_DTYPE.names)].astype(_HEADER_DTYPE)
    tails = text[_prefix_mask(size, text) & ~_prefix_mask(headers["shared"], text)]
    leads = lead[_prefix_mask(headers["lead_size"], lead)]
    return pa.record_batch(
        {
            "bucket": bucket,
            "headers": _split_at_offsets(
                headers.tobytes(), bounds * _HEADER_DTYPE.itemsize
            ),
            "tails": _split_at_offsets(
                tails.tobytes(), lengths_to_offsets(size - headers["shared"])[bounds]
            ),
            "leads": _split_at_offsets(
                leads.tobytes(), lengths_to_offsets(headers["lead_size"])[bounds]
            ),
            "spans": [chunk.tobytes() for chunk in np.array_split(spans, len(bucket))],
        }
    )


def _build_spans(
    suffixes: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(suffixes), _SPAN_DTYPE)
    spans[DOCUMENT_KEYS] = suffixes[DOCUMENT_KEYS]
    spans["start"], spans["end"] = suffixes["start"] - before, suffixes["start"] + after
    return spans


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans within each document."""
    spans = spans[_corpus_order(spans)]
    doc_offset = np.cumsum(run_start_mask(spans[DOCUMENT_KEYS])) << 32
    max_end = np.maximum.accumulate(doc_offset + spans["end"])
    is_first = doc_offset + spans["start"] > np.concatenate([[0], max_end])[:-1]
    merged = spans[is_first]
    merged["end"] = (max_end - doc_offset)[np.roll(is_first, -1)]
    return merged


def _corpus_order(records: np.ndarray) -> np.ndarray:
    return np.lexsort([records["start"], records["variant"], records["place"]])


def _prefix_mask(lengths: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``lengths[i]`` elements of each row ``i``."""
    return np.arange(matrix.shape[1], dtype=lengths.dtype) < lengths[:, None]


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in pairwise(offsets.tolist())]
