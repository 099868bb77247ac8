"""Exact substring deduplication across a corpus, using a distributed suffix sort.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). The
sort follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020):

1. Each task sorts the suffixes of its texts. A sparse subset, about one in 85 for 200-byte spans,
   is provably enough to find every repeat (:mod:`boardwright.llm.suffix_anchors`).
2. It partitions them into front-coded runs, so suffixes with the same key prefix go to one task.
3. That task merges its runs with a loser tree (:mod:`boardwright.llm.loser_tree`). This yields its
   partition of the suffix array and longest common prefix (LCP) array, which identify the repeats.

Identical passages are deduplicated before the shuffle. Hot keys, such as boilerplate that occurs in
too many distinct contexts for one task, are split using longer keys. Runs get shorter as the task
count grows, so they are compressed with a shared dictionary. None of this changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import rebatch_by_bytes
from boardwright.llm.documents import (
    add_batch_columns,
    document_key,
    map_batches,
    text_bytes,
    unique_column_name,
)
from boardwright.llm.findings import join_findings
from boardwright.llm.suffix_anchors import (
    MAX_LENGTH,
    anchor_position_counts,
    generate_anchored_suffixes,
    refine_anchors,
)
from boardwright.llm.suffix_runs import (
    SPAN_SCHEMA,
    encode_runs,
    decode_and_merge_runs,
    find_repeats,
    train_run_dictionary,
    sort_and_deduplicate,
)
from boardwright.llm.training import excerpt
from boardwright.sources.workspace import materialize

# A message holds either a suffix run or known repeated spans, which are passed through unchanged.
_MESSAGE_SCHEMA = "task int, is_run boolean, content binary"
_SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"

_HOT_KEY_SAMPLE_COUNT = 16
_MAX_HOT_KEYS = 100_000

# The compression dictionary is trained on about 1 MB of text. It is not needed at low fan-out.
_DICTIONARY_SAMPLE_TEXTS = 1024
_DICTIONARY_TEXT_BYTES = 1024
_MIN_FAN_OUT_FOR_DICTIONARY = 16


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    bytes_per_task: int = 8 << 20,
    fan_out: int = 8192,
) -> DataFrame:
    """Remove every ``length``-byte window that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a text. Matches never cross
    document boundaries. Adds the maximal removed ``spans`` (``start`` and ``end`` as UTF-8 byte
    offsets), ``kept_bytes``, and ``kept_text``, which also drops characters split by a span boundary.

    Each task sorts the suffixes of ``bytes_per_task`` bytes of text at a time. If more than
    ``fan_out`` tasks are needed, runs are merged over several rounds to avoid tiny runs.

    Null text has no bytes and stays null. Each row is a separate document regardless of its id, so
    duplicate rows match each other and all copies are affected.
    """
    if not 1 <= length <= MAX_LENGTH or fan_out < 2:
        raise ValueError(
            f"the length must lie between 1 and {MAX_LENGTH}, the fan-out above 1"
        )
    texts_df = docs.where(F.octet_length("text") >= length).select(
        document_key().alias("key"), text_bytes().alias("text")
    )
    raw_spans_df = _find_repeated_spans(
        texts_df.select("key.*", "text"), length, bytes_per_task, fan_out
    )
    join_key = unique_column_name(docs, "key")
    spans_df = materialize(_merge_overlapping_spans(raw_spans_df)).toDF(
        join_key, "spans"
    )
    keyed_df = docs.drop("spans").withColumn(join_key, document_key())
    joined_df = join_findings(
        keyed_df, spans_df, join_key, "left", 64 + 32 * F.size("spans")
    ).drop(join_key)

    text_with_spans = F.when(
        F.col("spans").isNotNull(), F.struct(text_bytes().alias("text"), "spans")
    )
    return add_batch_columns(
        joined_df,
        text_with_spans,
        _remove_spans,
        kept_bytes="binary",
        kept_text="string",
    ).withColumns(
        {
            "spans": F.coalesce("spans", F.array().cast(_SPAN_LIST_TYPE)),
            "kept_bytes": F.coalesce("kept_bytes", text_bytes()),
            "kept_text": F.coalesce("kept_text", "text"),
        }
    )


@dataclass(frozen=True)
class _DistributedSuffixSort:
    """The stages of the distributed sort. Task ids have ``rounds`` digits in base ``width``.

    Each round routes a suffix to the task whose id matches one more digit of the suffix's key.
    """

    length: int
    bytes_per_task: int
    width: int
    rounds: int
    stock_keys: np.ndarray
    dictionary: bytes

    @property
    def tasks(self) -> int:
        return self.width**self.rounds

    def start(self, docs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort a partition's suffixes and emit the messages for the first shuffle."""
        blocks = (
            rows
            for batch in docs
            for rows in generate_anchored_suffixes(batch, self.length)
        )
        for rows in rebatch_by_bytes(blocks, "suffix", self.bytes_per_task):
            source_task = int(rows["key"].to_numpy().sum() % self.tasks)
            rows, spans = sort_and_deduplicate(rows)
            yield _build_spans_message(source_task, spans)
            for n_positions in anchor_position_counts(self.length)[1:]:
                is_hot_key = np.isin(rows["key"], self.stock_keys)
                if is_hot_key.any():
                    refined_rows = refine_anchors(
                        rows.filter(is_hot_key), self.length, n_positions
                    )
                    rows, spans = sort_and_deduplicate(
                        pa.concat_batches([rows.filter(~is_hot_key), refined_rows])
                    )
                    yield _build_spans_message(source_task, spans)
            yield self._runs_message(rows, source_task, 1)

    def relay(
        self, round_number: int, messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge a task's incoming runs and partition them for the next shuffle."""
        runs = []
        for batch in messages:
            runs += batch["content"].filter(batch["is_run"]).to_pylist()
            source_task = batch["task"][0].as_py()
            yield batch.filter(~np.asarray(batch["is_run"]))
        if runs:
            yield self._runs_message(
                decode_and_merge_runs(runs, self.dictionary)[0],
                source_task,
                round_number,
            )

    def finish(self, messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge a task's incoming runs and yield all repeated spans."""
        runs = []
        for message in (message for batch in messages for message in batch.to_pylist()):
            if message["is_run"]:
                runs.append(message["content"])
            else:
                yield pa.ipc.read_record_batch(message["content"], SPAN_SCHEMA)
        if runs:
            yield find_repeats(
                *decode_and_merge_runs(runs, self.dictionary), self.length
            )

    def _runs_message(
        self, rows: pa.RecordBatch, source_task: int, round_number: int
    ) -> pa.RecordBatch:
        rows = _truncate_keys(rows, self.tasks)
        modulus = self.width**round_number
        target_tasks = (
            source_task - source_task % modulus + rows["key"].to_numpy() % modulus
        )
        task_ids, runs = zip(*encode_runs(rows, target_tasks, self.dictionary))
        return _build_message_batch(task_ids, True, runs)


def _find_repeated_spans(
    texts_df: DataFrame, length: int, bytes_per_task: int, fan_out: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all repeated bytes."""
    n_texts, n_bytes = texts_df.agg(F.count("*"), F.sum(F.length("text"))).first()
    n_tasks = math.ceil((n_bytes or 1) / bytes_per_task)
    rounds = next(rounds for rounds in count(1) if fan_out**rounds >= n_tasks)
    width = math.ceil(n_tasks ** (1 / rounds))
    hot_keys = _find_hot_keys(texts_df, length, bytes_per_task)
    dictionary = (
        _train_dictionary_from_sample(texts_df, n_texts, length)
        if width >= _MIN_FAN_OUT_FOR_DICTIONARY
        else b""
    )
    sorter = _DistributedSuffixSort(
        length, bytes_per_task, width, rounds, hot_keys, dictionary
    )

    # Sort the input so that a retried task produces the same output.
    messages_df = map_batches(
        texts_df.sortWithinPartitions("id", "checksum"), sorter.start, _MESSAGE_SCHEMA
    )
    for round_number in range(2, rounds + 1):
        shuffled_df = messages_df.repartitionById(sorter.tasks, "task")
        messages_df = map_batches(
            shuffled_df, partial(sorter.relay, round_number), _MESSAGE_SCHEMA
        )
    shuffled_df = messages_df.repartitionById(sorter.tasks, "task")
    return map_batches(
        shuffled_df, sorter.finish, "id bigint, checksum int, start bigint, end bigint"
    )


def _find_hot_keys(texts_df: DataFrame, length: int, bytes_per_task: int) -> np.ndarray:
    """Estimate from a sample which keys have enough distinct contexts to fill a quarter of a task.

    Hot keys are only used to mitigate skew: any set of keys gives the same result.
    """
    position_counts = anchor_position_counts(length)
    threshold = max(bytes_per_task / position_counts[0] / 2, 2)
    fraction = min(_HOT_KEY_SAMPLE_COUNT / threshold, 1.0)

    def generate_candidate_keys(
        docs: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            rows for batch in docs for rows in generate_anchored_suffixes(batch, length)
        ):
            for n_positions in position_counts[:-1]:
                rows = refine_anchors(rows, length, n_positions)
                yield rows.select(["key", "before", "suffix"])

    hot_keys_df = (
        texts_df.sample(fraction, seed=0)
        .transform(
            map_batches,
            generate_candidate_keys,
            "key bigint, before binary, suffix binary",
        )
        .groupBy("key")
        .agg(F.count_distinct(F.xxhash64("before", "suffix")).alias("surroundings"))
        .where(F.col("surroundings") >= threshold * fraction)
        .orderBy(F.desc("surroundings"))
        .limit(_MAX_HOT_KEYS)
    )
    return np.array([row.key for row in hot_keys_df.collect()], np.int64)


def _train_dictionary_from_sample(
    texts_df: DataFrame, n_texts: int, length: int
) -> bytes:
    """Train a compression dictionary on a bounded sample. Any dictionary gives the same result."""
    sample = (
        texts_df.sample(min(_DICTIONARY_SAMPLE_TEXTS / n_texts, 1.0), seed=0)
        .withColumn("text", excerpt(max(_DICTIONARY_TEXT_BYTES, length)))
        .limit(_DICTIONARY_SAMPLE_TEXTS)
        .toArrow()
    )
    blocks = [
        rows
        for docs in sample.to_batches()
        for rows in generate_anchored_suffixes(docs, length)
    ]
    rows = _truncate_keys(
        sort_and_deduplicate(pa.concat_batches(blocks))[0], _DICTIONARY_SAMPLE_TEXTS
    )
    return train_run_dictionary(rows, rows["key"].to_numpy())


def _truncate_keys(rows: pa.RecordBatch, n_tasks: int) -> pa.RecordBatch:
    """Reduce each key to its target task id to save space."""
    keys = pa.array(rows["key"].to_numpy() % n_tasks)
    return rows.set_column(rows.schema.get_field_index("key"), "key", keys)


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Return each document's ``key`` and merged spans. Its byte length bounds the span count."""
    bounds_df = (
        spans_df.groupBy("id", "checksum")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .selectExpr(
            "struct(id, checksum) AS key",
            "sort_array(spans.start) AS starts",
            "sort_array(spans.end) AS ends",
        )
    )
    merged_starts = F.expr("filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])")
    merged_ends = F.expr(
        "filter(ends, (stop, i) -> i = size(ends) - 1 OR starts[i + 1] > stop)"
    )
    return bounds_df.select(
        "key",
        F.arrays_zip(merged_starts, merged_ends).cast(_SPAN_LIST_TYPE).alias("spans"),
    )


def _remove_spans(rows: pa.StructArray) -> list[pa.Array]:
    """Return each text with its spans removed, as bytes and as a string. Null rows stay null."""
    kept_bytes = [None] * len(rows)
    kept_texts = [None] * len(rows)
    for index, row in enumerate(rows.to_pylist()):
        if row:
            starts = [0, *(span["end"] for span in row["spans"])]
            ends = [*(span["start"] for span in row["spans"]), None]
            segments = [row["text"][start:end] for start, end in zip(starts, ends)]
            kept_bytes[index] = b"".join(segments)
            kept_texts[index] = "".join(
                segment.decode(errors="ignore") for segment in segments
            )
    return [pa.array(kept_bytes, pa.binary()), pa.array(kept_texts, pa.string())]


def _build_spans_message(task_id: int, spans: pa.RecordBatch) -> pa.RecordBatch:
    return _build_message_batch([task_id], False, [spans.serialize().to_pybytes()])


def _build_message_batch(
    task_ids: list[int], is_run: bool, payloads: list[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(task_ids, pa.int32()),
        [is_run] * len(task_ids),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["task", "is_run", "content"])
