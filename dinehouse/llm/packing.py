"""Packs tokenised documents into training sequences of a fixed length.

Documents become pieces no longer than a sequence.  The pieces are dealt out
evenly to groups of a bounded size; each group is packed on its own, first by
best fit, then by a local search that moves and swaps pieces between underfull
sequences as long as the sum of squared fills rises, which drains the emptiest
sequences until they vanish.  The emptiest sequence of a group goes on into the next one.

Where the documents have an order, a group is a stretch of it, and sequences are
numbered along it: packing moves a piece only within its stretch.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinehouse.llm.tokens import little_endian, load_encoder
from dinehouse.session import stored

#: Rows of one outgoing batch, which bounds the memory of a Python worker.
BATCH = 2_000
#: Pieces that are packed together: more fill sequences better, fewer keep to an order more closely.
GROUP_ROWS, STRETCH_ROWS = 5_000, 300
#: A task packs group after group; large tables get tasks of so many rows.
TASK_ROWS = 200_000


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, order: str | None = None
) -> DataFrame:
    """Every document's token ids, cut into pieces of at most `capacity`.

    A document is its text's ids followed by `end_id`, so a null or empty text
    is that one id.  Returns ``doc_id, piece, start, length, ids``: `ids` holds
    unsigned 32-bit little-endian numbers.  Repeated rows give repeated pieces;
    other columns of `docs` are ignored, but for the one that `order` names.
    """
    extra = [order] if order else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                row, piece, start, length, ids = [], [], [], [], []
                for n, text in enumerate(part["text"]):
                    whole = little_endian([*encoder.ids(text.as_py() or ""), end_id])
                    for k, first in enumerate(range(0, len(whole), 4 * capacity)):
                        own = whole[first : first + 4 * capacity]
                        row.append(n)
                        piece.append(k)
                        start.append(first // 4)
                        length.append(len(own) // 4)
                        ids.append(own)
                rows = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(rows), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(ids, pa.binary()), *[part[c].take(rows) for c in extra]],
                    ["doc_id", "piece", "start", "length", "ids", *extra],
                )

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        *[docs.schema[c] for c in extra],
    ])
    return docs.select("doc_id", "text", *extra).mapInArrow(cut, schema)


def pack(
    pieces: DataFrame, capacity: int, group_rows: int | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Places each piece in a sequence: adds ``sequence_id`` and ``offset``.

    `pieces` needs a column ``length`` of 1 to `capacity`; all its columns stay
    (one named ``sequence_id`` or ``offset`` is replaced).  Rows of one sequence
    stand together, in order.  An empty table stays empty.  With columns to
    `order` by, ``sequence_id`` follows them from stretch to stretch, and within
    one by the mean place of a sequence's pieces.
    """
    kept = stored(pieces.drop("sequence_id", "offset"), "pieces")
    count = kept.count()
    group_rows = group_rows or (STRETCH_ROWS if order else GROUP_ROWS)
    spread = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(-(-count // group_rows), max(spread, -(-count // TASK_ROWS))))
    schema = T.StructType([
        *kept.schema.fields,
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        groups = groups_of(batches, group_rows)
        table = next(groups, None)
        while table:
            following = next(groups, None)
            lengths = table["length"].to_numpy()
            sequence = pack_lengths(lengths, capacity)
            if order:
                sequence = numbered_along(sequence)
            by_sequence = np.argsort(sequence, kind="stable")
            if following:  # the emptiest sequence is filled up with the next group
                open_one = np.bincount(sequence, lengths).argmin()
                left = sequence[by_sequence] == open_one
                following = pa.concat_tables([table.take(pa.array(by_sequence[left])), following])
                by_sequence = by_sequence[~left]
            filled = np.cumsum(lengths[by_sequence]) - lengths[by_sequence]
            ranked = sequence[by_sequence]
            first = np.searchsorted(ranked, ranked)  # each row's first one of its sequence
            for at in range(0, len(by_sequence), BATCH):
                part = slice(at, at + BATCH)
                rows = table.take(pa.array(by_sequence[part])).append_column(
                    "sequence_id", pa.array(number + ranked[part], pa.int64())
                ).append_column("offset", pa.array(filled[part] - filled[first[part]], pa.int64()))
                yield from rows.combine_chunks().to_batches()
            number += int(sequence.max()) + 1
            table = following

    if order:
        dealt = kept.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    else:
        dealt = kept.repartition(tasks)
    return dealt.mapInArrow(place, schema)


def groups_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task, in order, in groups of nearly equal size, about `size` each."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        while rows >= 2 * size:  # what stays is never a small remnant
            table = pa.Table.from_batches(held)
            yield table.slice(0, size)
            held, rows = table.slice(size).to_batches(), rows - size
    if rows:
        table = pa.Table.from_batches(held)
        half = -(-rows // max(1, round(rows / size)))
        for at in range(0, rows, half):
            yield table.slice(at, half)


def packed_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, order: str | None = None
) -> DataFrame:
    """All documents as placed pieces with their token ids, ready to train on.

    `order` names a column whose order the sequences follow; it is returned too.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, order)
    return pack(pieces, capacity, order=[order, "doc_id", "piece"] if order else [])


def numbered_along(sequence: np.ndarray) -> np.ndarray:
    """New numbers for the sequences, by the mean place of their pieces."""
    mean = np.bincount(sequence, np.arange(len(sequence))) / np.bincount(sequence)
    number = np.empty(len(mean), np.int64)
    number[np.argsort(mean, kind="stable")] = np.arange(len(mean))
    return number[sequence]


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, numbered from 0 without gaps."""
    bins = best_fit(lengths, capacity)
    bins = drain(lengths, bins, capacity)
    return np.unique(bins, return_inverse=True)[1]


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Longest pieces first, each into the fullest sequence that has room."""
    bins = np.empty(len(lengths), np.int64)
    free: list[tuple[int, int]] = []  # room and number of each open sequence
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = bisect_left(free, (size, -1))
        if at < len(free):
            room, into = free.pop(at)
        else:
            room, into, opened = capacity, opened, opened + 1
        bins[i] = into
        if room > size:
            insort(free, (room - size, into))
    return bins


def drain(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: empties sequences by exchanges that raise the squared fill.

    The emptiest sequence gives one piece, or two at once, to another underfull
    sequence, for one shorter piece or for nothing.  The exchange that raises
    the sum of squared fills most is made, until none does; then the next
    sequence gives.  Passes go on while they empty a sequence.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths, int(bins.max()) + 1).astype(np.int64)
    while True:
        before = np.count_nonzero(fill)
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity))
        if len(open_bins) < 2:
            return bins
        # Pieces of underfull sequences; an empty place in each one counts as length 0.
        own = np.flatnonzero(np.isin(bins, open_bins))
        place = np.concatenate([bins[own], open_bins])
        size = np.concatenate([lengths[own], np.zeros(len(open_bins), np.int64)])
        members: dict[int, list[int]] = {}
        for k, b in enumerate(bins[own].tolist()):
            members.setdefault(b, []).append(k)
        for giver in open_bins[np.argsort(fill[open_bins], kind="stable")].tolist():
            while members.get(giver):
                gain, best = 0, None
                reach = size + capacity - fill[place]
                reach[place == giver] = 0
                reach[fill[place] == 0] = 0
                # Pieces of one length are alike, so two of each will do.
                alike: dict[int, list[int]] = {}
                for k in members[giver]:
                    alike.setdefault(int(size[k]), []).append(k)
                some = [k for same in alike.values() for k in same[:2]]
                sets = [*combinations(some, 2), *((k,) for k in some)]
                for out in {sum(int(size[k]) for k in s): s for s in sets}.items():
                    more = out[0] - size
                    rise = np.where(
                        (more > 0) & (reach >= out[0]), more * (fill[place] - fill[giver] + more), 0
                    )
                    k = int(rise.argmax())
                    if rise[k] > gain:
                        gain, best = int(rise[k]), (out[1], k, int(more[k]))
                if best is None:
                    break
                given, taken, more = best
                taker = int(place[taken])
                for k in given:
                    members[giver].remove(k)
                    members[taker].append(k)
                    place[k] = taker
                if taken < len(own):
                    members[taker].remove(taken)
                    members[giver].append(taken)
                    place[taken] = giver
                fill[taker] += more
                fill[giver] -= more
        bins[own] = place[: len(own)]
        if np.count_nonzero(fill) == before:
            return bins
