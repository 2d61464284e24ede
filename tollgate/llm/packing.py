"""Best-fit packing of documents into fixed-length training sequences.

Long documents are cut into full sequences and a rest. The rests are packed, longest first,
each into the fullest bin that still has room and does not conflict with it: copies of one
text never share a bin, and a source fills no more places in a bin than its share of the rows
calls for. Bins are ordered by the room they have left; each carries a bitmap of the source
places and one of the duplicate clusters it holds, and the search goes on to the next larger
room until a compatible bin is found.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tollgate.llm.common import words

SCHEMA = "bin long, position int, doc_id long, source string, start long, length long"
COLUMNS = [column.split()[0] for column in SCHEMA.split(", ")]


def pack(docs: DataFrame, capacity: int = 2048, rows_per_task: int = 8192, texts: bool = False) -> DataFrame:
    """Assign every word of ``docs`` (``doc_id``, ``text``, ``source``) to a bin of ``capacity`` words.

    Returns a row for each piece: ``bin``, ``position`` in the bin (from 0), ``doc_id``, ``source``,
    ``start`` (first word of the piece, from 0), ``length`` in words and, with ``texts``, its ``text``. Null and
    blank texts have one row with length 0 and no bin. Texts with the same words in the same order are copies of
    one another; repeated rows are copies too. Null sources count as one source.

    Rows are dealt evenly over tasks of about ``rows_per_task`` rows, whatever their keys, and each
    task packs its own bins; what that wastes is a few bins for each task.
    """
    found = words(F.col("text"))
    items = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.xxhash64(found).alias("cluster"),
                        F.size(found).cast("long").alias("length"), *(["text"] if texts else []))
    tasks = max(1, math.ceil(docs.count() / rows_per_task))

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [column for batch in batches for column in [batch.to_pydict()]]
        rows = [row for part in held for row in zip(*(part[c] for c in ("doc_id", "source", "cluster", "length")))]
        own = [text for part in held for text in part["text"]] if texts else []
        placed = best_fit(rows, capacity, TaskContext.get().partitionId() << 32)
        for first in range(0, len(placed), 4096):
            columns = list(zip(*placed[first:first + 4096]))
            row = columns.pop()
            if texts:
                columns.append(list(_piece_texts(own, zip(row, columns[4], columns[5]), [r[3] for r in rows])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[*COLUMNS, "text"][:len(columns)])

    return items.repartition(tasks).mapInArrow(pack_task, SCHEMA + ", text string" * texts)


def _piece_texts(texts: list[str | None], pieces: Iterable[tuple[int, int, int]], totals: list[int]) -> Iterator[str | None]:
    """The words of each piece (row, start, length), joined by single spaces; an uncut text stays as it is.

    The pieces of one text follow one another, so that it is split into words once for all of them.
    """
    last, found = None, []
    for row, start, length in pieces:
        if length == totals[row]:
            yield texts[row]
            continue
        if row != last:
            last, found = row, texts[row].encode().split()
        yield b" ".join(found[start:start + length]).decode()


def best_fit(rows: list[tuple], capacity: int, first_bin: int = 0) -> list[tuple]:
    """Pack (doc_id, source, cluster, length) rows; returns pieces in the order of SCHEMA, and the number of the row."""
    out, rests = [], []
    bins = 0
    for row, (doc_id, source, cluster, length) in enumerate(rows):
        whole = length // capacity
        for piece in range(whole):
            out.append((first_bin + bins, 0, doc_id, source, piece * capacity, capacity, row))
            bins += 1
        if length % capacity:
            rests.append((length % capacity, cluster, doc_id, source, whole * capacity, row))
        elif not length:
            out.append((None, None, doc_id, source, 0, 0, row))
    rests.sort(key=lambda r: (-r[0], r[1], r[2] is None, r[2] or 0, r[3] or "", r[4]))
    place = _source_places(rests, capacity)
    copies = Counter(r[1] for r in rests)
    cluster_bit = {c: 1 << i for i, c in enumerate(c for c, n in copies.items() if n > 1)}

    by_room: dict[int, dict[int, list[list]]] = defaultdict(lambda: defaultdict(list))
    open_rooms = 0  # bit r is set while a bin with room r exists
    for length, cluster, doc_id, source, start, row in rests:
        source_bit, own_cluster = place(source), cluster_bit.get(cluster, 0)
        chosen, room = None, 0
        later = open_rooms >> length << length
        while later and chosen is None:
            room = (later & -later).bit_length() - 1
            for sources, candidates in by_room[room].items():
                if sources & source_bit:
                    continue
                at = next((i for i, b in enumerate(candidates) if not b[1] & own_cluster), None)
                if at is not None:
                    chosen = candidates.pop(at)
                    if not candidates:
                        del by_room[room][sources]
                    break
            later &= later - 1
        if chosen is None:
            chosen, sources, room = [first_bin + bins, 0, 0], 0, capacity
            bins += 1
        elif not by_room[room]:
            open_rooms &= ~(1 << room)
        number, clusters, position = chosen
        out.append((number, position, doc_id, source, start, length, row))
        if room > length:
            by_room[room - length][sources | source_bit].append([number, clusters | own_cluster, position + 1])
            open_rooms |= 1 << room - length
    return out


def _source_places(rests: list[tuple], capacity: int):
    """Deals the rows of a source over the places (bits) it may fill in one bin.

    A source has one place, or more if it holds so many rows that one a bin would leave bins half empty.
    """
    counts = Counter(r[3] for r in rests)
    rows_per_bin = capacity * len(rests) / max(1, sum(r[0] for r in rests))
    places = {s: max(1, math.ceil(1.5 * n / len(rests) * rows_per_bin)) for s, n in counts.items()}
    first, total = {}, 0
    for source, n in places.items():
        first[source], total = total, total + n
    dealt: Counter = Counter()

    def place(source) -> int:
        dealt[source] += 1
        return 1 << first[source] + dealt[source] % places[source]

    return place
