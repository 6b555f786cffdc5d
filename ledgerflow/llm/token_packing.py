"""Token files for training: documents packed into rows of equal length.

Each task packs its own documents, so token ids are never shuffled.  A group of
documents becomes three NumPy files: ``ids`` (rows x length), ``lengths``
(cumulative segment lengths over the flattened rows, padding as segments of its
own) and ``resets`` (one bit per token, set where positions start again at 0).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ledgerflow.llm import files
from ledgerflow.llm.storage import stored
from ledgerflow.session import new_work_dir

SCHEMA = "folder string, file string, doc_id long, doc_start long, n_tokens long, row long, row_start long"


class OpenRows:
    """Rows with room left, by room, in a segment tree of counts, which finds
    the least room that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node //= 2

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a row with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.rows[room].pop(), room


def pack(sizes: list[int], length: int) -> list[tuple[int, int]]:
    """Row and start in that row for each piece, none longer than ``length``:
    from long to short, each goes where it leaves the least room."""
    rows, places = OpenRows(length), [(0, 0)] * len(sizes)
    n_rows = 0
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, room = rows.take(sizes[piece]) or (n_rows, length)
        n_rows += row == n_rows
        places[piece] = row, length - room
        if room > sizes[piece]:
            rows.add(row, room - sizes[piece])
    return places


def _save(folder: str, name: str, array: np.ndarray) -> None:
    with files.create(folder, name) as out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(array))
        out.write(memoryview(np.ascontiguousarray(array)).cast("B"))


def write_rows(folder: str, docs: list[tuple[int | None, np.ndarray]], length: int, fill: int) -> pa.RecordBatch:
    """Pack documents into one set of files; returns where each piece went."""
    pieces = [(doc, start) for doc, (_, ids) in enumerate(docs) for start in range(0, len(ids), length)]
    sizes = [min(length, len(docs[doc][1]) - start) for doc, start in pieces]
    places = pack(sizes, length)
    matrix = np.full((1 + max(row for row, _ in places), length), fill, docs[0][1].dtype)
    starts = np.zeros(matrix.shape, bool)
    starts[:, 0] = True
    for (doc, start), size, (row, at) in zip(pieces, sizes, places):
        matrix[row, at:at + size] = docs[doc][1][start:start + size]
        starts[row, at] = True
        if at + size < length:
            starts[row, at + size] = True
    name = uuid.uuid4().hex
    _save(folder, f"{name}.ids.npy", matrix)
    _save(folder, f"{name}.lengths.npy", np.append(np.flatnonzero(starts), starts.size))
    _save(folder, f"{name}.resets.npy", np.packbits(starts, axis=1))
    rows, ats = zip(*places)
    return pa.RecordBatch.from_pydict({
        "folder": pa.array([folder] * len(pieces)), "file": pa.array([name] * len(pieces)),
        "doc_id": pa.array([docs[doc][0] for doc, _ in pieces], pa.int64()),
        "doc_start": pa.array([start for _, start in pieces], pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
        "row": pa.array(rows, pa.int64()), "row_start": pa.array(ats, pa.int64()),
    })


def pack_documents(docs: DataFrame, encoding: tiktoken.Encoding, end_of_text: int, length: int = 2048,
                   group_tokens: int = 1 << 23) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``), write packed rows of ``length``
    ids to the shared folder and return where every piece of a document is:
    ``file`` in ``folder``, ``row``, ``row_start``, and its first token in the
    document, ``doc_start``.

    Each document ends with ``end_of_text``, which also fills rows; so a null or
    empty text is that one token.  Longer documents are cut into pieces of
    ``length`` and a rest.  About ``group_tokens`` tokens are packed at a time.
    A task that runs again writes new files; the result names only those of
    finished tasks."""
    folder = new_work_dir(docs.sparkSession, "token_rows")
    kind = np.uint16 if max(end_of_text, encoding.max_token_value) < 1 << 16 else np.uint32

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int | None, np.ndarray]]]:
        group, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype(kind)
                group.append((doc_id.as_py(), np.append(ids, kind(end_of_text))))
                size += len(ids) + 1
                if size >= group_tokens:
                    yield group
                    group, size = [], 0
        if group:
            yield group

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            yield write_rows(folder, group, length, end_of_text)

    return stored(docs.select("doc_id", "text").mapInArrow(write, SCHEMA), "token_rows")
