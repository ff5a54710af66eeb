"""Pack documents into training sequences of equal length and balanced cost.

Attention over a document of n tokens costs a part that grows with n and one that
grows with its square, so sequences with the same number of tokens can differ much
in cost. Documents are taken in order of falling cost, and each goes to the sequence
that has cost least so far and still has room for it. A document with room nowhere
is cut over the cheapest sequences with room left.

Documents are packed in groups of about a million tokens as they are read, so
nothing is shuffled and memory is bounded. A group's sequences have as many places
as it has tokens: all are full, but for a rest that makes up shorter sequences
whose lengths are different powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from commitlake.llm.textbytes import schema_of
from commitlake.llm.token_counts import read_tokenizer, tokenizer_for

SEQUENCE = 2048
GROUP_TOKENS = 1 << 20
#: Tokens at which the part of the cost that grows with the square equals the linear one.
EVEN_COST = 1024

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cost(n):
    """What attention over n tokens costs, in units of a token's linear part."""
    return n + n * n / EVEN_COST


def capacities(tokens: int, sequence: int) -> np.ndarray:
    """Lengths of the sequences that hold exactly so many tokens."""
    rest = tokens % sequence
    return np.array([sequence] * (tokens // sequence) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1], np.int64)


def packed(lengths: list[int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece; all sequences end up full."""
    pieces = [(d, at, sequence, k, 0) for k, (d, at) in enumerate((d, at) for d, n in enumerate(lengths) for at in range(0, n - sequence + 1, sequence))]
    full = len(pieces)  # the dearest pieces: each fills a sequence of its own
    room = capacities(sum(lengths), sequence)[full:]
    used, costs = np.zeros(len(room), np.int64), np.zeros(len(room))
    for n, d in sorted(((n % sequence, d) for d, n in enumerate(lengths)), key=lambda piece: (-piece[0], piece[1])):
        at = lengths[d] - n
        while n:
            fits = room >= n
            best = int(np.argmin(np.where(fits if fits.any() else room > 0, costs, np.inf)))
            part = min(n, int(room[best]))
            pieces.append((d, at, part, full + best, int(used[best])))
            room[best] -= part
            used[best] += part
            costs[best] += cost(part)
            n, at = n - part, at + part
    return pieces


def packer(definition, version: str, end_id: int, sequence: int):
    """A function for ``mapInArrow`` from documents to pieces."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_for(definition.value, version)
        held: list[tuple[object, np.ndarray]] = []
        # unique over all tasks, and the same when a task runs again
        numbered = TaskContext.get().partitionId() << 33

        def pieces_of(ids_type: pa.DataType) -> pa.RecordBatch:
            nonlocal numbered
            pieces = packed([len(ids) for _, ids in held], sequence)
            checks = [zlib.crc32(held[d][1][at : at + n].tobytes()) for d, at, n, *_ in pieces]
            d, at, n, place, offset = np.array(pieces, np.int64).T
            out = [pa.array([held[i][0] for i in d], ids_type), at, n, checks, [len(held[i][1]) for i in d], place + numbered, offset]
            numbered += int(place.max()) + 1
            held.clear()
            return pa.RecordBatch.from_arrays([out[0], *(pa.array(x, pa.int64()) for x in out[1:])], ["doc_id", *(c.split()[0] for c in PIECE.split(", "))])

        tokens, kind = 0, None
        for batch in batches:
            kind = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                held.append((doc_id.as_py(), np.array([*tokenizer.ids(text.as_py() or ""), end_id], "<u4")))
                tokens += len(held[-1][1])
                if tokens >= GROUP_TOKENS:
                    yield pieces_of(kind)
                    tokens = 0
        if held:
            yield pieces_of(kind)

    return pack


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, sequence: int = SEQUENCE) -> DataFrame:
    """One row for each piece of a document: where it starts there, and where it lies in which sequence.

    A document's tokens are those of its text, no special ones added, then
    ``end_id``; ``ids_crc32`` is the checksum of the piece's identifiers as
    little-endian 32-bit numbers. A null or empty text is ``end_id`` alone. Rows
    are packed as they come: repeated rows and null or repeated identifiers are
    documents of their own. Columns other than ``doc_id`` and ``text`` are not read.
    ``sequence`` must be a power of two. Reruns agree as long as the input is split alike.
    """
    if sequence < 1 or sequence & (sequence - 1):
        raise ValueError("the length of a sequence must be a power of two")
    definition, version = read_tokenizer(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    return docs.select("doc_id", "text").mapInArrow(packer(shared, version, end_id, sequence), schema_of(docs.select("doc_id"), PIECE))
