"""Packing of documents into training sequences of a fixed length, in the table's order.

Documents are encoded and laid end to end; a dynamic program then chooses where each sequence
ends. A cut falls between documents, after a sentence or, in stretches without an end of either,
within a sentence. It minimises the padding of all sequences plus a penalty for what it
cuts, with the best start of a window found by a monotone queue, so its work is linear in the
number of places to cut.

Each partition is packed by itself while it streams by, so nothing is shuffled and no task holds
more than a buffer of ids. The last sequence of a partition is cut at powers of two, which need no
padding.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldops.llm.encoding import WordEncoder, word_encoder

SEQUENCE_TOKENS = 1024
BUFFER_TOKENS = 250_000
# What a cut costs in padded tokens: between documents nothing, after a sentence, within one.
SENTENCE_PENALTY = 4
INNER_PENALTY = 20
# Places so far apart are tried within sentences of more tokens than that.
INNER_SPACING = 32

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def sentence_ends(encoder: WordEncoder) -> np.ndarray:
    """For each id of the vocabulary, whether a sentence or line ends with it."""
    size = encoder.tokenizer.get_vocab_size()
    texts = encoder.tokenizer.decode_batch([[i] for i in range(size)], skip_special_tokens=False)
    return np.array([t.rstrip(" ").endswith((".", "!", "?", "\n")) for t in texts])


def choose_cuts(cuts: np.ndarray, penalties: np.ndarray, length: int = SEQUENCE_TOKENS) -> list[int]:
    """The ends of windows of at most ``length`` that cost least; ``cuts`` rises from 0 to the end.

    ``best[j]`` is the least cost of a packing that ends at cut j: padding of its last window plus
    the cut's penalty plus ``best[i]`` of the window's start. Padding is linear in the window's
    length, so the queue only needs starts in order of ``best[i] + cuts[i]``.
    """
    at, pay = cuts.tolist(), penalties.tolist()
    best, came = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, came[j] = queue[0]
        best[j] = cost = value + length - here + pay[j]
        value = cost + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    ends, j = [], len(at) - 1
    while j:
        ends.append(at[j])
        j = came[j]
    return ends[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
               length: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Where a window may end, from 0 to the last id, and what each place costs."""
    after = np.flatnonzero(ends_sentence[ids]) + 1
    natural = np.union1d(after, doc_ends)
    inner = np.arange(0, ids.size, min(INNER_SPACING, length))
    behind = np.searchsorted(natural, inner)
    before = np.concatenate([[0], natural])[behind]
    inner = inner[(natural[behind] - before > min(INNER_SPACING, length)) | (inner == 0)]
    places = np.union1d(inner, natural)
    penalties = np.full(places.size, INNER_PENALTY)
    penalties[np.searchsorted(places, after)] = SENTENCE_PENALTY
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def power_ends(start: int, stop: int) -> list[int]:
    """The ends of windows whose lengths are the powers of two in ``stop - start``, largest first."""
    ends = []
    while start < stop:
        start += 1 << ((stop - start).bit_length() - 1)
        ends.append(start)
    return ends


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a sequence, every id in exactly one piece.

    Columns: doc_id; ``start`` of the piece in its document and ``length``; crc32 of its ids; the
    document's number of ids with ``end_id``; the sequence and the ``offset`` in it; and with
    ``with_ids`` the ids as little-endian 32-bit numbers. A null or empty text has only the end
    id; repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    end = int(end_id).to_bytes(4, "little")
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        ends_sentence = sentence_ends(encoder)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, int, int, bytes]] = []  # doc_id, its ids, start in it, ids

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal held, sequence
            data = b"".join(h[3] for h in held)
            sizes = np.array([len(h[3]) // 4 for h in held])
            doc_ends = np.cumsum(sizes)
            ends = choose_cuts(*cut_places(np.frombuffer(data, "<u4"), doc_ends, ends_sentence))
            # The last windows wait for what follows; at the very end the last one is cut without padding.
            ends = ends[:-1] if last else ends[:-2]
            done = ends[-1] if ends else 0
            if last:
                ends += power_ends(done, int(doc_ends[-1]))
            rows, rest, k, begin = [], [], 0, 0
            for stop in ends:
                at = begin
                while at < stop:
                    doc_id, tokens, start, ids = held[k]
                    first = int(doc_ends[k] - sizes[k])
                    to = min(stop, int(doc_ends[k]))
                    piece = ids[4 * (at - first):4 * (to - first)]
                    rows.append((doc_id, start + at - first, to - at, zlib.crc32(piece), tokens, sequence, at - begin, piece))
                    at = to
                    k += to == doc_ends[k]
                sequence += 1
                begin = stop
            if not last:
                doc_id, tokens, start, ids = held[k]
                cut = done - int(doc_ends[k] - sizes[k])
                rest = [(doc_id, tokens, start + cut, ids[4 * cut:]), *held[k + 1:]]
            held = rest
            columns = list(zip(*rows)) or [()] * 8
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
            if with_ids:
                arrays.append(pa.array(columns[7], pa.binary()))
            return pa.RecordBatch.from_arrays(arrays, names=names + ["ids"] * with_ids)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                held.append((doc_id, len(ids) // 4, 0, ids))
                size += len(ids) // 4
                if size >= BUFFER_TOKENS:
                    yield emit(last=False)
                    size = sum(len(h[3]) for h in held) // 4
        if held:
            yield emit(last=True)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA + ", ids binary" * with_ids)
