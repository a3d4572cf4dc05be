"""Packing into fixed-length training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments and loss-bearing tokens.
The open sequence takes, of all waiting pieces that fit, the one whose demand
has the largest dot product with the room still left (Panigrahy et al., 2011),
so it fills the dimensions evenly. Each task packs its own rows through a
bounded pool: nothing shuffles, and no task sees more than its input split.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from failwatch.llm.frames import map_slices
from failwatch.llm.merges import MergeTable, tokenizer_path
from failwatch.llm.encoding import PIECE_PATTERN

# Waiting pieces a task chooses from.
POOL = 1024


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


class Packer:
    """Packs pieces into sequences, ``emit(sequence number, [(key, start, length, offset)])``.

    With ``cut`` a piece may be split where no waiting piece fits the room left;
    its loss-bearing tokens are then all of its tokens.
    """

    def __init__(self, limits: Limits, emit, cut: bool):
        self.limits, self.emit, self.cut = limits.vector(), emit, cut
        self.keys: list = []
        self.starts: list[int] = []
        self.demand = np.zeros((0, 3))
        self.fresh: list[tuple[int, int, int]] = []
        self.made = 0

    def add(self, key, start: int, tokens: int, loss: int) -> None:
        self.keys.append(key)
        self.starts.append(start)
        self.fresh.append((tokens, 1, loss))
        if len(self.keys) >= 2 * POOL:
            self.fill(POOL)

    def close(self, pieces: list[tuple]) -> None:
        offset, placed = 0, []
        for key, start, length in pieces:
            placed.append((key, start, length, offset))
            offset += length
        self.emit(self.made, placed)
        self.made += 1

    def fill(self, keep: int) -> None:
        """Build sequences until no more than ``keep`` pieces wait."""
        self.demand = np.vstack([self.demand, np.array(self.fresh, float).reshape(-1, 3)])
        self.fresh = []
        weights = 1.0 / self.limits ** 2
        waiting = np.ones(len(self.keys), bool)
        while (left := int(waiting.sum())) > keep:
            room, pieces = self.limits.copy(), []
            while room[0] >= 1 and room[1] >= 1 and left:
                gain = np.where(waiting & (self.demand <= room).all(1), self.demand @ (room * weights), -1.0)
                i = int(gain.argmax())
                if gain[i] >= 0:
                    pieces.append((self.keys[i], self.starts[i], int(self.demand[i, 0])))
                    room -= self.demand[i]
                    waiting[i] = False
                    left -= 1
                    continue
                part = int(min(room[0], room[2]))
                if not self.cut or part < 1:
                    break
                i = int(np.where(waiting, self.demand[:, 0], -1.0).argmax())
                pieces.append((self.keys[i], self.starts[i], part))
                self.starts[i] += part
                self.demand[i] -= (part, 0, part)
                room -= (part, 1, part)
            if self.cut and not left and keep == 0:
                self.close_short(pieces)
            else:
                self.close(pieces)
        stay = np.flatnonzero(waiting)
        self.keys, self.starts = [self.keys[i] for i in stay], [self.starts[i] for i in stay]
        self.demand = self.demand[stay]

    def close_short(self, pieces: list[tuple]) -> None:
        """Close a task's last tokens as sequences whose lengths are powers of two, which need no padding."""
        total = sum(p[2] for p in pieces)
        pieces = pieces[::-1]
        while total:
            size = 1 << (total.bit_length() - 1)
            total -= size
            part = []
            while size:
                key, start, length = pieces.pop()
                part.append((key, start, min(length, size)))
                if length > size:
                    pieces.append((key, start + size, length - size))
                size -= min(length, size)
            self.close(part)


def _sequence_base() -> int:
    """First sequence id of this task; ids of different tasks never meet."""
    return TaskContext.get().partitionId() << 33


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "id", tokens_col: str = "n_tokens",
                  loss_col: str = "n_loss_tokens") -> DataFrame:
    """Sequence and offset of each instruction example; examples stay whole.

    Returns id, sequence_id and token_offset. An example that exceeds a limit by
    itself gets a NULL sequence_id. NULL counts are 0. Repeated rows are packed
    one by one; an empty table gives an empty result.
    """
    def make():
        base, rows = _sequence_base(), []
        packer = Packer(limits, lambda n, placed: rows.extend((k, base + n, o) for k, _, _, o in placed), cut=False)

        def drained():
            out = {"id": [r[0] for r in rows], "sequence_id": [r[1] for r in rows], "token_offset": [r[2] for r in rows]}
            rows.clear()
            return out

        def work(ids, tokens, losses):
            for i, n, loss in zip(ids, tokens, losses):
                n, loss = n or 0, loss or 0
                if n > limits.tokens or loss > limits.loss_tokens:
                    rows.append((i, None, None))
                else:
                    packer.add(i, 0, n, loss)
            return drained()

        def finish():
            packer.fill(0)
            return drained()

        work.finish = finish
        return work

    packed = map_slices(examples, [id_col, tokens_col, loss_col], make, "id long, sequence_id long, token_offset long")
    return packed.withColumnRenamed("id", id_col)


def document_encoder(table: MergeTable):
    """Fast encoder with a byte-level tokenizer's own ids, special strings included."""
    import tiktoken

    special = set(table.specials.values())
    ranks = {raw: i for i, raw in enumerate(table.token_bytes) if raw and i not in special}
    return tiktoken.Encoding("packing", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=table.specials)


def pack_documents(docs: DataFrame, path: str | None = None, end_id: int = 1, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and pack them; every token lies in exactly one piece.

    Each text's ids are followed by ``end_id``. Texts longer than a sequence are
    cut into full sequences and a rest; rests are packed whole and cut only to
    close a gap that nothing fits. A task's last tokens go to sequences whose
    lengths are powers of two. Returns one row per piece: id, start, length,
    ids_crc32 (of little-endian unsigned 32-bit ids), doc_tokens, sequence_id and
    offset. A NULL or empty text is just ``end_id``. Repeated rows are packed one
    by one; an empty table gives an empty result.

    ``path`` names a byte-level tokenizer's JSON file, by default
    byte_bpe_50k.json in TOKENIZER_DIR.
    """
    table = docs.sparkSession.sparkContext.broadcast(MergeTable.load(path or tokenizer_path("byte_bpe_50k.json")))
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    full = min(limits.tokens, limits.loss_tokens)

    def make():
        encoder, base, rows = document_encoder(table.value), _sequence_base(), []

        def emit(number, placed):
            for (i, ids, first, total), start, length, offset in placed:
                rows.append((i, start, length, zlib.crc32(ids[start - first:start - first + length].tobytes()), total,
                             base + number, offset))

        packer = Packer(limits, emit, cut=True)

        def drained():
            out = {n: [r[k] for r in rows] for k, n in enumerate(names)}
            rows.clear()
            return out

        def work(ids, texts):
            for i, text in zip(ids, texts):
                codes = np.append(encoder.encode_to_numpy(text or "", allowed_special="all", disallowed_special=()), end_id).astype("<u4")
                whole = len(codes) // full * full
                for start in range(0, whole, full):
                    packer.close([((i, codes, 0, len(codes)), start, full)])
                if whole < len(codes):  # a copy, so that the long array can go
                    packer.add((i, codes[whole:].copy(), whole, len(codes)), whole, len(codes) - whole, len(codes) - whole)
            return drained()

        def finish():
            packer.fill(0)
            return drained()

        work.finish = finish
        return work

    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_slices(docs, [id_col, text_col], make, schema).withColumnRenamed("id", id_col)
