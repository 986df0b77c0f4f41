"""Packs tokenised examples into training sequences under several limits at once.

Each example is a vector: its tokens, one segment, and its loss-bearing tokens.
Each sequence has room for so much of each.  The next example put into a
sequence is the one whose vector has the largest dot product with the room left,
both measured in shares of the limits.  When nothing fits whole, the best example
is cut to fill the sequence, so that almost no padding remains.

Packing happens inside each input partition, so nothing is shuffled and no
sequence depends on another task.  A task holds one pool of at most ``POOL``
waiting examples, each shorter than one sequence.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TOKENS = 1024
MAX_SEGMENTS = 64
END_ID = 0
POOL = 1024
#: Longer texts are encoded in parts that end before a single space, where no token can cross.
ENCODE_CHARS = 1 << 18

#: How byte-level BPE splits text before merging (the split rule stored with the vocabulary).
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of a byte-level BPE vocabulary, read from its tokenizer JSON.

    Ids are those of the ``tokenizers`` library with no special tokens added; a text
    that names a special token gets that token's id.  ``tiktoken`` runs the merges in
    about a fifth of the time; runs of white space too long for its splitter go
    through ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as f:
            vocab = json.load(f)
        special = {t["content"]: t["id"] for t in vocab.get("added_tokens", [])}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain}
        shown |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in shown)}
        ranks = {bytes(map(shown.get, t)): i for t, i in vocab["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def _part(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids)

    def __call__(self, text: str) -> np.ndarray:
        """Token ids of a text of any length."""
        parts, at = [], 0
        while len(text) - at > ENCODE_CHARS:
            cut = at + ENCODE_CHARS
            while cut < len(text) and not (text[cut] == " " and not text[cut - 1].isspace()):
                cut += 1
            parts.append(self._part(text[at:cut]))
            at = cut
        parts.append(self._part(text[at:]))
        return np.concatenate(parts).astype("<u4")


class Packer:
    """Places examples into sequences; ``add`` and ``finish`` yield lists of pieces that share a sequence.

    A piece is ``(example, start, length)``; ``example`` is ``(ids, loss_from, row)``,
    where tokens from ``loss_from`` on bear loss.
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int):
        self.limits = np.array([max_tokens, 1 if max_segments < 1 else max_segments, max_loss_tokens], dtype=float)
        self.waiting: list = [None] * (POOL + 1)
        self.need = np.zeros((POOL + 1, 3))
        self.count = 0

    @staticmethod
    def _loss(example, start: int, length: int) -> int:
        return max(0, start + length - max(start, example[1]))

    def _fitting(self, example, start: int, tokens: int, loss: int) -> int:
        """The most tokens from ``start`` that stay within both room for tokens and room for loss."""
        length = min(tokens, len(example[0]) - start)
        return max(0, min(length, max(0, example[1] - start) + loss))

    def _put(self, example, start: int) -> None:
        length = len(example[0]) - start
        self.waiting[self.count] = (example, start)
        self.need[self.count] = (length, 1, self._loss(example, start, length))
        self.count += 1

    def _take(self, i: int):
        item = self.waiting[i]
        self.count -= 1
        self.waiting[i], self.need[i] = self.waiting[self.count], self.need[self.count]
        self.waiting[self.count] = None
        return item

    def add(self, example) -> Iterator[list]:
        tokens, _, loss = map(int, self.limits)
        start = 0
        while len(example[0]) - start >= tokens or self._loss(example, start, len(example[0]) - start) > loss:
            length = self._fitting(example, start, tokens, loss)
            yield [(example, start, length)]
            start += length
        if start < len(example[0]):
            self._put(example, start)
        while self.count >= POOL:
            yield self._sequence()

    def _sequence(self) -> list:
        room, pieces = self.limits.copy(), []
        while self.count and room.min() > 0:
            need = self.need[: self.count]
            fits = np.flatnonzero((need <= room).all(axis=1))
            last = room[1] == 1
            if len(fits) and not last:
                score = (need[fits] / self.limits) @ (room / self.limits)
                example, start = self._take(int(fits[np.argmax(score)]))
                length = len(example[0]) - start
            else:  # the last segment, or nothing fits whole: cut the longest example to fill the room
                example, start = self._take(int(np.argmax(need[:, 0])))
                length = self._fitting(example, start, int(room[0]), int(room[2]))
                if length < len(example[0]) - start:
                    self._put(example, start + length)
            if length == 0:
                break
            pieces.append((example, start, length))
            room -= (length, 1, self._loss(example, start, length))
        return pieces

    def finish(self) -> Iterator[list]:
        """The remaining sequences; the last is cut into lengths that are powers of two, which need no padding."""
        while self.count:
            pieces = self._sequence()
            size = sum(p[2] for p in pieces)
            if self.count or size == int(self.limits[0]):
                yield pieces
                continue
            while pieces:
                room, part = 1 << (size.bit_length() - 1), []
                size -= room
                while room:
                    example, start, length = pieces.pop(0)
                    part.append((example, start, min(length, room)))
                    if length > room:
                        pieces.insert(0, (example, start + room, length - room))
                    room -= min(length, room)
                yield part


def pack_examples(
    df: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_path: str,
    *,
    prompt_col: str | None = None,
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss_tokens: int | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Token sequences of at most ``max_tokens`` that hold every token of every example once.

    An example is the prompt (which bears no loss), the text, and ``end_id``.  Returns
    one row per piece: the id column, ``start`` (the example's tokens before it),
    ``length``, ``token_bytes`` (little-endian 32-bit ids), ``loss_tokens``,
    ``doc_tokens`` (tokens of the example), ``sequence_id`` and ``offset`` (place in
    the sequence).  NULL or empty text gives the end token alone; repeated rows are
    packed each on their own; an empty table gives no rows.  Other columns are ignored.
    The vocabulary file must lie at the same path on every executor.
    """
    max_loss = max_tokens if max_loss_tokens is None else max_loss_tokens
    if min(max_tokens, max_segments, max_loss) < 1:
        raise ValueError("every limit must be at least 1")
    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(f"`{prompt_col}`").cast("string")
    rows = df.select(F.col(f"`{id_col}`").alias("id"), prompt.alias("prompt"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, start long, length long, token_bytes binary, loss_tokens long, doc_tokens long, "
        "sequence_id long, offset long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = Encoder(tokenizer_path), Packer(max_tokens, max_segments, max_loss)
        number = TaskContext.get().partitionId() << 33
        end, out, id_type = np.array([end_id], dtype="<u4"), [], None

        def emit(pieces: list) -> None:
            nonlocal number
            offset = 0
            for example, start, length in pieces:
                ids, loss_from, row = example
                loss = max(0, start + length - max(start, loss_from))
                out.append((row, start, length, ids[start : start + length].tobytes(), loss, len(ids), number, offset))
                offset += length
            number += 1

        def batch_of(rows: list) -> pa.RecordBatch:
            cols = list(zip(*rows, strict=True))
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            names = ["id", "start", "length", "token_bytes", "loss_tokens", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(cols, types, strict=True)], names)

        for batch in batches:
            id_type = batch.schema.field(0).type
            for row, before, text in zip(*(batch.column(i) for i in range(3)), strict=True):
                before = encoder(before.as_py() or "")
                ids = np.concatenate([before, encoder(text.as_py() or ""), end])
                for pieces in packer.add((ids, len(before), row.as_py())):
                    emit(pieces)
                if len(out) >= 2000:
                    yield batch_of(out)
                    out.clear()
        for pieces in packer.finish():
            emit(pieces)
        if out:
            yield batch_of(out)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each piece's ids.

    The vocabulary is ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack_examples(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
