"""Pack tokenised documents into sequences of a fixed length.

Documents are cut into full sequences and one remainder.  The remainders are
packed by the histogram of their lengths alone: lengths are placed longest
first, each into the sequences that are emptiest so far, and the number of
sequences with each filling is kept up to date.  The plan has at most a few
entries per length, whatever the corpus; every piece then finds its sequence by
its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.tables import written

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha())
_NUMBERS = "".join(c for c in map(chr, range(256)) if c.isnumeric())
#: The same split for text in Latin-1, as a table lookup per character.
_LATIN_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on.
BYTE_LETTERS = {b: chr(b) for b in _PLAIN} | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in set(_PLAIN))}


class PieceIds(dict):
    """Token ids, as little-endian bytes, of the pieces into which the tokenizer splits text.

    Merges never cross a piece, so the ids of a text are those of its pieces
    in a row and frequent pieces are merged once.  Remembers up to ``limit``.
    Text that needs more than lower case and the split goes to the tokenizer
    itself, word by word.
    """

    def __init__(self, path: str, limit: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.merge = self.tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        tokens = self.merge(piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS))
        if len(self) >= self.limit:
            self.clear()
        ids = self[piece] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        return ids

    def encode(self, text: str) -> bytes:
        text = text.replace("\n", " ")
        try:
            if text.isprintable() and "<|" not in text and text.encode("latin-1") is not None:
                return b"".join(map(self.__getitem__, _LATIN_PIECES.findall(text.lower())))
        except UnicodeEncodeError:
            pass
        return b"".join(map(self.encode_word, text.split(" ")))

    def encode_word(self, word: str) -> bytes:
        if word.isprintable() and max(word, default="") < "ɐ" and "<|" not in word:
            return b"".join(map(self.__getitem__, _PIECES.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()


#: One encoder per Python worker and tokenizer, so its memory outlives a task.
_encoders: dict[str, PieceIds] = {}


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Returns ``(length, first rank, pieces, first sequence, offset)``: the
    pieces of that length with these ranks go to as many successive sequences,
    one each, at that offset.  Sequences filled alike are kept as ranges, so
    the work follows the number of lengths, not of pieces.
    """
    plan, emptiest, sequences = [], [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            if emptiest and emptiest[0][0] + length <= capacity:
                filled, first, n = heapq.heappop(emptiest)
                if n > left:
                    heapq.heappush(emptiest, (filled, first + left, n - left))
                    n = left
            else:
                filled, first, n = 0, sequences, left
                sequences += n
            plan.append((length, rank, n, first, filled))
            heapq.heappush(emptiest, (filled + length, first, n))
            rank += n
    return plan


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids."""

    def cut(batches):
        if tokenizer_file not in _encoders:
            _encoders[tokenizer_file] = PieceIds(tokenizer_file)
        words = _encoders[tokenizer_file]
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                n = len(ids) // 4
                rows += [(doc_id, s, min(capacity, n - s), zlib.crc32(ids[4 * s : 4 * (s + capacity)]), n) for s in range(0, n, capacity)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", spread: int = 64
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder named by
    ``TOKENIZER_DIR``.  Returns one row per piece: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``.  Null and empty texts are a
    piece of the end id alone; repeated rows are packed each; an empty table
    gives no rows.  Other columns are ignored.  ``spread`` is the number of
    groups into which the pieces of one length are dealt while they are ranked.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark = docs.sparkSession
    pieces = written(token_pieces(docs, path, capacity, end_id, id_col, text_col), "pieces").withColumn("part", F.expr(f"pmod(xxhash64(doc_id, start), {spread})"))
    sizes = pieces.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    plan = plan_packing({r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    slots = spark.createDataFrame(plan or [(0, 0, 0, 0, 0)], "length long, first long, n long, sequence long, offset long")
    ranked = pieces.join(F.broadcast(before), ["length", "part"]).withColumn(
        "rank", F.col("before") + F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")) - 1
    )
    # Both small sides are bounded by the number of lengths, at most ``capacity``.
    return (
        ranked.alias("p")
        .join(F.broadcast(slots).alias("s"), F.expr("p.length = s.length AND p.rank >= s.first AND p.rank < s.first + s.n"))
        .selectExpr("doc_id", "start", "p.length AS length", "ids_crc32", "doc_tokens", "s.sequence + p.rank - s.first AS sequence_id", "offset")
    )
