"""Token ids of byte-level vocabularies, and documents cut into pieces of a maximal number of tokens."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level vocabularies cut a text before they join bytes, without going back, so that a long run of white space is no trouble.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++\z|(?:\s(?=\s))++|\s"


class ByteEncoder:
    """Encodes texts as a ``tokenizers`` file with a byte-level vocabulary says, several times faster.

    ``tiktoken`` does the work, with the file's own vocabulary and special tokens. It joins
    the bytes whose token has the lowest id, so the ids must follow the order of the merges.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
            raise ValueError(f"{path} is no byte-level vocabulary with ids in the order of its merges")
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}
        self._encode = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special).encode_to_numpy

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, allowed_special="all", disallowed_special=())


_encoders: dict[str, ByteEncoder] = {}


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The token ids of whole texts, each closed by the id ``end``, in pieces of at most ``size``.

    A document of more tokens is cut so that only its first piece is shorter.
    A null text counts as empty and is one piece, the end id alone. Returns per
    piece the id column, ``piece`` and ``start`` (its place among the document's
    pieces and ids), ``length``, ``ids_crc32``, ``ids`` (both of little-endian uint32)
    and ``key``, which is unique if the result is written before it is used.
    ``tokenizer`` is a path that all executors can open.
    """
    own = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    numbers = [("piece", T.IntegerType()), *((c, T.LongType()) for c in ("start", "length", "ids_crc32", "key"))]
    schema = T.StructType([own.schema[0], *(T.StructField(*n) for n in numbers), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _encoders:
            _encoders[tokenizer] = ByteEncoder(tokenizer)
        encode = _encoders[tokenizer].encode
        key = TaskContext.get().partitionId() << 33
        for b in batches:
            of, rows = [], []
            for i, text in enumerate(b.column(1)):
                ids = np.append(encode(text.as_py()), end).astype("<u4")
                first = (len(ids) - 1) % size + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, stop - size)
                    data = ids[start:stop].tobytes()
                    of.append(i)
                    rows.append((piece, start, stop - start, zlib.crc32(data), key, data))
                    key += 1
            types = [pa.int32(), *[pa.int64()] * 4, pa.binary()]
            columns = [pa.array(values, t) for values, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(of)), *columns], schema.names)

    return own.mapInArrow(run, schema)
