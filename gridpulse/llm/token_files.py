"""Token ids of whole corpora in compact binary files: patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its smallest id, and every id's
distance from it in so many bits as most of the distances need; the high bits
of the few larger ones go to a list of exceptions. An index of block starts
allows reading any document alone.

File: ``PFOR1``, blocks, index, footer. Block: smallest id (uint32), width
(uint8), number of exceptions (uint8), packed low bits, then the exceptions'
places (uint8 each) and high parts (uint32 each). Index: the Arrow tables
``starts`` (offset of each block) and ``docs`` (document id, number of ids).
Footer: the two tables' offsets (uint64 each). All numbers are little-endian.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpulse.llm.common import file_system, written
from gridpulse.session import fresh_dir

MAGIC = b"PFOR1"
BLOCK = 128
#: Share of a block's ids that fit its width; the others become exceptions.
FITTING = 0.9
#: Ids that are packed at a time.
CHUNK = BLOCK * 2048
#: Bytes of words and their ids that a worker remembers, in each of two generations.
REMEMBERED = 64 << 20
#: What a remembered word takes beside its letters and ids.
ENTRY = 160
#: Characters of the longest word that is remembered; in text without spaces a "word" can be a whole passage.
LONGEST = 40
#: Small letters of one code point in every Unicode form that composes them.
LETTERS = r"[a-z\u00df-\u00f6\u00f8-\u00ff]"
_PLAIN = re.compile(f"{LETTERS}+")
_SIGN = r"[!-/:-@\[-`{-~]"
#: The punctuation that ends a word. The look at the letter before comes second, as searching for a sign first is faster.
_STOP = re.compile(rf"{_SIGN}(?<={LETTERS}.){_SIGN}*+(?= |$)")
#: Marks on letters that aren't small Latin ones: some compose with the small form only, so lower-casing must not come before composing.
_MARK = re.compile("[\u0300-\u036f](?<=[^a-z\u00df-\u00ff\u0300-\u036f].)|\u0130[^\\x00-\u02ff]")


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of uint32 ids; the last one is filled up with its own last id."""
    rows = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    least = rows.min(axis=1)
    far = rows - least[:, None]
    typical = np.partition(far, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    packed: list[bytes] = [b""] * len(rows)
    high = far >> widths[:, None].astype(np.uint32)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        bits = np.unpackbits(far[own].astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)[:, :width]
        low = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        for i, row in zip(own.tolist(), low, strict=True):
            packed[i] = row.tobytes()
    of, at = np.nonzero(high)
    n = np.bincount(of, minlength=len(rows))
    ends = np.cumsum(n).tolist()
    places, values, mins = at.astype(np.uint8).tobytes(), high[of, at].astype("<u4").tobytes(), least.astype("<u4").tobytes()
    return [
        mins[4 * i : 4 * i + 4] + bytes((w, k)) + row + places[e - k : e] + values[4 * (e - k) : 4 * e]
        for i, (w, k, e, row) in enumerate(zip(widths.tolist(), n.tolist(), ends, packed, strict=True))
    ]


def unpack_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of blocks, one after the other."""
    ids = np.empty((len(blocks), BLOCK), np.uint32)
    widths = np.array([b[4] for b in blocks], np.int64)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        low = np.frombuffer(b"".join([blocks[i][6 : 6 + BLOCK * width // 8] for i in own.tolist()]), np.uint8)
        bits = np.zeros((len(own) * BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(low, bitorder="little").reshape(-1, width) if width else 0
        ids[own] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    n = np.array([b[5] for b in blocks], np.int64)
    tails = [b[6 + BLOCK * b[4] // 8 :] for b in blocks]
    at = np.frombuffer(b"".join([t[: b[5]] for t, b in zip(tails, blocks, strict=True)]), np.uint8)
    high = np.frombuffer(b"".join([t[b[5] :] for t, b in zip(tails, blocks, strict=True)]), "<u4")
    of = np.repeat(np.arange(len(blocks)), n)
    ids[of, at] += high << widths[of].astype(np.uint32)
    return (ids + np.frombuffer(b"".join([b[:4] for b in blocks]), "<u4")[:, None]).ravel()


def write_file(path: str, docs: Iterator[tuple[int | None, np.ndarray]]) -> int:
    """Write documents' ids to a file; returns their number. Holds one chunk of ids and the longest document."""
    fs, inner = file_system(path)
    names, sizes, starts, waiting, held = [], [], [], [], 0
    with fs.open_output_stream(inner, compression=None) as f:
        offset = f.write(MAGIC)

        def put(ids: np.ndarray) -> None:
            nonlocal offset
            blocks = pack_blocks(ids)
            ends = offset + np.cumsum([len(b) for b in blocks])
            starts.extend([offset, *ends[:-1].tolist()])
            f.write(b"".join(blocks))
            offset = int(ends[-1])

        for name, ids in docs:
            names.append(name)
            sizes.append(len(ids))
            waiting.append(ids)
            held += len(ids)
            if held >= CHUNK:
                joined = np.concatenate(waiting)
                whole = held - held % BLOCK
                for i in range(0, whole, CHUNK):
                    put(joined[i : min(i + CHUNK, whole)])
                waiting, held = [joined[whole:]], held - whole
        if held:
            put(np.concatenate(waiting))
        tables = []
        for table in (pa.table({"start": pa.array(starts, pa.int64())}), pa.table({"doc": pa.array(names, pa.int64()), "n": pa.array(sizes, pa.int64())})):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as w:
                w.write_table(table)
            tables.append(offset)
            offset += f.write(sink.getvalue())
        f.write(np.array(tables, "<u8").tobytes())
    return sum(sizes)


def read_file(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document's id and token ids, in the file's order."""
    fs, inner = file_system(path)
    with fs.open_input_file(inner) as f:
        size = f.size()
        at, docs_at = np.frombuffer(f.read_at(16, size - 16), "<u8").tolist()
        starts = pa.ipc.open_stream(f.read_at(docs_at - at, at)).read_all()["start"].to_numpy()
        docs = pa.ipc.open_stream(f.read_at(size - 16 - docs_at, docs_at)).read_all()
        ends, part, have, k = np.append(starts[1:], at), [], 0, 0
        for name, n in zip(docs["doc"].to_pylist(), docs["n"].to_pylist(), strict=True):
            while have < n:
                upto = min(k + 1024, len(starts))
                data = f.read_at(int(ends[upto - 1] - starts[k]), int(starts[k]))
                cuts = (np.append(starts[k:upto], ends[upto - 1]) - starts[k]).tolist()
                part.append(unpack_blocks([data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]))
                have, k = have + BLOCK * (upto - k), upto
            joined = np.concatenate(part) if part else np.zeros(0, np.uint32)
            yield name, joined[:n]
            part, have = [joined[n:]], have - n


class WordEncoder(dict):
    """Encodes texts word by word, for tokenizers that lower-case, keep letters together and never join them with white space or punctuation.

    Most words of a text came up before, and a dictionary, this object itself, is
    faster than the tokenizer. It keeps two generations of words, so its size is
    bounded. To meet more words again, texts are lower-cased and punctuation cut off
    first, unless that could matter: a capital sigma's small form depends on what
    follows, marks may compose with small letters only, and special tokens are
    spelled in lower case only. New words of plain letters go straight to the
    tokenizer's model, as there is nothing to normalise or split.
    """

    def __init__(self, path: str, end: int) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = filter(_PLAIN.fullmatch, map(chr, range(256)))
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): "".join(piece for piece, _ in split(c)) for c in letters}
        self.end = struct.pack("<I", end)
        self.old: dict[str, bytes] = {}
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        """The ids of a word that this generation has not met, as little-endian uint32."""
        found = self.old.get(word)
        if found is None:
            if _PLAIN.fullmatch(word):
                ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelling))]
            else:
                ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST:
            self[word] = found
            self.held += ENTRY + 2 * len(word) + len(found)
        return found

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id."""
        for text in texts:
            text = text.replace("\n", " ")
            if "<|" not in text and (text.isascii() or "\u03a3" not in text and not _MARK.search(text)):
                text = _STOP.sub(r" \g<0>", text.lower())
            yield np.frombuffer(b"".join(map(self.__getitem__, text.split(" "))) + self.end, "<u4")
            if self.held > REMEMBERED:
                self.old = dict(self)
                self.clear()
                self.held = 0


@lru_cache(maxsize=1)
def word_encoder(path: str, end: int) -> WordEncoder:
    """This process's encoder, with the words it met in earlier tasks.

    Tasks get copies of the module's variables but call its functions by name, so only a function can keep it.
    """
    return WordEncoder(path, end)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending order of ids, null first, one file for each range of ids.

    ``tokenizer`` is the path of a ``tokenizers`` file, the same on all
    executors, see ``WordEncoder`` for which it suits. Null
    texts are empty; ``end`` closes each document. Returns a row per file:
    ``path``, ``part`` (its place in the order) and ``n_ids``. Only files that the
    result names count: a repeated or lost task leaves others behind.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, end)
        first = next(batches, None)
        if first is None:
            return
        path = f"{folder}/{uuid4().hex}.pfor"

        def rows() -> Iterator[tuple[int | None, np.ndarray]]:
            batch = first
            while batch is not None:
                yield from zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True)
                batch = next(batches, None)

        fs, inner = file_system(folder)
        fs.create_dir(inner)
        n = write_file(path, rows())
        yield pa.RecordBatch.from_pydict({"path": [path], "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n_ids": [n]})

    ordered = own.repartitionByRange("id").sortWithinPartitions("id")
    return written(ordered.mapInArrow(run, "path string, part int, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids as little-endian uint32.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    columns = ("doc_id", "start", "n_tokens", "ids_crc32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                rows = []
                for name, ids in read_file(path):
                    rows.append((name, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield _batch(rows, columns)
                        rows = []
                yield _batch(rows, columns)

    return placed.repartitionByRange(max(1, files.count()), "path").mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _batch(rows: list[tuple], columns: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(len(columns))], list(columns))


def tokenized(docs: DataFrame, tokenizer: str, end: int = 1, **columns: str) -> DataFrame:
    """Write the documents' token files to a new shared folder and return what they hold of each document."""
    folder = fresh_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer, end, **columns))
