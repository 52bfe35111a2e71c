"""Token sequences in files of length-delimited binary records.

A file is a run of frames, one per document:

    length     8 bytes   size of the payload, little-endian
    check      4 bytes   masked CRC-32 of the length
    payload              document id (8 bytes), bytes per token (1), token ids
    check      4 bytes   masked CRC-32 of the payload
    "\\n"       1 byte    end of the frame

Masking (rotate right by 15 bits, add a constant) keeps a checksum from being
checked as data when records are nested.  Token ids take 2 bytes where the
vocabulary allows it, else 4.

Spark's own text writer puts the frames into files, the frame's end standing in
for the line's, so a lost task leaves no half-written file and any file system
that Spark knows will do.  A separate index lists every frame's file, offset and
size; a loader shuffles the index, not the data, and seeks.
"""

from __future__ import annotations

import re
import struct
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.blocks import held, store
from wordtide.llm.pieces import MARKS, PieceCache, byte_symbols, plain_word

END = b"\n"
NO_ID = -(1 << 63)           # stands for a null document id
DOCS_PER_FILE = 20_000
ROWS = 1000                  # texts whose distinct chunks are looked up together
CACHED = 600_000             # chunks, about 100 MB, and as many that were not asked for lately
READ_BYTES = 4 << 20         # of a file that a task holds at once
_LENGTH, _CHECK, _HEAD = struct.Struct("<Q"), struct.Struct("<I"), struct.Struct("<qB")
_MASK = 0xA282EAD8
_SPACE, _LINE_BREAK = map(byte_symbols, " \n")
_SPACE_RUN = re.compile(r"\s\s|^\s|\s\Z")
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def has_space_run(text: str) -> bool:
    """Whether white space stands at an end of the text or next to other white space."""
    if any(map(text.__contains__, _OTHER_SPACES)):
        return _SPACE_RUN.search(text) is not None
    # With spaces and line breaks alone, looking for the four pairs is much faster.
    return (text[:1] in " \n" or text[-1:] in " \n" or "  " in text or "\n\n" in text
            or " \n" in text or "\n " in text)


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One document as a frame; ``ids`` are unsigned 32-bit."""
    payload = _HEAD.pack(NO_ID if doc_id is None else doc_id, width)
    payload += ids.astype(f"<u{width}").tobytes()
    size = _LENGTH.pack(len(payload))
    return b"".join((size, _CHECK.pack(masked_crc(size)), payload,
                     _CHECK.pack(masked_crc(payload)), END))


def read_frame(data: bytes | memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """The document id and token ids of the frame at ``offset``, and the next offset.

    Raises ValueError if a checksum does not hold.
    """
    size = bytes(data[offset:offset + _LENGTH.size])
    start = offset + _LENGTH.size + _CHECK.size
    if _CHECK.unpack(data[offset + _LENGTH.size:start])[0] != masked_crc(size):
        raise ValueError(f"damaged length at offset {offset}")
    stop = start + _LENGTH.unpack(size)[0]
    payload = data[start:stop]
    if _CHECK.unpack(data[stop:stop + _CHECK.size])[0] != masked_crc(payload):
        raise ValueError(f"damaged record at offset {offset}")
    doc_id, width = _HEAD.unpack(payload[:_HEAD.size])
    ids = np.frombuffer(payload, f"<u{width}", offset=_HEAD.size).astype("<u4")
    return None if doc_id == NO_ID else doc_id, ids, stop + _CHECK.size + len(END)


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer file.

    Such a tokenizer always splits before a single space or line break between two
    words, so a text's ids are those of the chunks in between, each computed once
    and looked up once for many texts.
    It also splits between a word and the marks behind it, so a word is computed
    once whatever marks follow it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self._library = Tokenizer.from_file(path)
        self._tokenize = self._library.model.tokenize
        self.width = 2 if self._library.get_vocab_size() <= 1 << 16 else 4
        special = "".join(t.content for t in self._library.get_added_tokens_decoder().values())
        self._marks = "".join(c for c in MARKS if c not in special)
        self._symbols = PieceCache(self._encode_symbols, limit=20_000)
        self._chunks = PieceCache(self._encode_chunk, CACHED)

    def _encode_symbols(self, symbols: str) -> bytes:
        return array("I", [t.id for t in self._tokenize(symbols)]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """The ids of a chunk behind a space, or of one that starts with a line break."""
        starts_line = chunk[:1] == "\n"
        plain = plain_word(chunk[1:] if starts_line else chunk, self._marks)
        if not plain:
            return self._encode_whole(chunk if starts_line else " " + chunk)
        word, tail = plain
        if tail:
            return self._chunks[chunk[:-len(tail)]] + self._symbols[tail]
        if starts_line:
            return self._symbols[_LINE_BREAK] + self._encode_symbols(byte_symbols(word))
        return self._encode_symbols(_SPACE + byte_symbols(word))

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self._library.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # White space beside a space merges with it, so those texts are encoded whole.
        out = [self._encode_whole(text) if has_space_run(text) else None for text in texts]
        rest = [i for i, ids in enumerate(out) if ids is None]
        # A text starts as a line does, so it gets a line break, whose id is left out again.
        chunks = pc.split_pattern(pa.array(["\n" + texts[i].replace("\n", " \n") for i in rest],
                                           pa.large_string()), " ")
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(map(self._chunks.__getitem__, distinct), pa.large_binary()).take(coded.indices)
        _, offsets, data = ids.buffers()
        at = np.frombuffer(offsets, np.int64)[chunks.offsets.to_numpy()].tolist() if rest else []
        skip, data = len(self._symbols[_LINE_BREAK]), memoryview(data or b"")
        for i, start, stop in zip(rest, at, at[1:]):
            out[i] = bytes(data[start + skip:stop])
        return out


def encoder(path: str) -> TextEncoder:
    """This worker's encoder, with what it has cached."""
    return held(TextEncoder, path)


def write_sequences(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode each text, append ``end_id``, and write frames in ascending document id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Files
    sort by name as their documents do by id, null ids first, repeated ids by
    text.  A null or empty text is stored as ``end_id`` alone.  Frames go to
    ``folder``/data, the index to ``folder``/index.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(tokenizer_path)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                texts = pc.fill_null(part.column(1), "").to_pylist()
                frames = [frame(i, np.frombuffer(ids + end, "<u4"), codec.width)
                          for i, ids in zip(part.column(0).to_pylist(), codec.encode(texts))]
                yield pa.RecordBatch.from_pydict(
                    {"value": pa.array([f[:-len(END)] for f in frames], pa.binary())})

    ordered = (docs.select("doc_id", "text").repartitionByRange(F.asc_nulls_first("doc_id"))
               .sortWithinPartitions(F.asc_nulls_first("doc_id"), "text"))
    (ordered.mapInArrow(encode, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", DOCS_PER_FILE).text(f"{folder}/data", lineSep="\n"))
    spark = docs.sparkSession
    _frames(spark, folder).drop("ids").write.parquet(f"{folder}/index")


def _next_frame(file: pa.NativeFile) -> bytes:
    """The next frame of an open file; empty at its end."""
    head = file.read(_LENGTH.size + _CHECK.size)
    if not head:
        return b""
    size = head[:_LENGTH.size]
    if _CHECK.unpack(head[_LENGTH.size:])[0] != masked_crc(size):
        raise ValueError("damaged length")
    return head + file.read(_LENGTH.unpack(size)[0] + _CHECK.size + len(END))


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frames of each file, of which a few megabytes are in memory at a time."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, place = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            name, offset, before, done = path.rpartition("/")[2], 0, 0, False
            with system.open_input_stream(place, buffer_size=1 << 20) as file:
                while not done:
                    rows, stop = [], offset + READ_BYTES
                    while offset < stop and not done:
                        data = _next_frame(file)
                        done = not data
                        if data:
                            doc_id, ids, _ = read_frame(data, 0)
                            rows.append((doc_id, offset, len(data), before, len(ids), ids.tobytes()))
                            before, offset = before + len(ids), offset + len(data)
                    if not rows:
                        continue
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_pydict(
                        {"file": pa.array([name] * len(rows), pa.string())}
                        | {field: pa.array(column, kind) for (field, kind), column in zip(
                            (("doc_id", pa.int64()), ("offset", pa.int64()), ("size", pa.int64()),
                             ("before", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())),
                            columns)})


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/data").select("path")
    return files.mapInArrow(_split, "file string, doc_id long, offset long, size long, "
                                    "before long, n_tokens long, ids binary")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read back what ``write_sequences`` wrote, checking every checksum.

    Returns one row per document: ``doc_id``, ``start`` (token ids of all
    documents before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and its ``file``, ``offset`` and ``size``.  Files are named within
    ``folder``/data, so a copied folder reads the same; a file that the index does
    not know is an error.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    so_far = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    # One short row per file.  They are stored, so that Spark knows their size and
    # need not shuffle the ids to join them.
    starts = store(totals.select("file", F.coalesce(so_far, F.lit(0)).alias("file_start")), "starts")
    missing = F.raise_error(F.concat(F.lit("not in the index: "), F.col("file")))
    return _frames(spark, folder).join(starts, "file", "left").withColumn(
        "file_start", F.coalesce("file_start", missing.cast("long"))).select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids",
        "file", "offset", "size")


def shuffled_index(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    """The index in a random order that depends on ``seed`` alone, for seeking loaders."""
    index = spark.read.parquet(f"{folder}/index").select("doc_id", "file", "offset", "size")
    return index.orderBy(F.xxhash64(F.lit(seed), "doc_id", "offset"), "file", "offset")
