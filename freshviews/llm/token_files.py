"""Token ids of a corpus as bit-packed binary files that a training loader can map into memory.

Layout of a file (``part-*``), all numbers little-endian:

* Blocks of ``BLOCK_IDS`` ids, each id in ``width`` bits, the fewest that hold
  the vocabulary. Bit ``i * width`` of a block, counted from the lowest bit of
  its first byte, is the lowest bit of its id ``i``. The last block is cut
  after a multiple of 64 ids. A newline byte ends every block.
* An index: for each document its id (int64), whether that id is null (uint8)
  and the position after its last token (int64), as three arrays end to end.
* A trailer of 40 bytes: magic, format version and width, then the numbers of
  documents, of ids and of blocks, then a newline byte.

Every block but the last has the same size, so block ``b`` starts at
``b * block_bytes(width)`` and any id can be read without its predecessors.
Files hold ascending document ids, and so do their names in order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshviews.llm.store import stored
from freshviews.llm.word_encoder import encoder, load_definition

BLOCK_IDS = 1 << 15
TRAILER = "<8sIIQQQ"
MAGIC = b"packedid"
#: Ids that a sequential read unpacks at a time.
READ_IDS = 1 << 20


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, filled up with zeros to a multiple of 64 ids: 64 ids are ``width`` whole words."""
    groups = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    groups.reshape(-1)[: len(ids)] = ids
    words = np.zeros((len(groups), width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(data: bytes | memoryview, width: int) -> np.ndarray:
    """All ids of a packed block, the filling included."""
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    ids = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        ids[:, i] = value & mask
    return ids.reshape(-1)


def block_bytes(width: int) -> int:
    """Size of a full block with its newline."""
    return BLOCK_IDS * width // 8 + 1


class TokenFile:
    """Random access to the ids of one file's content (bytes, or a memory map)."""

    def __init__(self, content: bytes | memoryview):
        self.content = memoryview(content)
        end = len(self.content) - 1 - struct.calcsize(TRAILER)
        magic, version, self.width, self.documents, self.ids, blocks = struct.unpack(TRAILER, self.content[end:-1])
        if magic != MAGIC or version != 1:
            raise ValueError("not a packed token file")
        at = end - 1 - 17 * self.documents
        self.doc_id, null, self.ends = (
            np.frombuffer(self.content[at + a * self.documents : at + b * self.documents], kind)
            for a, b, kind in ((0, 8, "<i8"), (8, 9, "u1"), (9, 17, "<i8")))
        self.null_id = null.astype(bool)
        self.blocks_end = at

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from position ``start`` to before ``stop``."""
        size, parts = block_bytes(self.width), []
        for block in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            data = self.content[block * size : min((block + 1) * size, self.blocks_end) - 1]
            first = block * BLOCK_IDS
            parts.append(unpack(data, self.width)[max(0, start - first) : stop - first])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _file_rows(shared, width: int, end_id: int):
    """Turns a task's sorted documents into the rows of its file."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[np.ndarray] = []
        nulls: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        blocks = 0
        waiting = np.zeros(0, np.uint32)
        row = lambda data: pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])
        for batch in batches:
            ids = batch["doc_id"]
            nulls.append(ids.is_null().to_numpy(zero_copy_only=False))
            doc_ids.append(ids.fill_null(0).to_numpy())
            for tokens, ends in encoder(shared.value).encode(batch["text"]):
                lengths.append(np.diff(ends) + 1)
                waiting = np.concatenate([waiting, np.insert(tokens, ends[1:], np.uint32(end_id))])
                full = len(waiting) - len(waiting) % BLOCK_IDS
                for at in range(0, full, BLOCK_IDS):
                    yield row(pack(waiting[at : at + BLOCK_IDS], width))
                    blocks += 1
                waiting = waiting[full:]
        if lengths:
            if len(waiting):
                yield row(pack(waiting, width))
                blocks += 1
            ends = np.cumsum(np.concatenate(lengths), dtype="<i8")
            yield row(np.concatenate(doc_ids).astype("<i8").tobytes() + np.concatenate(nulls).astype("u1").tobytes() + ends.tobytes())
            yield row(struct.pack(TRAILER, MAGIC, 1, width, len(ends), int(ends[-1]), blocks))

    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Write the token ids of ``docs(doc_id, text)`` in ascending ``doc_id`` order, ``end_id`` after each document.

    Null ids come first. Rows with one id are in the order of their texts'
    hashes, so a repeated id doesn't have to fit into one task. Null texts are
    empty documents. Spark's own writer commits the files, so a repeated task
    leaves no second copy.
    """
    definition, vocabulary = load_definition(tokenizer_path)
    width = max(1, (max(vocabulary - 1, end_id)).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    order = ["doc_id", F.xxhash64("text")]
    rows = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_file_rows(shared, width, end_id), "value binary"))
    rows.select(F.col("value").cast("string")).write.text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            file = TokenFile(content.as_buffer())
            starts = np.concatenate([[0], file.ends[:-1]])
            sums = np.zeros(file.documents, np.int64)
            # Runs of documents share one read, so a block isn't unpacked once for each of its documents.
            for run in np.split(np.arange(file.documents), np.flatnonzero(np.diff(starts // READ_IDS)) + 1):
                first = int(starts[run[0]])
                ids = file.read(first, int(file.ends[run[-1]])).astype("<u4")
                for i in run.tolist():
                    sums[i] = zlib.crc32(ids[starts[i] - first : file.ends[i] - first])
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * file.documents, pa.string()), pa.array(file.doc_id, mask=file.null_id),
                 pa.array(starts), pa.array(file.ends - starts), pa.array(sums)],
                ["path", "doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, one row per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files. The
    checksum covers the ids that the file gives back. No documents, no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    docs = stored(files.select("path", "content").mapInArrow(
        _documents, "path string, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-index")
    # One row per file. Names grow longer after part-99999, so length comes first.
    before = Window.orderBy(F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.groupBy("path").agg(F.sum("n_tokens").alias("ids")).select(
        "path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return docs.join(files, "path").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
