"""Token ids of a corpus in compressed binary shards, in document order.

A shard file holds, all little-endian:

* the 8 bytes ``TOKRANS1``;
* its blocks, coded independently by ``rans`` with the shard's own frequency table;
* the index: document ids (int64), token counts (int64), the frequency table (symbols and
  frequencies, uint32), and for each block a checkpoint (uint64 byte offset) and CRC-32 (uint32);
* the footer: five uint64 (documents, tokens, symbols, blocks, byte offset of the index).

Any range of tokens can be read by decoding only the blocks that hold it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm import flat_text, rans
from shelfsync.llm.labelled import keyed_texts
from shelfsync.llm.components import stored
from shelfsync.llm.shared_files import fresh_name, open_file, write_file
from shelfsync.session import new_work_dir, ship_package

MAGIC = b"TOKRANS1"
#: Stands between words that are encoded together; no other text gets its token.
_SEPARATOR = "\x01"


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[k for k in range(33, 127) if not chr(k).isalnum() and chr(k) != "'"]] = True


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans``, but words also end where a Latin letter meets an ASCII punctuation mark (no apostrophe)."""
    starts, ends, _ = flat_text.word_spans(data, offsets)
    after = np.zeros(len(data), np.uint8)
    after[:-1] = data[1:]
    # Letters of the Latin-1 block have two bytes, the first of them 0xC3; the signs for times and division are there too.
    first = (data == 0xC3) & (after != 0x97) & (after != 0xB7)
    last = _LETTER[data]
    last[1:] |= first[:-1]
    mark = _MARK[data]
    cuts = np.flatnonzero((last[:-1] & mark[1:]) | (mark[:-1] & (_LETTER[data[1:]] | first[1:]))) + 1
    cuts = cuts[~np.isin(cuts, offsets)]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


class TextEncoder:
    """Token ids of whole texts.

    Where the tokenizer lowers its input, drops white space and never joins pieces of a text across
    white space or between letters and marks, each different piece is encoded once and its ids
    are reused. Texts that hold a special token's string, and any other tokenizer, get the whole texts.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 700_000):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.remembered = Tokenizer.from_file(tokenizer_file), remembered
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        own = self.ids([_SEPARATOR])[0]
        parts = ["It's", "a-b", "\u00dcn\u00efted", "42nd", "...!", "x"]
        joined = self.ids([f" \t{_SEPARATOR}\r\n ".join(parts) + "\n"])[0]
        apart = [["caf\u00e9", ".)", "The", "!!", "end"], ["ABC", "|", "\u00e9t\u00e9"]]
        self.by_piece = (len(own) == 1 and joined == [x for k, ids in enumerate(self.ids(parts)) for x in (own * (k > 0) + ids)]
                         and all(self.ids(["".join(x)])[0] == sum(self.ids([y.lower() for y in x]), []) for x in apart))
        self.separator = own[0] if own else None
        self.forget()

    def forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(words)
        plain = [k for k, word in enumerate(words) if _SEPARATOR not in word]
        groups = [plain[a:a + 256] for a in range(0, len(plain), 256)]
        for group, found in zip(groups, self.ids([f" {_SEPARATOR} ".join(words[k] for k in group) for group in groups])):
            found = np.array(found, np.uint32)
            cuts = np.flatnonzero(found == self.separator)
            for k, a, b in zip(group, [0, *(cuts + 1).tolist()], [*cuts.tolist(), len(found)]):
                out[k] = found[a:b]
        rest = [k for k, x in enumerate(out) if x is None]
        for k, found in zip(rest, self.ids([words[k] for k in rest])):
            out[k] = np.array(found, np.uint32)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        texts = pc.fill_null(texts, "")
        whole = np.full(len(texts), not self.by_piece)
        for content in self.special:
            whole |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_pieces(texts)
        ids, counts = self._encode_pieces(pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts))
        found = [np.array(x, np.uint32) for x in self.ids(texts.filter(pa.array(whole)).to_pylist())]
        sizes = np.array([len(x) for x in found], np.int64)
        ids = np.insert(ids, np.repeat(np.cumsum(counts)[whole], sizes), np.concatenate(found))
        counts[whole] = sizes
        return ids, counts

    def _encode_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_text.flat(texts)
        starts, ends, rows = pieces(data, offsets)
        words, place = np.unique(flat_text.span_hashes(data, starts, ends, fold_case=True), return_inverse=True)
        if len(self.known) > self.remembered:
            self.forget()
        at = np.searchsorted(self.known, words)
        new = np.ones(len(words), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != words[inside]
        if new.any():
            raw = data.tobytes()
            # Any place of a piece will do; asking for its first one would need a slower sort.
            some = np.zeros(len(words), np.int64)
            some[place] = np.arange(len(place))
            found = self._word_ids([raw[a:b].decode() for a, b in zip(starts[some[new]].tolist(), ends[some[new]].tolist())])
            count = np.array([len(x) for x in found], np.int64)
            self.first = np.insert(self.first, at[new], len(self.flat) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.known = np.insert(self.known, at[new], words[new])
            self.flat = np.concatenate([self.flat, *found])
            # Each word has moved on by the new ones before it.
            at += np.cumsum(new) - new
        count = self.count[at][place]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.flat[np.repeat(self.first[at][place] - total[:-1], count) + np.arange(total[-1])]
        return ids, np.diff(total[rows])


@lru_cache(maxsize=2)
def shared_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this Python worker, so that later tasks know the pieces of earlier ones."""
    return TextEncoder(tokenizer_file)


def shard_bytes(doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> bytes:
    table = rans.frequency_table(tokens)
    blocks = rans.encode(tokens, table)
    sizes = np.array([len(b) for b in blocks], np.int64)
    offsets = (len(MAGIC) + np.cumsum(sizes) - sizes).astype(np.uint64)
    end = len(MAGIC) + int(sizes.sum())
    index = [doc_ids.astype(np.int64), counts.astype(np.int64), table.symbols, table.frequencies, offsets,
             np.array([rans.checksum(b) for b in blocks], np.uint32)]
    return b"".join([MAGIC, *blocks, *(x.tobytes() for x in index), struct.pack("<5Q", len(doc_ids), len(tokens), len(table.symbols), len(blocks), end)])


class Shard:
    """Random access to a shard file."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        self.file.seek(size - 40)
        documents, self.tokens, symbols, blocks, self.end = struct.unpack("<5Q", self.file.read(40))
        self.file.seek(self.end)
        index, at = self.file.read(size - 40 - self.end), 0

        def take(kind, count):
            nonlocal at
            out = np.frombuffer(index, kind, count, at)
            at += out.nbytes
            return out

        self.doc_ids, self.counts = take(np.int64, documents), take(np.int64, documents)
        self.table = rans.FrequencyTable(take(np.uint32, symbols), take(np.uint32, symbols))
        self.offsets, self.checksums = take(np.uint64, blocks).astype(np.int64), take(np.uint32, blocks)

    def read(self, first: int, count: int) -> np.ndarray:
        """``count`` tokens from token ``first`` on; a damaged block raises a ValueError."""
        if not count:
            return np.zeros(0, np.uint32)
        a, b = first // rans.BLOCK, (first + count - 1) // rans.BLOCK
        borders = [*self.offsets[a:b + 1].tolist(), self.end if b + 1 == len(self.offsets) else int(self.offsets[b + 1])]
        self.file.seek(borders[0])
        blocks = [self.file.read(y - x) for x, y in zip(borders, borders[1:])]
        for k, block in enumerate(blocks, a):
            if rans.checksum(block) != self.checksums[k]:
                raise ValueError(f"block {k} is damaged")
        return rans.decode(blocks, self.table, first + count - a * rans.BLOCK)[first - a * rans.BLOCK:]


def write_token_shards(spark: SparkSession, documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                       shard_tokens: int = 1 << 24) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write the ids as shards in ascending doc_id order.

    Returns the shards in order: shard, path, documents, tokens and start (tokens before it).
    A shard ends with the slice of texts that brings it to ``shard_tokens``, so a task holds no more
    than that, whatever the size of its partition. A null text is an empty one; repeated doc_ids are
    ordered by text; rows without a doc_id are left out. ``tokenizer_file`` must be readable on every
    executor.
    """
    ship_package(spark)
    docs = keyed_texts(documents)
    partitions = max(1, docs.rdd.getNumPartitions())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, tokens = [], [], np.zeros(0, np.uint32)
        shard = TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            path = fresh_name(folder, f"shard-{shard >> 32:06d}-{shard & 0xFFFFFFFF:04d}", ".tok")
            row = pa.record_batch([[shard], [path], [sum(map(len, ids))], [len(tokens)]], names=["shard", "path", "documents", "tokens"])
            write_file(path, shard_bytes(np.concatenate(ids), np.concatenate(counts), tokens))
            ids.clear()
            counts.clear()
            tokens.resize(0, refcheck=False)
            flat_text.give_back_memory()
            return row

        for batch in batches:
            for part in flat_text.slices(batch, limit=1_500_000):
                found, count = shared_encoder(tokenizer_file).encode(part.column(1))
                ids.append(part.column(0).to_numpy())
                counts.append(count + 1)
                # Growing in place, the ids are never held twice.
                at = len(tokens)
                tokens.resize(at + len(found) + len(count), refcheck=False)
                tokens[at:] = np.insert(found, np.cumsum(count), end_id)
                if len(tokens) >= shard_tokens:
                    yield finished()
                    shard += 1
        if ids:
            yield finished()

    written = (docs.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(run, "shard long, path string, documents long, tokens long"))
    # One row per file; the running total over them is the only thing that needs their order.
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return stored(spark, written, f"{folder.rstrip('/')}/manifest").withColumn("start", before)


def read_token_shards(spark: SparkSession, shards: DataFrame) -> DataFrame:
    """Per document, from the files: doc_id, start, n_tokens, ids_crc32 and the ids (binary uint32)."""
    ship_package(spark)
    pieces = 16 * rans.BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                shard = Shard(path)
                ends = np.cumsum(shard.counts)
                a = 0
                while a < len(ends):
                    first = int(ends[a] - shard.counts[a])
                    b = max(a + 1, int(np.searchsorted(ends, first + pieces, "right")))
                    tokens = shard.read(first, int(ends[b - 1]) - first)
                    own = [tokens[x - c - first:x - first].tobytes() for x, c in zip(ends[a:b].tolist(), shard.counts[a:b].tolist())]
                    yield pa.record_batch([pa.array(shard.doc_ids[a:b]), pa.array(start + ends[a:b] - shard.counts[a:b]), pa.array(shard.counts[a:b]),
                                           pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                                          names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])
                    a = b

    spread = shards.select("path", "start").repartition(max(1, shards.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def token_digests(spark: SparkSession, documents: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Write the corpus as token shards and return what the files hold of each document, without the ids."""
    shards = write_token_shards(spark, documents, tokenizer_file, folder or new_work_dir(spark, "token-shards"))
    return read_token_shards(spark, shards).drop("ids")
