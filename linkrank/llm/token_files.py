"""Token files: documents encoded to ids, stored in document order as Re-Pair grammars."""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.repair import Grammar, compress
from linkrank.llm.shared import open_store, stored

#: Tokens per file; a file ends with the document that reaches this number.
SHARD_TOKENS = 1 << 21
END_ID = 0
#: Words whose ids a worker remembers; beyond this it starts afresh.
REMEMBERED_WORDS = 800_000

SHARDS = "part int, seq int, path string, n_docs long, n_tokens long"
#: How byte-level vocabularies write a space.
_SPACE = "\u0120"
_RUN = re.compile(r"\s ")
_BREAK = re.compile(r"(?<=\S) ")


class TokenEncoder(dict):
    """Ids of texts as uint32 bytes.

    A byte-level tokenizer splits texts into words before merging, and always before white space
    that follows another character. So a text can be cut before such spaces, and the ids of words
    seen before are remembered, under the word without its space. Other kinds of tokenizers get
    whole texts.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.library = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.library.to_str())
        split = settings["pre_tokenizer"] or {}
        self.by_part = (settings["normalizer"] is None and split.get("type") == "ByteLevel"
                        and not split.get("add_prefix_space") and split.get("use_regex", True))
        self.after_space = np.zeros(self.library.get_vocab_size(), bool)
        self.after_space[[i for piece, i in self.library.get_vocab().items() if piece.startswith(_SPACE)]] = True

    def whole(self, text: str) -> bytes:
        encoded, = self.library.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def __missing__(self, part: str) -> bytes:
        packed = self.whole(" " + part)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(part) <= 64:
            self[part] = packed
        return packed

    def learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded in one go; none may be empty, hold a space or end in white space."""
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
        ids = np.frombuffer(self.whole(" " + " ".join(words)), "<u4")
        # Only the first piece of a word starts with a space.
        starts = np.flatnonzero(self.after_space[ids])
        packed, cuts = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
        self.update(zip(words, map(packed.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def encode(self, text: str) -> bytes:
        if not self.by_part:
            return self.whole(text)
        if _RUN.search(text):
            first, *words = _BREAK.split(text)
        else:
            first, *words = text.split(" ")
            new = [w for w in set(words) if w not in self and 0 < len(w) <= 64 and not w[-1].isspace()]
            if new:
                self.learn(new)
        return self.whole(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def token_encoder(tokenizer_file: str) -> TokenEncoder:
    return TokenEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and write the ids in ascending ``key`` order; return the list of files.

    Each document ends with ``END_ID``; a null text is empty, and a null key comes first and is
    stored as the smallest 64-bit integer. Rows with the same key stay in any order among
    themselves. Every attempt of a task writes files of its own name, and only files in the
    returned list count, so lost executors and repeated tasks do no harm. The list has the number
    of the task (``part``) and file (``seq``), the path, and counts of documents and tokens.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                       F.monotonically_increasing_id().alias("row"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_encoder(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        store, base = open_store(folder)
        part, seq = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        packed: list[bytes] = []

        def flush() -> pa.RecordBatch:
            starts = np.cumsum([0, *map(len, packed)]) // 4
            ids = [np.iinfo("i8").min if k is None else k for k in keys]
            grammar = compress(np.frombuffer(b"".join(packed), "<u4"), np.array(ids, "i8"), starts)
            name = f"{base}/tokens-{part:06d}-{seq:06d}-{uuid.uuid4().hex}"
            with store.open_output_stream(name) as out:
                out.write(grammar.to_bytes())
            row = {"part": part, "seq": seq, "path": name, "n_docs": len(keys), "n_tokens": int(starts[-1])}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("seq", pa.int32()), ("path", pa.string()),
                ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

        store.create_dir(base)
        size = 0
        for batch in batches:
            for k, t in zip(batch.column("key"), batch.column("text")):
                keys.append(k.as_py())
                packed.append(encoder.encode(t.as_py() or "") + end)
                size += len(packed[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield flush()
                    keys, packed, size, seq = [], [], 0, seq + 1
        if keys:
            yield flush()

    ordered = rows.repartitionByRange("key", "row").sortWithinPartitions("key", "row")
    return stored(ordered.mapInArrow(write, SHARDS), "token-files")


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files: key, tokens of all documents before it, own tokens and their CRC-32."""
    before = F.sum("n_tokens").over(Window.orderBy("part", "seq")) - F.col("n_tokens")
    placed = files.select("path", before.alias("start")).repartition(max(1, files.count()), "path")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                with store.open_input_stream(path) as source:
                    grammar = Grammar.from_bytes(source.read())
                tokens = grammar.expand(grammar.symbols).astype("<u4")
                cuts = grammar.token_starts
                sums = [zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                ids = grammar.doc_ids
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == np.iinfo("i8").min), pa.array(cuts[:-1] + start),
                     pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
