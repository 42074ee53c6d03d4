"""Token-id files in Simple-8b words.

Texts are encoded in a chosen order and written as Parquet rows; a row holds the
ids of a run of consecutive documents as Simple-8b words, with the first word of
each block and the documents' lengths, so a reader can decode single blocks or
whole columns with array operations.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpdata.llm import simple8b
from corpdata.llm.common import release_memory, scratch_path
from corpdata.sources.tables import read_table

END_ID = 0
RUN_IDS = 200_000
"""Ids gathered before a row is written; a longer document has a row of its own."""

FILE_SCHEMA = ("part int, first_id long, doc_ids array<long>, lengths array<int>, "
               "words binary, blocks binary")

TEXTS_AT_ONCE = 1000
WORDS_AT_ONCE = 10_000
SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LEVEL = dict(zip([b for b in range(256) if b not in SHOWN], range(256, 512)))
"""How byte-level models write bytes: those that can't be seen, as the characters from 256 on."""


def _plain(text: str) -> bool:
    """Whether all white space in ``text`` is single spaces and line breaks between words."""
    return (text.replace("\n", "").isprintable() and text[0] not in " \n" and text[-1] not in " \n"
            and not any(run in text for run in ("  ", "\n\n", "\n ", " \n", "<|")))


def _latin(word: str) -> bool:
    """Whether ``word`` has only Latin letters, which all versions of Unicode know as such."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class TextEncoder:
    """Encodes texts with a tokenizers file, remembering the ids of words it has met.

    A byte-level model never joins characters across a space that stands before
    a word or across a single line break, so plain texts are cut there and each
    distinct piece is encoded once.  All other texts go to the tokenizer whole.
    """

    def __init__(self, path: str, remember: int = 1_500_000):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.by_piece = _splits_at_spaces(self.tokenizer)

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _letter_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of letters with a space before them, which the model can take at once."""
        split = self.tokenizer.model.tokenize
        found = [[t.id for t in split((" " + w).encode().decode("latin-1").translate(BYTE_LEVEL))] for w in words]
        held = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = (np.cumsum([0, *map(len, found)], dtype=np.int64) * 4).tolist()
        return (held[a:b] for a, b in zip(ends[:-1], ends[1:]))

    def _word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word with a space before it; many words go to the tokenizer as lines of one text."""
        line_break, = self.tokenizer.encode("\n", add_special_tokens=False).ids
        for lot in range(0, len(words), WORDS_AT_ONCE):
            lines = " " + "\n ".join(words[lot:lot + WORDS_AT_ONCE])
            ids = np.array(self.tokenizer.encode_batch_fast([lines], add_special_tokens=False)[0].ids, "<u4")
            ends = np.append(np.flatnonzero(ids == line_break), len(ids)) * 4
            held = ids.tobytes()
            yield from (held[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist()))

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before; a word and the comma or stop behind it are encoded apart."""
        marked = {p: p[:-1] for p in pieces if p[-1:] in (",", ".") and len(p) > 1 and _latin(p[-2])}
        new = pieces.difference(marked).union(w for w in marked.values() if w not in self.known)
        # a piece starts with its line break, or else has lost the space before it
        letters = [*filter(_latin, new)]
        rest = new.difference(letters)
        lines = [p for p in rest if p[0] == "\n"]
        words = list(rest.difference(lines))
        self.known.update(zip(letters, self._letter_ids(letters)))
        self.known.update(zip(lines, self._ids(lines)))
        self.known.update(zip(words, self._word_ids(words)))
        comma, stop = self._ids([",", "."])
        self.known.update({p: self.known[word] + (comma if p[-1] == "," else stop) for p, word in marked.items()})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out = [b""] * len(texts)
        plain = [i for i, t in enumerate(texts) if t and self.by_piece and _plain(t)]
        whole = sorted({i for i, t in enumerate(texts) if t} - set(plain))
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        if plain:
            for i, ids in zip(plain, self._join_pieces([texts[i] for i in plain])):
                out[i] = ids
        return out

    def _join_pieces(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of plain texts, put together from those of their distinct pieces."""
        split = pc.split_pattern(pa.array([t.replace("\n", " \n") for t in texts], pa.large_string()), " ")
        bounds = split.offsets.to_numpy()
        found = split.flatten().dictionary_encode()
        piece, distinct = found.indices.to_numpy().copy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()
        # no space stands before a text's first piece, so each has an entry of its own behind the others
        first = self._ids([distinct[k] for k in piece[bounds[:-1]]])
        piece[bounds[:-1]] = np.arange(len(distinct), len(distinct) + len(texts))
        if len(self.known) > self.remember:
            self.known.clear()
        entries = [*map(self.known.get, distinct)]
        new = [i for i, e in enumerate(entries) if e is None]
        self._learn({distinct[i] for i in new})
        for i in new:
            entries[i] = self.known[distinct[i]]
        entries += first
        ids = np.frombuffer(b"".join(entries), "<u4")
        lengths = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        starts = np.cumsum(lengths) - lengths
        n = lengths[piece]
        ends = np.cumsum(n)
        joined = ids[np.repeat(starts[piece] - ends + n, n) + np.arange(ends[-1])].tobytes()
        cuts = np.append(0, ends[bounds[1:] - 1] * 4).tolist()
        return (joined[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


def _splits_at_spaces(tokenizer) -> bool:
    import json
    parts = json.loads(tokenizer.to_str())
    cut = parts.get("pre_tokenizer") or {}
    return (cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space") and not parts.get("normalizer")
            and not parts.get("truncation") and not parts.get("padding"))


def encode_documents(docs: DataFrame, tokenizer_path: str, order: list[Column | str],
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents in ``order`` as rows of the file format (``FILE_SCHEMA``).

    Each text is followed by id 0.  Null and empty texts give that id alone.
    ``tokenizer_path`` must be readable on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = TextEncoder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        ids: list[bytes] = []
        names: list[int | None] = []
        lengths: list[int] = []
        held = done = 0

        def row() -> pa.RecordBatch:
            words, blocks = simple8b.encode(np.frombuffer(b"".join(ids), "<u4"))
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([done], pa.int64()),
                                    pa.array([names], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())),
                                    pa.array([words.tobytes()], pa.binary()), pa.array([blocks.tobytes()], pa.binary())],
                                   ["part", "first_id", "doc_ids", "lengths", "words", "blocks"])

        for batch in batches:
            for lot in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.slice(lot, TEXTS_AT_ONCE)
                for name, found in zip(texts.column(0).to_pylist(), encoder.encode(texts.column(1).to_pylist())):
                    ids.append(found + end)
                    names.append(name)
                    lengths.append(len(ids[-1]) // 4)
                    held += lengths[-1]
                    if held >= RUN_IDS:
                        yield row()
                        done += held
                        ids, names, lengths, held = [], [], [], 0
        if held:
            yield row()
        del encoder, ids  # the words that it has met fill hundreds of megabytes
        release_memory()

    keys = {f"_k{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order)}
    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                           *[c.alias(k) for k, c in keys.items()])
               .repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text"))
    return ordered.mapInArrow(encode, FILE_SCHEMA)


def decode_documents(files: DataFrame) -> DataFrame:
    """Per document, read from the files: id, place of its first id, length, and checksum of its ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ids = simple8b.decode(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["blocks"], np.uint32),
                                      int(lengths.sum())).astype("<u4")
                at = np.cumsum(lengths) - lengths
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(at.tolist(), lengths.tolist())]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(at + row["start"]),
                                       pa.array(lengths), pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = files.select("part", ids.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first_id"))
    return (rows.select("start", "doc_ids", "lengths", "words", "blocks")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, order: list[Column | str]) -> DataFrame:
    """Encode ``docs`` in ``order`` into files below ``path``; returns the files as a table."""
    encode_documents(docs, tokenizer_path, order).write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(FILE_SCHEMA).parquet(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids in order of ``doc_id`` and report what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    return decode_documents(write_token_files(docs, scratch_path(spark, "tokens"), default_tokenizer(), ["doc_id"]))
