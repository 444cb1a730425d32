"""SentencePiece encoding and decoding through a table of distinct marked words.

The model turns spaces into markers. If no piece holds a marker after another character,
pieces never cross from one word into the marker of the next, so a text's ids are the ids
of its marked words, one after the other. Each distinct marked word is segmented once per
table and its ids are joined back by position. Tables live in the tasks and start anew
when full, so no word has to be shuffled.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import ship_to_executors
from wardline.sources.tables import table_path

MODEL = "piece_bpe_32k.model"
TABLE_WORDS = 300_000
_SLICE_CHARS = 2_000_000
_MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


class MarkedWords:
    """Ids and decoded text of marked words, each segmented once while the table lasts."""

    def __init__(self, model_file: str, table_words: int = TABLE_WORDS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        crossing = re.compile(f"[^{_MARKER}]{_MARKER}")
        if any(crossing.search(self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())):
            raise ValueError(f"{model_file} has pieces that cross markers")
        if self.model.encode("a  b ") == self.model.encode("a b"):
            raise ValueError(f"{model_file} drops spaces")
        self.end = array("i", [self.model.eos_id()]).tobytes()
        self.lone_marker = self.model.piece_to_id(_MARKER)
        self.table_words = table_words
        self.ids: dict[str, bytes] = {}
        self.changed: dict[str, str] = {}  # decoded text of words that don't decode to themselves

    def learn(self, words: set[str]) -> None:
        if len(self.ids) > self.table_words:
            self.ids.clear()
            self.changed.clear()
        new = [w for w in words if w not in self.ids]
        ids = [i or [self.lone_marker] for i in self.model.encode([w[1:] for w in new], num_threads=1)]
        self.ids.update(zip(new, [array("i", i).tobytes() for i in ids]))
        decoded = self.model.decode(ids, num_threads=1)
        self.changed.update([(w, " " + text) for w, text in zip(new, decoded) if w[1:] != text])

    def coded(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids (as int32 bytes, end id last) and decoded text of every text."""
        marked = [_MARKED_WORD.findall(" " + t.replace(_MARKER, " ")) if t else [] for t in texts]
        self.learn(set().union(*marked))
        ids = [b"".join(map(self.ids.__getitem__, words)) + self.end for words in marked]
        if self.changed:
            marked = [[self.changed.get(w, w) for w in words] for words in marked]
        return ids, ["".join(words)[1:] for words in marked]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of bounded length with the position of their first; null counts as empty."""
    start, held, chars = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars > _SLICE_CHARS:
            yield start, held
            start, held, chars = i + 1, [], 0
    if held:
        yield start, held


def _encode(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = MarkedWords(model_file)
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                ids, decoded = words.coded(texts)
                ends = np.cumsum([0] + [len(i) // 4 for i in ids], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                        pa.array(decoded, pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    return run


def encoded(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (array of int, end id last) and ``decoded`` text of every row.

    Needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text has the
    end id alone. ``model_file`` is a path that every executor can read and defaults to
    the BPE model in the folder TOKENIZER_DIR.
    """
    ship_to_executors(documents.sparkSession)
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _encode(model_file), f"doc_id {kind}, ids array<int>, decoded string"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the text decoded from them."""
    return encoded(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
