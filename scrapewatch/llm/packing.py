"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Pieces above a third of the capacity fit at most twice into a sequence, so they are
matched greedily: each of the largest takes the largest partner that still fits.
Smaller pieces then fill the tightest remaining gap, longest first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm.memory import returns_memory
from scrapewatch.session import shared_dir

CAPACITY = 2048
#: Pieces packed together; at most one sequence of each such part stays badly filled.
PART_PIECES = 1 << 16
#: Words whose ids a task remembers, which bounds its memory.
CACHED_WORDS = 1_200_000
#: Bytes of text whose words are looked up together, new words encoded in one go, and texts put together at a time.
_LOOKUP_BYTES, _NEW_WORDS, _TEXTS = 12 << 20, 5000, 256
#: Texts with white space after a space are split by the tokenizer in ways that depend on more than one word.
_UNEVEN = re.compile(r" \s")

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordCachedTokenizer:
    """Token ids of whole texts as little-endian bytes, remembering the ids of words.

    The tokenizer has to be a byte-level one: only there a word's space shows in its first id.
    """

    def __init__(self, file: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.encode_special_tokens = True
        self._size = cached_words
        vocabulary = self._tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        """Know only the empty word, which stands after a space at the end of a text."""
        self._known = pa.array([""], pa.large_string())
        self._ids = self._plain([" "])[0]
        self._starts = np.array([0, len(self._ids)])

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The places of distinct words among the known ones; new words are encoded."""
        places = pc.index_in(words, self._known)
        if len(self._known) + places.null_count > self._size:
            self._forget()
            places = pc.index_in(words, self._known)
        if places.null_count:
            new = words.filter(places.is_null())
            parts = (new.slice(k, _NEW_WORDS).to_pylist() for k in range(0, len(new), _NEW_WORDS))
            self._ids = np.concatenate([self._ids, *(self._plain([f" {' '.join(part)}"])[0] for part in parts)])
            self._starts = np.append(np.flatnonzero(self._opens_word[self._ids]), len(self._ids))
            places = places.to_numpy(zero_copy_only=False)
            places[np.isnan(places)] = np.arange(len(self._known), len(self._known) + len(new))
            self._known = pa.concat_arrays([self._known, new])
            if len(self._starts) != len(self._known) + 1:
                raise ValueError("the tokenizer's ids don't show where words begin")
        return np.asarray(places).astype(np.int64)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text; the same as those of the plain tokenizer. A null text has none."""
        part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // _LOOKUP_BYTES
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for begin, end in pairwise(borders):
            yield from self._encode([t or "" for t in texts.slice(begin, end - begin).to_pylist()])

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        uneven = [bool(_UNEVEN.search(t)) for t in texts]
        words = pc.split_pattern(pa.array(["" if u else t for t, u in zip(texts, uneven, strict=True)], pa.large_string()), " ")
        borders = words.offsets.to_numpy()
        spaced = np.ones(borders[-1], bool)
        spaced[borders[:-1]] = False  # a text's first word has no space before it
        borders, words = borders - np.arange(len(borders)), words.values.filter(pa.array(spaced)).dictionary_encode()
        number = self._numbers(words.dictionary)
        words = words.indices.to_numpy()
        heads = self._plain([t if u else t.partition(" ")[0] for t, u in zip(texts, uneven, strict=True)])
        for first in range(0, len(texts), _TEXTS):
            part = borders[first : first + _TEXTS + 1]
            places = number[words[part[0] : part[-1]]]
            begin = self._starts[places]
            size = self._starts[places + 1] - begin
            ends = np.concatenate([[0], np.cumsum(size)])
            ids = self._ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])].tobytes()
            for head, (start, end) in zip(heads[first : first + _TEXTS], pairwise((4 * ends[part - part[0]]).tolist()), strict=True):
                yield head.tobytes() + ids[start:end]


@lru_cache(maxsize=1)
def _tokenizer(file: str, cached_words: int) -> WordCachedTokenizer:
    """One tokenizer per worker process, so that its words outlive a task."""
    return WordCachedTokenizer(file, cached_words)


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all are full but the first."""
    head = (length - 1) % capacity + 1
    return [(0, head), *((at, capacity) for at in range(head, length, capacity))]


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0, cached_words: int = CACHED_WORDS) -> DataFrame:
    """One row per piece of each document: its ids, then ``end_id``. A null text has only that end."""
    end = np.array([end_id], "<u4").tobytes()

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file, cached_words)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids += end
                for k, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            ) if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in (pa.int64(), pa.int32(), *[pa.int64()] * 3)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length; lengths lie between 1 and the capacity."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    large = order[: int((lengths * 3 > capacity).sum())]
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]  # open sequences by the room they have left
    rooms = 0  # bit r is set while a sequence with r tokens left is open
    count = 0

    # Matching: the partners wait by length, and each large piece takes the longest that fits.
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    lengths_waiting = 0
    for i in large[::-1]:
        waiting[lengths[i]].append(int(i))
        lengths_waiting |= 1 << int(lengths[i])

    def take(most: int) -> int | None:
        nonlocal lengths_waiting
        length = (lengths_waiting & ((1 << (most + 1)) - 1)).bit_length() - 1
        if length < 1:
            return None
        i = waiting[length].pop()
        if not waiting[length]:
            lengths_waiting ^= 1 << length
        return i

    def leave(room: int, number: int) -> None:
        nonlocal rooms
        if room:
            gaps[room].append(number)
            rooms |= 1 << room

    while (i := take(capacity)) is not None:
        used = int(lengths[i])
        sequence[i] = count
        if (j := take(capacity - used)) is not None:
            sequence[j], offset[j] = count, used
            used += int(lengths[j])
        leave(capacity - used, count)
        count += 1

    for i in order[len(large) :]:
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            number = gaps[room].pop()
            if not gaps[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        sequence[i], offset[i] = number, capacity - room
        leave(room - length, number)
    return sequence, offset


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, part_pieces: int = PART_PIECES, cached_words: int = CACHED_WORDS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Documents
    are dealt to parts of about ``part_pieces`` pieces that are packed one by one;
    repeated rows are packed as often as they occur, an empty table gives no rows.
    Each worker remembers ``cached_words`` words: fewer take less memory and more time.
    """
    shared_dir(spark)  # checkpoints need it
    pieces = token_pieces(documents, tokenizer_file, capacity, cached_words=cached_words).checkpoint()
    parts = -(-pieces.count() // part_pieces) or 1

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable", ignore_index=True)
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * parts + group["part"], offset=offset).drop(columns="part")

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).alias("part")
    return pieces.select("*", part).groupBy("part").applyInPandas(run, f"{PIECE_SCHEMA}, sequence_id long, offset long")
