"""Pack tokenized documents into fixed windows with minimum bin slack.

A document's tokens first fill whole windows of their own.  What remains is a length
below the capacity; for each window a subset-sum dynamic programme over bitsets picks the
multiset of remaining lengths whose sum comes closest to the capacity.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()), T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

#: Tokens gathered before their remainders are packed: enough lengths for sums to meet the capacity.
GATHERED = 1 << 21
#: Words whose token ids a worker keeps; beyond it the table starts anew.
KEPT_WORDS = 1 << 19


def fullest(counts: Iterable[tuple[int, int]], capacity: int) -> dict[int, int]:
    """The multiset of lengths with the largest sum up to ``capacity``, as counts by length.

    ``counts`` gives each length once with how often it is there.  Bit ``s`` of a bitset tells whether sum ``s`` can be reached.  Counts are taken in
    powers of two, so a length that occurs n times adds log n layers; the layers are then
    walked back to find how many of each length were used.  Lengths are tried in the
    order given, and no more of them once the capacity is met.
    """
    within = (1 << capacity + 1) - 1
    layers, reached = [], 1
    for length, count in counts:
        left, part = min(count, capacity // length), 1
        while left > 0:
            used = min(part, left)
            layers.append((length, used, reached))
            reached |= (reached << length * used) & within
            left -= used
            part *= 2
        if reached >> capacity & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, used, before in reversed(layers):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + used
            total -= length * used
    return chosen


#: Marks that may end a word; the apostrophe is left out because it can start a piece of its own.
_MARKS = ".,!?;:)]}#$%&*\"|"

# The vocabulary spells bytes as visible characters: printable Latin-1 ones stand for
# themselves, the rest are numbered from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLED = dict(zip((b for b in range(256) if b not in _VISIBLE), range(256, 512), strict=False))


def _bytewise(text: str) -> str:
    return text.encode().decode("latin-1").translate(_SPELLED)


class WordTokenizer(dict):
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    The vocabulary splits at white space and drops it, so a text's ids are those of its
    space-separated words one after the other; each distinct word is tokenized once and
    kept here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.model)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def _whole(self, text: str) -> bytes:
        return b"".join(self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._word(word)
        return ids

    def _word(self, word: str) -> bytes:
        normalizer, splitter, model = self.parts
        letters = word.rstrip(_MARKS)
        simple = letters.isascii() or max(letters) <= "\xff"  # letters up to there have one form only
        letters = letters.lower() if simple else normalizer.normalize_str(letters)
        if letters.isalpha():
            # a run of letters and a run of marks: the splitter's two simplest pieces
            marks = word[len(word.rstrip(_MARKS)):]
            if simple and letters != word:
                return self[letters] + (self[marks] if marks else b"")
            found = model.tokenize(letters if letters.isascii() else _bytewise(letters))
            if marks:
                found += model.tokenize(marks)
        elif any(name in word for name in self.special):
            return self._whole(word)
        else:
            pieces = splitter.pre_tokenize_str(normalizer.normalize_str(word))
            found = [token for piece, _ in pieces for token in model.tokenize(piece)]
        return b"".join([self.packed[token.id] for token in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        # str.split also cuts at these four marks, which the vocabulary doesn't take as white space
        if len(self) > KEPT_WORDS:
            self.clear()
        return [self._whole(text) if any(mark in text for mark in "\x1c\x1d\x1e\x1f")
                else b"".join(map(self.__getitem__, text.split())) for text in texts]


@lru_cache(maxsize=1)
def _tokenizer(path: str, changed: int) -> WordTokenizer:
    """The tokenizer of a worker process, which keeps its words from one task to the next until the file changes."""
    return WordTokenizer(path)


class _Packer:
    """Lays out the documents of one partition; keeps only what is not packed yet."""

    def __init__(self, capacity: int, first_id: int, most_slack: int):
        self.capacity, self.next_id, self.most_slack = capacity, first_id, most_slack
        self.rest: dict[int, list[tuple]] = {}
        self.held = 0
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.capacity:
            self._place([(doc_id, ids, start, self.capacity)])
            start += self.capacity
        if total > start:
            self._hold((doc_id, ids, start, total - start))

    def _hold(self, piece: tuple) -> None:
        self.rest.setdefault(piece[3], []).append(piece)
        self.held += piece[3]

    def _take(self, length: int) -> tuple:
        pieces = self.rest[length]
        piece = pieces.pop()
        if not pieces:
            del self.rest[length]
        self.held -= length
        return piece

    def _place(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, ids, start, length in pieces:
            crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
            self.rows.append((doc_id, start, length, crc, len(ids) // 4, self.next_id, offset))
            offset += length
        self.next_id += 1

    def pack(self, down_to: int) -> None:
        """Fill windows until fewer than ``down_to`` tokens, at least one window, are left over."""
        longest_first = sorted(self.rest, reverse=True)
        while self.held >= max(down_to, self.capacity):
            if 2 * len(self.rest) < len(longest_first) or longest_first[0] not in self.rest:
                longest_first = sorted(self.rest, reverse=True)
            chosen = fullest(((n, len(self.rest[n])) for n in longest_first if n in self.rest), self.capacity)
            slack = self.capacity - sum(length * n for length, n in chosen.items())
            repeat = min(len(self.rest[length]) // n for length, n in chosen.items()) if slack <= self.most_slack else 1
            for _ in range(repeat):
                pieces = [self._take(length) for length, n in chosen.items() for _ in range(n)]
                self._fill(pieces, slack)

    def _fill(self, pieces: list[tuple], slack: int) -> None:
        """Close a window; a slack above the tolerance is filled by cutting the longest piece left."""
        if slack > self.most_slack and self.rest:
            doc_id, ids, start, length = self._take(max(self.rest))
            pieces.append((doc_id, ids, start, slack))
            self._hold((doc_id, ids, start + slack, length - slack))
        self._place(pieces)

    def finish(self) -> None:
        """Lay the last tokens out in windows of falling powers of two, which need no padding."""
        self.pack(0)
        while self.held:
            room, pieces = 1 << self.held.bit_length() - 1, []
            while room:
                doc_id, ids, start, length = self._take(max(self.rest))
                used = min(room, length)
                pieces.append((doc_id, ids, start, used))
                if length > used:
                    self._hold((doc_id, ids, start + used, length - used))
                room -= used
            self._place(pieces)

    def taken(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows, strict=True) if rows else [()] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], PIECES.names)


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2, capacity: int = 4096,
                   most_slack: int = 4) -> DataFrame:
    """One row per piece of every document, with the sequence and offset it is laid at.

    Documents are tokenized and packed where they are read, without a shuffle.  A null or
    empty text is the end token alone.  Repeated rows are packed as often as they occur,
    and a null id is kept.  Sequence ids are unique; a sequence is full up to
    ``most_slack`` tokens, and the last ones of a partition have a power of two as length.
    The file must hold a vocabulary that drops white space; it defaults to the word
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tunefold.llm.tokens import text_blocks

        tokenizer = _tokenizer(path, os.stat(path).st_mtime_ns)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40, most_slack)
        for batch in batches:
            for block in text_blocks(batch, "text"):
                texts = block.column("text").fill_null("").to_pylist()
                for doc_id, ids in zip(block.column("doc_id").to_pylist(), tokenizer.encode(texts), strict=True):
                    packer.add(doc_id, ids + end)
                if packer.held > GATHERED:
                    packer.pack(GATHERED // 8)
                yield packer.taken()
        packer.finish()
        yield packer.taken()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
