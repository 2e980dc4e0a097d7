"""Find benchmark items that occur in documents, with a few characters changed.

An item that may differ in k characters is cut into k + 1 pieces: by the pigeonhole
principle at least one of them must occur unchanged.  All pieces are looked up in one
pass over each document, and Myers' bit-parallel edit distance checks the text around
each hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MATCHES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("edits", T.IntegerType()), T.StructField("budget", T.IntegerType())])

_WORDS = re.compile(r"[^\W_]+")


def normalize(text: str) -> str:
    """Lower case, with every run of white space and marks as one space."""
    return " ".join(_WORDS.findall(text.lower()))


def closest_end(pattern: str, text: str) -> int:
    """The fewest edits that turn ``pattern`` into some substring of ``text``.

    Myers' algorithm: the vertical differences of a column of the distance table are the
    bits of two integers, so a character of the text costs a few integer operations.
    """
    size = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    mask, last = (1 << size) - 1, 1 << size - 1
    up, down, score, best = mask, 0, size, size
    for c in text:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = down | ~(diagonal | up)
        fall = up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1, fall << 1
        up = (fall | ~((same | down) | rise)) & mask
        down = (same | down) & rise & mask
    return best


class ItemMatcher:
    """All pieces of a set of items in one automaton.

    An item with spaces around it must occur as whole words.
    """

    def __init__(self, items: list[tuple[int | None, str]], edit_rate: float):
        self.items = []
        self.pieces = ahocorasick.Automaton()
        starts: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            budget = int(len(text.strip()) * edit_rate)
            bounds = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                starts.setdefault(text[begin:end], []).append((len(self.items), begin))
            self.items.append((item_id, text, budget))
        for piece, places in starts.items():
            self.pieces.add_word(piece, (len(piece), places))
        if starts:
            self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that occur in a normalized text, each with its fewest edits."""
        found: dict[int, int] = {}
        checked = set()
        if not self.items:
            return found
        text = f" {text} "
        for end, (length, places) in self.pieces.iter(text):
            for k, begin in places:
                _, item, budget = self.items[k]
                start = end + 1 - length - begin - budget
                # the pieces of one occurrence mostly point at the same place, which is checked once
                if found.get(k) == 0 or (k, start) in checked:
                    continue
                checked.add((k, start))
                edits = closest_end(item, text[max(0, start):start + len(item) + 3 * budget])
                if edits <= budget:
                    found[k] = min(edits, found.get(k, edits))
        return found


def find_contamination(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, least_chars: int = 30,
                       block_chars: int = 1 << 22) -> DataFrame:
    """``(doc_id, item_id, edits, budget)``: each document that holds a benchmark item, once per item.

    Texts are compared in lower case with white space and marks as single spaces; an item
    may differ in ``edit_rate`` of its characters.  Items shorter than ``least_chars`` must
    occur as whole words.  Null texts and items without words match nothing.  Repeated
    documents and items give repeated rows.

    Workers hold the items of one block, whose size is bounded; a larger benchmark is
    matched in several blocks, each against all documents.
    """
    usable = benchmark.select("item_id", "text").where(F.length("text") > 0)
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    found = None
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(row.item_id, normalize(row.text)) for row in part.toLocalIterator()]
        rows = _match(docs, [(i, text if len(text) >= least_chars else f" {text} ") for i, text in items if text], edit_rate)
        found = rows if found is None else found.unionByName(rows)
    return found


def _match(docs: DataFrame, items: list[tuple[int | None, str]], edit_rate: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher(sent.value, edit_rate)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                if text.is_valid:
                    for k, edits in matcher.find(normalize(text.as_py())).items():
                        item_id, _, budget = matcher.items[k]
                        rows.append((doc_id.as_py(), item_id, edits, budget))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], MATCHES.names)

    return docs.select("doc_id", "text").mapInArrow(match, MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options: float) -> DataFrame:
    """The documents that hold no benchmark item, with the columns they came with.

    Documents are told apart by the hash of id and text, so a null id or one that several
    documents share changes nothing.
    """
    row = F.xxhash64("doc_id", "text")
    hit = find_contamination(docs.select(row.alias("doc_id"), "text"), benchmark, **options).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, F.xxhash64(docs["doc_id"], docs["text"]) == hit["_hit"], "left_anti")
