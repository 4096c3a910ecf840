"""Finding benchmark items in documents, small edits included.

An item may occur with up to a twentieth of its characters inserted, deleted or replaced. It is cut
into one piece more than that number of edits, so an occurrence leaves at least one piece intact.
One automaton finds all pieces of all items in a text; around each hit the edit distance decides,
computed bit-parallel (Myers 1999). Case and the amount of white space don't matter. A short item
must occur exactly, and not within longer words.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read

EDIT_RATE = 0.05
#: Shorter items are found only as they are, since an edit could make another text of them.
MIN_CHARS = 32
#: Characters of items that one pass over the documents looks for; more items take more passes.
PASS_CHARS = 4_000_000


def normal(text: str) -> str:
    return " ".join(text.lower().split())


def edit_distance_within(pattern: str, text: str) -> int:
    """The fewest edits that turn ``pattern`` into some stretch of ``text``."""
    m = len(pattern)
    full, last = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, char in enumerate(pattern):
        where[char] = where.get(char, 0) | 1 << i
    # Bit i of up (down): the distance grows (falls) by one from row i to row i + 1.
    up, down, distance = full, 0, m
    best = m
    for char in text:
        same = where.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        best = min(best, distance)
        right_up = right_up << 1 & full
        right_down = right_down << 1 & full
        up = (right_down | ~(diagonal | right_up)) & full
        down = right_up & diagonal
    return best


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether neither end of a stretch lies within a word."""
    return not any(0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum() for i in (start, end))


class Finder:
    """Looks for items (id and text) in texts."""

    def __init__(self, items: Iterable[tuple[int, str]]):
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normal(text or "")
            if not any(map(str.isalnum, text)):
                continue
            edits = int(len(text) * EDIT_RATE) if len(text) >= MIN_CHARS else 0
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((len(self.items), start))
            self.items.append((item_id, text, edits))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Items that occur in the text, each once, with the distance of the nearest occurrence."""
        if not text or not self.items:
            return []
        text = normal(text)
        begins: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for item, offset in places:
                begins.setdefault(item, set()).add(end + 1 - size - offset)
        found = []
        for item, starts in begins.items():
            item_id, pattern, edits = self.items[item]
            if len(pattern) < MIN_CHARS:
                if any(whole_words(text, start, start + len(pattern)) for start in starts):
                    found.append({"item_id": item_id, "distance": 0})
                continue
            best = edits + 1
            for start in sorted(starts):
                stretch = text[max(0, start - edits) : max(0, start + len(pattern) + edits)]
                if pattern in stretch:
                    best = 0
                    break
                best = min(best, edit_distance_within(pattern, stretch))
            if best <= edits:
                found.append({"item_id": item_id, "distance": best})
        return sorted(found, key=lambda f: f["item_id"])


def passes(items: DataFrame) -> list[list[tuple[int, str]]]:
    """The items in groups of bounded size, read one group at a time."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // PASS_CHARS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return ([tuple(r) for r in items.where(part == i).distinct().collect()] for i in range(n))


def items_in(text: Column, items: list[tuple[int, str]]) -> Column:
    """An array of the items that occur in each text, with their distance."""
    finder: list[Finder] = []

    @F.arrow_udf("array<struct<item_id: long, distance: int>>")
    def search(column: pa.Array) -> pa.Array:
        if not finder:
            finder.append(Finder(items))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))
        return pa.array([finder[0].find(text.as_py()) for text in column], kind)

    return search(text)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document and benchmark item that occurs in it: ``doc_id``, ``item_id``, ``distance``.

    Null and empty texts hold no item. Rows that repeat a document each give their rows; a repeated item
    gives one, and items without an id or a text are left out.
    """
    docs = read(spark, data_dir, "documents")
    out = None
    for items in passes(read(spark, data_dir, "benchmark")):
        found = docs.select("doc_id", F.explode(items_in(F.col("text"), items)).alias("f")).select("doc_id", "f.*")
        out = found if out is None else out.unionByName(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item occurs; columns are unchanged."""
    for items in passes(benchmark):
        docs = docs.where(F.size(items_in(F.col("text"), items)) == 0)
    return docs
