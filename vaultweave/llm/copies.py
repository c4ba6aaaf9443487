"""Exact duplicates of texts, found by owners of radix tries.

Every distinct text belongs to one owner task, chosen by the text's length and content hash.  The owner
inserts whole byte strings into a compressed radix trie whose terminal nodes keep the winning id of the
text and how many rows hold it.  Tasks that read documents first merge their own copies in the same kind
of trie, so a text that fills a third of the table reaches its owner once from each reading task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import packed, slices

LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
TEXTS = "length int, content long, digest string, text binary, best long, ties long, copies long"


class Node:
    """A trie node: the label that leads to it, its children by first byte, and what its text has if one ends here."""

    __slots__ = ("label", "children", "entry", "spilled")

    def __init__(self, label: bytes, entry: list | None = None):
        self.label, self.entry = label, entry
        self.children: dict[int, Node] = {}
        self.spilled = None


def merged(a: list | None, b: list) -> list:
    """Two entries (digest, best id, rows with that id, rows) of one text; the larger id wins, a null id loses."""
    if a is None:
        return b
    rank = lambda x: (x[1] is not None, x[1] or 0)
    best = a if rank(a) >= rank(b) else b
    return [a[0], best[1], a[2] + b[2] if a[1] == b[1] else best[2], a[3] + b[3]]


class RadixTrie:
    """A compressed radix trie with bounded memory: beyond ``budget`` bytes its largest subtree goes to a file.

    Later texts that lead into a spilled subtree are appended to its file, which a trie of its own reads at
    the end.  The file is the task's own scratch and disappears with it.
    """

    def __init__(self, budget: int = 96 << 20):
        self.root, self.budget, self.held = Node(b""), budget, 0

    def add(self, text: bytes, entry: list) -> None:
        node, at = self.root, 0
        while True:
            if node.spilled:
                pickle.dump((text[at:], entry), node.spilled)
                return
            if at == len(text):
                node.entry = merged(node.entry, entry)
                return
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], entry)
                self.held += len(text) - at + 400
                if self.held > self.budget:
                    self._spill()
                return
            if not text.startswith(child.label, at):
                child = self._split(node, child, text, at)
            node, at = child, at + len(child.label)

    def _split(self, node: Node, child: Node, text: bytes, at: int) -> Node:
        """Cuts a child's label where the text leaves it; returns the node at the cut."""
        same, beyond = 1, 2  # the first byte is equal
        while beyond < len(child.label) and text.startswith(child.label[:beyond], at):
            same, beyond = beyond, 2 * beyond
        beyond = min(beyond, len(child.label))
        while beyond - same > 1:
            middle = (same + beyond) // 2
            same, beyond = (middle, beyond) if text.startswith(child.label[:middle], at) else (same, middle)
        fork = Node(child.label[:same])
        child.label = child.label[same:]
        fork.children[child.label[0]] = child
        node.children[fork.label[0]] = fork
        self.held += 400
        return fork

    def _walk(self, top: Node, prefix: bytes = b"") -> Iterator[tuple[bytes, Node]]:
        stack = [(prefix, top)]
        while stack:
            path, node = stack.pop()
            yield path, node
            stack.extend((path + child.label, child) for child in node.children.values())

    def _spill(self) -> None:
        """Moves the largest subtree below the first fork to a file."""
        fork = self.root
        while len(fork.children) == 1 and not next(iter(fork.children.values())).spilled:
            fork = next(iter(fork.children.values()))
        weigh = lambda top: sum(len(n.label) + 400 for _, n in self._walk(top))
        sizes = {key: weigh(child) for key, child in fork.children.items() if not child.spilled}
        if not sizes:
            return  # a single chain of texts that extend each other
        largest = fork.children[max(sizes, key=sizes.get)]
        file = tempfile.TemporaryFile()
        for path, node in self._walk(largest):
            if node.spilled:
                node.spilled.seek(0)
                for rest, entry in unpickled(node.spilled):
                    pickle.dump((path + rest, entry), file)
            elif node.entry:
                pickle.dump((path, node.entry), file)
        largest.children, largest.entry, largest.spilled = {}, None, file
        self.held -= max(sizes.values())

    def results(self) -> Iterator[tuple[bytes, list]]:
        """Each distinct text once, with its merged entry."""
        files = []
        for path, node in self._walk(self.root):
            if node.spilled:
                files.append((path, node.spilled))
            elif node.entry:
                yield path, node.entry
        self.root, self.held = Node(b""), 0
        for path, file in files:
            part = RadixTrie(self.budget)
            file.seek(0)
            for rest, entry in unpickled(file):
                part.add(rest, entry)
            file.close()
            for rest, entry in part.results():
                yield path + rest, entry


def unpickled(file) -> Iterator:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def rows_out(found: Iterator[tuple], schema: pa.Schema, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of rows whose fourth value is a byte string, cut by the bytes they hold."""
    rows, held = [], 0
    for row in found:
        rows.append(row)
        held += len(row[3]) + 100
        if held >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


ARROW_TEXTS = pa.schema([("length", pa.int32()), ("content", pa.int64()), ("digest", pa.string()), ("text", pa.binary()),
                         ("best", pa.int64()), ("ties", pa.int64()), ("copies", pa.int64())])


def owner_rows(trie: RadixTrie, with_text: bool) -> Iterator[tuple]:
    for text, (digest, best, ties, copies) in trie.results():
        yield len(text), int(digest[:15], 16), digest, text if with_text else b"", best, ties, copies


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", budget: int = 96 << 20) -> DataFrame:
    """One row for each distinct text: digest, best (the largest id), ties (rows with that id), copies (rows).

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  A null id loses against
    any other; if all ids are null, so is ``best``.  ``budget`` bounds the bytes a task's trie holds.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie(budget)
        for batch in slices(batches, 1):
            for key, text in zip(batch.column(0).to_pylist(), pc.fill_null(batch.column(1), b"").to_pylist()):
                text = text.translate(LOWER_ASCII)
                trie.add(text, [hashlib.sha256(text).hexdigest(), key, 1, 1])
        yield from rows_out(owner_rows(trie, True), ARROW_TEXTS)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie(budget)
        for batch in slices(batches, 3):
            _, _, digests, texts, best, ties, copies = (c.to_pylist() for c in batch.columns)
            for text, *entry in zip(texts, digests, best, ties, copies):
                trie.add(text, entry)
        yield from rows_out(owner_rows(trie, False), ARROW_TEXTS)

    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(read, TEXTS)
    return texts.repartition("length", "content").mapInArrow(own, TEXTS).select("digest", "best", "ties", "copies")


def text_digest(text):
    """SHA-256 of a text after lower-casing A-Z, as a column; the key of ``copy_groups``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()).cast("binary"), 256)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's id (``id``) with digest, best, ties and copies of its text's group; rows in, rows out.

    Spark splits the join where one text has a large share of the rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest"))
    return rows.join(copy_groups(docs, id_column, text_column), "digest")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts: the one with the largest id.

    All columns stay as they are.  If whole groups have null ids, or rows repeat the winning id too, any
    one of those rows stays.
    """
    groups = copy_groups(docs, id_column, text_column).where("copies > 1")
    rows = packed(docs, id=F.col(id_column), digest=text_digest(F.col(text_column)))
    left = rows.join(groups, "digest", "left").where(F.col("copies").isNull() | F.col("id").eqNullSafe(F.col("best")))
    repeated = F.coalesce(F.col("ties"), F.lit(1)) > 1
    once = left.where(repeated).groupBy("digest").agg(F.first("row").alias("row"))
    return left.where(~repeated).select("row.*").unionByName(once.select("row.*"))
