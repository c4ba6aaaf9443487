"""Byte-pair encoding and decoding of whole texts, many words at a time.

The texts' distinct words are laid out as symbols in one flat array.  Each round finds the lowest-ranked
pair of every word by binary search over the sorted pair keys, and merges it wherever the word has it.
Token ids come as packed little-endian unsigned 32-bit integers, the layout of memory-mapped token files.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import field, packed, slices

NO_PAIR = np.int64(1) << 40
CACHED_WORDS = 250_000  # words whose ids a task remembers between batches


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordBpe:
    """A byte-level BPE vocabulary with word ends, read from a tokenizer's JSON file.

    Text is normalised as the file's settings say: composed characters, lower case, white space dropped,
    words cut by the file's pattern.  Special tokens in a text become their own ids.
    """

    def __init__(self, document: dict):
        model = document["model"]
        end = model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in document["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + end] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocab[a] << 20) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)  # by rank
        self.pattern = next(p["pattern"]["Regex"] for p in document["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")

    @classmethod
    def read(cls, path: str) -> WordBpe:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed token ids of each word, by merge rounds over all words together."""
        texts = [w.encode() for w in words]
        lengths = np.array([len(t) for t in texts])
        symbols = np.frombuffer(b"".join(texts), np.uint8)
        last = np.cumsum(lengths) - 1
        ends = self.final[symbols[last]]
        symbols = self.inner[symbols]
        symbols[last] = ends
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            key = (symbols[:-1] << 20) | symbols[1:]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[place] == key) & (word[1:] == word[:-1]), self.ranks[place], NO_PAIR)
            rank = np.append(rank, NO_PAIR)
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(rank, heads)
            sizes = np.diff(np.append(heads, len(word)))
            open_words = np.repeat(best < NO_PAIR, sizes)
            done_symbols.append(symbols[~open_words])
            done_words.append(word[~open_words])
            hit = open_words & (rank == np.repeat(best, sizes))
            at = np.flatnonzero(hit)
            # in a run of one repeated symbol, pairs overlap: every second one merges, from the left
            run = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1])) if len(at) else at
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = open_words
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        data, cuts = symbols[order].astype("<u4").tobytes(), 4 * np.searchsorted(word[order], np.arange(len(words) + 1))
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def encoder(self):
        """A function from a list of texts to their packed token ids; it remembers words between calls."""
        find = regex.compile(self.pattern).findall
        cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda t: [t]
        known: dict[str, bytes] = {}

        def pieces(text: str) -> list[str]:
            if any(s in text for s in self.special):
                return [w for k, part in enumerate(cut(text)) for w in ([part] if k % 2 else pieces_of(part))]
            return pieces_of(text)

        def pieces_of(text: str) -> list[str]:
            # each character is lower-cased alone, so a capital sigma at a word's end stays a plain sigma
            return find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

        def encode(texts: list[str]) -> list[bytes]:
            found = [pieces(text) for text in texts]
            if len(known) > CACHED_WORDS:
                known.clear()
            known.update((s, np.array([i], "<u4").tobytes()) for s, i in self.special.items())
            if new := list(set().union(*found) - known.keys()):
                known.update(zip(new, self.encode_words(new)))
            return [b"".join(map(known.__getitem__, words)) for words in found]

        return encode

    def decode(self, ids: bytes) -> str:
        """The tokens with a space between them, which is how a vocabulary without a decoder of its own reads."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """Each document as struct ``row`` with its text's packed token ids (``ids``); a null text has none, as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(WordBpe.read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_to_ids = shared.value.encoder()
        for batch in slices(batches, text_column):
            ids = texts_to_ids(pc.fill_null(field(batch, text_column), "").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["row", "ids"])

    rows = packed(docs)
    return rows.mapInArrow(run, rows.select("row", F.lit(b"").alias("ids")).schema)


def decode(encoded: DataFrame, tokenizer: str, ids_column: str = "ids") -> DataFrame:
    """Adds the text that packed token ids stand for, as ``decoded``, in place of any such column; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(WordBpe.read(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            texts = [shared.value.decode(i) for i in pc.fill_null(batch.column(1), b"").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["row", "ids", "decoded"])

    rows = packed(encoded.drop("decoded"), ids=F.col(ids_column))
    read = rows.mapInArrow(run, rows.select("row", "ids", F.lit("").alias("decoded")).schema)
    return read.select("row.*", "decoded")
