"""Exact byte-level BPE in linear time, and decoding through an offset table.

The encoder never runs the merge loop. An Aho-Corasick automaton finds the longest
vocabulary entry that starts at each byte. Entries are laid down left to right; a
neighbouring pair may stand only if merging the joined bytes would leave that pair as it
is, which a table of pair verdicts (filled as pairs turn up) answers. Where no entry fits,
the encoder takes back the last one and tries its next shorter prefix; each byte offset is
given up at most once, so the work is linear in the text.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import pre_tokenizers

from ..session import read_table
from .common import map_rows

# The byte-level pre-tokenizer's split rule: contractions, letters, numbers, other signs, white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_CHUNKS = 600_000  # chunks remembered per Python worker; later ones are encoded each time


def byte_alphabet() -> dict[str, int]:
    """Printable stand-in character of each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairTable:
    """Says whether two neighbouring entries stay apart when their joined bytes are merged."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        self.merges = merges
        self.halves = {whole: pair for pair, whole in merges.items()}
        self.known: dict[tuple[int, int], bool] = {}

    def fits(self, left: int, right: int) -> bool:
        verdict = self.known.get((left, right))
        if verdict is None:
            verdict = self.known[left, right] = self._fits(left, right)
        return verdict

    def _fits(self, left: int, right: int) -> bool:
        """Undo merges on both sides of the seam, latest first. A merge across the seam that
        ranks before the merge just undone would have happened first and broken the pair."""
        before = float("inf")
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            inner_left, inner_right = self.halves.get(left), self.halves.get(right)
            if inner_left is None and inner_right is None:
                return True
            if inner_right is None or inner_left is not None and left > right:
                # at equal rank the merge further left goes first, so the seam must rank lower
                before, left = left, inner_left[1]
            else:
                before, right = right + 1, inner_right[0]


class ByteBpe:
    """A byte-level BPE vocabulary (``tokenizers`` JSON text) as encoder and decoder.

    Ids of merged entries must rise in merge order, as they do in such vocabularies.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        to_byte = byte_alphabet()
        ids = {bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        raw = lambda token: bytes(to_byte[c] for c in token)
        merges = {}
        for merge in spec["model"]["merges"]:
            a, b = (raw(x) for x in (merge.split(" ") if isinstance(merge, str) else merge))
            merges[ids[a], ids[b]] = ids[a + b]
        if list(merges.values()) != sorted(merges.values()):
            raise ValueError("the ids of merged entries must rise in merge order")
        self.ids, self.pairs = ids, PairTable(merges)
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.special_split = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        # decoding: the bytes of entry i are blob[start[i]:start[i + 1]]
        entries = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        ordered = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.blob = np.frombuffer(b"".join(ordered), np.uint8)
        self.start = np.concatenate([[0], np.cumsum([len(t) for t in ordered])])
        self.tokens = ordered
        self.prefixes: dict[int, int] = {}
        self.decimal = [str(i) for i in range(len(ordered))]
        self.chunks = ChunkCache(self.encode_chunk, "", CACHED_CHUNKS // 4)
        self.spaced = ChunkCache(self.encode_chunk, " ", CACHED_CHUNKS)

    def shorter(self, token: int) -> int:
        """The longest entry that is a proper prefix of ``token``, or -1."""
        found = self.prefixes.get(token)
        if found is None:
            text = self.tokens[token]
            found = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
            self.prefixes[token] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        whole = self.ids.get(piece)
        if whole is not None and len(piece) == 1:
            return [whole]
        longest = [-1] * len(piece)
        for end, (token, length) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = token  # ends rise, so the longest stays
        size, fits, shorter = self.tokens, self.pairs.fits, self.shorter
        dead = bytearray(len(piece) + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while at < len(piece):
            while token >= 0:
                end = at + len(size[token])
                if not dead[end] and (not out or fits(out[-1], token)):
                    break
                token = shorter(token)
            if token >= 0:
                out.append(token)
                at = end
                token = longest[at] if at < len(piece) else -1
            else:
                dead[at] = 1
                token = out.pop()
                at -= len(size[token])
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``; the strings of special tokens become their own ids."""
        parts = self.special_split.split(text) if any(t in text for t in self.special) else [text]
        packed = b"".join([np.int32(self.special[p]).tobytes() if p in self.special else self.encode_plain(p)
                           for p in parts])
        return np.frombuffer(packed, np.int32)

    def encode_plain(self, text: str) -> bytes:
        """A single space between two other signs always starts a new pre-token, so texts are
        encoded space by space and repeated chunks come from the cache. Texts in which white
        space meets a space are split into pre-tokens first."""
        if not text:
            return b""
        if text.isascii() or not newer_letters().search(text):
            first, *others = text.split(" ")
            made = [self.chunks[first], *[self.spaced[c] for c in others]]
            if None not in made:
                return b"".join(made)
        return b"".join([self.chunks[p] or self.encode_chunk(p) for p in split_pieces(text)])

    def encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for piece in split_pieces(chunk):
            ids += self.encode_piece(piece.encode("utf-8", "replace"))
        return np.array(ids, np.int32).tobytes()

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes behind ``ids``, gathered from the offset table in one step."""
        if not len(ids):
            return b""
        start = self.start[ids]
        length = self.start[ids + 1] - start
        ends = np.cumsum(length)
        return self.blob[np.arange(ends[-1]) + np.repeat(start - ends + length, length)].tobytes()


class ChunkCache(dict):
    """Chunk to packed ids, or None where white space at its ends ties it to its neighbours.
    Encodes what it lacks and keeps a bounded number."""

    def __init__(self, encode, lead: str, limit: int):
        super().__init__()
        self.encode, self.lead, self.limit = encode, lead, limit

    def __missing__(self, chunk: str) -> bytes | None:
        made = None if chunk == "" or chunk[0].isspace() or chunk[-1].isspace() else self.encode(self.lead + chunk)
        if len(self) < self.limit:
            self[chunk] = made
        return made


@lru_cache(1)
def newer_letters() -> re.Pattern:
    """Letters and numbers that Python's own Unicode tables do not know yet. Libraries differ
    on them, so texts that hold one are split by the tokenizers library itself."""
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    new = {c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"}
    runs = re.finditer(r"\S+", "".join([c if c in new else " " for c in every]))
    return re.compile("[" + "".join(f"{m[0][0]}-{m[0][-1]}" for m in runs) + "]" if new else r"(?!)")


def split_pieces(text: str) -> list[str]:
    if text.isascii() or not newer_letters().search(text):
        return SPLIT.findall(text)
    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]


@lru_cache(1)
def loaded(vocabulary: str) -> ByteBpe:
    """One encoder per Python worker, so its caches serve all tasks that the worker runs."""
    return ByteBpe(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ("doc_id",),
                     text: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of each whole text, with digests of the ids and of the text decoded from them.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file. Returns the columns ``keep``,
    then ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded text in UTF-8) and, if asked for, ``ids``. A null text
    counts as empty and has no tokens. Special tokens in a text become their own ids. Rows
    are independent, so repeated rows and ids each give their own row; other columns are
    ignored.
    """
    fields = dict(docs.select(*keep).dtypes)
    schema = ", ".join(f"`{k}` {fields[k]}" for k in keep)
    schema += ", n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids

    def make():
        bpe = loaded(vocabulary)

        def work(*columns):
            counts, id_sums, text_sums, all_ids = [], [], [], []
            for value in columns[-1]:
                ids = bpe.encode(value or "")
                counts.append(len(ids))
                id_sums.append(sha256(",".join([bpe.decimal[i] for i in ids.tolist()]).encode()).hexdigest())
                decoded = bpe.decode_bytes(ids).decode("utf-8", "replace")
                text_sums.append(sha256(decoded.encode()).hexdigest())
                if with_ids:
                    all_ids.append(ids)
            out = dict(zip(keep, columns[:-1])) | {
                "n_tokens": counts, "ids_sha256": id_sums, "decoded_sha256": text_sums}
            return out | {"ids": all_ids} if with_ids else out

        return work

    return map_rows(docs.select(*keep, docs[text].alias("_text")), make, schema)


def encode_corpus(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table with the byte-level vocabulary at ``vocabulary_path``
    (``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names, unless given)."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return encode_documents(read_table(spark, root, "documents"), f.read(), with_ids=False)
