"""Byte-pair encoding by speculation, and decoding.

A split of a word into tokens is its byte-pair encoding exactly if every two
neighbouring tokens encode to themselves.  So an automaton first proposes the
longest token at each place of all new words at once, numpy checks every pair of
neighbours against the merge list, and only words with a failing pair go through
the merges one by one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from courtside.llm.batches import binary_column, row_slices

#: Characters of text encoded together.
SLICE_CHARS = 1_000_000
#: Memory for the ids of known words, and what each takes besides its characters.
KEPT_BYTES, WORD_BYTES = 48_000_000, 200
#: Ends every word in the automaton's input; no byte-level symbol looks like it.
_END = "\0"
_NEVER = np.iinfo(np.int64).max

#: White space as tokenizers see it, without the separators U+001C to U+001F that
#: Python counts too.  Words never reach across the start of a run of white space,
#: nor across an ASCII mark behind a letter.
_CHUNKS = re.compile(r"[^\S\x1c-\x1f]*(?:[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[!-/:-@\[-`{-~])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+")


#: Letters that every normalizer treats one by one, after at most one space.
_PLAIN_WORD = re.compile(r"( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")


class MergeTable:
    """The merge list as arrays: what each token was merged from, and when."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        size = max(self.vocab.values(), default=0) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made = np.full(size, -1)
        parts = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        for when, (a, b) in enumerate(parts):
            token = self.vocab[a + b]
            self.left[token], self.right[token], self.made[token] = self.vocab[a], self.vocab[b], when
        pairs = np.array([self.vocab[a] * size + self.vocab[b] for a, b in parts], dtype=np.int64)
        order = np.argsort(pairs, kind="stable")
        self.size, self._pairs, self._when = size, pairs[order], order
        merged = np.flatnonzero(self.made >= 0)
        #: Whether tokens are made after their parts, each by one merge.  The check needs that.
        self.in_order = len(merged) == len(parts) and bool(
            (self.made[merged] > np.maximum(self.made[self.left[merged]], self.made[self.right[merged]])).all()
        )

    def merge_time(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the merge list joins ``a`` and ``b``; never, if it doesn't."""
        if not len(self._pairs):
            return np.full(len(a), _NEVER)
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(self._pairs[at] == key, self._when[at], _NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """For each pair of neighbours, whether no merge before ``until`` joins a
        part at the end of ``a`` with a part at the start of ``b``.

        The history of both tokens is undone, latest merge first.  Two parts that
        met at the border were joined if their merge comes before either was used
        up.  Of equal merges the leftmost comes first."""
        apart = np.ones(len(a), dtype=bool)
        rows = np.arange(len(a))
        a_used, b_used = np.broadcast_to(until, len(a)).copy(), np.broadcast_to(until, len(a)).copy()
        while len(rows):
            when = self.merge_time(a, b)
            joined = (when < a_used) & (when <= b_used)
            apart[rows[joined]] = False
            a_made, b_made = self.made[a], self.made[b]
            go_on = ~joined & (np.maximum(a_made, b_made) >= 0)
            rows, a, b, a_used, b_used, a_made, b_made = (v[go_on] for v in (rows, a, b, a_used, b_used, a_made, b_made))
            undo_a = a_made > b_made
            a_used, b_used = np.where(undo_a, a_made, a_used), np.where(undo_a, b_used, b_made)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart


class SpeculativeEncoder:
    """Encodes texts exactly as a byte-level BPE ``definition`` of the tokenizers
    library does without special tokens; their strings in a text still count."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self._special = re.compile("|".join(special)) if special else None
        self._merges = MergeTable(spec["model"])
        self._suffix = spec["model"].get("end_of_word_suffix") or ""
        self._known: dict[str, bytes] = {}
        self._kept = 0
        letters = [chr(c) for c in range(256) if _PLAIN_WORD.fullmatch(chr(c)) and c != ord(" ")]
        self._letters = {ord(c): "".join(self._split(c)) for c in letters}
        self._space = "".join(self._split(" a")).removesuffix(self._letters[ord("a")])
        self._automaton = self._proposals()
        #: Words proposed, and words that had to be merged.
        self.proposed = self.merged = 0

    def _proposals(self) -> ahocorasick.Automaton | None:
        """Finds the longest token at each place, among tokens that encode to themselves."""
        table = self._merges
        if not table.in_order:
            return None
        spelled = {i: t for t, i in table.vocab.items() if table.made[i] < 0}
        for i, text in spelled.items():
            if self._suffix and len(text) > len(self._suffix) and text.endswith(self._suffix):
                spelled[i] = text.removesuffix(self._suffix) + _END
        merged = np.flatnonzero(table.made >= 0)
        merged = merged[np.argsort(table.made[merged])]
        sound = table.stay_apart(table.left[merged], table.right[merged], until=table.made[merged])
        unsound: set[int] = set()
        found = ahocorasick.Automaton()
        for i, whole in zip(merged.tolist(), sound.tolist(), strict=True):
            left, right = int(table.left[i]), int(table.right[i])
            spelled[i] = spelled[left] + spelled[right]
            if not whole or left in unsound or right in unsound:
                unsound.add(i)
        for i, text in spelled.items():
            if i not in unsound:
                found.add_word(text, (i, len(text)))
        found.make_automaton()
        return found

    def _words(self, chunk: str) -> list[str]:
        """What the tokenizer's model gets to see of ``chunk``."""
        if plain := _PLAIN_WORD.fullmatch(chunk):
            return [(self._space if plain[1] else "") + plain[2].translate(self._letters)]
        return self._split(chunk)

    def _split(self, chunk: str) -> list[str]:
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(chunk) if normalizer else chunk
        return [word for word, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _merge(self, word: str) -> bytes:
        self.merged += 1
        return np.array([token.id for token in self._tokenizer.model.tokenize(word)], dtype="<u4").tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of every word: proposed for all, checked for all, merged where the check fails."""
        self.proposed += len(words)
        if self._automaton is None or not words:
            return [self._merge(w) for w in words]
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        hits = [(end, *token) for end, token in self._automaton.iter_long(_END.join(words) + _END)]
        last, ids, size = np.array(hits, dtype=np.int64).reshape(-1, 3).T
        word = np.searchsorted(np.cumsum(lengths), last, side="right")
        right = np.bincount(word, weights=size, minlength=len(words)) == lengths - (not self._suffix)
        inside = word[1:] == word[:-1]
        pairs, place = np.unique(ids[:-1][inside] * self._merges.size + ids[1:][inside], return_inverse=True)
        apart = self._merges.stay_apart(pairs // self._merges.size, pairs % self._merges.size)[place]
        right[word[1:][inside][~apart]] = False
        proposed = ids.astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        found = [proposed[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        for failed in np.flatnonzero(~right).tolist():
            found[failed] = self._merge(words[failed])
        return found

    def _learn(self, chunks: list[str]) -> None:
        """Add the ids of new ``chunks`` to the known ones."""
        marked = [c for c in chunks if self._special.search(c)] if self._special else []
        plain = set(chunks).difference(marked) if marked else chunks
        split = {c: self._words(c) for c in plain}
        ids = iter(self._encode_words([word for words in split.values() for word in words]))
        for chunk, words in split.items():
            self._known[chunk] = next(ids) if len(words) == 1 else b"".join(next(ids) for _ in words)
        for chunk in marked:
            self._known[chunk] = np.array(self._tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()
        self._kept += sum(map(len, chunks)) + WORD_BYTES * len(chunks)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for null or empty."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text.  Texts are worked on in slices, so that memory
        follows the longest text and not the number of texts."""
        found: list[bytes] = []
        held: list[list[str]] = []
        size = 0
        for text in texts:
            held.append(_CHUNKS.findall(text or ""))
            size += len(text or "")
            if size >= SLICE_CHARS:
                found += self._encode_chunks(held)
                held, size = [], 0
        return found + self._encode_chunks(held)

    def _encode_chunks(self, texts: list[list[str]]) -> list[bytes]:
        if self._kept > KEPT_BYTES:
            self._known, self._kept = {}, 0
        self._learn(list({c: None for chunks in texts for c in chunks if c not in self._known}))
        return [b"".join(map(self._known.__getitem__, chunks)) for chunks in texts]


class Decoder:
    """Turns ids back into text as the tokenizers library does, special tokens included."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        kind = (json.loads(definition).get("decoder") or {}).get("type")
        names = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        self._tokenizer = tokenizer
        #: Without a decoder the library writes the tokens with spaces between them.
        self._names = [names.get(i, "") for i in range(max(names, default=-1) + 1)] if kind is None else None

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        if self._names is None:
            return self._tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self._names.__getitem__, numbers))


@lru_cache(maxsize=2)
def encoder(definition: str) -> SpeculativeEncoder:
    """The encoder for a tokenizer's JSON definition, made once in a process."""
    return SpeculativeEncoder(definition)


@lru_cache(maxsize=2)
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), repeated rows
    included; ids are little-endian unsigned 32-bit integers in one binary value.
    Null and empty texts have no ids; other columns are left out."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            ids = encoder(definition).encode_all(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], binary_column(ids)], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, text) for every row of ``encoded`` (doc_id, ids); null ids
    count as none and give an empty text."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            texts = [decoder(definition).decode(ids or b"") for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
