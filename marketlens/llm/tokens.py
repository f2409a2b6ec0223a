"""Encoding whole texts with a byte-level BPE vocabulary of the ``tokenizers`` library.

Many such vocabularies never join characters across the start of a word, so a text's ids are
those of its words one after another. Texts repeat their words, hence each batch is reduced
to its different words and only words that the worker hasn't met yet reach the library.
Texts in which white space meets white space are encoded whole, and so are all texts if the
vocabulary splits them by any other rule.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that the word split below would treat differently from the library's own.
_JOINED_SPACES = r"[ \n][ \n]|[\x00\t\r\v\f\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A full stop or comma that ends a word is an id of its own, unless it follows anything else.
_LOOSE_STOPS = r"(?:^|[^a-zA-Z0-9\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{ff}])[.,](?:[ \n]|$)"
_CACHED_WORDS = 250_000
# Texts are encoded in slices of about this size: a slice needs some 20 times as much memory.
_SLICE_BYTES = 5 << 20


def splits_at_words(vocabulary: str) -> bool:
    """Whether a vocabulary's JSON splits texts as the word split below does.

    That is the usual byte-level rule, applied to the text as it is. Added tokens may not hold or
    swallow characters at which words are split.
    """
    rules = json.loads(vocabulary)
    split = rules.get("pre_tokenizer") or {}
    added = rules.get("added_tokens") or []
    return (rules["model"].get("type") == "BPE" and rules.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") or set(t["content"]) & set(" \n.,") for t in added))


class Encoder:
    """Encodes Arrow string arrays; made once per worker process from the vocabulary's JSON."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_words = splits_at_words(vocabulary)
        self._cache: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        kind = "H" if self.dtype.itemsize == 2 else "I"
        return [array(kind, x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word. A full cache stays as it is: it holds the frequent words."""
        found = list(map(self._cache.get, words))
        unknown = [i for i, ids in enumerate(found) if ids is None]
        coded = self._library([words[i] for i in unknown])
        for i, ids in zip(unknown, coded):
            found[i] = ids
        if len(self._cache) < _CACHED_WORDS:
            self._cache.update((words[i], ids) for i, ids in zip(unknown, coded))
        return found

    def _by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and where each text's ids end."""
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\x00 "), "\n", "\x00\n\x00")
        apart = pc.replace_substring(pc.replace_substring(marked, ",\x00", "\x00,\x00"), ".\x00", "\x00.\x00")
        marked = pc.if_else(pc.match_substring_regex(texts, _LOOSE_STOPS), marked, apart)
        lists = pc.split_pattern(marked, "\x00")
        words = lists.flatten().dictionary_encode()
        coded = self._words(words.dictionary.to_pylist())
        pool = np.frombuffer(b"".join(coded), self.dtype)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // self.dtype.itemsize
        use = words.indices.to_numpy()
        count = sizes[use]
        ends = np.concatenate([[0], np.cumsum(count)])
        from_pool = np.repeat((np.cumsum(sizes) - sizes)[use] - ends[:-1], count)
        from_pool += np.arange(ends[-1])
        offsets = lists.offsets.to_numpy()
        return pool[from_pool], ends[offsets[1:] - offsets[0]]

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text in turn; a null text has none."""
        texts = pc.fill_null(texts, "")
        done = 0
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        while done < len(texts):
            upto = int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _SLICE_BYTES, "right"))
            part = texts.slice(done, max(upto - done, 1))
            joined = pc.match_substring_regex(part, _JOINED_SPACES if self.by_words else "")
            ids, stops = self._by_words(pc.if_else(joined, "", part))
            apart = iter(self._library(part.filter(joined).to_pylist()))
            start = 0
            for stop, alone in zip(stops.tolist(), joined.to_pylist()):
                yield np.frombuffer(next(apart), self.dtype) if alone else ids[start:stop]
                start = stop
            done += len(part)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


class Vocabulary:
    """A vocabulary file read once where the job is planned and sent along with its tasks."""

    def __init__(self, path: str):
        self.json = Path(path).read_text(encoding="utf-8")

    def encoder(self) -> Encoder:
        """The worker's encoder; its word cache lasts as long as the worker."""
        return _encoder(self.json)
