"""Token ids of whole texts; where the tokenizer allows it, each distinct word is
tokenized once per worker."""

from __future__ import annotations

import json
import os
import string
from array import array

import numpy as np
import pyarrow as pa

from coinlens.llm.words import split_words

#: Punctuation that the tokenizer splits from the letters before it in any case.
TAIL = string.punctuation.replace("'", "")
DEFAULT_TOKENIZER = "word_bpe_49k.json"

#: Settings of tokenizers whose ids of a text are those of its words one after the
#: other, in lower case: white space is dropped, and no piece spans it.
LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def goes_by_words(settings: dict) -> bool:
    """Whether the tokenizer with these settings is of that kind."""
    split, level = [*(settings.get("pre_tokenizer") or {}).get("pretokenizers", []), {}, {}][:2]
    return (
        (settings.get("normalizer") or {}).get("normalizers") == LOWER_CASE
        and (split.get("type"), split.get("pattern"), split.get("invert")) == ("Split", {"Regex": WORDS}, True)
        and (level.get("type"), level.get("add_prefix_space"), level.get("use_regex")) == ("ByteLevel", False, False)
        and settings["model"].get("type") == "BPE"
        and not settings["model"].get("dropout")
        and not any(token.get("lstrip") or token.get("rstrip") or " " in token["content"] for token in settings["added_tokens"])
    )


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default that of the word-level BPE in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)``
    does, then adds ``end_id``.

    If its settings allow it (see goes_by_words), words already seen are looked up;
    the store of words is emptied when it holds ``max_words``.  With any other
    tokenizer, whole texts are encoded.
    """

    def __init__(self, json_text: str, end_id: int, max_words: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(json_text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = goes_by_words(json.loads(json_text))
        self.model = self.tokenizer.model
        self.end = np.array([end_id], "<u4").tobytes()
        self.max_words = max_words
        self.known: dict[str, bytes] = {}
        #: Ids of runs of letters (in lower case) and of the punctuation after them.
        self.parts: dict[str, bytes] = {}
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(256) if chr(c).isalpha()]
        #: Letters as the model's vocabulary writes them.
        self.letters = {ord(c): level.pre_tokenize_str(c.lower())[0][0] for c in letters}

    def _learn(self, words: list[str]) -> None:
        rest = []
        known, parts = self.known, self.parts
        for word in words:
            core = word.rstrip(TAIL)
            letters = core.lower()
            ids = parts.get(letters)
            if ids is None:
                if not core.isalpha() or not (core.isascii() or max(core) <= "\xff"):
                    rest.append(word)
                    continue
                found = self.model.tokenize(letters if core.isascii() else core.translate(self.letters))
                ids = parts[letters] = array("I", [t.id for t in found]).tobytes()
            if len(core) < len(word):
                tail = word[len(core) :]
                if tail not in parts:
                    parts[tail] = self._whole([tail])[0]
                ids += parts[tail]
            known[word] = ids
        known.update(zip(rest, self._whole(rest)))

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text ends in them."""
        if not self.by_words:
            found = [ids + self.end for ids in self._whole([text or "" for text in texts.to_pylist()])]
            return np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(ids) // 4 for ids in found], dtype=np.int64)
        words = split_words(texts)
        distinct = words.distinct.to_pylist()
        if len(self.known) + len(self.parts) > self.max_words:
            self.known.clear()
            self.parts.clear()
        self._learn([w for w in distinct if w not in self.known])
        ids = [self.known[w] for w in distinct] + [self.end]
        table = np.frombuffer(b"".join(ids), "<u4")
        size = np.fromiter(map(len, ids), np.int32, len(ids)) >> 2
        codes = np.insert(words.codes, words.ends, len(distinct))
        counts = size[codes]
        ends = np.cumsum(counts, dtype=np.int32)  # slices of text are far from 2**31 ids
        first = (np.cumsum(size, dtype=np.int32) - size)[codes] - (ends - counts)
        places = np.repeat(first, counts)
        places += np.arange(len(places), dtype=np.int32)
        return table.take(places), ends[words.ends + np.arange(len(words.ends))].astype(np.int64)


_LOADED: dict[tuple[int, int], WordTokenizer] = {}


def word_tokenizer(json_text: str, end_id: int) -> WordTokenizer:
    """One tokenizer per Python worker, kept for its later tasks."""
    key = (hash(json_text), end_id)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(json_text, end_id)
    return _LOADED[key]
