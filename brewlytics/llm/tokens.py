"""Token ids of whole texts as a public tokenizer file gives them, with each distinct word encoded once per worker."""

from __future__ import annotations

import json
import os
from array import array

import numpy as np

MEMO_WORDS = 300_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # without the apostrophe, which can begin a token of its own with the letters behind it


class _Memo(dict):
    """Token ids by word, filled on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str):
        ids = self[word] = self._encode(word)
        return ids


class TextEncoder:
    """Encodes texts to token ids packed as little-endian unsigned 32-bit integers.

    For byte-level BPE and for tokenizers that drop white space, no token spans the point before a lone space, so
    a text's ids are those of its words one after another. Any other tokenizer, a text with the string of an added
    token and a text with runs of white space that matter are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark shares out the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._mode = self._joint(config)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(i) for i in range(0x100) if chr(i).isalpha()]
        self._bytes = {ord(c): byte_level.pre_tokenize_str(c)[0][0] for c in [" ", *letters]}
        self._bare, self._spaced = _Memo(self._word), _Memo(lambda word: self._word(word, " "))
        self._newline = self._whole("\n")

    @staticmethod
    def _joint(config: dict) -> str | None:
        """``keeps`` or ``drops`` white space, or None where words can't be encoded one by one."""
        before, normal = config["pre_tokenizer"] or {}, config["normalizer"]
        parts = before.get("pretokenizers", [before])
        plain = all(not p.get("add_prefix_space") for p in parts) and config["model"]["type"] == "BPE"
        kinds = [p.get("type") for p in parts]
        if plain and kinds == ["ByteLevel"] and parts[0]["use_regex"] and normal is None:
            return "keeps"
        if plain and kinds == ["Split", "ByteLevel"] and parts[0]["behavior"] == "Removed" and parts[0]["invert"]:
            folds = [n["type"] for n in (normal or {}).get("normalizers", [])]
            if "[^\\s" in parts[0]["pattern"].get("Regex", "") and folds == ["NFC", "Replace", "Lowercase"]:
                return "drops"
        return None

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: str, before: str = "") -> bytes | None:
        """Ids of a word and the space before it; None where the white space around it has a say in them."""
        if self._mode == "keeps" and word != word.strip() or not word:
            return b"" if self._mode == "drops" else None
        stem = word.rstrip(MARKS)
        if stem.isalpha() and max(stem) < "Ā":  # then the tokenizer's pattern parts it from the marks behind it
            if stem != word:
                return (self._spaced if before else self._bare)[stem] + self._bare[word[len(stem):]]
            part = stem.lower() if self._mode == "drops" else before + stem
            tokens = self._tokenizer.model.tokenize(part.translate(self._bytes))
            return array("I", [token.id for token in tokens]).tobytes()
        return self._whole(before + word)

    def forget(self) -> None:
        """Free the memory of the words met so far."""
        self._bare.clear()
        self._spaced.clear()

    def ids(self, text: str | None) -> bytes:
        """The ids of one text; none for null."""
        if not text:
            return b""
        if self._mode is None or any(added in text for added in self._added):
            return self._whole(text)
        if len(self._bare) + len(self._spaced) > MEMO_WORDS:
            self.forget()
        parts = []
        try:
            for line in text.split("\n"):
                words = line.split(" ")
                parts.append(self._bare[words[0]] + b"".join(map(self._spaced.__getitem__, words[1:])))
            return self._newline.join(parts)
        except TypeError:  # a word of None
            return self._whole(text)


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a file; a worker keeps it, and the words it knows, from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
