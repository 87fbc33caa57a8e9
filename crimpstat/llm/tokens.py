"""Token ids of whole texts by a byte-level BPE tokenizer file.

Most words of a corpus repeat, so each worker keeps the ids of words it has
seen. Texts are cut only before a single space that a non-space follows. The
tokenizer's own pre-splitting always cuts there, so the joined ids equal the
ids of the whole text.
"""

from __future__ import annotations

import os
import re
import sys
import types

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
#: How a byte-level vocabulary writes a space.
SPACE = "\u0120"
#: Words whose ids a worker remembers; a million take about 160 MB.
KEPT_WORDS = 1_000_000
_CUT = re.compile(r" (?=\S)")
#: A space that ends a text or stands before another white space.
_ODD_SPACE = re.compile(r" (?:\s|\Z)")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering at most ``keep`` words.

    All new words of a text are encoded in one call. In a byte-level vocabulary
    only the first token of a word holds its leading space, so those tokens
    tell where each word's ids begin.
    """

    def __init__(self, path: str, keep: int = KEPT_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keep = keep
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _ids(self, text: str) -> np.ndarray:
        encoded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, ID_TYPE)

    def _learn(self, first: str, new: list[str]) -> bytes:
        """Remember the ids of ``new`` words, none with a space, and return those of ``first``."""
        ids = self._ids(" ".join([first, *new]))
        starts = (np.flatnonzero(self.begins[ids]) * ID_TYPE.itemsize).tolist()
        data = ids.tobytes()
        starts.append(len(data))
        self.words.update(zip(new, map(data.__getitem__, map(slice, starts[:-1], starts[1:])), strict=True))
        return data[:starts[0]]

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as bytes; null and empty texts have none."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        found = list(map(self.words.get, rest))
        new = {w for w, ids in zip(rest, found) if ids is None} if None in found else set()
        if new and _ODD_SPACE.search(text):
            first, *rest = _CUT.split(text)
            new = set(rest).difference(self.words)
        if len(self.words) + len(new) > self.keep:
            self.words.clear()
            new = set(rest)
        spaced = {w for w in new if " " in w}
        for w in spaced:
            self.words[w] = self._ids(" " + w).tobytes()
        new = list(new - spaced)
        if " " in first:
            start = self._ids(first).tobytes()
            self._learn("", new)
        else:
            start = self._learn(first, new)
        return start + b"".join(map(self.words.__getitem__, rest))


def worker_encoder(path: str, keep: int = KEPT_WORDS) -> TextEncoder:
    """The encoder of this Python worker, which Spark uses for many tasks in turn."""
    kept = sys.modules.setdefault("kept_text_encoders", types.ModuleType("kept_text_encoders"))
    if path not in vars(kept):
        vars(kept)[path] = TextEncoder(path)
    encoder = vars(kept)[path]
    encoder.keep = keep
    return encoder
