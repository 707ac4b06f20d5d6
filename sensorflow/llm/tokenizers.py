"""Token encoders read from public vocabulary files.

Encoders give token ids as the file's own library does with its defaults: no begin or end tokens, no
truncation, and special strings inside a text become their special token where the file has them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from sensorflow.executor import ship_by_value

ship_by_value(__name__)

# The split pattern of byte-level vocabularies, as published with them.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Between a visible character and a space or line end, a byte-level pattern always splits.
STABLE = re.compile(r"(?<=\S)[ \n]")


class TokenEncoder:
    """A tokenizer file's encoder; with a session, usable in functions that run on executors.

    The file (a few MB) is sent to the executors once, and each Python worker builds the encoder on
    first use and keeps it beside the file's content.
    """

    def __init__(self, path: str, spark: SparkSession | None = None):
        with open(path, "rb") as file:
            content = {"kind": os.path.splitext(path)[1], "definition": file.read()}
        self.content = spark.sparkContext.broadcast(content) if spark else content

    @property
    def _built(self) -> tuple[Callable[[str], np.ndarray], np.ndarray | None]:
        content = self.content.value if isinstance(self.content, Broadcast) else self.content
        if "built" not in content:
            content["built"] = _build(content["kind"], content["definition"])
        return content["built"]

    def encode(self, text: str, chunk: int = 1 << 15, overlap: int = 256) -> np.ndarray:
        """Token ids of the whole text; huge texts are encoded in overlapping chunks.

        Two neighbouring chunks are spliced where both start a token at a stable boundary inside
        their overlap.  If there is none, the overlap is doubled until there is, at the latest where
        the text ends.  So memory stays in proportion to the chunk, and the ids are those of the
        text encoded at once.
        """
        encode, lengths = self._built
        if lengths is None or len(text) <= chunk + overlap:
            return encode(text)
        ids, begin, done, reach = [], 0, 0, overlap
        left, starts = _with_starts(encode, lengths, text[:chunk + reach])
        while begin + chunk + reach < len(text):
            seam = begin + chunk
            shared = text[seam:seam + reach]
            right, right_starts = _with_starts(encode, lengths, text[seam:seam + max(chunk, reach) + overlap])
            before = len(text[begin:seam].encode())
            at = _common_start(shared, starts - before, right_starts)
            if at is None:
                reach *= 2
                left, starts = _with_starts(encode, lengths, text[begin:seam + reach])
                continue
            ids.append(left[(starts >= done) & (starts < before + at)])
            left, starts, begin, done, reach = right, right_starts, seam, at, overlap
        # The last chunk may have been cut before the end of the text.
        left, starts = _with_starts(encode, lengths, text[begin:])
        return np.concatenate([*ids, left[starts >= done]])


def _build(kind: str, definition: bytes) -> tuple[Callable[[str], np.ndarray], np.ndarray | None]:
    """The encoding function, and each id's length in bytes if byte-level splitting applies."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda text: np.array(pieces.encode(text, num_threads=1), np.uint32), None
    spec = json.loads(definition)
    library = tokenizers.Tokenizer.from_buffer(definition)

    def encode(text: str) -> np.ndarray:
        return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    return _byte_level(spec, encode) if _is_plain_byte_level(spec) else (encode, None)


def _with_starts(encode: Callable, lengths: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the byte at which each begins."""
    ids = encode(text)
    return ids, np.cumsum(lengths[ids]) - lengths[ids]


def _common_start(shared: str, left: np.ndarray, right: np.ndarray) -> int | None:
    """The first byte of the overlap at a stable boundary at which both chunks begin a token."""
    for match in STABLE.finditer(shared):
        at = len(shared[:match.start()].encode())
        if all(np.searchsorted(x, at) < len(x) and x[np.searchsorted(x, at)] == at for x in (left, right)):
            return at
    return None


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether tiktoken, which is several times faster, gives the same ids for this file."""
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    return (spec["normalizer"] is None and model["type"] == "BPE" and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split["add_prefix_space"]
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
            and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                               "end_of_word_suffix", "ignore_merges", "byte_fallback"))
            and _merges_in_id_order(model))


def _merges_in_id_order(model: dict) -> bool:
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    ids = np.array([model["vocab"][a + b] for a, b in pairs])
    return bool((np.diff(ids) > 0).all())


def _byte_level(spec: dict, library: Callable[[str], np.ndarray]) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = _bytes_by_letter()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=special)
    lengths = np.zeros(encoding.n_vocab, np.int64)
    for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        lengths[i] = len(token)

    def encode(text: str) -> np.ndarray:
        found = {s for s in special if s in text}
        try:
            return encoding.encode_to_numpy(text, allowed_special=found, disallowed_special=())
        except ValueError:
            # Its pattern fails on a very long run of white space, which the other library splits by hand.
            return library(text)

    return encode, lengths


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level files write printable bytes as themselves and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
