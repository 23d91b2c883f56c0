"""Token ids of whole texts, with every distinct word encoded once.

``TextEncoder`` gives the ids that a tokenizer file of the ``tokenizers``
library gives.  For vocabularies that drop white space and mark word ends, a
text's ids are those of its white-space separated chunks in a row.  Chunks are
looked up by 64-bit hashes in a bounded memo, all those of many texts at once
in numpy.  Unknown chunks are merged by ``tiktoken`` with the same merges,
which is several times faster.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from candlebridge.llm.shingles import word_spans

#: Stands for the end of a word; it counts as white space, so no chunk holds it.
END = "\x85"
#: Bytes of chunks that need a closer look: control characters, short forms,
#: special tokens, and UTF-8 of anything but ASCII and the letters from U+00C0 to U+00FF.
UNUSUAL = np.array([b < 32 or b in b"'<\x7f\xc2" or b > 0xC3 for b in range(256)])
#: Slots of the memo.
SLOTS = 1 << 20


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: How the tokenizer files that ``_WordMerges`` reads part text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What each Latin-1 character is to the word pattern: a letter, a digit, the end of a chunk or other.
LETTER, DIGIT, BREAK, OTHER = range(4)
KINDS = np.array([{"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(256)], "u1")
KINDS[ord("\n")] = BREAK


class _WordMerges:
    """Ids of chunks of Latin-1 text under a vocabulary with word ends."""

    def __init__(self, spec: dict):
        suffix = spec["model"]["end_of_word_suffix"]
        byte_of, end = _byte_of_letter(), END.encode()
        ids: list[int] = []
        ranks: dict[bytes, int] = {}
        # Single bytes and the end mark come first (the text has none alone);
        # the vocabulary follows in the order of its ids, that of its merges.
        for piece in [*(bytes([b]) for b in range(256)), end]:
            ranks[piece] = len(ids)
            ids.append(0)
        special = {t["content"] for t in spec["added_tokens"]}
        for word, number in sorted(spec["model"]["vocab"].items(), key=lambda x: x[1]):
            if word in special:
                continue
            last = word.endswith(suffix)
            piece = bytes(byte_of[c] for c in (word.removesuffix(suffix) if last else word)) + end * last
            if piece in ranks:
                ids[ranks[piece]] = number
            else:
                ranks[piece] = len(ids)
                ids.append(number)
        self.ids = np.array(ids, "<u4")
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{END}\n]+{END}|\n", mergeable_ranks=ranks, special_tokens={})
        self.words = regex.compile(WORDS)

    @staticmethod
    def fits(spec: dict) -> bool:
        """Whether the file is of the kind that this class reproduces."""
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        split = [s["type"] for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])]
        return (
            spec["model"]["type"] == "BPE" and bool(spec["model"].get("end_of_word_suffix"))
            and not spec["model"].get("ignore_merges") and not spec["model"].get("dropout")
            and steps == ["NFC", "Replace", "Lowercase"] and split == ["Split", "ByteLevel"]
            and spec["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex") == WORDS
        )

    def _marked(self, text: str) -> str:
        """Lines of text with the end mark after every word."""
        if "'" in text:  # may begin a short form, which only the pattern tells
            return self.words.sub(rf"\g<0>{END}", text)
        letters = np.frombuffer(text.encode("latin-1"), "u1")
        kinds = KINDS[letters]
        # Letters and other characters form runs; every digit is a word.
        last = (kinds[:-1] != BREAK) & ((kinds[:-1] != kinds[1:]) | (kinds[:-1] == DIGIT))
        return np.insert(letters, np.flatnonzero(last) + 1, ord(END)).tobytes().decode("latin-1")

    def encode(self, lines: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of chunks that each end in a line break, and how many each has."""
        pieces = self.merges.encode_to_numpy(self._marked(lines.lower()))
        breaks = pieces == ord("\n")
        return self.ids[pieces[~breaks]], np.diff(np.flatnonzero(breaks), prepend=-1) - 1


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    About ``remember`` ids of chunks are kept; the older half is forgotten at once.
    """

    def __init__(self, tokenizer_json: str, remember: int = 1 << 22):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self.merges = _WordMerges(spec) if _WordMerges.fits(spec) else None
        self.remember = remember
        #: The hash of the chunk in each slot, and where its ids are among all ids since the start.
        self.names = np.zeros(SLOTS, "u8")
        self.starts, self.counts = np.full(SLOTS, -1), np.zeros(SLOTS, "i4")
        #: The ids of chunks learned lately and before that, and how many were forgotten.
        self.known = self.older = np.zeros(0, "<u4")
        self.forgotten = 0

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.whole.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _merged(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the chunks at these places of ``data``; where each chunk's begin, and how many it has."""
        sizes = ends - begins + 1  # with a line break
        stops = np.cumsum(sizes)
        lines = data[np.arange(stops[-1]) + np.repeat(begins - stops + sizes, sizes)]
        lines[stops - 1] = 0
        unusual = np.logical_or.reduceat(UNUSUAL[lines] & (lines > 0), stops - sizes)
        lines[stops - 1] = ord("\n")
        text = lines[np.repeat(~unusual, sizes)].tobytes().decode()
        parts = [self.merges.encode(text)] if text else []
        places = [np.flatnonzero(~unusual)] if text else []
        short, slow = [], []
        for i in np.flatnonzero(unusual).tolist():
            c = lines[stops[i] - sizes[i] : stops[i] - 1].tobytes().decode()
            # Latin-1 text is its own normal form; "<|" may begin a special token.
            # Not everything that is white space for Python is so for the tokenizers.
            (slow if max(c) > "\xff" or "<|" in c or c.split() != [c] else short).append((i, c))
        if short:
            parts.append(self.merges.encode("".join(f"{c}\n" for _, c in short)))
            places.append(np.array([i for i, _ in short]))
        if slow:
            found = self._whole([c for _, c in slow])
            parts.append((np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found])))
            places.append(np.array([i for i, _ in slow]))
        starts, counts = np.zeros((2, len(begins)), "i8")
        every, place = np.concatenate([n for _, n in parts]), np.concatenate(places)
        counts[place], starts[place] = every, np.cumsum(every) - every
        return np.concatenate([ids for ids, _ in parts]), starts, counts

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if self.merges is None:
            return self._whole(texts)
        hashes, first, data, begins, ends = word_spans(pa.array(texts, pa.large_string()), fold=False)
        slots = (hashes >> np.uint64(65 - SLOTS.bit_length())).astype("i8")
        starts, counts = self.starts[slots], self.counts[slots].astype("i8")
        unknown = np.flatnonzero((self.names[slots] != hashes) | (starts < self.forgotten))
        if len(unknown):
            names, at, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at = unknown[at]
            ids, new_starts, new_counts = self._merged(data, begins[at], ends[at])
            new_starts += self.forgotten + len(self.older) + len(self.known)
            self.known = np.concatenate([self.known, ids])
            starts[unknown], counts[unknown] = new_starts[which], new_counts[which]
            # Of chunks that share a slot, one stays.
            _, kept = np.unique(slots[at], return_index=True)
            place = slots[at[kept]]
            self.names[place], self.starts[place], self.counts[place] = names[kept], new_starts[kept], new_counts[kept]
        stops = np.cumsum(counts)
        places = np.arange(counts.sum()) + np.repeat(starts - self.forgotten - stops + counts, counts)
        ids = np.concatenate([self.older, self.known])[places].tobytes()
        if len(self.known) > self.remember // 2:
            self.forgotten += len(self.older)
            self.known, self.older = self.known[:0], self.known
        cuts = (4 * np.append(0, stops)[first]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


_encoders: dict[int, TextEncoder] = {}


def encoder(tokenizer_json: str) -> TextEncoder:
    """This process's encoder for the tokenizer; its memo lasts from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(tokenizer_json)
    return _encoders[key]
