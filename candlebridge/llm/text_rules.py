"""Rules that tell prose from repetitive or random text by how well it compresses.

The compression ratio (bytes of UTF-8 to bytes under zstandard) of prose stays
in a narrow band that depends on the length.  Repeated lines, lists of one
phrase and generated filler compress far better, encoded or random characters
hardly at all.  The ratio is taken over the whole text and over chunks of fixed
size, so that a long document cannot hide a bad part behind a good one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlebridge.llm.common import text_slices
from candlebridge.llm.grams import padded_bytes
from candlebridge.llm.shingles import mixed, word_hashes

#: From how many bytes on a band holds, and the lowest and highest ratio of prose.
BANDS = (
    (0, 0.0, 2.6),
    (256, 1.1, 3.0),
    (1 << 10, 1.3, 3.5),
    (1 << 12, 1.4, 4.0),
    (1 << 14, 1.5, 4.5),
    (1 << 17, 1.5, 6.0),
)
#: Bytes of a chunk, and the share of them that may lie outside their band.
CHUNK, ODD_SHARE = 4096, 0.2
SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BLANKS = " \t\n\v\f\r"


def in_band(size: int, packed: int, bands: tuple = BANDS) -> bool:
    """Whether ``size`` bytes that compress to ``packed`` lie in the band for their length."""
    low, high = next(b[1:] for b in reversed(bands) if size >= b[0])
    return low <= size / packed <= high


def repeated_words(texts: pa.Array, window: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words and those that lie in a run of ``window`` words found twice or more in it."""
    hashes, first = word_hashes(texts, fold=False)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts), dtype="u8"), counts)
    runs = np.zeros(max(len(hashes) - window + 1, 0), "u8")
    for k in range(window):
        runs = mixed(runs + hashes[k : k + len(runs)])
    # Runs of different texts differ; those that reach into the next text don't count.
    runs = mixed(runs + text[: len(runs)] * np.uint64(0x9E3779B97F4A7C15))
    own = np.flatnonzero(text[: len(runs)] == text[window - 1 :]) if len(runs) else np.zeros(0, "i8")
    order = own[np.argsort(runs[own])]
    same = runs[order][1:] == runs[order][:-1]
    again = order[np.append(False, same) | np.append(same, False)] if len(order) else order
    covered = np.zeros(len(hashes) + 1, "i8")
    for k in range(window):
        covered[again + k] = 1
    return counts, np.diff(np.cumsum(np.append(0, covered))[first])


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def judge_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK,
    odd_share: float = ODD_SHARE, bands: tuple = BANDS,
) -> DataFrame:
    """Measures of each text and whether it reads like prose.

    Words are runs of anything but ASCII white space.  Returns one row per
    input row: the id column; ``n_words``; ``word_chars``, the characters in
    words; ``n_symbols``; ``n_dup_lines``; ``n_repeat_words``, words in runs of
    three that the text repeats; ``ratio``, the compression ratio of the whole
    text; ``n_chunks`` and ``n_odd_chunks``, those outside the band for their
    length; ``base_failed``, true below 50 words or if over half of them are
    repeated; and ``kept``.

    A text is kept if it passes the base rule, its ratio lies in the band for
    its length and at most ``odd_share`` of its chunks lie outside theirs.  A
    null text counts as empty; an empty one has no ratio and is not kept.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in text_slices(batches):
            texts = batch.column("text")
            data, bounds = padded_bytes(texts)
            starts = bounds[:-1]
            # Each character begins with a byte that continues no other.
            chars = np.add.reduceat(~_SPACE[data] & (data & 0xC0 != 0x80), starts, dtype="i8")
            symbols = np.add.reduceat(_IS_SYMBOL[data], starts, dtype="i8")
            words, repeats = repeated_words(texts)
            lines, ratios, chunks, odd, kept = [], [], [], [], []
            for text in texts.to_pylist():
                raw = (text or "").encode()
                parts = [raw[i : i + chunk] for i in range(0, len(raw), chunk)]
                packed = len(press.compress(raw))
                outside = sum(not in_band(len(p), len(press.compress(p)), bands) for p in parts) if len(parts) > 1 else 0
                lines.append(repeated_lines(text or ""))
                ratios.append(len(raw) / packed if raw else None)
                chunks.append(len(parts))
                odd.append(outside)
                kept.append(bool(raw) and in_band(len(raw), packed, bands) and outside <= odd_share * len(parts))
            failed = (words < 50) | (100 * repeats > 50 * words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in (words, chars, symbols, lines, repeats)),
                 pa.array(ratios, pa.float64()), pa.array(chunks, pa.int64()), pa.array(odd, pa.int64()),
                 pa.array(failed), pa.array(~failed & np.array(kept, bool))],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "n_chunks",
                 "n_odd_chunks", "base_failed", "kept"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(
        measure,
        f"id {texts.schema['id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, ratio double, n_chunks long, n_odd_chunks long, base_failed boolean, "
        "kept boolean",
    )
    return found.withColumnRenamed("id", id_col)
