"""Packing documents into training windows of several context sizes.

Documents are routed by their token count to the smallest context size that
holds them (256, 512, 1024 or 2048 tokens).  Each size is packed on its own:
a window starts with a document of its size, and the gap behind it is filled
with documents of shorter sizes, so long documents are rarely cut.  The last
filler is cut where the window ends and its rest goes on as a shorter
document.  All windows but the last of a task are therefore exactly full.
Full windows are dealt into step groups that hold the same number of tokens
each, of one context size where enough windows exist.

Work is local to a partition: tokens are made, packed and summed up in one
pass, in blocks of bounded size, and never shuffled.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from streamviews.llm.corpus import read_corpus, tokenizer_file

WINDOWS = (2048, 1024, 512, 256)
STEP_TOKENS = 65_536  # tokens of a step group
BLOCK_TOKENS = 2_000_000  # tokens a task holds before it packs them
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, window_length long, step_group long"
)
# The split pattern of byte-level BPE vocabularies of this family.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_LONG_SPACE = re.compile(r"\s{1000}")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves
    and the other bytes as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of a byte-level BPE vocabulary file, special strings included.

    Latin-1 texts take a faster library with the same vocabulary and split
    pattern; other texts, whose character classes the two libraries may know
    from different Unicode versions, texts with a special token's string, and
    texts with long runs of white space, over which the faster library fails,
    take the tokenizer itself.
    """

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        of = _byte_of_character()
        ranks = {
            bytes(of[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in self.special
        }
        self.fast = tiktoken.Encoding("from_file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        try:
            text.encode("latin-1")
            latin = not any(s in text for s in self.special) and not _LONG_SPACE.search(text)
        except UnicodeEncodeError:
            latin = False
        if latin:
            return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


Segment = tuple[int, int, int]  # (index of a document, start, length)


class Packer:
    """Packs segments into windows; what does not fill a window stays."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS):
        self.windows = windows
        self.waiting: dict[int, list[Segment]] = {w: [] for w in windows}

    def add(self, segment: Segment) -> None:
        doc, start, length = segment
        if length:
            size = min(w for w in self.windows if w >= length)
            self.waiting[size].append(segment)

    def _filler(self, size: int, gap: int) -> Segment | None:
        """A waiting segment for a gap: of the largest shorter size that fits
        whole, else the shortest there is."""
        shorter = [w for w in self.windows if w < size and self.waiting[w]]
        for w in shorter:
            if self.waiting[w][-1][2] <= gap:
                return self.waiting[w].pop()
        for w in [*reversed(shorter), *[w for w in reversed(self.windows) if w >= size]]:
            if self.waiting[w]:
                return self.waiting[w].pop()
        return None

    def add_document(self, doc: int, length: int) -> Iterator[tuple[int, list[Segment]]]:
        """Queue a document; one longer than the largest window gives whole
        windows at once and queues its rest."""
        largest = self.windows[0]
        whole = length // largest
        for i in range(whole):
            yield largest, [(doc, i * largest, largest)]
        self.add((doc, whole * largest, length - whole * largest))

    def pack(self) -> Iterator[tuple[int, list[Segment]]]:
        """Full windows as (size, segments).  Segments of a last, unfilled
        window go back to those waiting."""
        for size in self.windows:
            while self.waiting[size]:
                window, gap = [], size
                while gap:
                    segment = self.waiting[size].pop() if not window else self._filler(size, gap)
                    if segment is None:
                        for s in window:
                            self.add(s)
                        return
                    doc, start, length = segment
                    taken = min(length, gap)
                    window.append((doc, start, taken))
                    self.add((doc, start + taken, length - taken))
                    gap -= taken
                yield size, window

    def rest(self) -> list[Segment]:
        """Whatever still waits; less than one largest window after ``pack``."""
        left = [s for w in self.windows for s in self.waiting[w]]
        self.waiting = {w: [] for w in self.windows}
        return left


class StepGroups:
    """Numbers groups of windows that hold ``step_tokens`` tokens each."""

    def __init__(self, step_tokens: int):
        self.step_tokens, self.next = step_tokens, 0
        self.open: dict[int, tuple[int, int]] = {}

    def of(self, size: int) -> int:
        group, tokens = self.open.get(size) or (self.next, 0)
        if not tokens:
            self.next += 1
        self.open[size] = (group, tokens + size) if tokens + size < self.step_tokens else None
        return group


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 1, id: str = "doc_id", text: str = "text",
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece of a document: where it starts in its document and
    in its sequence, its length, the CRC-32 of its ids, and the sequence's
    ``window_length`` and ``step_group``.

    Every row of ``docs`` is packed, repeated rows too; a NULL or empty text
    is the end token alone.  A partition's rows are packed in the order of
    their ids and texts, so a repeated task gives the same sequences.  Only
    the last sequence of a partition can need padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        base = TaskContext.get().partitionId() << 36
        packer, groups, count = Packer(), StepGroups(step_tokens), 0
        ids: dict[int, tuple[object, np.ndarray]] = {}
        held, number = 0, 0
        done: list[tuple[int, list[Segment]]] = []

        def rows(windows: Iterable[tuple[int, list[Segment]]]) -> pa.RecordBatch:
            nonlocal count
            out = defaultdict(list)
            for size, window in windows:
                group, offset = groups.of(size), 0
                for doc, start, length in window:
                    key, tokens = ids[doc]
                    out["doc_id"].append(key)
                    out["start"].append(start)
                    out["length"].append(length)
                    out["ids_crc32"].append(zlib.crc32(tokens[start : start + length]))
                    out["doc_tokens"].append(len(tokens))
                    out["sequence_id"].append(base + count)
                    out["offset"].append(offset)
                    out["window_length"].append(size)
                    out["step_group"].append(base + group)
                    offset += length
                count += 1
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(out[n], pa.int64()) for n in names], names=names)

        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = np.append(encode(body or ""), np.uint32(end_id))
                ids[number] = (key, tokens)
                done += packer.add_document(number, len(tokens))
                held, number = held + len(tokens), number + 1
                if held >= BLOCK_TOKENS:
                    yield rows([*done, *packer.pack()])
                    waiting = packer.rest()
                    ids = {s[0]: ids[s[0]] for s in waiting}
                    for s in waiting:
                        packer.add(s)
                    done, held = [], 0
        done += packer.pack()
        if rest := packer.rest():
            done.append((WINDOWS[0], rest))
        yield rows(done)

    return (
        docs.select(F.col(id).cast("long"), text)
        .sortWithinPartitions(id, text)
        .mapInArrow(pack, PIECE_SCHEMA)
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences of at most 2048, one row per piece."""
    return pack_documents(read_corpus(spark, root), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
