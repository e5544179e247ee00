"""Byte-pair encoding as a streaming transducer, and incremental decoding.

A merge can only change what lies to its left through a chain of later merges.
The longest such chain in the merge list bounds how far text that has not
arrived yet can reach back, so every token that ends before that bound is
final and is emitted at once. Memory therefore stays constant however long a
text, or a single run of letters, is. Decoding feeds the tokens' bytes to an
incremental UTF-8 decoder, which holds back the bytes of an unfinished
character.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.common import map_slices, read_table

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters after a piece that can still change it (a contraction has three).
PIECE_GUARD = 3
NO_MERGE = 1 << 60
TOKENIZER_FILE = "byte_bpe_50k.json"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes of unseen text that can matter: no token ending further back than
    this from the end of the known text changes when more text arrives.

    A difference moves left only when a merge takes up, as the start of its
    right part, the left part of an earlier merge of the list; each such step
    covers the left part of the later merge. The result is the longest chain.
    """
    reach: dict[bytes, int] = {}
    longest = 1
    for left, right in merges:
        before = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        length = len(left) + before
        if length > reach.get(left, 0):
            reach[left] = length
        longest = max(longest, length)
    return longest


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a tokenizer file."""

    def __init__(self, source: bytes):
        spec = json.loads(source)
        to_byte = byte_characters()
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes: dict[int, bytes] = {
            i: bytes(to_byte[c] for c in token) for token, i in self.ids.items() if token not in self.special
        } | {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for character, byte in to_byte.items():
            self.byte_ids[byte] = self.ids[character]
        self.size = max(self.token_bytes) + 1
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.ranks = {self.ids[a] * self.size + self.ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [self.ids[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead(
            [(self.token_bytes[self.ids[a]], self.token_bytes[self.ids[b]]) for a, b in pairs])


@lru_cache(maxsize=2)
def vocabulary(source: bytes) -> Vocabulary:
    return Vocabulary(source)


class Pieces(dict):
    """Encoded pieces seen so far, each as little-endian 32-bit ids; emptied
    when it has grown to ``most`` entries."""

    def __init__(self, vocab: Vocabulary, most: int = 250_000):
        super().__init__()
        self.vocab, self.most = vocab, most

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = b"".join(pack(ids) for ids, _ in self.run(raw, True))
        if len(raw) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, raw: bytes) -> list[int]:
        """The tokens of ``raw``: the merge listed first goes first, the
        leftmost of equal ones before the others."""
        vocab = self.vocab
        ranks, size = vocab.ranks, vocab.size
        parts = [vocab.byte_ids[b] for b in raw]
        order = [ranks.get(a * size + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while order:
            rank = min(order)
            if rank == NO_MERGE:
                break
            i = order.index(rank)
            parts[i : i + 2] = [vocab.merged[rank]]
            del order[i]
            if i:
                order[i - 1] = ranks.get(parts[i - 1] * size + parts[i], NO_MERGE)
            if i < len(order):
                order[i] = ranks.get(parts[i] * size + parts[i + 1], NO_MERGE)
        return parts

    def run(self, raw: bytes, ended: bool) -> Iterator[tuple[list[int], int]]:
        """Stable tokens of one piece with the bytes they cover, read through
        a window a little longer than the lookahead. Unless the piece has
        ``ended``, its last ``lookahead`` bytes stay open."""
        look, at = self.vocab.lookahead, 0
        window = 2 * look + 64
        while at < len(raw):
            last = at + window >= len(raw)
            if last and not ended and len(raw) - at <= look:
                return
            part = raw[at : at + window]
            ids = self.merge(part)
            if last and ended:
                yield ids, len(part)
                return
            covered, n = 0, 0
            for token in ids:
                length = len(self.vocab.token_bytes[token])
                if covered + length > len(part) - look:
                    break
                covered, n = covered + length, n + 1
            if not n:
                return
            yield ids[:n], covered
            at += covered


def pack(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class StreamEncoder:
    """Encodes text fed in parts; ``feed`` returns the ids that are final."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.special = pieces.vocab.special
        self.split = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        # White space before a special token that has only begun to arrive is open too.
        self.guard = max([PIECE_GUARD, *(len(s) + 1 for s in self.special)])
        self.open = ""

    def feed(self, text: str) -> bytes:
        text, out = self.open + text, []
        at = 0
        for found in self.split.finditer(text) if self.split else ():
            out.append(self.whole(text[at : found.start()]))
            out.append(pack([self.special[found[0]]]))
            at = found.end()
        found = PIECE.findall(text[at:] if at else text)
        held, kept = 0, len(found)
        while kept and held < self.guard:
            kept -= 1
            held += len(found[kept])
        out.extend(map(self.pieces.__getitem__, found[:kept]))
        self.open = "".join(found[kept:])
        if kept < len(found) and len(found[kept]) > 4 * self.pieces.vocab.lookahead + 256:
            out.append(self.inside(found[kept]))
        return b"".join(out)

    def inside(self, piece: str) -> bytes:
        """Ids of the stable start of a long piece that may still go on. The
        rest begins at a character that starts the same kind of piece again."""
        settled = len(piece) - self.guard
        raw, out, at = piece[:settled].encode(), [], 0
        best = (0, 0)
        for ids, covered in self.pieces.run(raw, False):
            out.append(pack(ids))
            at += covered
            if raw[at : at + 1] != b"'" and (raw[at] & 0xC0) != 0x80:
                best = (len(out), at)
        self.open = self.open[len(raw[: best[1]].decode()) :]
        return b"".join(out[: best[0]])

    def whole(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def finish(self) -> bytes:
        rest, self.open = self.open, ""
        return self.whole(rest)


class StreamDecoder:
    """Turns ids fed in parts into text; an unfinished character waits for
    its remaining bytes, and bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, vocab: Vocabulary):
        self.table = vocab.token_bytes
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        return self.state.decode(b"".join(map(self.table.__getitem__, numbers)))

    def finish(self) -> str:
        return self.state.decode(b"", True)


@lru_cache(maxsize=2)
def pieces_of(source: bytes) -> Pieces:
    """The piece table of a tokenizer file, kept by a worker between tasks."""
    return Pieces(vocabulary(source))


PART = 1 << 16


def encode_text(text: str, pieces: Pieces, part: int = PART) -> bytes:
    encoder = StreamEncoder(pieces)
    out = [encoder.feed(text[i : i + part]) for i in range(0, len(text), part)]
    return b"".join([*out, encoder.finish()])


def decode_ids(ids: bytes, vocab: Vocabulary, part: int = 4 * PART) -> str:
    decoder = StreamDecoder(vocab)
    return "".join([*(decoder.feed(ids[i : i + part]) for i in range(0, len(ids), part)), decoder.finish()])


def tokenizer_source(path: str | None = None) -> bytes:
    """The tokenizer file's content; by default the byte-level vocabulary in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, key: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Token ids of every text, and the text decoded from them.

    Returns one row per document: the key, ``token_ids`` (binary, each id as
    32 bits, little-endian) and ``decoded``. A null or empty text has no
    tokens and decodes to the empty text; repeated rows stay repeated; other
    columns of ``docs`` are not read.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))

    def work(batch: pa.RecordBatch):
        pieces = pieces_of(source.value)
        ids = [encode_text(t or "", pieces) for t in batch.column(1).to_pylist()]
        yield {key: batch.column(0), "token_ids": ids, "decoded": [decode_ids(i, pieces.vocab) for i in ids]}

    kind = docs.schema[key].dataType.simpleString()
    return map_slices(docs.select(key, text), work, f"`{key}` {kind}, token_ids binary, decoded string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the text
    decoded from them."""
    out = encode_and_decode(read_table(spark, folder, "documents"))
    return out.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
