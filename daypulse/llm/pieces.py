"""SentencePiece encoding of merge-type (BPE) models, and decoding.

Merging pairs by score rescans a word after every merge. The encoder here
gives the same pieces by search: an Aho-Corasick automaton lists every
vocabulary piece that starts at each position, and the longest one that is
compatible with its left neighbour is taken. Two neighbours are compatible
when merging their joined text by score gives back exactly those two. Where no
piece fits, the search steps back, and a field of failed positions keeps it
from trying a dead end twice, so the work stays linear in the text.

Texts are cut where no vocabulary piece can span, mostly at word starts, and
the ids of each distinct stretch are remembered.

Results: a null or empty text gives only the begin and end ids and decodes to
an empty text; repeated rows give repeated results.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
LETTER = r"[^\W\d_]"
ENCODED_SCHEMA = "doc_id bigint, ids binary, decoded string"
# Remembered stretches per task; the memory is dropped and refilled beyond it.
REMEMBERED = 200_000


class Memory(dict):
    """Results by argument, computed when missing and bounded in number."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class PieceEncoder:
    """Encodes text as the merge-type model in ``model`` (its file's bytes) does."""

    def __init__(self, model: bytes):
        self.processor = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = [i for i in range(len(sp)) if sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i)]
        normal = sorted(set(range(len(sp))) - set(special))
        self.ids = {sp.id_to_piece(i): i for i in normal}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (sp.bos_id(), sp.eos_id()))
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.packed = {piece: np.array([i], "<u4").tobytes() for piece, i in self.ids.items()}
        self.joints = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.compatible = Memory(lambda pair: self.merge(pair[0] + pair[1]) == list(pair))
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            # Pieces that merging never produces can't occur in a result.
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece) - 1))
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self.automaton),
                                    piece[0] if len(piece) > 1 else None) for piece in self.ids}
        self.runs = Memory(self._run_ids)
        self.words = Memory(self._word_ids)
        self.cut = self.cut_pattern()

    def cut_pattern(self) -> re.Pattern:
        """Finds stretches of text between which no piece can lie.

        Spaces stay with the word behind them. A word of letters ends before a
        sign that no piece joins to a letter; what is left runs to the next space.
        """
        if any(b == SPACE != a for a, b in self.joints):
            return re.compile(r"(?s).+")
        joined = {b for a, b in self.joints if re.fullmatch(LETTER, a) and not re.fullmatch(LETTER, b)}
        ends = f"(?![{''.join(map(re.escape, sorted(joined)))}])" if joined else ""
        return re.compile(f"{SPACE}*+{LETTER}++{ends}|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.scores.get(parts[i] + parts[i + 1], -np.inf), -i) for i in range(len(parts) - 1))
            if best == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def search(self, text: str) -> list[str]:
        """The pieces of ``text``, whose characters are all in the vocabulary."""
        longest = list(text)
        for end, (piece, back) in self.automaton.iter(text):
            longest[end - back] = piece  # a longer match from the same start comes later
        compatible, shorter = self.compatible, self.shorter
        alive = bytearray(b"\1") * (len(text) + 1)
        pieces: list[str] = []
        at, left, piece = 0, "", longest[0]
        while True:
            end = at + len(piece)
            if alive[end] and (not left or compatible[left, piece]):
                pieces.append(piece)
                if end == len(text):
                    return pieces
                at, left, piece = end, piece, longest[end]
                continue
            piece = shorter[piece]
            while piece is None:
                # Nothing fits here: retry the piece before with a shorter one.
                alive[at] = 0
                last = pieces.pop()
                at -= len(last)
                left, piece = pieces[-1] if pieces else "", shorter[last]

    def _run_ids(self, run: str) -> bytes:
        """Ids of a stretch in which every two neighbours occur inside some piece."""
        if len(run) == 1 and run not in self.ids:
            return np.array([self.byte_ids[b] for b in run.encode()], "<u4").tobytes()
        return b"".join([self.packed[piece] for piece in self.search(run)])

    def _word_ids(self, word: str) -> bytes:
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joints]
        if not cuts:
            return self.runs[word]
        return b"".join([self.runs[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])

    def encode(self, texts: list[str]) -> list[bytes]:
        """All ids of each text with begin and end ids, as little-endian unsigned 32-bit integers.

        Each distinct stretch of the texts is looked up once; Arrow then lays
        their ids out in text order.
        """
        found = [self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        ends = np.cumsum([0, *map(len, found)])
        words = pa.array(itertools.chain.from_iterable(found), pa.string(), size=int(ends[-1])).dictionary_encode()
        known = pa.array(map(self.words.__getitem__, words.dictionary.to_pylist()), pa.binary())
        laid = known.take(words.indices)
        if not len(laid):
            return [self.begin + self.end for _ in texts]
        at = np.frombuffer(laid.buffers()[1], np.int32)[ends]
        data = memoryview(laid.buffers()[2])
        return [self.begin + data[a:b] + self.end for a, b in zip(at, at[1:])]

    def forget(self) -> None:
        """Drops what was remembered and hands freed memory back to the system."""
        for memory in (self.compatible, self.runs, self.words):
            memory.clear()
        pa.default_memory_pool().release_unused()

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: ``ids`` (packed little-endian unsigned 32-bit) and their ``decoded`` text.

    ``model`` is the content of a SentencePiece model file; it travels with
    the tasks, so that executors need no copy of the file.
    """
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        try:
            for batch in batches:
                # A few hundred texts at a time keep the results of long ones small.
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    ids = pieces.encode(part.column("text").to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())],
                        ["doc_id", "ids", "decoded"])
        finally:
            # A worker process outlives its task and would hold the memory while other jobs run.
            pieces.forget()

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return rows.mapInArrow(encode_batches, ENCODED_SCHEMA)
