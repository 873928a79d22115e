"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

Three transducers are composed on the fly with each input:

    normaliser   applies the model's rewrite rules, longest match first, and normalises whitespace
    lexicon      a trie that consumes a piece's characters, emits its id and returns to the root;
                 an out-of-vocabulary character takes a fallback arc that emits its bytes
    context      weights the next piece given the previous one

Weights are summed along a path, and the minimum-weight path is selected. In a unigram model, a
piece's weight is its negative log-probability. BPE scores are merge ranks and can't be meaningfully
summed, so every piece has weight one and the context rejects pairs that BPE merging would segment
differently. Exactly one valid path remains (Berglund et al., 2024), and its ids match those of the
SentencePiece library.
"""

import math
from collections.abc import Iterable
from functools import cached_property, lru_cache
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallyhouse.llm.batches import (
    get_string_buffer,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    to_string_array,
)
from tallyhouse.llm.words import WordCache

Output = TypeVar("Output")
PieceType = ModelProto.SentencePiece

SPACE_MARK = "\u2581"
# Added to the rarest piece's weight to get the weight of an unknown character in a unigram model.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 1 << 18


class Trie(Generic[Output]):
    """A deterministic transducer with transitions `arcs[state][char]` and final-state `outputs`."""

    def __init__(self, entries: Iterable[tuple[str, Output]]):
        self.arcs: list[dict[str, int]] = [{}]
        self.outputs: list[Output | None] = [None]
        for key, output in entries:
            state = 0
            for char in key:
                state = self.arcs[state].setdefault(char, len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append({})
                    self.outputs.append(None)
            self.outputs[state] = output


class PieceTransducer:
    """Batch encoder and decoder. Only the serialised model is sent to tasks, which compile it."""

    def __init__(self, model: bytes):
        self._model = model
        proto = ModelProto.FromString(model)
        trainer = proto.trainer_spec
        spec = proto.normalizer_spec
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or any(
                piece.type in (PieceType.USER_DEFINED, PieceType.UNUSED)
                for piece in proto.pieces
            )
            or trainer.treat_whitespace_as_suffix
            or not spec.escape_whitespaces
        ):
            raise ValueError(
                "needs a unigram or BPE model with leading spaces and no added pieces"
            )
        self._merging = trainer.model_type == TrainerSpec.BPE
        self._adds_space = spec.add_dummy_prefix
        self._trims = spec.remove_extra_whitespaces

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as the token ids on its shortest path.

        Two characters that are never adjacent within a piece always have a token boundary between
        them. Texts are split at these boundaries, and each distinct segment is encoded once.
        """
        normalised = self.normalise(texts)
        offsets = sizes_to_offsets(np.asarray(pc.binary_length(normalised)))
        buffer = get_string_buffer(normalised)
        byte_values = np.frombuffer(buffer, np.uint8)
        is_boundary = np.ones(len(byte_values) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_string_array(boundaries, buffer).dictionary_encode()
        id_offsets, ids = flatten_list_array(
            self._paths(segments.dictionary).take(segments.indices)
        )
        return to_list_array(id_offsets[np.searchsorted(boundaries, offsets)], ids)

    def decode(self, token_ids: pa.Array) -> list[str]:
        """Decode token ids to text, replacing invalid UTF-8 bytes with U+FFFD."""
        surfaces = self._surfaces
        offsets = flatten_list_array(token_ids)[0]
        ids = np.asarray(pc.list_flatten(token_ids).fill_null(-1))
        ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, self._unknown_id)
        joined = pc.binary_join(to_list_array(offsets, surfaces.take(ids)), b"")
        dummy_prefix = SPACE_MARK.encode() if self._adds_space else b""
        return [
            text.removeprefix(dummy_prefix)
            .replace(SPACE_MARK.encode(), b" ")
            .decode(errors="replace")
            for text in joined.to_pylist()
        ]

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation, representing `SPACE_MARK` as a plain space."""
        if self._rules:
            texts = pa.array(map(self._rewrite, texts.to_pylist()), pa.string())
        if self._trims:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " {2,}", " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._trims:
            texts = pc.utf8_rtrim(texts, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts.cast(pa.string())

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids on the minimum-weight path through normalised text (Viterbi).

        The text is composed with the lexicon and context, and arcs are relaxed from left to right.
        One state per position is enough: a unigram model has no context, and in a BPE model only
        one piece can end a path to that position.
        """
        arcs = self._lexicon.arcs
        outputs = self._lexicon.outputs
        context_weight = self._context
        length = len(text)
        weights = [0.0] + [math.inf] * length
        best_arcs = [("", (), 0.0)] * (length + 1)
        for start in range(length):
            prefix_weight = weights[start]
            prev_piece = best_arcs[start][0]
            state = 0
            for stop in range(start + 1, length + 1):
                state = arcs[state].get(text[stop - 1])
                arc = state and outputs[state]
                if not arc and stop == start + 1:
                    arc = self._fallback(text[start])
                if arc and prefix_weight + arc[2] < weights[stop]:
                    weight = prefix_weight + arc[2] + context_weight(prev_piece, arc[0])
                    if weight < weights[stop]:
                        weights[stop], best_arcs[stop] = weight, arc
                if state is None:
                    break
        reversed_ids = []
        while length:
            piece, ids, _ = best_arcs[length]
            if not reversed_ids or not ids[0] == reversed_ids[-1] == self._unknown_id:
                reversed_ids.extend(reversed(ids))
            length -= len(piece)
        return reversed_ids[::-1]

    @cached_property
    def _proto(self) -> ModelProto:
        return ModelProto.FromString(self._model)

    @cached_property
    def _pieces(self) -> dict[str, tuple[int, float]]:
        return {
            piece.piece.replace(SPACE_MARK, " "): (token_id, piece.score)
            for token_id, piece in enumerate(self._proto.pieces)
            if piece.type == PieceType.NORMAL
        }

    @cached_property
    def _lexicon(self) -> Trie[tuple[str, tuple[int, ...], float]]:
        return Trie(
            (piece, (piece, (token_id,), 1.0 if self._merging else -score))
            for piece, (token_id, score) in self._pieces.items()
        )

    @cached_property
    def _rules(self) -> Trie[str] | None:
        if not self._proto.normalizer_spec.precompiled_charsmap:
            return None
        return Trie(SentencePieceNormalizer(model_proto=self._model).decompile())

    @cached_property
    def _context(self):
        return (
            lru_cache(MAX_CACHED_PAIRS)(self._pair_weight)
            if self._merging
            else lambda *_: 0.0
        )

    @cached_property
    def _paths(self) -> WordCache:
        def encode_segments(segments: pa.Array) -> pa.Array:
            return pa.array(
                map(self.shortest_path, segments.to_pylist()), pa.list_(pa.int32())
            )

        return WordCache(encode_segments, most_bytes=32 << 20)

    @cached_property
    def _byte_ids(self) -> dict[int, int]:
        pieces = enumerate(self._proto.pieces)
        return {
            int(piece.piece[1:-1], 16): token_id
            for token_id, piece in pieces
            if piece.type == PieceType.BYTE
        }

    @cached_property
    def _unknown_id(self) -> int:
        return next(
            token_id
            for token_id, piece in enumerate(self._proto.pieces)
            if piece.type == PieceType.UNKNOWN
        )

    @cached_property
    def _fallback_weight(self) -> float:
        min_score = min(score for _, score in self._pieces.values())
        return 1.0 if self._merging else UNKNOWN_PENALTY - min_score

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [b""] * len(self._proto.pieces)
        surfaces[self._unknown_id] = self._proto.trainer_spec.unk_surface.encode()
        for piece, (token_id, _) in self._pieces.items():
            surfaces[token_id] = piece.replace(" ", SPACE_MARK).encode()
        for byte, token_id in self._byte_ids.items():
            surfaces[token_id] = bytes([byte])
        return pa.array(surfaces)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: character boundaries that no piece spans."""
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, self._pieces):
            table[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False
        if not self._byte_ids:
            # Consecutive unknown characters collapse into one id, so don't split between them.
            maybe_unknown = [
                byte
                for byte in range(256)
                if byte > 127 or chr(byte) not in self._pieces
            ]
            table[np.ix_(maybe_unknown, maybe_unknown)] = False
        return table.ravel()

    def _fallback(self, char: str) -> tuple[str, tuple[int, ...], float]:
        ids = (
            [self._byte_ids[byte] for byte in char.encode()] if self._byte_ids else None
        )
        return char, tuple(ids or [self._unknown_id]), self._fallback_weight

    def _pair_weight(self, left: str, right: str) -> float:
        """Return 0 if BPE merges in rank order reproduce exactly these two pieces, else infinity."""
        symbols, pieces = [*left, *right], self._pieces
        while merge_candidates := [
            (-pieces[pair][1], pos)
            for pos, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in pieces
        ]:
            pos = min(merge_candidates)[1]
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return 0.0 if symbols == ([left, right] if left else [right]) else math.inf

    def _rewrite(self, text: str) -> str:
        arcs = self._rules.arcs
        outputs = self._rules.outputs
        parts, start = [], 0
        while start < len(text):
            output = text[start]
            stop = start + 1
            state = 0
            pos = start
            while pos < len(text) and (state := arcs[state].get(text[pos])):
                pos += 1
                if outputs[state] is not None:
                    output, stop = outputs[state], pos
            parts.append(output)
            start = stop
        return "".join(parts)
