"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

A state is the text read since the last finalized token boundary, one that no further input can
change. A transition consumes one character and outputs the number of tokens it finalizes.

The tokens between any two boundaries of a BPE encoding equal the encoding of that substring alone.
For any continuation, the encoding therefore starts with the encoding of a prefix that ends where an
incomplete piece could begin. The boundaries shared by all such prefixes are final.

The full automaton would have many millions of states, but a corpus visits few of them. As in a lazy
DFA for regular expressions, each transition is compiled on first use.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import sentencepiece

_SPACE = "▁"

# Symbols 0 to 4 represent characters that never merge; the symbol value is their token count.
END = 0
_N_LONE_SYMBOLS = 5

START = 0

_INITIAL_CAPACITY = 1 << 16
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = 0x61C8864680B583EB

# Test string used to check that a model prepends one space and applies no other normalization.
_PROBE = " ﬁ  A①\n "


class TokenTransducer:
    """A lazily compiled transducer that stores its transitions in an open-addressing hash table."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._ordinary_pieces()
        self._lengths = {piece_id: len(piece) for piece_id, piece in pieces.items()}
        self._growing = {
            piece[:end] for piece in pieces.values() for end in range(len(piece))
        }
        self._longest = max(self._lengths.values())
        self._merging = sorted(
            {c for piece in pieces.values() if len(piece) > 1 for c in piece}
        )
        if "\n" in self._merging:
            raise ValueError(
                "Models with pieces that span a line feed are not supported."
            )

        n_bytes = 1 + np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], np.arange(sys.maxunicode + 1)
        )
        self._symbols = n_bytes.astype(np.uint16)
        self._symbols[[ord(piece) for piece in pieces.values() if len(piece) == 1]] = 1
        self._n_symbols = _N_LONE_SYMBOLS + len(self._merging)
        self._symbols[list(map(ord, self._merging))] = range(
            _N_LONE_SYMBOLS, self._n_symbols
        )
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE)]
        self._boundaries = lru_cache(maxsize=100_000)(self._encode_boundaries)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions, invalidating previously returned state ids."""
        self._pending, self._states = [""], {"": START}
        self._keys = np.full(_INITIAL_CAPACITY, _EMPTY_SLOT)
        self._moves = np.zeros((_INITIAL_CAPACITY, 2), np.int32)
        self.n_transitions = 0

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its input symbol."""
        return self._symbols.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def run(
        self, states: np.ndarray, sequences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its start state; return the end states and token counts."""
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(sequences.T):
            keys = states.astype(np.int64) * self._n_symbols + symbols
            slots = self._find(keys)
            if (is_new := self._keys.take(slots) == _EMPTY_SLOT).any():
                self._compile(np.unique(keys[is_new]))
                slots = self._find(keys)
            states, n_finalized = self._moves.take(slots, axis=0).T
            token_counts += n_finalized
        return states, token_counts

    def _ordinary_pieces(self) -> dict[int, str]:
        model = self._model
        ids = range(self._model.get_piece_size())
        if sum(map(model.is_byte, ids)) < 256 or model.normalize(_PROBE) != (
            f" {_PROBE}".replace(" ", _SPACE)
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback and no normalization."
            )
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        return {
            i: model.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }

    def _encode_boundaries(self, text: str) -> int:
        """Encode ``text`` in isolation and return a bitmask of its start and each token's end."""
        mask = end_bit = 1
        # The newline prevents the model's leading space from merging with the text.
        for token_id in self._model.encode("\n" + text)[2:]:
            end_bit <<= self._lengths[token_id]
            mask |= end_bit
        return mask

    def _transition(self, key: int) -> tuple[int, int]:
        state, symbol = divmod(key, self._n_symbols)
        text = self._pending[state]
        if symbol < _N_LONE_SYMBOLS:
            return START, self._boundaries(text).bit_count() - 1 + symbol

        text += self._merging[symbol - _N_LONE_SYMBOLS]
        finalized_mask = self._boundaries(text)
        for start in range(max(0, len(text) - self._longest), len(text)):
            if text[start:] in self._growing:
                finalized_mask &= self._boundaries(text[:start])
        pending = text[finalized_mask.bit_length() - 1 :]
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending], finalized_mask.bit_count() - 1

    def _compile(self, keys: np.ndarray) -> None:
        transitions = np.array(
            [self._transition(key) for key in keys.tolist()], np.int32
        )
        self.n_transitions += len(keys)
        if 3 * self.n_transitions > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            n_slots = 1 << (3 * self.n_transitions).bit_length()
            keys, transitions = (
                np.r_[self._keys[occupied], keys],
                np.r_[self._moves[occupied], transitions],
            )
            self._keys, self._moves = np.full(n_slots, _EMPTY_SLOT), np.zeros(
                (n_slots, 2), np.int32
            )
        while len(keys):
            slots, inserted = np.unique(self._find(keys), return_index=True)
            self._keys[slots], self._moves[slots] = (
                keys[inserted],
                transitions[inserted],
            )
            keys, transitions = np.delete(keys, inserted), np.delete(
                transitions, inserted, axis=0
            )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slot_mask = len(self._keys) - 1
        slots = (keys * _HASH_MULTIPLIER >> 32) & slot_mask
        slot_keys = self._keys.take(slots)
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) & slot_mask
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != _EMPTY_SLOT)
            ]
        return slots
