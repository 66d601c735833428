"""The two state machines of byte-level BPE: bytes to tokens, and bytes to characters."""

from collections.abc import Mapping
from itertools import pairwise

# About 120 MB of states and transitions.
MAX_TRANSITIONS = 250_000

# The pending ids (read but not yet emitted), and the bytes of the partial token after them.
_Hypothesis = tuple[tuple[int, ...], bytes]


class MergeTransducer:
    """Encodes a piece of text byte by byte, emitting the same tokens as rank-ordered BPE merging.

    A token sequence is a valid BPE output if and only if every adjacent pair is unchanged when
    re-encoded on its own. This defines a nondeterministic transducer over token boundaries. Each
    state is the set of active hypotheses, and a token is emitted once all of them start with it,
    so the lookahead depends on the vocabulary and not on the length of the piece
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

    States and transitions are built lazily and cached. At ``max_transitions`` the cache is
    cleared and rebuilt, which costs time but does not affect the output.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for one piece of text."""
        state = 0
        ids = []
        get_transition = self._transitions.get
        for byte in piece:
            state, emitted = get_transition(state << 8 | byte) or self._add_transition(
                state, byte
            )
            ids += emitted
        ids += self._states[state][-1][0]
        return ids

    def longest_lookahead(self) -> int:
        """Return the maximum number of bytes buffered by any state built so far."""
        return max(
            sum(len(self._tokens[token_id]) for token_id in state[-1][0])
            for state in self._states
        )

    def _add_transition(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        hypotheses = self._states[state]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._number(hypotheses)

        active, completed_ids = [], None
        for pending_ids, partial_token in hypotheses:
            partial_token += byte.to_bytes()
            if partial_token in self._beginnings:
                active.append((pending_ids, partial_token))
            if not completed_ids and partial_token in self._ranks:
                candidate_ids = (*pending_ids, self._ranks[partial_token])
                completed_ids = (
                    candidate_ids if self._is_stable(candidate_ids[-2:]) else None
                )
        active.append((completed_ids, b""))

        n_common = 0
        for ids in zip(*(pending_ids for pending_ids, _ in active)):
            if len(set(ids)) > 1:
                break
            n_common += 1
        next_state = self._number(
            tuple(
                (pending_ids[n_common:], partial_token)
                for pending_ids, partial_token in active
            )
        )
        transition = self._transitions[state << 8 | byte] = (
            next_state,
            completed_ids[:n_common],
        )
        return transition

    def _is_stable(self, ids: tuple[int, ...]) -> bool:
        """Return whether re-encoding the bytes of these tokens yields the same tokens."""
        if ids not in self._stable:
            tokens = [self._tokens[rank] for rank in ids]
            self._stable[ids] = self._merge(b"".join(tokens)) == tokens
        return self._stable[ids]

    def _merge(self, text: bytes) -> list[bytes]:
        parts = [byte.to_bytes() for byte in text]
        ranks = self._ranks
        while merges := [
            (ranks[left + right], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts

    def _number(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states))
        if state_id == len(self._states):
            self._states.append(hypotheses)
        return state_id

    def _forget(self) -> None:
        self._transitions.clear()
        self._stable: dict[tuple[int, ...], bool] = {}
        self._numbers: dict[tuple[_Hypothesis, ...], int] = {}
        # The last hypothesis of each state is the one that ends on a token boundary.
        self._states: list[tuple[_Hypothesis, ...]] = []
        self._number((((), b""),))


# Well-formed UTF-8 (RFC 3629): the valid range of each byte in a two- to four-byte character.
_VALID_UTF8_RANGES = (
    ((0xC2, 0xDF), (0x80, 0xBF)),
    ((0xE0, 0xE0), (0xA0, 0xBF), (0x80, 0xBF)),
    ((0xE1, 0xEC), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xED, 0xED), (0x80, 0x9F), (0x80, 0xBF)),
    ((0xEE, 0xEF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF0, 0xF0), (0x90, 0xBF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF1, 0xF3), (0x80, 0xBF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF4, 0xF4), (0x80, 0x8F), (0x80, 0xBF), (0x80, 0xBF)),
)
_CONTINUATION_RANGES = {
    lead: tuple(rest)
    for (low, high), *rest in _VALID_UTF8_RANGES
    for lead in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, buffering a partial character until it is complete.

    The state is the valid ranges for the next bytes. Any other byte ends the character as U+FFFD
    and starts a new one, so the state after a chunk depends only on the last three bytes.
    """

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters that ``chunk`` completes."""
        data = self._held + chunk
        expected, n_read = (), 0
        for byte in data[-3:]:
            if expected and expected[0][0] <= byte <= expected[0][1]:
                expected, n_read = expected[1:], n_read + 1
            else:
                expected = _CONTINUATION_RANGES.get(byte, ())
                n_read = 1
        n_complete = len(data) - (n_read if expected else 0)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Return U+FFFD if the stream ends mid-character, otherwise an empty string."""
        buffered, self._held = self._held, b""
        return "\ufffd" if buffered else ""
