"""A SentencePiece model as a weighted finite-state transducer from characters to piece ids.

Weights are in the tropical semiring: they are summed along a path, the minimum total is selected, and an infinite
weight blocks a path.

- The **lexicon** is a trie that consumes a piece, then emits its id on an arc back to the start state.
- The **normaliser** rewrites a space as the space mark. Composing it with the lexicon adds a parallel arc on the space
  for every arc on the mark.
- **Byte fallback** is a self-loop on the start state that consumes an out-of-vocabulary character and emits its UTF-8
  bytes.
- A BPE model adds a **filter** that tracks the previous piece and blocks the next one unless BPE merging would
  reproduce the pair. A sequence is a valid BPE tokenisation if and only if all its adjacent pairs are (Berglund and van
  der Merwe, "Formalizing BPE Tokenization", 2023), so the shortest path has the ids that the model was trained with.
"""

from math import inf

from spendtrail.llm.piece_model import BYTE, NORMAL, SPACE_MARK, PieceModel

# The input label of an arc that consumes no input.
_EPSILON = ""
# SentencePiece's penalty for an unknown character, relative to the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_MAX_FILTER_ARCS = 1_000_000


class PieceTransducer:
    """A compiled SentencePiece model. The filter has an arc for each pair of pieces, so it is expanded lazily."""

    def __init__(self, model: PieceModel):
        self._is_bpe = model.is_bpe
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._byte_ids = {
            int(piece.text[1:-1], 16): n
            for n, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._fallback_weight = _FALLBACK_PENALTY - min(
            self._scores.values(), default=0.0
        )
        self._filter: dict[str, dict[str, float]] = {}
        self._filter_arcs = 0
        self._start: dict = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == NORMAL:
                state = self._start
                for character in piece.text:
                    next_state = state.setdefault(character, {})
                    if character == SPACE_MARK:
                        state[" "] = next_state
                    state = next_state
                state[_EPSILON] = (piece.text, (piece_id,), -piece.score)

    def shortest_path(self, text: str) -> list[int]:
        """Compose `text` with the transducer and return the piece ids on the shortest path, in linear time.

        The composition is acyclic, so its states are relaxed from left to right. One state per position is enough:
        a unigram model has no context, and the BPE filter allows only one path to reach each position.
        """
        position = len(text)
        distance = [0.0] + [inf] * position
        backpointers = [(0, "", ())] * (position + 1)
        for start in range(position):
            path_weight = distance[start]
            prev_piece = backpointers[start][1]
            filter_arcs = self._filter.get(prev_piece) or self._filter.setdefault(
                prev_piece, {}
            )
            state = self._start.get(text[start])
            end = start + 1
            if state is None or _EPSILON not in state:
                state = {**(state or {}), _EPSILON: self._fallback(text[start])}
            while state:
                if _EPSILON in state:
                    piece, ids, weight = state[_EPSILON]
                    filter_weight = filter_arcs.get(piece)
                    if filter_weight is None:
                        filter_weight = filter_arcs[piece] = self._filter_weight(
                            prev_piece, piece
                        )
                    if path_weight + weight + filter_weight < distance[end]:
                        distance[end], backpointers[end] = (
                            path_weight + weight + filter_weight,
                            (start, piece, ids),
                        )
                state = end < position and state.get(text[end])
                end += 1

        output = []
        while position:
            position, _, ids = backpointers[position]
            output += ids[::-1]
        return output[::-1]

    def _fallback(self, character: str) -> tuple[str, tuple[int, ...], float]:
        character = character.replace(" ", SPACE_MARK)
        return (
            character,
            tuple(self._byte_ids[byte] for byte in character.encode()),
            self._fallback_weight,
        )

    def _filter_weight(self, left: str, right: str) -> float:
        if self._filter_arcs >= _MAX_FILTER_ARCS:
            self._filter, self._filter_arcs = {}, 0
        self._filter_arcs += 1
        if not self._is_bpe:
            return 0.0
        symbols = list(left + right)
        while True:
            priorities = [
                self._scores.get(first + second, -inf)
                for first, second in zip(symbols, symbols[1:])
            ]
            if (best := max(priorities, default=-inf)) == -inf:
                return 0.0 if symbols[-1] == right else inf
            merge_idx = priorities.index(best)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
