"""Speculative byte-pair encoding: tokenize greedily and fall back to exact merging for words that fail verification.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, 2023). A greedy longest match can therefore be verified pairwise, for many words at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

_NO_MERGE = np.iinfo(np.int64).max


class _PairTable:
    """Vectorized lookup table from integer pairs to integers."""

    def __init__(self, entries: dict[tuple[int, int], int], missing: int) -> None:
        keys = np.array([*(left << 32 | right for left, right in entries), _NO_MERGE])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.array([*entries.values(), missing])[order]

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lookup_keys = left << 32 | right
        indices = np.searchsorted(self._keys, lookup_keys)
        return self._values[np.where(self._keys[indices] == lookup_keys, indices, -1)]


class SpeculativeBpe:
    """BPE encoder that indexes a vocabulary's merges for greedy proposal, verification and exact merging.

    Args:
        tokens: token bytes, indexed by token id. Must include all 256 single-byte tokens.
        merges: token id pairs to merge, in priority order. Each must produce a new token from earlier ones.
    """

    def __init__(
        self, tokens: Sequence[bytes], merges: Sequence[tuple[int, int]]
    ) -> None:
        token_to_id = {
            token: token_id for token_id, token in reversed(list(enumerate(tokens)))
        }
        self._byte_tokens = [token_to_id[bytes([byte])] for byte in range(256)]
        self._products = [
            token_to_id[tokens[left] + tokens[right]] for left, right in merges
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._rank_table = _PairTable(self._ranks, _NO_MERGE)
        ranks = np.arange(len(merges))
        pairs = np.array(merges, np.int64).reshape(-1, 2)
        self._made_at = np.full(len(tokens), -1)
        self._parts = np.zeros((len(tokens), 2), np.int64)
        self._made_at[self._products], self._parts[self._products] = ranks, pairs
        if (
            len(set(self._products)) < len(merges)
            or (self._made_at[pairs] >= ranks[:, None]).any()
        ):
            raise ValueError(
                "each merge must make a new token from tokens that earlier merges made"
            )
        # Only propose tokens that encode to themselves, because a single-token word has no pair to verify.
        proposable = set(self._byte_tokens)
        for pair, merged_id, is_reachable in zip(
            merges, self._products, self.compatible(*pairs.T, ranks)
        ):
            if is_reachable and proposable.issuperset(pair):
                proposable.add(merged_id)
        self._build_trie({token_id: tokens[token_id] for token_id in proposable})

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode each non-empty word into token ids, packed as little-endian unsigned 32-bit integers."""
        tokens, word_indices = self.propose(words)
        packed = tokens.astype("<u4").tobytes()
        bounds = 4 * np.searchsorted(word_indices, np.arange(len(words) + 1))
        encoded = [packed[start:stop] for start, stop in pairwise(bounds.tolist())]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        incompatible = pair_starts[
            ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
        ]
        for word_index in np.unique(word_indices[incompatible]).tolist():
            encoded[word_index] = np.array(
                self.merge(words[word_index]), "<u4"
            ).tobytes()
        return encoded

    def propose(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match and return the token ids with the index of each token's word."""
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.repeat(np.cumsum(sizes), sizes)
        match_ids, match_lengths = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._children.get(nodes, data[starts + depth])
            depth += 1
            is_token = self._node_tokens[nodes] >= 0
            match_ids[starts[is_token]], match_lengths[starts[is_token]] = (
                self._node_tokens[nodes[is_token]],
                depth,
            )
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
        is_token_start = np.zeros(len(data), bool)
        starts = np.cumsum(sizes) - sizes
        while len(starts):
            is_token_start[starts] = True
            next_starts = starts + match_lengths[starts]
            starts = next_starts[next_starts < word_ends[starts]]
        return (
            match_ids[is_token_start],
            np.repeat(np.arange(len(words)), sizes)[is_token_start],
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge (ranked before ``rank_limit``, if given) would cross.

        The merges that produced the two tokens are undone in reverse order. At each step, the tokens adjacent to the
        boundary must not have a merge that would apply before the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        indices = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE) if rank_limit is None else rank_limit
        while len(indices):
            is_compatible[indices] = self._rank_table.get(left, right) >= rank_limit
            is_active = is_compatible[indices] & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            indices = indices[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                left_is_later, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(left_is_later, self._parts[left, 1], left)
            right = np.where(left_is_later, right, self._parts[right, 0])
        return is_compatible

    def merge(self, word: bytes) -> list[int]:
        """Encode with standard BPE, merging the lowest-rank pair first. A heap keeps long words near linear time."""
        get_rank = self._ranks.get
        tokens = [None, *(self._byte_tokens[byte] for byte in word), None]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(tokens)))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if get_rank((tokens[pos], tokens[right])) == rank:
                tokens[pos], tokens[right] = self._products[rank], None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in (prev_pos[pos], pos):
                    if (
                        rank := get_rank((tokens[left], tokens[next_pos[left]]))
                    ) is not None:
                        heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]

    def _build_trie(self, tokens: dict[int, bytes]) -> None:
        """Build the token trie. Node 0 is both the root and the sentinel for a missing edge."""
        children, terminal_nodes = {}, []
        for token in tokens.values():
            node = 0
            for byte in token:
                node = children.setdefault((node, byte), len(children) + 1)
            terminal_nodes.append(node)
        self._children = _PairTable(children, 0)
        self._node_tokens = np.full(len(children) + 1, -1)
        self._node_tokens[terminal_nodes] = list(tokens)
