"""Array-backed, word-level suffix trees truncated at a fixed depth.

Each leaf is a byte record: the path from the root followed by the suffix's location. Sorting the records puts the
leaves in tree order, and the longest common prefix (LCP) lengths of adjacent leaves define the internal nodes (Kasai
et al., 2001). Any set of leaves forms a tree, so subtrees under different prefixes can be built independently
(Mansour et al., 2011).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from editlake.llm.hashing import RollingHash
from editlake.llm.words import TokenizedTexts

_SIGN_BIT = np.int64(-(2**63))
_SYMBOL_DTYPE = np.dtype("u1")
_CHECKSUM_SYMBOLS = 8


class LeafLayout:
    """Binary record layout for the leaves of a tree that is ``depth`` words deep.

    A path has a one-byte symbol per word, followed by a 64-bit checksum of all its words to distinguish the few paths
    whose symbols collide. All fields are big-endian so that sorting by bytes matches sorting by value.
    """

    def __init__(self, depth: int):
        self.depth = depth
        self.path_symbols = depth + _CHECKSUM_SYMBOLS
        self.fields = np.dtype(
            [
                ("path", _SYMBOL_DTYPE, self.path_symbols),
                ("id", ">i8"),
                ("digest", ">i8"),
                ("start", ">i4"),
            ]
        )
        self.record = np.dtype((np.bytes_, self.fields.itemsize))

    def of(
        self,
        words: TokenizedTexts,
        ids: np.ndarray,
        digests: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Build a leaf per full-depth suffix, given each text's document id, digest and word offset in that document."""
        hashes = words.hashes()
        starts = words.windows(self.depth)
        row_indices = words.owners[starts]
        checksums = RollingHash(hashes).between(starts, starts + self.depth)
        leaves = np.empty(len(starts), self.fields)
        leaves["path"][:, : self.depth] = sliding_window_view(
            hashes.astype(_SYMBOL_DTYPE), self.depth
        )[starts]
        leaves["path"][:, self.depth :] = (
            checksums.astype(">u8").view(_SYMBOL_DTYPE).reshape(-1, _CHECKSUM_SYMBOLS)
        )
        leaves["id"], leaves["digest"] = (
            ids[row_indices] ^ _SIGN_BIT,
            digests[row_indices] ^ _SIGN_BIT,
        )
        leaves["start"] = starts - words.first[row_indices] + offsets[row_indices]
        return leaves.view(self.record)

    def paths(self, leaves: np.ndarray) -> np.ndarray:
        """Return the path symbols, one row per leaf."""
        return leaves.view(self.fields)["path"]

    def checks(self, leaves: np.ndarray) -> np.ndarray:
        """Return the checksum of each leaf's full path."""
        return (
            np.ascontiguousarray(self.paths(leaves)[:, self.depth :])
            .view(">u8")
            .ravel()
        )

    def places(self, leaves: np.ndarray) -> dict[str, np.ndarray]:
        """Return each leaf's location: the document's ``id`` and ``digest``, and the ``start`` word offset."""
        fields = leaves.view(self.fields)
        return {
            "id": fields["id"] ^ _SIGN_BIT,
            "digest": fields["digest"] ^ _SIGN_BIT,
            "start": fields["start"].astype("i4"),
        }

    def prune(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a tree from ``leaves`` and keep only the earliest leaf under each full-depth internal node.

        Returns the retained leaves in tree order and the removed duplicates. Identical leaf records count once.
        """
        sorted_leaves = np.sort(leaves, kind="stable")
        is_distinct = np.ones(len(sorted_leaves), bool)
        is_distinct[1:] = sorted_leaves[1:] != sorted_leaves[:-1]
        sorted_leaves = sorted_leaves[is_distinct]
        is_duplicate_path = (
            self.branch_depths(self.paths(sorted_leaves)) == self.path_symbols
        )
        return sorted_leaves[~is_duplicate_path], sorted_leaves[is_duplicate_path]

    def branch_depths(self, paths: np.ndarray) -> np.ndarray:
        """Return the LCP length of each of the sorted ``paths`` with its predecessor, or 0 for the first."""
        mismatches = np.ones((len(paths), self.path_symbols + 1), bool)
        mismatches[1:, :-1] = paths[1:] != paths[:-1]
        return mismatches.argmax(axis=1)

    def dividing_prefixes(self, sample: bytes, groups: int) -> np.ndarray:
        """Return sorted boundary prefixes that split the tree into ``groups`` ranges with equal shares of ``sample``.

        ``sample`` holds sorted, distinct paths. Each prefix is the shortest that distinguishes its path from the
        previous one: a single word where the tree is sparse, and many words under a phrase that starts many suffixes.
        """
        paths = np.frombuffer(sample, _SYMBOL_DTYPE).reshape(-1, self.path_symbols)
        depths = self.branch_depths(paths)
        split_indices = np.unique(np.arange(groups) * len(paths) // groups)[1:]
        return np.array(
            [paths[i, : depths[i] + 1].tobytes() for i in split_indices], self.record
        )
