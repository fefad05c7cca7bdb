"""Token ids of text pieces, kept for as long as a bounded number of pieces fits."""

from __future__ import annotations

from collections.abc import Callable

#: Pieces kept by one Python worker unless the encoder sets another number, about 200 MB.
MOST_PIECES = 1_000_000
#: Characters of the longest piece that is kept.
LONGEST_PIECE = 64


class PieceCache(dict):
    """Maps a piece to its ids as little-endian 32-bit integers; encodes a piece when first asked.

    A full cache keeps what it has, since frequent pieces come early, and
    starts afresh once it has been of little use for long.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int = MOST_PIECES):
        super().__init__()
        self.encode = encode
        self.most = most
        self.turned_away = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        self.keep([piece], [ids])
        return ids

    def keep(self, pieces: list[str], ids: list[bytes]) -> None:
        """Add pieces encoded elsewhere, as far as there is room."""
        if len(self) + len(pieces) <= self.most:
            self.update((p, i) for p, i in zip(pieces, ids) if len(p) <= LONGEST_PIECE)
            return
        self.turned_away += len(pieces)
        if self.turned_away > 20 * self.most:
            self.turned_away = 0
            self.clear()
