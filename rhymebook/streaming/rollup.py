"""Which folders to read when every micro-batch takes in some of the folders before its own.

The folder of a micro-batch holds its own rows and those of a few earlier folders, chosen by its number: the second
batch takes in the first, the fourth takes in the second and third, and so on in powers of two. So the rows of n
batches lie in at most log2(n) + 1 folders, each row is rewritten at most log2(n) times, and as the choice depends on
numbers alone, a replayed batch writes the same folder again. No folder has to be removed.
"""

from __future__ import annotations


def folders(end: int, start: int = 0) -> list[int]:
    """The batches, newest first, whose folders together hold the rows of batches `start` to `end` - 1.

    `start` is 0 or a number at which a folder's range begins.
    """
    found = []
    while end > start:
        found.append(end - 1)
        end &= end - 1
    return found


def taken_in(batch: int) -> list[int]:
    """The earlier batches whose folders the folder of this batch takes in."""
    return folders(batch, batch & (batch + 1))
