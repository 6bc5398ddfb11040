"""Token ids of words, remembered while a Python worker lives."""

from __future__ import annotations

from collections.abc import Callable, Iterable


#: Words encoded at once: long texts bring many new ones.
AT_ONCE = 20_000


class WordTable:
    """Ids per word as little-endian unsigned 32-bit integers.

    `encode` turns a list of distinct words into a list of such bytes. Words stay in memory
    until there are `most` (frequent words come early); later ones are encoded when met.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], most: int = 400_000):
        self.encode, self.most, self.known = encode, most, {}

    def join(self, texts: Iterable[list]) -> list[bytes]:
        """The joined ids of each text, given as a list of words."""
        texts = list(texts)
        new = list(set().union(*texts).difference(self.known))
        for i in range(0, len(new), AT_ONCE):
            part = new[i : i + AT_ONCE]
            self.known.update(zip(part, self.encode(part), strict=True))
        joined = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        if len(self.known) > self.most:
            for word in new:
                del self.known[word]
        return joined
