"""Token ids of many texts, with each distinct word encoded once.

Tokenizers cut a text into words first and never join what lies on both sides of
a cut. A blank after a visible character is such a cut for every tokenizer used
here, so the ids of a text are those of its words behind each other.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A word with the blanks before it, or the blanks at the end of a text.
WORD = re.compile(r"\s*\S+|\s+")
_CUT = re.compile(r"(?<=\S)\s")
#: Distinct words whose ids a process remembers. Common ones come early, so later ones are not kept.
REMEMBERED = 500_000
#: Characters of a text that are cut into words at once.
PART_CHARS = 1 << 20
#: Words that are encoded as one text.
_TOGETHER = 128


def parts(text: str, cut: re.Pattern = _CUT, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, each starting where ``cut`` matches."""
    start = 0
    while len(text) - start > size and (found := cut.search(text, start + size)):
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, list[str]]]:
    """Cut a string column into (first row, texts) of about ``most_bytes`` each, one text at least; null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield row, [text or "" for text in texts.slice(row, end - row).to_pylist()]
        row = end


class WordEncoder:
    """Ids of whole texts by a tokenizer of the tokenizers library, as little-endian 32-bit integers.

    The results equal ``encode(text, add_special_tokens=False)``, also where a text
    contains a special token's string.
    """

    def __init__(self, path: str) -> None:
        # A task has one core, for which the library's threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        tokens = self._tokenizer.get_vocab()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # The first token of a word starts with a blank, which the byte-level alphabet writes as
        # this letter; or the last one carries an end mark.
        self._opens, self._closes = (np.zeros(max(tokens.values()) + 1, dtype=bool) for _ in range(2))
        self._opens[[k for token, k in tokens.items() if token.startswith("Ġ")]] = True
        self._closes[[k for token, k in tokens.items() if token.endswith("</w>")]] = True
        # End marks also stand between letters and punctuation.
        self._marked_ends = bool(self._closes.any())
        self._simple = re.compile(r"^ [^\W\d_]+[!-/:-@\[-`{-~]*$" if self._marked_ends else r"^ \S+$", re.MULTILINE)
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of ``words``, most of which are encoded many at a time. That is several times faster."""
        found: dict[str, bytes] = {}
        simple = self._simple.findall("\n".join(words))
        groups = [simple[k : k + _TOGETHER] for k in range(0, len(simple), _TOGETHER)]
        for group, ids in zip(groups, self._ids(["".join(g) for g in groups])):
            first = self._opens[ids]
            first[1:] |= self._closes[ids[:-1]]
            first[:1] = True
            starts = np.flatnonzero(first)
            if self._marked_ends:
                # Punctuation behind the letters has an end mark of its own.
                marks = np.cumsum([0, *(1 if word[-1].isalpha() else 2 for word in group)])
                starts = starts[marks[:-1]] if len(starts) == marks[-1] else starts[:0]
            if len(starts) == len(group):
                raw, starts = ids.tobytes(), (starts * 4).tolist()
                found.update(zip(group, map(raw.__getitem__, map(slice, starts, [*starts[1:], len(raw)]))))
        alone = list(words.difference(found))
        found.update(zip(alone, (ids.tobytes() for ids in self._ids(alone))))
        return found

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        words, ends = [], [0]
        for text in texts:
            words += WORD.findall(text)
            ends.append(len(words))
        ids = list(map(self._known.get, words))
        unknown = [k for k, found in enumerate(ids) if found is None]
        if unknown:
            new = self._learn({words[k] for k in unknown})
            for k in unknown:
                ids[k] = new[words[k]]
            if len(self._known) < REMEMBERED:
                self._known.update(new)
        return [b"".join(ids[a:b]) for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes. Pass texts of a few megabytes at a time; a longer one is encoded in parts."""
        if any(special in text for text in texts for special in self._special):
            return [ids.tobytes() for ids in self._ids(texts)]
        if len(texts) == 1:
            return [b"".join(ids for part in parts(texts[0]) for ids in self._encode_together([part]))]
        return self._encode_together(texts)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which tasks share one after the other."""
    return WordEncoder(path)
