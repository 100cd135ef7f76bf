"""Token ids of whole texts, fast on text whose words recur."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces remembered by one Python worker; beyond it the memory starts afresh.
PIECES_REMEMBERED = 500_000
# Bytes of text that are encoded together, unless one text is longer.
BYTES_TOGETHER = 4 << 20
CUT = "\x01"
# A letter before a mark. Later letters than these, and the dotted capital I, may be
# normalised into a letter and a sign that joins the mark.
LETTER_AND_MARK = r"([^\PL\x{130}\x{530}-\x{10FFFF}])([.,;:!?])"
# Texts with runs of white space, or with the character that marks cuts, are not cut.
UNCUT = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]{2}|" + CUT


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def small_slices(batch: pa.RecordBatch, most: int = BYTES_TOGETHER) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, parted so that the column ``text`` of a
    part has about ``most`` bytes, or is a single longer text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), len(ends)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


class TextEncoder:
    """Encodes texts as a tokenizer of the ``tokenizers`` library does, without
    special tokens around them, into little-endian unsigned 32-bit ids.

    A blank always ends a word for the pre-tokenizers used here, and it belongs
    to the word after it; a newline stands alone, and a letter and a mark after
    it are apart. So a text can be cut at these places, each distinct piece is
    encoded once, and the ids are joined. Runs of white space form words of
    their own; texts that have them are encoded as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        pieces = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.opens = np.array([p.startswith("\u0120") for p in pieces])
        self.closes = np.array([p.endswith("</w>") for p in pieces])
        self._forget()

    def _forget(self) -> None:
        # Piece number i has the ids from ends[i - 1] to ends[i].
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, "<u4"), np.zeros(0, "i8")

    def _encoded_letters(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters, each after its blank, and where those of
        each word end, as the vocabulary marks the start or the end of a word."""
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.closes[ids]) + 1
        return ids, ends if len(ends) else np.append(np.flatnonzero(self.opens[ids])[1:], len(ids))

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces of any kind, which takes longer."""
        found = self.tokenizer.encode_batch([pieces], is_pretokenized=True, add_special_tokens=False)[0]
        return np.array(found.ids, "<u4"), np.searchsorted(np.array(found.word_ids, "i8"), np.arange(1, len(pieces) + 1))

    def _learn(self, new: list[str]) -> None:
        letters = [p for p in new if p[:1] == " " and p[1:].isalpha()]
        other = list(set(new).difference(letters))
        ids, ends, size = [self.ids], [self.ends], len(self.ids)
        for pieces in [*(letters[at : at + 100] for at in range(0, len(letters), 100)), *([other] if other else [])]:
            found = self._encoded(pieces) if pieces is other else self._encoded_letters(pieces)
            # Some letters become more than one word when they are normalised.
            found = found if len(found[1]) == len(pieces) else self._encoded(pieces)
            self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
            ids.append(found[0])
            ends.append(found[1] + size)
            size += len(found[0])
        self.ids, self.ends = np.concatenate(ids), np.concatenate(ends)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each of ``texts``, an array of strings without NULL."""
        uncut = pc.match_substring_regex(texts, UNCUT)
        cut = pc.replace_substring_regex(pc.if_else(uncut, "", texts), LETTER_AND_MARK, rf"\1{CUT}\2")
        cut = pc.replace_substring(pc.replace_substring(cut, " ", f"{CUT} "), "\n", f"{CUT}\n{CUT}")
        pieces = pc.split_pattern(cut, CUT)
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > PIECES_REMEMBERED:
            self._forget()
        self._learn([p for p in distinct if p not in self.known])

        # Each place in the texts takes the ids of its piece.
        number = np.fromiter(map(self.known.__getitem__, distinct), "i8", len(distinct))[coded.indices.to_numpy()]
        start = np.append(0, self.ends)[number]
        n = self.ends[number] - start
        ends = np.cumsum(n)
        raw = self.ids[np.repeat(start - ends + n, n) + np.arange(n.sum())].tobytes()
        bounds = (4 * np.append(0, ends)[np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy()))]).tolist()
        found = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
        for at in np.flatnonzero(uncut.to_numpy(zero_copy_only=False)).tolist():
            found[at] = np.array(self.tokenizer.encode(texts[at].as_py(), add_special_tokens=False).ids, "<u4").tobytes()
        return found


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer and Python worker."""
    return TextEncoder(path)
