"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Both tokenizers cut the same bytes of a text, each at places of its own. All
tokens are sorted by where they start, and a running maximum of where they end
tells how far the tokens so far reach. Where one starts at or after that, both
tokenizers have a cut: a group ends. Inside a group, tokens that overlap are
linked. How often two ids are linked in the whole corpus tells how well they
correspond, for example to carry embeddings from one vocabulary to the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from flightops.llm.tokens import small_slices
from flightops.sources import written

# Bytes of text that are aligned together, unless one text is longer.
BYTES_TOGETHER = 1 << 20
# Words remembered by one Python worker, and links of tokens in them; beyond either, the memory starts afresh.
WORDS_REMEMBERED, LINKS_REMEMBERED = 300_000, 3_000_000
# Words after a blank that are encoded as one text by the byte-level tokenizer.
WORDS_TOGETHER = 100
# Links more frequent than one in this many are joined by broadcast: there are fewer of them.
FREQUENT = 100_000
CUT = "\x01"
RUN = re.compile(r"\s\s")
BETWEEN = re.compile(r"(?<=\S)([ \n])(?=\S)")

ALIGNED = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups", pa.string()), ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
ALIGNED_COLUMNS = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                   "groups string, links array<bigint>, times array<int>")


def words_of(text: str) -> list[str]:
    """Cut a text where both kinds of tokenizer start a word.

    A blank or a line end between two other characters starts one, and the line end
    stands alone. Runs of white space stay with the words around them. A text that has
    the character that marks cuts is left whole.
    """
    if CUT in text:
        return [text]
    if RUN.search(text):
        return BETWEEN.sub(lambda m: f"{CUT} " if m[1] == " " else f"{CUT}\n{CUT}", text).split(CUT)
    return text.replace("\n", f"{CUT}\n{CUT}").replace(" ", f"{CUT} ").strip(CUT).split(CUT)


class WordEncoder:
    """Token ids of words, as they are in a text with a blank before it.

    ``encode`` gives the ids of words that start with a blank or a line end, or
    continue a line. ``token_bytes`` holds the bytes of every id. Without ``cuts``,
    tokens may reach across words, and texts must be encoded as a whole.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes], cuts: bool = True):
        self.encode, self.token_bytes, self.cuts = encode, token_bytes, cuts
        self.length = np.array([len(b) for b in token_bytes])

    def checked(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word, or None where their bytes are not those of the word."""
        return [ids if b"".join(map(self.token_bytes.__getitem__, ids)) == word.encode("utf-8", "surrogatepass") else None
                for word, ids in zip(words, self.encode(words))]

    def ids(self, text: str) -> np.ndarray | None:
        """The ids of a whole text, or None if the tokenizer alters it."""
        found = self.checked(words_of(" " + text) if self.cuts else [" " + text])
        return None if None in found else np.array(list(chain.from_iterable(found)), "i8")


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> WordEncoder:
    """For a ``tokenizers`` file of the byte-level kind."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    # Bytes are written as themselves if they can be printed, the others as later letters in order.
    letters = sorted(ByteLevel.alphabet())
    others = [x for x in range(256) if chr(x) not in letters]
    byte_of = {c: ord(c) if ord(c) < 256 else others[at - len(letters)] for at, c in enumerate(letters, len(others))}
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    token_bytes = [bytes(byte_of.get(c, 32) for c in piece) for piece in pieces]
    length = [len(b) for b in token_bytes]
    one_word = re.compile(r" \S+").fullmatch

    def encode_apart(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(words: list[str]) -> list[list[int]]:
        """Many words after blanks are encoded as one text, and parted where their bytes end."""
        plain = [w for w in words if one_word(w)]
        known = {}
        for some in (plain[at : at + WORDS_TOGETHER] for at in range(0, len(plain), WORDS_TOGETHER)):
            ids = encode_apart(["".join(some)])[0]
            token_at = dict(zip(accumulate(map(length.__getitem__, ids)), range(1, len(ids) + 1)))
            ends = [token_at.get(end) for end in accumulate(len(w.encode("utf-8", "surrogatepass")) for w in some)]
            # A tokenizer that changes the length of a word gives no such places.
            parts = encode_apart(some) if None in ends or ends[-1] != len(ids) else [ids[a:b] for a, b in zip([0, *ends], ends)]
            known.update(zip(some, parts))
        rest = [w for w in words if w not in known]
        known.update(zip(rest, encode_apart(rest)))
        return [known[w] for w in words]

    return WordEncoder(encode, token_bytes)


@lru_cache(maxsize=1)
def sentence_piece_encoder(path: str) -> WordEncoder:
    """For a ``sentencepiece`` model that puts a blank before every text."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    token_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(texts: list[str]) -> list[list[int]]:
        # The model adds the first blank itself. Before other texts goes a line end, whose two ids are dropped.
        blank = [t[:1] == " " and len(t) > 1 for t in texts]
        found = model.encode([t[1:] if b else "\n" + t for t, b in zip(texts, blank)], num_threads=1)
        return [ids if b else ids[2:] for ids, b in zip(found, blank)]

    return WordEncoder(encode, token_bytes, cuts=not any(re.search("[^▁]▁|\n", p) for p in pieces))


def coalesce(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the intervals of two rows of tokens that overlap, directly or
    through others, and link those that overlap.

    The tokens of one side rise and do not overlap each other. Returns the group of each
    token, those of A before those of B, and the linked tokens of A and of B.
    """
    n = len(starts_a)
    starts, ends = np.append(starts_a, starts_b), np.append(ends_a, ends_b)
    order = np.lexsort((np.arange(len(starts)) >= n, starts))
    start, reach = starts[order], np.maximum.accumulate(ends[order])
    group = np.empty(len(order), "i8")
    group[order] = np.cumsum(np.append(np.zeros(min(1, len(order)), "i8"), start[1:] >= reach[:-1]))
    # Where tokens start, the last of each side so far are those that may cover the place.
    a = np.maximum.accumulate(np.where(order < n, order, -1))
    b = np.maximum.accumulate(np.where(order >= n, order, -1))
    last = np.append(start[1:] > start[:-1], np.ones(min(1, len(order)), bool))
    both = last & (a >= 0) & (b >= 0) & (np.minimum(ends[a], ends[b]) > start)
    return group, a[both], b[both] - n


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists in a row, and how many each list has."""
    return np.array(list(chain.from_iterable(lists)), "i8"), np.array(list(map(len, lists)), "i8")


class WordAligner:
    """Alignments of texts, put together from those of their words.

    Both tokenizers have a cut between two words, so groups and links stay inside
    words, and each distinct word is aligned once.
    """

    def __init__(self, one: WordEncoder, two: WordEncoder):
        self.one, self.two = one, two
        self.top = max(len(one.length), len(two.length))
        # Ids after a comma, a bar and a semicolon, and at the start of a word.
        self.names = [f"{mark}{i}" for mark in ",|;\n" for i in range(self.top)]
        self.forget()

    def forget(self) -> None:
        # Word number i has the links from ends[i] to ends[i + 1]. Number 0 is for words that a tokenizer alters.
        self.known: dict[str, int] = {}
        self.groups = [""]
        self.sizes = np.zeros((1, 4), "i8")  # tokens of A and of B, groups, links
        self.links, self.ends = np.zeros(0, "i8"), np.zeros(2, "i8")

    def learn(self, words: list[str]) -> None:
        both = list(zip(words, self.one.checked(words), self.two.checked(words)))
        self.known.update((word, 0) for word, a, b in both if a is None or b is None)
        both = [found for found in both if found[1] is not None and found[2] is not None]
        if not both:
            return
        words, ids_a, ids_b = zip(*both)
        (a, n_a), (b, n_b) = flat(ids_a), flat(ids_b)
        ends_a, ends_b = np.cumsum(self.one.length[a]), np.cumsum(self.two.length[b])
        group, of_a, of_b = coalesce(ends_a - self.one.length[a], ends_a, ends_b - self.two.length[b], ends_b)
        first = np.cumsum(n_a) - n_a
        n_links = np.bincount(np.repeat(np.arange(len(words)), n_a)[of_a], minlength=len(words))
        n_groups = np.diff(np.append(group[first], group.max() + 1))

        # Sorted by group, the tokens of A in each come before those of B.
        side = np.arange(len(group)) >= len(a)
        order = np.lexsort((side, group))
        mark = np.zeros(len(group), "i8")
        mark[1:][np.diff(side[order].astype("i8")) > 0] = 1
        mark[1:][np.diff(group[order]) > 0] = 2
        starts = np.zeros(len(group), bool)
        starts[first] = True
        mark[starts[order]] = 3
        text = "".join(map(self.names.__getitem__, (np.append(a, b)[order] + mark * self.top).tolist()))

        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += text[1:].split("\n")
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups, n_links], axis=1)])
        self.ends = np.concatenate([self.ends, len(self.links) + np.cumsum(n_links)])
        self.links = np.concatenate([self.links, a[of_a] << 32 | b[of_b]])

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text the columns of ``ALIGNED`` after the first."""
        if len(self.known) > WORDS_REMEMBERED or len(self.links) > LINKS_REMEMBERED:
            self.forget()
        cuts = self.one.cuts and self.two.cuts
        parted = [(words_of(" " + text) if cuts else [" " + text]) if text else [] for text in texts]
        if new := [word for word in set(chain.from_iterable(parted)) if word not in self.known]:
            self.learn(new)
        for words in parted:
            numbers = list(map(self.known.__getitem__, words))
            if not numbers or 0 in numbers:
                yield 0, 0, 0, 0, "", [], []
                continue
            at = np.array(numbers)
            sizes = self.sizes[at]
            n = sizes[:, 3]
            links = self.links[np.repeat(self.ends[at + 1] - np.cumsum(n), n) + np.arange(n.sum())]
            yield *sizes.sum(axis=0).tolist(), ";".join(map(self.groups.__getitem__, numbers)), *np.unique(links, return_counts=True)


@lru_cache(maxsize=1)
def word_aligner(byte_tokenizer: str, piece_tokenizer: str) -> WordAligner:
    """One aligner for each Python worker."""
    return WordAligner(byte_level_encoder(byte_tokenizer), sentence_piece_encoder(piece_tokenizer))


def align_tokens(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """Align the tokens of every row of ``documents`` (doc_id, text).

    A is a byte-level file of the ``tokenizers`` library, B a ``sentencepiece`` model that
    adds a blank; both are paths on the workers. A also gets a blank before the text.
    Special tokens in a text are ordinary text. Returns doc_id, n_a and n_b (tokens),
    n_groups, n_links (pairs of tokens that overlap), groups (their ids, such as
    ``a1,a2|b1;a3|b2,b3``), links (the distinct linked ids, A's times 2**32 plus B's) and
    times (how often each occurs).

    NULL and empty texts, and texts that a tokenizer alters, have no tokens: zeros, an
    empty ``groups`` and no links. Repeated rows are aligned each; other columns are
    ignored. There is no shuffle.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(byte_tokenizer, piece_tokenizer)
        for part in (part for batch in batches for part in small_slices(batch, BYTES_TOGETHER)):
            columns = zip(*aligner.align(part["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(column, kind) for column, kind in zip(columns, ALIGNED.types[1:]))], schema=ALIGNED)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, ALIGNED_COLUMNS)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Judge the links of each row of ``aligned`` (links, times, n_links) by the whole table.

    Adds count_sum, how often the two ids of each link are linked in all rows, summed over
    the links of the row, and n_best, the links of which no other id of A is linked
    more often with the id of B. Both are 0 without links. Drops links and times.

    Links that make up a fixed share of all are joined by broadcast, since only so many
    can; no others are frequent enough to gather in one task.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments", compression="zstd")
    held = rows.select("_row", F.inline(F.arrays_zip("links", "times")))
    counts = written(held.groupBy("links").agg(F.sum("times").alias("_count")), "link-counts")
    of_b = F.col("links").bitwiseAND(F.lit((1 << 32) - 1)).alias("_b")
    # One row for each id of B's vocabulary at most.
    highest = counts.groupBy(of_b).agg(F.max("_count").alias("_highest"))
    judged = written(counts.withColumn("_b", of_b).join(F.broadcast(highest), "_b").select(
        "links", "_count", (F.col("_count") == F.col("_highest")).alias("_best")), "judged-links")
    total = counts.agg(F.sum("_count")).first()[0] or 0
    often = F.col("_count") > total / FREQUENT
    frequent = F.broadcast(judged.where(often))
    found = held.join(frequent, "links").unionByName(
        held.join(frequent.select("links"), "links", "left_anti").join(judged.where(~often).hint("merge"), "links"))
    sums = found.groupBy("_row").agg(
        F.sum(F.when(F.col("_best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("_count")).alias("count_sum"))
    return rows.drop("links", "times").join(sums, "_row", "left").drop("_row").withColumns(
        {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_best", "count_sum")})
