"""Benchmark decontamination with a suffix automaton over the words of the test items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, expand_rows, free_name, staged, table

# Bytes that end a word (all ASCII but letters and digits) become spaces, A-Z lower case.
NORMALISE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
FILTER_BITS = 1 << 20


def normalise(text: str | None) -> bytes:
    """UTF-8 bytes of a text, as long as before, with only word bytes and spaces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMALISE)


class ItemAutomaton:
    """Generalised suffix automaton of item word sequences.

    A state stands for word sequences that end at the same places in the items. Streaming a
    document's words keeps the longest item sequence that ends at each word. ``items_at`` of
    a state holds the items that contain its sequence of ``window`` words; ``short_at`` those
    of fewer words, which count when they occur whole.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.window = window
        self.ids: list[str | None] = []
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in normalise(text).split()]
            if words:
                sequences.append(words)
                self.ids.append(None if item_id is None else str(item_id))
        for words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark(sequences)

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state``'s longest sequence plus ``word``, parted from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _mark(self, sequences: list[list[int]]) -> None:
        self.anchor = list(range(len(self.length)))
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        for state in by_length:
            if self.length[self.link[state]] >= self.window:
                self.anchor[state] = self.anchor[self.link[state]]
        self.items_at: dict[int, set[int]] = {}
        self.short_at: dict[int, tuple[tuple[int, int], ...]] = {}
        self.follows = np.zeros(FILTER_BITS, bool)
        self.shortest = min([self.window, *map(len, sequences)])
        for item, words in enumerate(sequences):
            pairs = np.array(words, np.int64)
            self.follows[self._slot(pairs[:-1], pairs[1:])] = True
            for _, state, length in self.stream(words):
                if length >= self.window:
                    self.items_at.setdefault(self.anchor[state], set()).add(item)
            if len(words) < self.window:
                self.short_at[state] = (*self.short_at.get(state, ()), (len(words), item))
        if self.short_at:
            for state in by_length:
                if inherited := self.short_at.get(self.link[state], ()):
                    self.short_at[state] = self.short_at.get(state, ()) + inherited

    @staticmethod
    def _slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (first * 1_000_003 + second) & (FILTER_BITS - 1)

    def stream(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word its position, the automaton's state and the longest matching length."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield at, state, length

    def stretches(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges that may hold a whole window: each word follows the last one in some item.

        Words outside have a matching length below the shortest window, so the automaton need
        not see them.
        """
        known = words >= 0
        if self.shortest == 1:
            joined = known
            reach = 0
        else:
            joined = known[:-1] & known[1:] & self.follows[self._slot(words[:-1], words[1:])]
            reach = 1
        edges = np.flatnonzero(np.diff(np.concatenate(([False], joined, [False])).astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            if end + reach - start >= self.shortest:
                yield start, end + reach

    def match(self, text: str | None) -> tuple[bytes, int, np.ndarray, set[int], int]:
        """Normalised bytes, word count, hit flag per word, items found, longest match."""
        plain = normalise(text)
        words = plain.split()
        hit, found, longest = np.zeros(len(words), bool), set(), 0
        if words and self.ids:
            codes = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
            for start, end in self.stretches(codes):
                for at, state, length in self.stream(codes[start:end].tolist()):
                    at += start
                    longest = max(longest, length)
                    if length >= self.window:
                        hit[at - self.window + 1 : at + 1] = True
                        found |= self.items_at[self.anchor[state]]
                    for size, item in self.short_at.get(state, ()) if self.short_at else ():
                        if size <= length:
                            hit[at - size + 1 : at + 1] = True
                            found.add(item)
        return plain, len(words), hit, found, longest


def cut_words(text: str, plain: bytes, hit: np.ndarray) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without its runs of hit words, and the runs as UTF-8 byte ranges."""
    raw = text.encode("utf-8", "surrogatepass")
    inside = np.concatenate(([False], np.frombuffer(plain, np.uint8) != 32, [False])).astype(np.int8)
    bounds = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
    runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))).reshape(-1, 2)
    spans = [(int(bounds[a, 0]), int(bounds[b - 1, 1])) for a, b in runs]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at:start])
        at = end
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass"), spans


def item_blocks(items: Iterable[tuple[object, str | None]], max_words: int) -> Iterator[list[tuple[object, str | None]]]:
    """The items in lists of up to ``max_words`` words; a longer item has a list of its own."""
    block, held = [], 0
    for item_id, text in items:
        count = len(normalise(text).split())
        if block and held + count > max_words:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += count
    if block:
        yield block


def report(body: str | None, plain: bytes, hit: np.ndarray, items: Iterable[str], longest: int, max_coverage: float) -> tuple:
    """The fields of ``FOUND`` for a text with a hit flag per word."""
    hits, clean, spans = int(hit.sum()), body, []
    if hits:
        clean, spans = cut_words(body, plain, hit)
        clean = clean if hits <= max_coverage * len(hit) else None
    return len(hit), hits, longest, sorted(set(items)), spans, clean


FOUND = (
    "struct<n_words:bigint,n_hit:bigint,longest:bigint,items:array<string>,"
    "spans:array<struct<start:bigint,end:bigint>>,clean:string>"
)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    max_coverage: float = 0.5,
    max_block_words: int = 200_000,
    into: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``into`` that tells what each text takes from test items.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. Every
    word inside an occurrence of a window is hit. The struct holds the word count ``n_words``,
    ``n_hit``, the ``longest`` matching length, the ``items`` found (ids as text, sorted), the
    ``spans`` of hit words as byte ranges of the UTF-8 text, and ``clean``, the text without
    them; ``clean`` is null where over ``max_coverage`` of the words are hit.

    Null and empty texts have no words and are their own clean text; items without words match
    nothing; words of items without an id are hit, but ``items`` can't name these; an existing column
    ``into`` is replaced; repeated rows are judged each on their own; no items, no hits. An
    automaton goes to every executor, so it holds ``max_block_words`` words of items; where
    there are more, all texts are matched with one block of items after another.
    """
    rows = items.select(item_key, item_text).toLocalIterator()
    blocks = item_blocks(map(tuple, rows), max_block_words)
    first, second = next(blocks, []), next(blocks, None)
    if second is not None:
        return _by_blocks(docs, chain([first, second], blocks), text, window, max_coverage, into)
    shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(first, window))

    def check(body: str | None) -> tuple:
        automaton = shared.value
        plain, _, hit, found, longest = automaton.match(body)
        return report(body, plain, hit, named(automaton, found), longest, max_coverage)

    return docs.withColumn(into, column_function(check, FOUND)(text))


def named(automaton: ItemAutomaton, items: Iterable[int]) -> list[str]:
    """Ids of the items that have one."""
    return [name for i in items if (name := automaton.ids[i]) is not None]


def _by_blocks(
    docs: DataFrame, blocks: Iterable[list[tuple[object, str | None]]], text: str, window: int, max_coverage: float, into: str
) -> DataFrame:
    """``decontaminate`` with one automaton at a time; hits are merged by row."""
    row, found = free_name(docs, "row_number"), free_name(docs, "found_by_block")
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-texts")

    def matches(block: list[tuple[object, str | None]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

        def match(number: int, body: str | None) -> Iterator[tuple]:
            _, _, hit, items, longest = shared.value.match(body)
            if longest:
                edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
                yield number, longest, edges.tolist(), named(shared.value, items)

        hits = expand_rows(numbered.select(row, text), match, "number bigint, longest bigint, edges array<int>, items array<string>")
        hits = staged(hits, "block-hits")
        shared.destroy()
        return hits

    def check(body: str | None, parts: list[dict] | None) -> tuple:
        plain = normalise(body)
        hit = np.zeros(len(plain.split()), bool)
        for part in parts or ():
            for start, end in zip(part["edges"][::2], part["edges"][1::2], strict=True):
                hit[start:end] = True
        items = (item for part in parts or () for item in part["items"])
        return report(body, plain, hit, items, max((part["longest"] for part in parts or ()), default=0), max_coverage)

    every = reduce(DataFrame.union, map(matches, blocks))
    merged = every.groupBy(F.col("number").alias(row)).agg(F.collect_list(F.struct("longest", "edges", "items")).alias(found))
    return numbered.join(merged, row, "left").withColumn(into, column_function(check, FOUND)(text, found)).drop(row, found)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from the benchmark's items, and from how many."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate(docs, table(spark, root, "benchmark"), into="found").select("doc_id", "found.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
    )


def remove_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with the items' passages cut from the texts; texts that are mostly such go."""
    into = free_name(docs, "contamination")
    hits, text = F.col(into)["n_hit"], F.col(into)["clean"]
    clean = decontaminate(docs, items, into=into).where((hits == 0) | text.isNotNull())
    length = F.when(hits > 0, F.length(text)).otherwise(F.col("n_chars"))
    return clean.withColumns({"text": text, "n_chars": length.cast(docs.schema["n_chars"].dataType)}).select(docs.columns)
