"""Near-duplicate documents by SimHash fingerprints and a byte-position index."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import column_function, expand_rows, staged, table
from tallyframe.llm.components import connected_components

BYTES = 8
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words are runs without ASCII white space. A bit is set if it is
    set in over half the shingle hashes, repeated shingles included.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, count)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, count, 8192):
        block = hashes[start : start + 8192].view(np.uint8).reshape(-1, BYTES)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > count).view(np.int64)[0])


def _position_sets(max_distance: int) -> list[int]:
    """Masks of byte positions, of which every close pair agrees on at least one whole mask.

    Fingerprints within d bits share at least 8 - d positional bytes, hence at least half of
    those, rounded up, in the first or in the last four positions.
    """
    if not 0 <= max_distance < BYTES:
        raise ValueError("max_distance must be 0 to 7: beyond it a pair may share no byte")
    size = -(-(BYTES - max_distance) // 2)
    masks = []
    for half in (range(0, 4), range(4, 8)):
        for chosen in combinations(half, size):
            mask = sum(0xFF << (8 * i) for i in chosen)
            masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return masks


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Index pairs that connect whatever close pairs connect, one fewer than nodes at most.

    Each reached fingerprint is compared with those not reached yet: first the shared
    positional bytes are tallied, then pairs with enough of them are verified bit by bit.
    """
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            differing = prints[left] ^ prints[at]
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_distance
            near[near] = np.bitwise_count(differing[near]) <= max_distance
            links.extend((int(at), int(i)) for i in left[near])
            queue.extend(left[near])
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, max_distance: int = 3, posting_rows: int = 8192) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``prints``: (fingerprint bigint, node bigint), one row per fingerprint. The index lists
    fingerprints by the bytes they hold at sets of positions. A list of over ``posting_rows``
    is cut into parts, and every two parts meet in a task of their own.
    """
    masks = F.array(*[F.lit(m).cast("bigint") for m in _position_sets(max_distance)])
    postings = prints.select("fingerprint", "node", F.posexplode(masks).alias("positions", "mask")).select(
        "positions", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("held"), "fingerprint", "node"
    )
    long_lists = (
        postings.groupBy("positions", "held")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > posting_rows)
        .select("positions", "held", F.ceil(F.col("n") / posting_rows).cast("int").alias("parts"))
    )
    # Written first, this short table doesn't tie the lists to one shuffle by position, which would keep the parts together.
    long_lists = staged(long_lists, "long-lists")
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    lists = (
        postings.join(long_lists, ["positions", "held"], "left")
        .select("positions", "held", "fingerprint", "node", own.alias("own"), other.alias("other"))
        .groupBy("positions", "held", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))
        .where(F.size("prints") > 1)
    )

    def link(prints: list[int], nodes: list[int]) -> list[tuple[int, int]]:
        pairs = spanning_links(np.array(prints, np.int64).view(np.uint64), max_distance)
        return [(nodes[i], nodes[j]) for i, j in pairs]

    return expand_rows(lists.select("prints", "nodes"), link, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of ``max_distance`` bits or
    fewer. Rows with a null key are linked like any other but name no component: it is null
    only where no row has a key. Null and empty texts have fingerprint 0 and are linked like any
    other; equal rows share a component; other columns are ignored; an empty table gives no rows.
    """
    of = column_function(lambda body: fingerprint(body, shingle_words), "bigint")
    rows = staged(docs.select(F.col(key).cast("bigint").alias("key"), of(text).alias("fingerprint")), "fingerprints")
    # One row per fingerprint: copies meet before the joins, whatever their number. Fingerprints
    # are their own nodes, as some may have no key.
    prints = rows.groupBy("fingerprint").agg(F.min("key").alias("first")).withColumn("node", F.col("fingerprint"))
    groups = connected_components(fingerprint_links(prints, max_distance))
    linked = staged(prints.join(groups, "node", "left").select("fingerprint", "first", "component"), "fingerprint-groups")
    # Tables are written before a join wherever a large group or a common fingerprint may have to be split in it.
    firsts = staged(linked.where("component IS NOT NULL").groupBy("component").agg(F.min("first").alias("least")), "group-firsts")
    classes = linked.join(firsts, "component", "left").select(
        "fingerprint", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id")
    )
    classes = staged(classes, "fingerprint-classes")
    return rows.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-copies among all documents, with their fingerprints."""
    found = near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", hex_digits(F.col("fingerprint")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-copies: of each group, one row of the smallest ``doc_id`` stays.

    Rows with a null ``doc_id`` can't be named in a group and stay as they are.
    """
    firsts = near_duplicates(docs.where("doc_id IS NOT NULL")).where("doc_id = component_id").select("doc_id")
    named = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))
