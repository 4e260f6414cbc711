"""Groups of near-duplicate documents from sketches of their shingles.

A document is the set of its distinct word shingles.  Its sketch has a fixed
number of places.  In a first round every shingle is thrown into one place by
hash, and the smallest hash stays.  Places still empty are filled by further
rounds with new hashes, and after as many rounds as there are places each of
the rest takes the smallest hash of all.  So every place is filled, most after
a round or two, and two documents agree in a place with a chance equal to their
similarity.  Documents that agree in all places of a band are candidates; a
link needs the similarity of the full sets.

Equal sets count as one from the start, whatever the number of copies.  Within
a bucket, members are compared with one of them, the hub, so that the number of
comparisons grows with the bucket and not with its square.  That joins most
groups.  Among the members of buckets that still hold unlinked ones, every pair is
then compared or ruled out: two similar sets share one of their rarest shingles.

Null and empty texts link with nothing.  Rows with a null id belong to their
group but never name it; repeated rows are alike and share their id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.texts import WHITE_SPACE, read_table, stored, text_bytes, text_function
from strata.operators.relational import lookup_join

# With 32 bands of 6 places, a pair of similarity 0.8 is missed once in 17,000 times.
BANDS, BAND_PLACES = 32, 6
PLACES = BANDS * BAND_PLACES
GAPS = np.isin(np.arange(256), list(WHITE_SPACE))
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
SEEDS = np.arange(2 * PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
# Throws after which few places are likely to be empty: PLACES * ln(20 * PLACES).
ENOUGH_THROWS = 1600
# Turns in which each bucket is compared with a hub before all unlinked pairs are sought.
HUB_TURNS = 2
# Shingles are counted by the upper bits of their hashes.
COUNT_BITS = 22
# The smallest set size of each size class; a class spans about 5%.
CLASS_SIZES = np.unique((1.05 ** np.arange(450)).astype(np.int64))
MOST_BROADCAST_IDS = 1_000_000


def scrambled(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values; each seed gives another."""
    values = (values ^ SEEDS[seed]) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ values >> np.uint64(29)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word: the sum of random values for each letter at its place in the word."""
    letters = np.frombuffer(b" " + text + b" ", np.uint8)
    gaps = GAPS[letters]
    edges = np.flatnonzero(gaps[1:] != gaps[:-1])
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.zeros(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return np.add.reduceat(scrambled(places.astype(np.uint64) << np.uint64(8) | letters[~gaps], 0), first)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, given the words' hashes; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        shingles = scrambled(shingles ^ words[k:k + len(shingles)], k + 1)
    shingles.sort()  # np.unique hashes first, which takes several times as long
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """:data:`PLACES` hashes of a set that is not empty.

    A small set goes through several rounds at once, which gives the same places faster.
    """
    places = np.full(PLACES, EMPTY)
    at_once = min(PLACES, -(-ENOUGH_THROWS // len(shingles)))
    for first in range(0, PLACES, at_once):
        rounds = np.arange(first, min(first + at_once, PLACES))
        hashes = scrambled(shingles, rounds[:, None] + 1)
        thrown = np.full((len(rounds), PLACES), EMPTY)
        # the upper 24 bits choose the place
        cells = ((hashes >> np.uint64(40)) * np.uint64(PLACES) >> np.uint64(24)).view(np.int64)
        cells += np.arange(0, thrown.size, PLACES)[:, None]
        np.minimum.at(thrown.reshape(-1), cells.reshape(-1), hashes.reshape(-1))
        earliest = thrown[(thrown != EMPTY).argmax(axis=0), np.arange(PLACES)]
        places = np.where(places == EMPTY, earliest, places)
        if (places != EMPTY).all():
            return places
    rest = np.flatnonzero(places == EMPTY)
    places[rest] = scrambled(shingles, PLACES + rest[:, None] + 1).min(axis=1)
    return places


def band_keys(shingles: np.ndarray) -> list[int]:
    """One key per band: documents that share it agree in all its places."""
    places = sketch(shingles).reshape(BANDS, BAND_PLACES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in places.T:
        keys = scrambled(keys ^ column, 1)
    return keys.view(np.int64).tolist()


def shingles_of(text: bytes, shingle_words: int) -> np.ndarray:
    return shingle_set(word_hashes(text.lower()), shingle_words)


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def profiles(documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per document: ``id``, number of shingles ``n``, ``key`` of the set and its ``bands`` (null for an empty set)."""
    def start():
        def profile(text: bytes) -> tuple:
            shingles = shingles_of(text, shingle_words)
            return (len(shingles), set_key(shingles), band_keys(shingles)) if len(shingles) else (0, None, None)

        return profile

    profile = text_function("n long, key binary, bands array<long>", [pa.int64(), pa.binary(), pa.list_(pa.int64())], start)
    return documents.select(F.col(id_col).alias("id"), profile(text_bytes(text_col)).alias("p")).select("id", "p.*")


def full_sets(sets: DataFrame, documents: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """The shingles of ``sets`` (``key``, ``first_id``), read again from the documents."""
    def start():
        def content(text: bytes) -> tuple[bytes, np.ndarray]:
            shingles = shingles_of(text, shingle_words)
            return set_key(shingles), shingles.view(np.int64)

        return content

    content = text_function("key binary, shingles array<long>", [pa.binary(), pa.list_(pa.int64())], start)
    wanted = stored(sets.select(F.col("first_id").alias("wanted_id")).distinct(), "wanted")
    if wanted.count() <= MOST_BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return stored(documents.join(wanted, F.col(id_col) == F.col("wanted_id"), "left_semi")
                  .select(content(text_bytes(text_col)).alias("c")).select("c.*").dropDuplicates(["key"]), "shingles")


def similar(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Roots (a, b) of those ``pairs`` (keys, sizes n and roots of two sets) whose full sets are similar enough."""
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).distinct()
            .join(full.toDF("key_b", "s_b"), "key_b").join(full.toDF("key_a", "s_a"), "key_a")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common))
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))


def are_stars(links: DataFrame) -> bool:
    """Whether every ``a`` hangs on one ``b`` alone, which itself hangs on nothing."""
    ends = links.select("a", F.lit(1).alias("hangs")).union(links.select("b", F.lit(0)))
    return ends.groupBy("a").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("least")).where(
        "times > 1 or times = 1 and least = 0").count() == 0


def connected(links: DataFrame) -> DataFrame:
    """Components of a graph: (``key``, ``top``) for every key in ``links`` (a, b) but the smallest of its component.

    Each round hangs all neighbours of a key that are larger than it on the
    smallest one, then does so for the smaller ones.  Components turn into stars
    in a number of rounds that grows with the logarithm of their size.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                   "links")
    while not are_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(links.distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        joined = links.join(least, "a")
        links = stored(joined.select("a", F.col("least").alias("b"))
                       .union(joined.where("b != least").select("b", "least")).distinct(), "links")
    return links.toDF("key", "top")


def rehung(rows: DataFrame, tops: DataFrame) -> DataFrame:
    """Replace each ``root`` that now hangs on another."""
    tops = tops.select(F.col("key").alias("root"), "top")
    if tops.count() <= MOST_BROADCAST_IDS:
        tops = F.broadcast(tops)
    return rows.join(tops, "root", "left").withColumn("root", F.coalesce("top", "root")).drop("top")


def with_several_roots(rows: DataFrame, *by: str) -> DataFrame:
    """The rows of those groups whose members are not all linked."""
    groups = rows.groupBy(*by).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return rows.join(groups.select(*by), list(by))


def count_slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles.view(np.uint64) >> np.uint64(64 - COUNT_BITS)).view(np.int64)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all ``sets`` fall in each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            slots, times = np.unique(count_slots(batch["shingles"].flatten().to_numpy()), return_counts=True)
            counts[slots] += times
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["slot", "n"])

    found = (sets.select("shingles").mapInArrow(count, "slot long, n long").groupBy("slot")
             .agg(F.sum("n").alias("n")).toArrow())  # one row per slot at most
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """For each set the shingles of which a similar set must share one, by the size class of the smaller set.

    All sets order their shingles alike, the rarest first.  If sets of a and b
    shingles have c in common, the first of these is among the first a - c + 1 of
    the one and the first b - c + 1 of the other.  A set is listed once as the
    ``smaller`` of a pair and for each class of smaller sets as the larger one.
    """
    counts = shingle_counts(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, n in enumerate(batch["n"].to_pylist()):
                shingles = batch["shingles"][i].values.to_numpy()
                times = counts[count_slots(shingles)]
                order = np.lexsort((shingles, times))
                shingles, shared = shingles[order], times[order] > 1
                least = -(-percent * n // 100)
                first, last = np.searchsorted(CLASS_SIZES, [least, n], "right") - 1
                places, classes, smaller = [], [], []
                for size_class, other in [(last, n), *((c, max(least, CLASS_SIZES[c])) for c in range(first, last + 1))]:
                    found = np.flatnonzero(shared[:n - needed(n, other, percent) + 1])
                    smaller.append(np.full(len(found), not places))
                    places.append(found)
                    classes.append(np.full(len(found), size_class))
                places = np.concatenate(places)
                same = pa.array(np.full(len(places), i))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].take(same) for c in ("key", "n", "root")), pa.array(np.concatenate(smaller)),
                     pa.array(np.concatenate(classes)), pa.array(shingles[places]), pa.array(places)],
                    ["key", "n", "root", "smaller", "size_class", "shingle", "place"])

    return sets.select("key", "n", "root", "shingles").mapInArrow(
        rarest, "key binary, n long, root binary, smaller boolean, size_class long, shingle long, place long")


def needed(a, b, percent: int):
    """The least number of common shingles that makes sets of ``a`` and ``b`` shingles similar."""
    return -(-percent * (a + b) // (100 + percent))


def unlinked_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``sets`` (``key``, ``n``, ``root``, ``shingles``) with different roots that can be similar."""
    rarest = stored(with_several_roots(stored(rarest_shingles(sets, percent), "rarest"), "size_class", "shingle"), "rarest")
    a, b = (rarest.where(F.col("smaller") == smaller).select("size_class", "shingle", *[
        F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "root", "place")]) for side, smaller in (("a", True), ("b", False)))
    common = F.ceil(percent * (F.col("n_a") + F.col("n_b")) / (100 + percent) - 1e-6)
    return (a.join(b, ["size_class", "shingle"])
            .where("root_a != root_b and (n_a < n_b or n_a = n_b and key_a < key_b)")
            .where((F.col("place_a") <= F.col("n_a") - common) & (F.col("place_b") <= F.col("n_b") - common))
            .select("key_a", "n_a", "root_a", "key_b", "n_b", "root_b"))


def with_roots(sets: DataFrame, documents: DataFrame, id_col: str, text_col: str, shingle_words: int,
               percent: int) -> DataFrame:
    """``sets`` with a ``root``, the key of a set that stands for all linked ones.

    Links found in one turn join roots, so that later turns have few keys to connect.
    """
    buckets = sets.select("key", "n", "first_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band")
    buckets = stored(buckets.join(shared, "band").withColumn("root", F.col("key")), "buckets")
    full = full_sets(buckets.select("key", "first_id"), documents, id_col, text_col, shingle_words)
    rooted = sets.withColumn("root", F.col("key"))
    for turn in range(HUB_TURNS):
        # another order of the keys gives each bucket another hub
        hubs = buckets.groupBy("band").agg(F.min(F.struct(F.xxhash64("key", F.lit(turn)), "key", "n", "root")).alias("hub"))
        swap = F.col("key") > F.col("hub.key")
        met = lookup_join(buckets, hubs.withColumnRenamed("band", "hub_band"), "band", "hub_band",
                          max_broadcast_rows=MOST_BROADCAST_IDS)
        pairs = met.where(F.col("root") != F.col("hub.root")).select(
            *[F.when(swap, F.col(f"hub.{c}")).otherwise(F.col(c)).alias(f"{c}_a") for c in ("key", "n", "root")],
            *[F.when(swap, F.col(c)).otherwise(F.col(f"hub.{c}")).alias(f"{c}_b") for c in ("key", "n", "root")])
        tops = connected(similar(pairs, full, percent))
        rooted, buckets = rehung(rooted, tops), stored(with_several_roots(rehung(buckets, tops), "band"), "buckets")
    left = stored(buckets.select("key", "n", "root").distinct().join(full, "key"), "unlinked")
    return rehung(rooted, connected(similar(unlinked_pairs(left, percent), full, percent)))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """One row per document: ``id``, number of shingles ``n`` and ``group``, the smallest id linked to it."""
    rows = stored(profiles(documents, id_col, text_col, shingle_words), "profiles")
    sets = stored(rows.where("key is not null and id is not null").groupBy("key")
                  .agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("bands").alias("bands")), "sets")
    rooted = stored(with_roots(sets, documents, id_col, text_col, shingle_words, percent)
                    .select("key", "first_id", "root"), "rooted")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("group"))
    named = stored(rooted.join(groups, "root").select(F.col("key").alias("set"), "group"), "groups")
    # a text with many copies and all empty texts share a key
    return (lookup_join(rows.select("id", "n", "key"), named, "key", "set", max_broadcast_rows=MOST_BROADCAST_IDS)
            .select("id", "n", F.coalesce("group", "id").alias("group")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by shingles of two words."""
    return (near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("group").alias("component_id"),
                    F.col("id").eqNullSafe(F.col("group")).alias("kept")))
