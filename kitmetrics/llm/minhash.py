"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

The hash of a shingle names one of 128 buckets. A bucket's register keeps its
smallest hash in 16 bits: the number of leading zeros and ten bits of what
follows, or zero if the bucket is empty. Documents meet where a band of
neighbouring registers is equal, those whose registers suggest too small an
overlap go, and the others are compared by their full sets.

Two sets of at most ``n`` shingles that are similar enough differ in a quarter of
``n`` shingles at most. With more bands than that, one band holds no difference, so
small sets get just as many bands as they need: none of their links is missed, and a
band tells more than one common shingle. Larger sets have 32 bands of four registers.
They miss a pair at the limit of 80 % with a chance of about 5e-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, recoded, stored, text_steps, words
from kitmetrics.operators.components import connected_components
from kitmetrics.session import checkpoint_dir

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MOST_BANDS = 32
#: Documents of a large band that all others in it are compared with.
LEADERS = 2

#: Chance that two registers of large sets are equal although their smallest hashes differ,
#: times the number of mantissa values: the mean over all leading-zero counts.
CHANCE_EQUAL = 0.16991948715973909


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.

    A text of fewer words is one shingle, and one without words has none.
    """
    bounds, tokens = words(recoded(texts, LOWER))
    coded = tokens.dictionary_encode()
    digest = xxhash.xxh3_64_intdigest
    known = np.array([digest(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)
    hashes = known[coded.indices.to_numpy(zero_copy_only=False)]

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        seed = np.full(len(parts[0]), len(parts), np.uint64)
        return mixed(reduce(lambda total, x: total * np.uint64(0x9E3779B97F4A7C15) + x, parts, seed))

    runs = max(0, len(hashes) - shingle_words + 1)
    shingles = joined([hashes[i:i + runs] for i in range(shingle_words)])
    found = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= shingle_words:
            found.append(np.unique(shingles[start:stop - shingle_words + 1]))
        else:
            short = [hashes[i:i + 1] for i in range(start, stop)]
            found.append(joined(short) if short else np.zeros(0, np.uint64))
    return found


def set_digest(hashes: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(hashes.tobytes())


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 16-bit registers for each sorted set of hashes."""
    sizes = [len(x) for x in sets]
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    place = np.repeat(np.arange(len(sets)), sizes) * BUCKETS + (
        hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    smallest = hashes[first] << np.uint64(BUCKET_BITS)
    # 53 bits, so that the conversion to a float is exact
    _, length = np.frexp((smallest >> np.uint64(11)).astype(np.float64))
    zeros = (53 - length).astype(np.uint64)
    mantissa = (smallest << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    found = np.zeros(len(sets) * BUCKETS, np.uint16)
    found[place[first]] = (((zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)
    return found.reshape(-1, BUCKETS)


def _sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, registers) per document; equal sets have equal digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                [batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(map(set_digest, sets), pa.binary()),
                 pa.array([x.tobytes() for x in registers(sets)], pa.binary())],
                ["doc_id", "n_shingles", "digest", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, registers binary")


def _bands(sizes: np.ndarray, min_percent: int) -> np.ndarray:
    """Bands that sets of these sizes need: more than the shingles in which a similar set can differ."""
    differing = sizes * (100 - min_percent) // min_percent
    return np.minimum(MOST_BANDS, 1 << np.ceil(np.log2(differing + 1)).astype(np.int64))


def _band_keys(nodes: DataFrame, min_percent: int) -> DataFrame:
    """(key, node, size) per set and band that isn't empty.

    A set also has the bands of the smallest set that it can be similar to. Sets so small
    that similar ones are equal have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            packed = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint64).reshape(
                len(batch), -1)
            own = _bands(sizes, min_percent)
            smaller = _bands(-(-sizes * min_percent // 100), min_percent)
            rows, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            bands = MOST_BANDS
            while bands > 1:
                picked = np.flatnonzero((own == bands) | (smaller == bands))
                part = packed[picked].reshape(len(picked), bands, packed.shape[1] // bands)
                total = np.broadcast_to(np.arange(bands, 2 * bands, dtype=np.uint64), part.shape[:2])
                for i in range(part.shape[2]):
                    total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + part[:, :, i])
                row, band = np.nonzero(part.any(axis=2))
                rows.append(picked[row])
                keys.append(total[row, band])
                bands //= 2
            owners = pa.array(np.concatenate(rows))
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)),
                                   batch["node"].take(owners), batch["size"].take(owners)],
                                  ["key", "node", "size"])

    return nodes.select("node", "size", "registers").mapInArrow(run, "key long, node long, size long")


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of sets by their registers, and the number of buckets it rests on.

    Registers that are equal by chance are subtracted.
    """
    used = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    chance = CHANCE_EQUAL / (1 << MANTISSA_BITS)
    return (equal / np.maximum(used, 1) - chance) / (1 - chance), used


def _likely(pairs: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose registers don't rule out the similarity (with a chance of error of 1e-7)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[x].to_pylist()), np.uint16).reshape(-1, BUCKETS)
                    for x in ("registers_a", "registers_b"))
            similarity, used = estimated_similarity(a, b)
            keep = similarity >= min_percent / 100 - np.sqrt(8 / np.maximum(used, 1))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sketches = nodes.select("node", "registers")
    return pairs.join(sketches.toDF("a", "registers_a"), "a").join(
        sketches.toDF("b", "registers_b"), "b").mapInArrow(run, "a long, b long")


def _full_sets(picked: DataFrame, nodes: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of the picked nodes, taken from the texts again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))
            # another text can have the same document id
            own = [set_digest(x) == y for x, y in zip(sets, batch["digest"].to_pylist(), strict=True)]
            yield pa.record_batch([batch["node"], pa.ListArray.from_arrays(pa.array(ends), values)],
                                  ["node", "shingles"]).filter(pa.array(own, pa.bool_()))

    met = nodes.join(picked.distinct(), "node").select("node", "digest", F.col("first_id").alias("id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        met, F.col("doc_id").eqNullSafe(F.col("id"))).select("node", "digest", "text")
    # rows that repeat a document give its set again
    return texts.mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs that are similar enough by their full sets."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return pairs.join(sets.toDF("a", "shingles_a"), "a").join(
        sets.toDF("b", "shingles_b"), "b").where(100 * common >= min_percent * union).select("a", "b")


def _placed(members: DataFrame, small: int) -> DataFrame:
    """(node, size, component, host, centre) of the sets that share a band with another component.

    A band's host is its largest component, and the host's centre a set of it that shares much
    with the others. Bands without a large component have the host -1 and no centre.
    """
    parts = members.groupBy("key", "component").count()
    hosts = parts.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("host"),
        F.max("count").alias("most"), F.count("*").alias("components")).where("components > 1").select(
        "key", F.when(F.col("most") > small, F.col("host")).otherwise(-1).alias("host"))
    centres = members.groupBy("component", "node").agg(F.sum("count").alias("shared")).groupBy(
        F.col("component").alias("host")).agg(F.max_by("node", F.struct("shared", "node")).alias("centre"))
    return members.join(hosts, "key").select("node", "size", "component", "host").distinct().join(
        centres, "host", "left")


def _rare_changes(placed: DataFrame, sets: DataFrame, min_percent: int) -> tuple[DataFrame, DataFrame]:
    """The differences from their host's centre by which sets of different components can be similar.

    Two sets differ in the shingles in which just one of them differs from the centre. If the
    centre is similar to neither, similar sets must therefore share many of these differences.
    With the differences of all sets in one order, the first one that two sets share leaves them
    no more common ones than follow it. The rarest come first, so few sets meet, and those that
    only one component has are left out. Sets similar to the centre are the second result, as pairs.
    """
    none = F.array().cast("array<long>")
    centre = F.coalesce("of_centre", none)
    changed = placed.join(sets, "node").join(sets.toDF("centre", "of_centre"), "centre", "left").select(
        "host", "centre", "node", "size", "component", F.size(centre).alias("centre_size"), F.concat(
            F.array_except("shingles", centre), F.array_except(centre, "shingles")).alias("changes"))
    # similar sets have common differences for the sum of their needs, 2 * total for each; a partner
    # adds the least, for a set of the host, if just too far from the centre, for others if as near
    # to it as can be
    total, spare = 100 + min_percent, 100 - min_percent
    least = F.when(F.col("centre_size") == 0, F.col("size") * (2 * min_percent * total / 100)).when(
        F.col("component") == F.col("host"), F.col("need") + spare * F.col("centre_size")).otherwise(
        F.col("need") - spare * F.col("centre_size"))
    changed = stored(changed.withColumn("need", total * F.size("changes") - spare * F.col("size")).withColumn(
        "least", least))
    changes = changed.select("host", "node", "size", "component", "need", "least",
                             F.explode("changes").alias("change"))
    shared = changes.groupBy("host", "change").agg(
        F.count("*").alias("count"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("host", "change", "count")
    order = Window.partitionBy("host", "node").orderBy(F.desc("count"), F.desc("change"))
    rare = changes.join(shared, ["host", "change"]).withColumn("follow", F.row_number().over(order)).where(
        2 * total * F.col("follow") >= F.col("least") - 0.5).drop("count", "least")
    to_centre = changed.where(
        F.col("centre").isNotNull() & (F.col("component") != F.col("host"))
        & (F.col("need") <= spare * F.col("centre_size"))
    ).select(F.col("centre").alias("a"), F.col("node").alias("b"))
    return stored(rare), to_centre


def _met(rare: DataFrame) -> DataFrame:
    """The rare differences of several components, each with its largest component and a set of that."""
    parts = rare.groupBy("host", "change", "component").agg(
        F.count("*").alias("count"), F.max(F.struct("follow", "node", "size")).alias("first"))
    largest = parts.groupBy("host", "change").agg(
        F.max_by(F.struct("component", "first"), F.struct("count", "component")).alias("most"),
        F.count("*").alias("components")).where("components > 1").select(
        "host", "change", F.col("most.component").alias("largest"), F.col("most.first").alias("first"))
    return rare.join(largest, ["host", "change"])


def _alike(a: str, b: str, min_percent: int) -> Column:
    return 100 * F.least(f"{a}.size", f"{b}.size") >= min_percent * F.greatest(f"{a}.size", f"{b}.size")


def _joined_parts(links: DataFrame, placed: DataFrame) -> DataFrame:
    """(component, into) per component that has a link to a larger one."""
    parts = placed.select("node", "component").distinct()
    sizes = parts.groupBy("component").agg(F.struct(F.count("*").alias("count"), "component").alias("part"))
    parts = parts.join(sizes, "component").select("node", "part")
    ends = links.join(parts.toDF("a", "part_a"), "a").join(parts.toDF("b", "part_b"), "b")
    return ends.groupBy(F.least("part_a", "part_b")["component"].alias("component")).agg(
        F.max(F.greatest("part_a", "part_b"))["component"].alias("into"))


def _further_links(placed: DataFrame, sets: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """Links between components, enough to connect all that have any.

    At each rare difference, the sets of other components are first compared with one set of
    the largest. That joins most components that have links, with no more pairs than
    differences. Only sets of components that are still apart are compared with each other.
    """
    rare, to_centre = _rare_changes(placed, sets, min_percent)
    pairs = _met(rare).alias("m").where("component != largest").where(
        _alike("first", "m", min_percent)).select(F.col("first.node").alias("a"), F.col("node").alias("b"))
    pairs = _likely(pairs.unionByName(to_centre).distinct(), nodes, min_percent)
    links = stored(_verified(pairs, sets, min_percent))
    met = stored(_met(rare.join(_joined_parts(links, placed), "component", "left").withColumn(
        "component", F.coalesce("into", "component")).drop("into")).drop("first"))
    pairs = met.alias("l").join(met.where("component != largest").alias("m"), ["host", "change"]).where(
        (F.col("l.component") != F.col("m.component"))
        & ((F.col("l.component") == F.col("l.largest")) | (F.col("l.node") < F.col("m.node")))
        & (2 * (100 + min_percent) * F.least("l.follow", "m.follow") >= F.col("l.need") + F.col("m.need"))
        & _alike("l", "m", min_percent)
    ).select(F.col("l.node").alias("a"), F.col("m.node").alias("b")).distinct()
    return links.unionByName(_verified(_likely(pairs, nodes, min_percent), sets, min_percent))


def _linked_sets(nodes: DataFrame, docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """(node, component) per set that has a link.

    In small bands all sets are compared, in others a few leaders with all other sets. That
    links most of a large group. Sets that still share a band with another component are
    compared where they share a rare difference from a central set.
    """
    keys = stored(_band_keys(nodes, min_percent))
    shared = keys.groupBy("key").count().where("count > 1")
    members = stored(keys.join(shared, "key").withColumn("place", F.xxhash64("node")))
    small = 4 * LEADERS
    order = Window.partitionBy("key").orderBy("place")
    leading = stored(members.withColumn("number", F.row_number().over(order)).where(
        F.col("number") <= small).where((F.col("count") <= small) | (F.col("number") <= LEADERS)))
    pairs = members.alias("m").join(leading.alias("l"), "key").where(
        (F.col("l.place") < F.col("m.place")) & _alike("l", "m", min_percent)
    ).select(F.col("l.node").alias("a"), F.col("m.node").alias("b")).distinct()
    pairs = stored(_likely(pairs, nodes, min_percent))
    members = members.where(F.col("count") > small).join(
        leading.select("key", "node"), ["key", "node"], "left_anti")
    sets = stored(_full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(
        members.select("node")), nodes, docs, shingle_words))
    links = stored(_verified(pairs, sets, min_percent))
    linked = stored(connected_components(links, "a", "b"))
    members = stored(members.join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node")))
    placed = stored(_placed(members, small))
    if placed.isEmpty():
        return linked
    more = stored(_further_links(placed, sets, nodes, min_percent))
    return linked if more.isEmpty() else connected_components(links.unionByName(more), "a", "b")


def near_duplicate_sets(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document.

    Documents are linked if their sets of shingles share at least ``min_percent`` of all
    shingles that either has. ``component_id`` is the smallest ``doc_id`` that links reach,
    and the document with that id is ``kept``. Words are what lies between ASCII white space,
    with A-Z in lower case; a text of fewer than ``shingle_words`` words is one shingle. A text
    without words has none, no links, and is a group of its own. Rows that share a ``doc_id``
    are compared each by its own text.
    """
    checkpoint_dir(docs.sparkSession)
    sketches = _sketches(docs, shingle_words).checkpoint()
    nodes = sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"),
        F.first("registers").alias("registers")).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()
    linked = nodes.select("digest", "node", "first_id").join(
        _linked_sets(nodes, docs, shingle_words, min_percent), "node", "left").withColumn(
        "component", F.coalesce("component", "node")).checkpoint()
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(smallest, "component").select("digest", "component_id")
    return sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
