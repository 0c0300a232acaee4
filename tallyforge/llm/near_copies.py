"""Groups of near-identical documents, found by min-max hashing.

Two documents are linked if the Jaccard likeness of their sets of five-word
shingles reaches a limit, and a group is everything that links connect.

1. Each hash function gives two signature values, the least and the greatest
   hash of the set, so the signature costs half the hashing. The values form
   bands of five, minima and maxima apart. There are so many bands that two sets
   just at the limit share none once in a million pairs: 24 for 0.85, 36 for 0.80.
2. Documents with one set form a class, and its least id stands for all.
3. Within a band, comparing all pairs would grow with the square of a group.
   Instead each band value has one centre, the member whose other bands are the
   most crowded, which in a family of edited copies is the text they stem from.
   Every other member is compared with the centre, on full shingle sets.
   Members that aren't like their centre share the band for another reason, such as a
   passage that many documents have. They are grouped again, by pairs of bands, then by
   three and so on, each time with new centres. Such groups shrink fast, while near
   copies share many bands, so these meet a centre like them or each other.
4. Two members may be alike without being like their centre. The comparison
   also gives each member's difference from the centre, and the size of a
   difference of differences is the difference of the sets. So members that
   weren't linked are joined with others on shared parts of their differences,
   after a bound on what they can share has ruled out nearly all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.components import connected_components
from tallyforge.llm.text import mix, shingle_set
from tallyforge.session import fresh_path, shared_dir

BAND_ROWS = 5
MISSED_PAIRS = 1e-6
# Equal sets: equal in size and in two 64-bit hashes.
SAME_SET = ["n_shingles", "set_hash", "set_check"]
# Members less alike than this aren't compared by their differences from the centre.
SAME_FAMILY = 0.5
# So many pairs of ids may be broadcast, some 10 MB.
BROADCAST_PAIRS = 200_000


def band_count(percent: int) -> int:
    """The even number of bands that sets alike to ``percent`` need to share one."""
    shares_band = (min(percent, 99) / 100) ** BAND_ROWS
    return 2 * math.ceil(math.log(MISSED_PAIRS) / math.log(1 - shares_band) / 2)


def band_values(shingles: np.ndarray, bands: int, seed: int = 11) -> np.ndarray:
    """One 64-bit value for each band of a set's min-max signature."""
    random = np.random.default_rng(seed)
    functions = bands * BAND_ROWS // 2
    factors = random.integers(1, 2**63, functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    masks = random.integers(0, 2**63, functions, dtype=np.uint64)
    least, greatest = np.empty(functions, np.uint64), np.empty(functions, np.uint64)
    for k in range(functions):
        hashed = (shingles ^ masks[k]) * factors[k]
        least[k], greatest[k] = hashed.min(), hashed.max()
    rows = np.concatenate((least, greatest)).reshape(bands, BAND_ROWS)
    total = np.arange(bands, dtype=np.uint64)
    for k in range(BAND_ROWS):
        total = mix(total + rows[:, k])
    return total


def _signatures(n_bands: int):
    """Sign each row's shingle set: its size, two hashes and its band values."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
            bands = [band_values(s, n_bands).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([int(np.bitwise_xor.reduce(mix(s)).view(np.int64)) if len(s) else None
                           for s in sets], pa.int64()),
                 pa.array([b if b is None else int(b[0]) for b in bands], pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "set_check", "bands"])
    return sign


def _compare(percent: int):
    """Compare each row's text with its centre's: link, set sizes and difference.

    Members less like it than a family have no difference and ``alike``, their likeness.
    Others have that only if they may be near copies of such members: it differs by no
    more than copies differ.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_of = lru_cache(64)(shingle_set)
        for batch in batches:
            linked, alike, sizes, differences = [], [], [], []
            for text, centre in zip(batch["text"].to_pylist(), batch["centre_text"].to_pylist()):
                a, b = shingle_set(text), set_of(centre)
                difference = np.setxor1d(a, b, assume_unique=True)
                union = (len(a) + len(b) + len(difference)) // 2
                shared = union - len(difference)
                linked.append(100 * shared >= percent * union)
                near = 100 * shared >= (100 * SAME_FAMILY + 100 - percent) * union
                alike.append(None if near else shared / union)
                sizes.append(len(a))
                differences.append(difference.view(np.int64) if shared >= SAME_FAMILY * union else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], batch["centre"], batch["crowd"], pa.array(linked, pa.bool_()), pa.array(alike, pa.float64()),
                 pa.array(sizes, pa.int64()), pa.array(differences, pa.list_(pa.int64()))],
                names=["doc", "centre", "crowd", "linked", "alike", "size", "difference"])
    return compare


def _texts_of_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (doc, centre and others) with both texts.

    Few pairs are sent to the texts, so that only the texts they need are shuffled.
    """
    docs = texts.select(F.col("doc_id").alias("doc"), "text")
    centres = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text"))
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
        centres = centres.join(F.broadcast(pairs.select("centre").distinct()), "centre", "left_semi")
    return docs.join(pairs, "doc").join(centres, "centre")


def _compared_with_centres(texts: DataFrame, banded: DataFrame, percent: int) -> DataFrame:
    """The members of each band (doc, band) compared with a centre, until all have one like them."""
    spark = texts.sparkSession

    def stored(rows: DataFrame, label: str) -> DataFrame:
        # Unlike a checkpoint, a table doesn't carry on the estimated sizes of all joins so far.
        path = fresh_path(spark, f"near-copy-{label}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    groups = banded.select("doc", F.col("band").alias("group"), F.col("band").alias("last"))
    score, bands, results = None, None, None
    while True:
        crowds = groups.groupBy("group").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
        crowded = groups.join(crowds, "group")
        if score is None:
            score = crowded.groupBy("doc").agg(F.sum("crowd").alias("score"))
        crowded = stored(crowded.join(score, "doc"), "groups")
        if results is None:
            bands = crowded.select("doc", F.col("group").alias("band"))
        elif crowded.isEmpty():
            return results
        centres = crowded.groupBy("group").agg(
            F.max(F.struct("score", (-F.col("doc")).alias("minus_doc"))).alias("best"))
        members = (crowded.join(centres.select("group", (-F.col("best.minus_doc")).alias("centre")), "group")
                   .where(F.col("doc") != F.col("centre")))
        pairs = stored(members.groupBy("doc", "centre").agg(F.max("crowd").alias("crowd")), "pairs")
        compared = (_texts_of_pairs(texts, pairs).select("doc", "centre", "crowd", "text", "centre_text")
                    .mapInArrow(_compare(percent), "doc long, centre long, crowd long, linked boolean, alike double, "
                                                   "size long, difference array<long>").checkpoint())
        results = compared if results is None else results.unionByName(compared)
        left = members.join(compared.where("alike IS NOT NULL").select("doc", "centre", "alike"), ["doc", "centre"])
        # Of those like a family, only near copies of members that aren't may have lost a link.
        unlike = left.where(F.col("alike") < SAME_FAMILY).groupBy("group").agg(F.max("alike").alias("most_alike"))
        left = left.join(unlike, "group").where(
            (F.col("alike") < SAME_FAMILY) | (F.col("alike") <= F.col("most_alike") + 1 - percent / 100))
        # Each further group adds a band, in rising order, so none is formed twice.
        groups = (left.select("doc", "group", "last").join(bands, "doc").where(F.col("band") > F.col("last"))
                  .select("doc", F.xxhash64("group", "band").alias("group"), F.col("band").alias("last")))


def _links_beside_centres(compared: DataFrame, percent: int) -> DataFrame:
    """Links between members of one centre's family of which one isn't linked to it."""
    family = (compared.where((F.col("crowd") > 2) & F.col("difference").isNotNull())
              .dropDuplicates(["centre", "doc"]))
    parts = family.select("centre", "doc", "linked", "size", F.size("difference").alias("differs"),
                          F.explode("difference").alias("part"))
    shared = (parts.groupBy("centre", "part").agg(F.count(F.lit(1)).alias("holders"))
              .where("holders > 1"))
    parts = parts.join(shared, ["centre", "part"])
    kind = ["centre", "linked", "size", "differs", "common"]
    members = parts.groupBy("centre", "doc", "linked", "size", "differs").agg(
        F.count(F.lit(1)).alias("common")).checkpoint()

    # |a xor b| is at most this share of |a| + |b| if a and b are alike enough, and at
    # least what remains if they have all common parts of the smaller one in common.
    # A family has few kinds of members by these sizes, however many members it has.
    share = (100 - percent) / (100 + percent)
    within_bound = ((F.col("one.centre") == F.col("other.centre"))
                    & (F.col("one.differs") + F.col("other.differs")
                       - 2 * F.least("one.common", "other.common")
                       <= share * (F.col("one.size") + F.col("other.size")) + 1e-6))
    kinds = members.select(*kind).distinct()
    able = kinds.where(~F.col("linked")).alias("one").join(kinds.alias("other"), within_bound)
    able = able.select("one.*").unionByName(able.select("other.*")).distinct()
    rarest_first = Window.partitionBy("centre", "doc").orderBy("holders", "part")
    parts = (parts.select("centre", "doc", "part", "holders")
             .join(members.join(able, kind, "left_semi"), ["centre", "doc"])
             .withColumn("rank", F.row_number().over(rarest_first)))

    # Two members with n parts in common share one among the first of each that
    # leave fewer than n behind, so a few rare parts are enough to find the pair.
    one, other = parts.where(~F.col("linked")).alias("one"), parts.alias("other")
    least = F.greatest(F.lit(1), F.ceil((
        F.col("one.differs") + F.col("other.differs")
        - share * (F.col("one.size") + F.col("other.size")) - 1e-6) / 2))
    pairs = one.join(other, within_bound & (F.col("one.part") == F.col("other.part"))
                     & (F.col("one.doc") != F.col("other.doc"))
                     & (F.col("one.rank") <= F.col("one.common") - least + 1)
                     & (F.col("other.rank") <= F.col("other.common") - least + 1))
    pairs = pairs.select("one.centre", F.col("one.doc").alias("a"), F.col("other.doc").alias("b")).distinct()
    sides = {side: family.select("centre", F.col("doc").alias(side), F.col("size").alias(f"size_{side}"),
                                 F.col("difference").alias(f"parts_{side}")) for side in "ab"}
    sizes = F.col("size_a") + F.col("size_b")
    difference = (F.size("parts_a") + F.size("parts_b")
                  - 2 * F.size(F.array_intersect("parts_a", "parts_b")))
    return (pairs.join(sides["a"], ["centre", "a"]).join(sides["b"], ["centre", "b"])
            .where(100 * (sizes - difference) >= percent * (sizes + difference)).select("a", "b"))


def group_near_copies(docs: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id of the row's group and ``kept`` marks that
    document. Texts without words are alike to nothing and stay. Rows that share a
    doc_id count as one document. A row without a doc_id has no component; it stays
    and links nothing.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = texts.mapInArrow(
        _signatures(band_count(percent)),
        "doc_id long, n_shingles long, set_hash long, set_check long, bands array<long>").checkpoint()

    sets = signed.where(F.col("doc_id").isNotNull() & F.col("set_hash").isNotNull())
    classes = sets.groupBy(*SAME_SET).agg(
        F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    banded = classes.select("doc", F.explode("bands").alias("band"))
    compared = _compared_with_centres(texts, banded, percent)
    same_set = (sets.join(classes.drop("bands"), SAME_SET)
                .select(F.col("doc_id").alias("a"), F.col("doc").alias("b")))
    links = (compared.where("linked").select(F.col("doc").alias("a"), F.col("centre").alias("b"))
             .unionByName(_links_beside_centres(compared, percent)).unionByName(same_set))
    groups = connected_components(links)
    component = F.coalesce("component", "doc_id")
    return (signed.join(groups, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
