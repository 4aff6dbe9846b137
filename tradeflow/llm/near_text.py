"""Near-duplicate documents by min-max hashing of word shingles.

Each document's distinct shingles are hashed under a number of permutations, and both the
smallest and the largest value of each permutation are kept: two signature values for one
pass over the shingles.  Bands of these values put similar documents into common buckets.

Documents with equal shingle sets are one class and only its smallest id goes on.  In every
bucket all members are first compared with one pivot, on their full shingle sets, and the
links found merge into components.  In buckets that still hold several components, every
member outside the pivot's component is then compared with all others, so that no link of a
bucket is left out, while a bucket of thousands of copies mostly needs one comparison each.
Comparisons run in groups of bounded size; only the links found leave a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.groups import dealt, grouped
from tradeflow.llm.staging import Staging
from tradeflow.llm.words import for_python, hash_words, mix, shingles, text_blocks

BANDS = 32
#: Largest chance that a pair at the threshold shares no band.
MISSED = 1e-4
#: Documents on each side of one group of comparisons.
GROUP = 128
SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
SETS = "doc_id long, hashes binary"
LINKS = "u long, v long"


def band_rows(threshold: float) -> int:
    """Signature values per band: as many as keep the chance of a miss below ``MISSED``."""
    rows = 2
    while (1 - threshold ** (rows + 2)) ** BANDS <= MISSED:
        rows += 2
    return rows


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    found = shingles(hash_words(batch.column(batch.schema.get_field_index("text"))), words)
    return [np.unique(found.hashes[a:b]) for a, b in zip(found.first, found.last)]


def _bands(sets: list[np.ndarray], rows: int) -> np.ndarray:
    """One row of band hashes for each (non-empty) set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    draw = np.random.default_rng(20_011).integers(1, 1 << 32, (BANDS, rows // 2, 2), np.uint32)
    out = np.zeros((len(sets), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), band + 1, dtype=np.uint64)
        for factor, shift in draw[band]:
            value = low * (factor | np.uint32(1))
            value ^= value >> np.uint32(15)
            value *= shift | np.uint32(1)
            for least in (np.minimum.reduceat(value, starts), np.maximum.reduceat(value, starts)):
                key = mix(key + least.astype(np.uint64))
        out[:, band] = key
    return out


def sketch(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """Set size, set fingerprint and band hashes of each document (no bands for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_blocks(big)):
            sets = _sets(batch, words)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            prints = np.array([(s.sum(), np.bitwise_xor.reduce(mix(s))) for s in sets],
                              dtype=np.uint64).view(np.int64)
            filled = [s for s in sets if len(s)]
            bands = _bands(filled, rows).view(np.int64).ravel() if filled else np.zeros(0, np.int64)
            offsets = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return for_python(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The sorted distinct shingle hashes of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for big in batches for b in text_blocks(big)):
            sets = _sets(batch, words)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["doc_id", "hashes"])

    return for_python(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SETS)


def _group_links(ids: np.ndarray, probe: np.ndarray, sets: list[np.ndarray],
                 percent: int) -> Iterator[tuple[int, int]]:
    """Links between each probe and all other documents of a group."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    present = np.zeros(codes.max() + 1, dtype=np.int64)
    for k in np.flatnonzero(probe):
        own = codes[starts[k]:starts[k] + sizes[k]]
        present[own] = 1
        common = np.add.reduceat(present[codes], starts)
        present[own] = 0
        linked = 100 * common >= percent * (sizes + sizes[k] - common)
        yield from ((int(ids[k]), int(x)) for x in ids[linked] if x != ids[k])


def links(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Linked pairs among ``compared`` (``part``, ``doc_id``, ``probe``).

    In each ``part`` every probe is compared with all documents of the part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in grouped(batches, "part"):
            rows = part.sort_by([("doc_id", "ascending"), ("probe", "descending")])
            ids = rows["doc_id"].to_numpy()
            one = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            hashes = rows["hashes"].take(pa.array(one)).to_pylist()
            found = list(_group_links(ids[one], rows["probe"].to_numpy()[one],
                                      [np.frombuffer(h, np.uint64) for h in hashes], percent))
            if found:
                u, v = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())],
                                                 names=["u", "v"])

    return dealt(compared.join(sets, "doc_id"), "part").mapInArrow(run, LINKS)


def _with_pivots(shared: DataFrame) -> DataFrame:
    """The star of each bucket: its pivot as probe, and its members in blocks of ``GROUP``."""
    pivots = shared.groupBy("bucket").agg(F.max_by("doc_id", F.struct("shares", -F.col("doc_id")))
                                          .alias("pivot"))
    pairs = shared.join(pivots, "bucket").where("doc_id <> pivot").select("pivot", "doc_id").distinct()
    blocks = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("blocks"))
    part = F.xxhash64("pivot", "block").alias("part")
    members = (pairs.join(blocks, "pivot")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
               .select(part, "doc_id", F.lit(False).alias("probe")))
    probes = (blocks.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select(part, F.col("pivot").alias("doc_id"), F.lit(True).alias("probe")))
    return members.union(probes)


def _with_strays(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Every bucket that holds several components: strays as probes against all members.

    Strays are the documents outside the bucket's chosen component.  A bucket is a grid of
    blocks, strays by members, so that each stray meets each member once.
    """
    labelled = (shared.join(components, shared.doc_id == components.node, "left")
                .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"), "shares"))
    buckets = (labelled.groupBy("bucket")
               .agg(F.max_by("component", F.struct("shares", -F.col("doc_id"))).alias("chosen"),
                    F.min("component").alias("least"), F.max("component").alias("most"),
                    F.count(F.lit(1)).alias("members"))
               .where("least < most").select("bucket", "chosen", "members"))
    mixed = labelled.join(buckets, "bucket").withColumn("stray", F.expr("component <> chosen"))
    strays = mixed.where("stray").groupBy("bucket").agg(F.count(F.lit(1)).alias("strays"))
    mixed = (mixed.join(strays, "bucket")
             .withColumn("down", F.ceil(F.col("strays") / GROUP))
             .withColumn("across", F.ceil(F.col("members") / GROUP)))
    part = F.xxhash64("bucket", "i", "j").alias("part")
    zero = F.lit(0).cast("long")
    rows = (mixed.withColumn("i", F.explode(F.sequence(zero, F.col("down") - 1)))
            .withColumn("j", F.pmod(F.xxhash64("doc_id"), F.col("across")))
            .select(part, "doc_id", F.lit(False).alias("probe")))
    probes = (mixed.where("stray").withColumn("j", F.explode(F.sequence(zero, F.col("across") - 1)))
              .withColumn("i", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("down")))
              .select(part, "doc_id", F.lit(True).alias("probe")))
    return rows.union(probes)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked where their distinct ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.  ``component_id`` is the smallest
    ``doc_id`` reachable by links and ``kept`` marks that document.  A text of fewer words
    is one shingle; null, empty and blank texts have none and are linked with nothing.
    Other columns are ignored.  ``doc_id`` must be unique and not null.
    """
    staging = Staging(docs.sparkSession, "near-text")
    sketches = staging.keep(sketch(docs, words, band_rows(percent / 100)), "sketches")
    prints = ["set_a", "set_b", "n_shingles"]
    classes = staging.keep(sketches.where("n_shingles > 0").groupBy(*prints)
                           .agg(F.min("doc_id").alias("first")), "classes")
    banded = (sketches.select("doc_id", "bands")
              .join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("bucket")))
    several = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = staging.keep(banded.join(several, "bucket").select("bucket", "doc_id"), "buckets")
    shares = shared.groupBy("doc_id").agg(F.count(F.lit(1)).alias("shares"))
    sets = staging.keep(shingle_sets(docs.join(shares, "doc_id", "left_semi"), words), "sets")
    shared = staging.keep(shared.join(shares, "doc_id"), "shares")
    stars = staging.keep(links(_with_pivots(shared), sets, percent), "links")
    found = connected_components(stars, staging)
    rest = staging.keep(links(_with_strays(shared, found), sets, percent), "links")
    found = connected_components(stars.union(rest), staging)
    members = (sketches.select("doc_id", *prints).join(classes, prints, "left")
               .join(found, F.col("first") == F.col("node"), "left"))
    component = F.coalesce("component", "first", "doc_id")
    return members.select("doc_id", "n_shingles", component.alias("component_id"),
                          (component == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id.

    Ids may be null, which counts as largest, or repeat.  Of equal rows without words one stays too.
    ``docs`` may have any other columns.  ``stored`` says that it has each row of some files once,
    which saves a copy (see ``Staging.keyed``).
    """
    keyed = Staging(docs.sparkSession, "distinct-text").keyed(docs.select(F.struct("*").alias("row")), stored)
    found = (near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "row.text"))
             .select(F.col("doc_id").alias("row_key"), "component_id"))
    wordless = ~F.coalesce("row.text", F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    rows = keyed.select("row_key", "row.doc_id", F.when(wordless, F.to_json("row")).alias("wordless"))
    group = F.when(F.col("wordless").isNull(), F.col("component_id")).alias("group")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("least")
    kept = rows.join(found, "row_key").groupBy("wordless", group).agg(least).select("least.row_key")
    return keyed.join(kept, "row_key", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: three-word shingles, similarity 0.85."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, words=3, percent=85)
