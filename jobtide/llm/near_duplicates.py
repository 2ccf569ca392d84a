"""Near-duplicate documents by b-bit MinHash.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. Each distinct word sequence gets 200 minima.
Groups of five minima make 40 band keys, and documents that share a key are
candidates; two low bits of every minimum make a packed signature, from which
bit counts estimate the similarity, corrected for bits that agree by chance.
A parity map (one bit per hash value, set when an odd number of shingles fall on
it) then bounds it: two maps never differ in more bits than the sets differ in
shingles. What is left is confirmed on whole shingle sets.

Only links between groups that are still apart matter for the result. So the
candidates are confirmed in passes: each document's best partner with a smaller
doc_id first, then eight times as many, until no document has an untested one
outside its group. One confirmed link to a smaller doc_id per document already
joins a whole group. This loses no confirmed link and caps none, yet a group of
thousands of copies costs about one comparison per document instead of all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.shingles import normalised, shingle_set
from jobtide.llm.store import components, stored
from jobtide.sources.tables import read_table

SIMILARITY_PERCENT = 75
BANDS, ROWS = 40, 5
MINIMA = BANDS * ROWS
SIGNATURE_WORDS = -(-2 * MINIMA // 64)
#: Over six standard deviations of the estimate below the similarity asked for, as bits of short texts agree by chance less evenly.
ESTIMATE_MARGIN = 0.25
#: Members of a bucket that one comparison holds; larger buckets are compared block by block.
BLOCK = 1024
FIRST_PARTNERS, MORE_PARTNERS = 1, 8
PARITY_BITS = 4096
#: Shingle hashes of recent texts that a confirming task keeps, in values of eight bytes.
HELD_HASHES = 4_000_000

_rng = np.random.default_rng(77)
_FACTOR = (_rng.integers(1, 1 << 32, MINIMA, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_BAND = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_TIE = np.uint64(0x9E3779B97F4A7C15)
_EVEN_BITS = np.uint64(0x5555555555555555)


def _minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a shingle set."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    out = (_FACTOR * short[:1024]).min(axis=1)
    for start in range(1024, len(short), 1024):
        np.minimum(out, (_FACTOR * short[start : start + 1024]).min(axis=1), out=out)
    return out


def _packed(minima: np.ndarray) -> bytes:
    """Two low bits of every minimum in a row of 64-bit words."""
    low = np.zeros(SIGNATURE_WORDS * 32, np.uint8)
    low[:MINIMA] = minima & 3
    quads = low.reshape(-1, 4)
    return (quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6).astype(np.uint8).tobytes()


def _band_keys(minima: np.ndarray) -> np.ndarray:
    keys = (minima.reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(axis=1, dtype=np.uint64)
    return (keys ^ (keys >> np.uint64(29)) ^ np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).astype(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            rows = []
            for text in part.column("text"):
                words = normalised(text.as_py())
                hashes = shingle_set(words)
                if len(hashes):
                    minima = _minima(hashes)
                    rows.append((len(hashes), hashlib.md5(words).digest(), _band_keys(minima), _packed(minima)))
                else:
                    rows.append((0, None, None, None))
            size, digest, bands, bits = zip(*rows, strict=True)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(digest, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "bits"],
            )


def signatures(documents: DataFrame) -> DataFrame:
    """Per document: size of the shingle set, digest of its words, band keys and packed signature."""
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        _signed, "doc_id long, n_shingles long, digest binary, bands array<long>, bits binary"
    )


def _parity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parity map of each text's shingle set."""
    for batch in batches:
        maps = []
        for text in batch.column("text"):
            places = (shingle_set(normalised(text.as_py())) % np.uint64(PARITY_BITS)).astype(np.int64)
            maps.append(np.packbits(np.bincount(places, minlength=PARITY_BITS) & 1).tobytes())
        yield pa.record_batch([batch.column("doc_id"), pa.array(maps, pa.binary())], ["doc_id", "parity"])


def _best_partners(limit: int):
    """For rows sorted by bucket: each document's best partners outside its group, of those with smaller ids.

    At most ``limit`` for each document; ``more`` tells that it has others.
    """

    def best(a: np.ndarray, b: np.ndarray, est: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, ...]:
        if not len(a):
            return a, b, est, more
        # Equal estimates are ordered by a hash, so that no document is the partner of a whole group.
        tie = (b.astype(np.uint64) ^ a.astype(np.uint64) * _TIE) * _TIE
        order = np.lexsort((tie, -est, a))
        a, b, est, more = a[order], b[order], est[order], more[order]
        fresh = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        cut = a[more]
        a, b, est = a[fresh], b[fresh], est[fresh]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        more = np.isin(a, np.append(cut, a[place >= limit]))
        top = place < limit
        return a[top], b[top], est[top], more[top]

    def compare(rows: pa.Table) -> pa.RecordBatch:
        bucket, doc, group, size = (rows.column(c).to_numpy() for c in ("bucket", "doc_id", "component", "n_shingles"))
        bits, parity = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint64).reshape(len(doc), -1) for c in ("bits", "parity"))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, bool))]
        held = 0
        for step in range(1, len(doc)):
            at = np.flatnonzero(bucket[step:] == bucket[:-step])
            if not len(at):
                break
            to = at + step
            apart = (group[at] != group[to]) & (100 * np.minimum(size[at], size[to]) >= SIMILARITY_PERCENT * np.maximum(size[at], size[to]))
            at, to = at[apart], to[apart]
            unlike = bits[at] ^ bits[to]
            unlike = np.bitwise_count((unlike | unlike >> np.uint64(1)) & _EVEN_BITS).sum(axis=1)
            est = (1 - unlike / np.float32(MINIMA) - 0.25) / 0.75
            near = np.flatnonzero(est >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN)
            at, to, est = at[near], to[near], est[near].astype(np.float32)
            differ = np.bitwise_count(parity[at] ^ parity[to]).sum(axis=1, dtype=np.int64)
            both = size[at] + size[to]
            near = 100 * (both - differ) >= SIMILARITY_PERCENT * (both + differ)
            at, to, est = doc[at[near]], doc[to[near]], est[near]
            found.append((np.maximum(at, to), np.minimum(at, to), est, np.zeros(len(at), bool)))
            held += len(at)
            if held > 500_000:
                found, held = [best(*map(np.concatenate, zip(*found, strict=True)))], 0
        return pa.record_batch([pa.array(c) for c in best(*map(np.concatenate, zip(*found, strict=True)))], ["a", "b", "est", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            if not rows.num_rows:
                continue
            bucket = rows.column("bucket").to_numpy()
            whole = int(np.flatnonzero(bucket == bucket[-1])[0])  # the last bucket may go on in the next batch
            rest = rows.slice(whole)
            if whole:
                yield compare(rows.slice(0, whole))
        if rest is not None and rest.num_rows:
            yield compare(rest)

    return run


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole shingle sets are similar enough."""
    held: dict[int, np.ndarray] = {}
    room = HELD_HASHES

    def hashes(doc_id: int, text: pa.Scalar) -> np.ndarray:
        nonlocal room
        if doc_id not in held:
            found = shingle_set(normalised(text.as_py()))
            room -= len(found)
            if room < 0:
                held.clear()
                room = HELD_HASHES - len(found)
            held[doc_id] = found
        return held[doc_id]

    for batch in batches:
        keep = []
        ids = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True)
        for (a, b), text_a, text_b in zip(ids, batch.column("text_a"), batch.column("text_b"), strict=True):
            one, two = hashes(a, text_a), hashes(b, text_b)
            common = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(one) + len(two) - common))
        yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id (smallest linked doc_id), kept.

    Texts without words (null, empty, white space) have no shingles and link with
    nothing; texts of fewer than five words link only with the same words. Rows
    without a doc_id are grouped with nothing and kept, with a null component_id.
    Rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    rows = stored(signatures(documents), "signatures")
    classes = rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    classes = stored(classes.where("first_id is not null"), "classes")
    distinct = rows.where("n_shingles > 0").join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keys = distinct.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low <> high").select("key")
    members = stored(keys.join(shared, "key"), "buckets")
    compared = members.select("doc_id").distinct()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(compared, "doc_id", "left_semi")
    texts = stored(texts.dropDuplicates(["doc_id"]), "texts")
    nodes = distinct.select("doc_id", "n_shingles", "bits").dropDuplicates(["doc_id"])
    nodes = stored(nodes.join(texts.mapInArrow(_parity, "doc_id long, parity binary"), "doc_id"), "nodes")

    groups = nodes.select(F.col("doc_id").alias("id"), F.col("doc_id").alias("component"))
    limit = FIRST_PARTNERS
    while True:
        group_of = groups.select(F.col("id").alias("doc_id"), "component")
        spans = members.join(group_of, "doc_id").groupBy("key")
        spans = spans.agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        live = spans.where("low <> high").select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
        blocked = (
            members.join(live, "key")
            .join(nodes.join(group_of, "doc_id"), "doc_id")
            .withColumn("own", F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("bucket", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
            .select("bucket", "doc_id", "component", "n_shingles", "bits", "parity")
        )
        near = blocked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_best_partners(limit), "a long, b long, est float, more boolean")
        place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("est"), F.xxhash64("a", "b"), "b"))
        ranked = near.groupBy("a", "b").agg(F.max("est").alias("est"), F.max("more").alias("more")).withColumn("place", place)
        ranked = stored(ranked.where(F.col("place") <= limit + 1), "candidates")
        pairs = ranked.where(F.col("place") <= limit).select("a", "b")
        both = (
            pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
        )
        confirmed = stored(both.mapInArrow(_confirmed, "a long, b long"), "confirmed")
        if not confirmed.isEmpty():
            stars = components(confirmed.union(groups.where("id <> component")))
            roots = stars.select("component").distinct().select(F.col("component").alias("id"), "component")
            groups = stars.union(roots)
            groups = stored(groups.union(nodes.select("doc_id", "doc_id").join(groups, F.col("doc_id") == F.col("id"), "left_anti")), "groups")
        if ranked.where((F.col("place") > limit) | F.col("more")).isEmpty():
            break
        limit *= MORE_PARTNERS

    joined = rows.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
    joined = joined.join(groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one of each near-duplicate group, the one with the smallest doc_id."""
    copies = near_duplicate_groups(documents).where("not kept").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
