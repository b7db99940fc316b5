"""Near-duplicate documents by b-bit MinHash over word shingles.

A document's MinHash minima give band keys, which bring similar documents
together, and a packed signature of the minima's low bits, from which the
similarity of a candidate pair is estimated by counting equal positions and
correcting for chance collisions. Candidates that may reach the threshold are
confirmed on their full shingle sets.

Groups of copies can be huge, so pairs within a group are never listed.
Documents with equal shingle sets count as one. Each bucket of a band compares
its members with one anchor, which joins nearly all similar documents to
components; only members of buckets that still hold several components are then
compared across components.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplylens.llm.frames import beside_anchor, map_columns
from supplylens.operators.graph import connected_components
from supplylens.session import stored

BANDS, ROWS, BITS = 40, 5, 2
PLANE_WORDS = -(-BANDS * ROWS // 64)
#: Estimates this far below the threshold still count as candidates: six standard
#: deviations of the estimate at a similarity of 0.8.
MARGIN = 0.2


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def shingles(text: str | None, size: int) -> set:
    """Distinct runs of ``size`` words; a shorter text is one shingle, an empty one none."""
    w = words(text)
    if len(w) < size:
        return {tuple(w)} if w else set()
    return set(zip(*(w[i:] for i in range(size)), strict=False))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Sketcher:
    """Shingle count, content key, band keys and packed b-bit signature of texts."""

    def __init__(self, size: int):
        draw = np.random.default_rng(20240229)
        self.size = size
        # Minima of 32 bits tell texts apart well enough, and take half the time of 64.
        self.multiply = draw.integers(0, 1 << 31, BANDS * ROWS, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.add = draw.integers(0, 1 << 32, BANDS * ROWS, np.uint32)[:, None]
        self.band = _mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def hashes(self, text: str | None) -> np.ndarray:
        w = words(text)
        if not w:
            return np.empty(0, np.uint64)
        h = _mix(np.fromiter(map(zlib.crc32, w), np.uint64, len(w)) + (np.fromiter(map(zlib.adler32, w), np.uint64, len(w)) << np.uint64(32)))
        size = min(self.size, len(w))
        total = h[: len(h) - size + 1].copy()
        for i in range(1, size):
            total = _mix(total) + h[i : len(h) - size + 1 + i]
        total = np.sort(_mix(total))  # Sorting and comparing neighbours is faster than np.unique.
        return total[np.append(True, total[1:] != total[:-1])]

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.astype(np.uint32)
        minima = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), 1024):
            block = hashes[start : start + 1024] * self.multiply
            block += self.add
            np.minimum(minima, block.min(axis=1), out=minima)
        return minima

    def sketches(self, texts: list[str | None]) -> tuple[list[int], list[bytes], list[list[int]], list[list[int]]]:
        """Counts, content keys, band keys and signatures, one of each per text; a text without words has no keys."""
        counts, contents = [], []
        minima = np.empty((len(texts), BANDS * ROWS), np.uint64)
        for i, text in enumerate(texts):
            h = self.hashes(text)
            counts.append(len(h))
            contents.append(np.array([h.sum(), _mix(h ^ np.uint64(1)).sum()], np.uint64).tobytes() if len(h) else b"")
            minima[i] = self.minima(h)
        minima = _mix(minima)
        keys = self.band
        for row in range(ROWS):
            keys = _mix(keys ^ minima[:, row::ROWS])
        planes = np.zeros((len(texts), BITS, PLANE_WORDS * 64), np.uint8)
        for bit in range(BITS):
            planes[:, bit, : BANDS * ROWS] = (minima >> np.uint64(bit)) & np.uint64(1)
        signatures = np.packbits(planes, axis=-1).reshape(len(texts), BITS * PLANE_WORDS * 8).view(np.int64)
        filled = lambda values: [v if n else [] for v, n in zip(values.tolist(), counts, strict=True)]
        return counts, contents, filled(keys.view(np.int64)), filled(signatures)

    def sketch(self, text: str | None) -> tuple[int, bytes, list[int], list[int]]:
        return tuple(column[0] for column in self.sketches([text]))


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity estimated from two packed signatures, corrected for chance collisions."""
    differing = None
    for word in range(PLANE_WORDS):
        unequal = None
        for bit in range(BITS):
            x = a[bit * PLANE_WORDS + word].bitwiseXOR(b[bit * PLANE_WORDS + word])
            unequal = x if unequal is None else unequal.bitwiseOR(x)
        count = F.bit_count(unequal)
        differing = count if differing is None else differing + count
    chance = 1 / (1 << BITS)
    return ((1 - differing / F.lit(BANDS * ROWS)) - chance) / (1 - chance)


def _could_match(a: str, b: str, percent: int) -> Column:
    """Whether set sizes and signatures of the two sides allow ``percent`` similarity."""
    n_a, n_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (
        (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
        & (estimated_similarity(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= percent / 100 - MARGIN)
    )


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs(anchor, member)`` whose full shingle sets are similar enough, as ``(src, dst)``."""
    rows = beside_anchor(pairs, texts.select("id", F.col("text").alias("data")))

    def run(batches):
        lead: set = set()
        for batch in batches:
            src, dst = [], []
            anchors, members = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for anchor, member, data in zip(anchors, members, batch.column(3), strict=True):
                own = shingles(data.as_py(), size)
                if member is None:
                    lead = own
                    continue
                both = len(lead & own)
                if 100 * both >= percent * (len(lead) + len(own) - both):
                    src.append(anchor)
                    dst.append(member)
            yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return rows.mapInArrow(run, "src long, dst long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents(doc_id, text)`` whose shingle sets are at least ``percent`` similar.

    Returns one row per distinct id: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over similar documents) and
    ``kept`` (whether that is the document itself). Texts without words,
    null ones included, have no shingles and stand alone. Of different texts
    under one id, only one is used, chosen by a hash of the text.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("version"))

    def setup():
        sketcher = Sketcher(size)

        def run(ids, versions, texts):
            return ids, versions, *sketcher.sketches(texts)

        return run

    schema = "id long, version long, n_shingles long, content binary, bands array<long>, signature array<long>"
    sketches = stored(map_columns(rows.select("id", "version", "text"), schema, setup), "sketches")
    several = F.max("version").alias("latest"), F.min("version").alias("other")
    repeated = stored(sketches.groupBy("id").agg(*several).where("latest > other").select("id", "latest"), "repeated")
    if not repeated.isEmpty():
        sketches, rows = (
            df.join(repeated, "id", "left").where("latest is null or version = latest") for df in (sketches, rows)
        )
    classes = sketches.where("n_shingles > 0").groupBy("content").agg(F.min("id").alias("first"))
    distinct = sketches.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    members = distinct.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("anchor"), F.count("*").alias("n")).where("n > 1")
    shared = stored(members.join(buckets, "bucket"), "buckets")
    # Only texts that share a bucket are compared; they are set apart once, for all comparisons.
    texts = stored(rows.join(shared.select("id").distinct(), "id", "left_semi").select("id", "text"), "texts")

    signed = distinct.select("id", F.struct("n_shingles", "signature").alias("sketch"))
    stars = (
        shared.where("id != anchor")
        .select("anchor", F.col("id").alias("member"))
        .distinct()
        .join(signed.select(F.col("id").alias("anchor"), F.col("sketch").alias("a")), "anchor")
        .join(signed.select(F.col("id").alias("member"), F.col("sketch").alias("m")), "member")
        .where(_could_match("a", "m", percent))
        .select("anchor", "member")
    )
    links = stored(confirmed(stars, texts, size, percent), "links")
    components = _components(links)

    # Buckets that still hold several components: compare each member outside
    # the bucket's largest component with the members of other components.
    placed = stored(
        shared.where("n > 2")
        .join(components, "id", "left")
        .select("bucket", "id", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    mixed = (
        placed.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
        .select("bucket", F.col("largest.component").alias("main"))
    )
    open_members = stored(placed.join(mixed, "bucket"), "open").join(signed, "id")
    more = stored(_links_across(open_members, texts, size, percent), "links")
    if more.limit(1).count():
        components = _components(links.unionByName(more))

    return (
        sketches.groupBy("id")
        .agg(F.max(F.struct("n_shingles", "content")).alias("own"))
        .select("id", "own.*")
        .join(classes, "content", "left")
        .join(components.withColumnRenamed("id", "first"), "first", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "first", "id").alias("component_id"),
            (F.coalesce("component", "first", "id") == F.col("id")).alias("kept"),
        )
    )


def _links_across(members: DataFrame, texts: DataFrame, size: int, percent: int, most: int = 256) -> DataFrame:
    """Links ``(src, dst)`` between the components that share a bucket.

    ``members(bucket, id, component, main, sketch)``. Members outside the
    bucket's largest component lead a task, at most about ``most`` of them, and
    the bucket's members pass by one at a time. No pair becomes a row: only the
    first link between a leading document and another component does.
    """
    m, o = members.alias("m"), members.where("component != main").alias("o")
    differ = (F.col("o.bucket") == F.col("m.bucket")) & (F.col("o.component") != F.col("m.component"))
    possible = differ & _could_match("o.sketch", "m.sketch", percent)
    leading = o.join(m, possible, "left_semi").select("bucket", "id", "component", "sketch")
    leading = stored(leading, "leading")
    passing = m.join(leading.alias("o"), possible, "left_semi").select("bucket", "id", "component")
    parts = leading.groupBy("bucket").agg(F.ceil(F.count("*") / most).alias("parts"))
    rows = (
        leading.join(parts, "bucket")
        .select("bucket", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(0).alias("pass"), "id", "component")
        .unionByName(
            passing.join(parts, "bucket").select(
                "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                F.lit(1).alias("pass"), "id", "component",
            )
        )
        .join(texts, "id")
        .select("bucket", "part", "pass", "id", "component", "text")
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part", "pass")
    )

    def run(batches):
        at, lead = None, None
        for batch in batches:
            found = []
            columns = [c.to_pylist() for c in batch.columns[:5]]
            for *key, passes, doc, component, text in zip(*columns, batch.column(5), strict=True):
                own = shingles(text.as_py(), size)
                if key != at:
                    at, lead = key, _Leading(percent)
                if passes:
                    found += [(other, doc) for other in lead.linked(component, own)]
                else:
                    lead.add(doc, component, own)
            src, dst = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return rows.mapInArrow(run, "src long, dst long").distinct()


class _Leading:
    """Shingle sets of some documents, each compared with the sets that pass by.

    Many documents are indexed by their rarest shingles. With all shingles
    ordered from rare to frequent, two similar sets share one of their first few.
    Pages of one template share frequent shingles only, so they are told apart
    without comparing them. A few documents are compared faster than looked up.
    """

    FEW = 8

    def __init__(self, percent: int):
        self.percent = percent
        self.documents: list[tuple[int, int, set]] = []
        #: Place of every shingle of these documents from rare to frequent.
        self.order: dict = {}
        self.holders: dict | None = None
        self.seen: set = set()

    def add(self, doc: int, component: int, own: set) -> None:
        self.documents.append((doc, component, own))

    def _first(self, own: set) -> list[int]:
        """The shingles of ``own`` of which a similar set holds at least one, if the leading documents know them."""
        known = [self.order[s] for s in own if s in self.order]
        most = len(own) - -(-self.percent * len(own) // 100) + 1 - (len(own) - len(known))
        return sorted(known)[:most] if most > 0 else []

    def _index(self) -> None:
        frequency = Counter(chain.from_iterable(held for _, _, held in self.documents))
        self.order = {s: place for place, s in enumerate(sorted(frequency, key=frequency.get))}
        self.holders = {}
        for place, (_, _, held) in enumerate(self.documents):
            for s in self._first(held):
                self.holders.setdefault(s, []).append(place)

    def _candidates(self, own: set) -> Iterable[int]:
        if len(self.documents) <= self.FEW:
            return range(len(self.documents))
        if self.holders is None:
            self._index()
        return set(chain.from_iterable(self.holders.get(s, ()) for s in self._first(own)))

    def linked(self, component: int, own: set) -> list[int]:
        """Documents of other components similar to ``own``, each reported once per component."""
        found = []
        for place in self._candidates(own):
            doc, other, held = self.documents[place]
            if other == component or (place, component) in self.seen:
                continue
            both = len(held & own)
            if both and 100 * both >= self.percent * (len(held) + len(own) - both):
                self.seen.add((place, component))
                found.append(doc)
        return found


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node"))
    return connected_components(nodes, links).withColumnRenamed("node", "id")
