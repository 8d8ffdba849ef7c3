"""Groups of documents whose word shingles overlap: an exact Jaccard join.

Two documents link when they share enough of their distinct five-word shingles
(A to Z in lower case; a document with fewer words is one shingle).  The join
never compares all pairs:

1. Every set gets a hashed bitmap, wider the larger the set.  Equal sets count as
   one from here on.
2. Sets that can link share one of their first few shingles in any common
   order.  Shingles are ordered by hash, frequent ones last, so a passage that
   many documents share brings together only sets made of little else.
3. Sets under one shingle are compared with the most central of them first.
   What is then still unconnected meets in tiles: blocks of sets of one size
   band and the next.  Similar sets share many shingles, so two sets are compared
   only in the largest group that has both, and bitmaps travel to no other.
4. Bit counts bound each overlap from above.  Tiles hold bitmaps of very large sets
   folded to a greatest width, so pairs of these are tested again at full width.
   The pairs left are decided on the sorted shingle arrays, so only these travel
   with whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlsmith.llm.stages import keep_nothing, perhaps_among
from etlsmith.llm.words import pieces, read_words, runs, sequence_codes, windows
from etlsmith.operators.components import connected
from etlsmith.session import in_few_tasks, settled

TILE_BITS = 1 << 13
FREQUENT_SHINGLES = 1 << 16
TILE_ROWS = 1024
PAIRS_AT_ONCE = 1 << 13
GROUPS_KNOWN = 8
TILE = ["members", "held", "band", "one", "other"]
MEMBER = {"name": "names", "component": "components", "n": "sizes", "side": "sides", "larger": "larger"}


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = read_words(texts, lower=True)
    counts = words.counts()
    codes = sequence_codes(words, windows(words, size)[0], size)
    at = np.append(0, np.cumsum(np.maximum(counts - size + 1, 0)))
    sets = []
    for i, n in enumerate(counts):
        if 0 < n < size:
            sets.append(sequence_codes(words, words.first[i : i + 1], counts[i : i + 1]))
        else:
            own = np.sort(codes[at[i] : at[i + 1]])
            sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def set_name(own: np.ndarray) -> int | None:
    """A number that equal sets share; none for the empty set."""
    return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) if len(own) else None


def signature(own: np.ndarray, most: int | None = None) -> bytes:
    """A bitmap of two to four bits per shingle, ``most`` in all.  Laid in halves over itself, it is that of a smaller set's width."""
    width = max(64, 1 << (2 * len(own)).bit_length())
    bits = np.zeros(min(width, most or width), np.uint8)
    bits[own & np.uint64(len(bits) - 1)] = 1
    return np.packbits(bits).tobytes()


def _describe(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_nothing()
        for batch in batches:
            every = []
            for part in pieces(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                every += sets
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "n": pa.array([len(s) for s in sets], pa.int64()),
                    "name": pa.array(map(set_name, sets), pa.int64()), "bits": pa.array([signature(s, TILE_BITS) for s in sets], pa.binary()),
                    "wide": pa.array([signature(s) if 2 * len(s) >= TILE_BITS else None for s in sets], pa.binary()),
                    "key": pa.nulls(len(sets), pa.int64()), "found": pa.nulls(len(sets), pa.int64()),
                })
            keys, found = np.unique(np.concatenate(every or [np.empty(0, np.uint64)]), return_counts=True)
            keys, found = keys[found > 3], found[found > 3]
            none = lambda kind: pa.nulls(len(keys), kind)
            yield pa.RecordBatch.from_pydict({"id": none(pa.int64()), "n": none(pa.int64()), "name": none(pa.int64()), "bits": none(pa.binary()), "wide": none(pa.binary()), "key": pa.array(keys.view(np.int64)), "found": pa.array(found)})

    return run


def _index(size: int, percent: int, frequent: np.ndarray):
    """Rows of the first shingles of each set, frequent shingles last."""
    flags = np.zeros(1 << 20, bool)
    flags[frequent >> np.uint64(44)] = True

    def common(codes: np.ndarray) -> np.ndarray:
        hit = flags[codes >> np.uint64(44)]
        near = codes[hit]
        if len(near):
            hit[hit] = frequent[np.minimum(np.searchsorted(frequent, near), len(frequent) - 1)] == near
        return hit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            for part in pieces(batch, "text"):
                keys, names, sizes, central = [], [], [], []
                for own in shingle_sets(part.column("text"), size):
                    if (name := set_name(own)) in seen:
                        continue
                    seen.add(name)
                    hit, need = common(own), -(-percent * len(own) // 100)
                    first = np.concatenate([own[~hit], own[hit]])[: len(own) - need + 1]
                    keys.append(first)
                    names.append(name)
                    sizes.append(len(own))
                    central.append(1000 * int(hit.sum()) // len(own))
                lengths = [len(k) for k in keys]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(np.concatenate(keys or [np.empty(0, np.uint64)]).view(np.int64)),
                    "name": pa.array(np.repeat(np.array(names, np.int64), lengths)),
                    "n": pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                    "central": pa.array(np.repeat(np.array(central, np.int32), lengths)),
                })

    return run


def could_link(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """False where bit counts prove that two sets share too little.

    Each bit that only one bitmap has stands for a shingle that the other set lacks.
    """
    only_a, only_b = (np.bitwise_count(x & ~y).sum(-1, dtype=np.int64) for x, y in ((a, b), (b, a)))
    shared = np.minimum(n_a - only_a, n_b - only_b)
    return 100 * shared >= percent * (n_a + n_b - shared)


class Bitmaps:
    """A column of bitmaps whose widths are powers of two, 64 bits or more."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, offsets, held = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 8
        self.start, self.width = ends[:-1], np.diff(ends)
        self.words = np.frombuffer(held, np.uint64, ends[-1]) if len(column) and ends[-1] else np.empty(0, np.uint64)

    def folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Bitmaps of ``rows``, each laid over itself until it is ``width`` words wide."""
        made = np.empty((len(rows), width), np.uint64)
        for own in np.unique(self.width[rows]):
            at = np.flatnonzero(self.width[rows] == own)
            whole = self.words[self.start[rows[at], None] + np.arange(own)]
            made[at] = np.bitwise_or.reduce(whole.reshape(len(at), -1, width), axis=1)
        return made


def possible(maps_a: Bitmaps, maps_b: Bitmaps, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether rows ``a`` and ``b``, pair by pair, could link by what their bitmaps say at the smaller one's width."""
    widths, keep = np.minimum(maps_a.width[a], maps_b.width[b]), np.zeros(len(a), bool)
    for width in np.unique(widths):
        at = np.flatnonzero(widths == width)
        for at in np.split(at, range(PAIRS_AT_ONCE, len(at), PAIRS_AT_ONCE)):
            keep[at] = could_link(maps_a.folded(a[at], width), maps_b.folded(b[at], width), n_a[at], n_b[at], percent)
    return keep


def _promising(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            keep = possible(Bitmaps(batch.column("bits_a")), Bitmaps(batch.column("bits_b")), rows, rows, n_a, n_b, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _first_meetings(batch: pa.RecordBatch, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows, pair by pair, of unconnected sets of like size in each tile that no larger group is known to have both of."""
    parts, n, sides = (batch.column(c).flatten().to_numpy() for c in ("components", "sizes", "sides"))
    larger = batch.column("larger").flatten()
    known = np.zeros((len(n), GROUPS_KNOWN), np.int64)
    lengths = larger.value_lengths().to_numpy()
    known[np.repeat(np.arange(len(n)), lengths), runs(lengths)] = larger.flatten().to_numpy()
    sizes = batch.column("names").value_lengths().to_numpy()
    after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(n)) - 1
    for rows in np.split(np.arange(len(n)), np.flatnonzero(np.diff(np.cumsum(after) // PAIRS_AT_ONCE)) + 1):
        left = np.repeat(rows, after[rows])
        right = left + 1 + runs(after[rows])
        near = 100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right])
        apart = near & (parts[left] != parts[right]) & ((sides[left] != sides[right]) | (sides[left] == 1))
        left, right = left[apart], right[apart]
        met = np.zeros(len(left), bool)
        for group in known.T:
            met |= ((group[left, None] == known[right]) & (group[left, None] != 0)).any(1)
        yield left[~met], right[~met]


def _meeting(percent: int):
    """The rows of each tile that have a set to be compared with there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("names").value_lengths().to_numpy()
            wanted = np.zeros(sizes.sum(), bool)
            for left, right in _first_meetings(batch, percent):
                wanted[left] = wanted[right] = True
            tile, rows = pa.array(np.repeat(np.arange(len(sizes)), sizes)[wanted]), pa.array(np.flatnonzero(wanted))
            made = {c: batch.column(c).take(tile) for c in TILE}
            made |= {c: batch.column(several).flatten().take(rows) for c, several in MEMBER.items()}
            yield pa.RecordBatch.from_pydict(made)

    return run


def _tiles(percent: int):
    """Pairs of sets that first meet in a tile and that bit counts can't rule out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            names, n = (batch.column(c).flatten().to_numpy() for c in ("names", "sizes"))
            maps = Bitmaps(batch.column("bitmaps").flatten())
            for left, right in _first_meetings(batch, percent):
                keep = possible(maps, maps, left, right, n[left], n[right], percent)
                a, b = names[left[keep]], names[right[keep]]
                yield pa.RecordBatch.from_pydict({"a": pa.array(np.minimum(a, b)), "b": pa.array(np.maximum(a, b))})

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                sets = shingle_sets(part.column("text"), size)
                yield pa.RecordBatch.from_pydict({"name": pa.array(map(set_name, sets), pa.int64()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    return run


def _exact(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int, held: int) -> DataFrame:
    """Those of ``pairs`` that link: bit counts first, then the shingles themselves.  ``held`` is the number of sets."""
    side = lambda x: sets.select(F.col("name").alias(x), F.col("n").alias(f"n_{x}"), F.coalesce("wide", "bits").alias(f"bits_{x}"))
    left = settled(in_few_tasks(pairs.join(side("a"), "a").join(side("b"), "b"), held).mapInArrow(_promising(percent), "a long, b long"), "promising")
    named = left.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    wanted = settled(in_few_tasks(sets.join(named, "name").select("id"), held), "wanted")
    whole = in_few_tasks(perhaps_among(docs, "id", wanted).join(wanted, "id", "left_semi"), held).mapInArrow(_sets(size), "name long, shingles binary")
    whole = settled(in_few_tasks(whole.dropDuplicates(["name"]), held), "sets")
    side = lambda x: whole.select(F.col("name").alias(x), F.col("shingles").alias(f"set_{x}"))
    return settled(in_few_tasks(left.join(side("b"), "b").join(side("a"), "a"), held).mapInArrow(_exact(percent), "a long, b long"), "links")


def jaccard_groups(docs: DataFrame, percent: int = 75, size: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable through links, the document's
    own included.  Documents without words (null, empty or blank text) have no
    shingles and stay alone.  Repeated rows come back as often as they come in;
    rows without an id join a group but never name it.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    read = settled(docs.mapInArrow(_describe(size), "id long, n long, name long, bits binary, wide binary, key long, found long"), "described")
    top = read.where("key is not null").groupBy("key").agg(F.sum("found").alias("found")).orderBy(F.desc("found"), "key").limit(FREQUENT_SHINGLES)
    frequent = np.sort(np.array([r.key for r in top.select("key").collect()], np.int64).view(np.uint64))
    rows = read.where("key is null").select("id", "n", "name", "bits", "wide")
    held = rows.count()
    sets = rows.where("name is not null").groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("wide").alias("wide"))
    sets = settled(in_few_tasks(sets, held), "named")

    shared = Window.partitionBy("key")
    postings = (
        docs.mapInArrow(_index(size, percent, frequent), "key long, name long, n int, central int")
        .withColumn("leader", F.max(F.struct("central", "name")).over(shared)["name"])
        .withColumn("least", F.min("name").over(shared))
        .withColumn("most", F.max("name").over(shared))
        .where("least < most")
    )
    postings = settled(in_few_tasks(postings.select("key", "name", "n", "leader", (F.expr("count(*)").over(shared)).alias("held")), held), "postings")
    stars = postings.where("name <> leader").select(F.least("name", "leader").alias("a"), F.greatest("name", "leader").alias("b")).distinct()
    links = _links(docs, sets, stars, size, percent, held)
    parts = connected(links, held=held)

    # A passage puts the same sets under many shingles, so equal groups of sets meet only once.
    open_rows = (
        postings.where("held > 2").select("key", "name", "n").distinct()
        .join(parts.withColumnRenamed("id", "name"), "name", "left")
        .withColumn("component", F.coalesce("component", "name"))
        .withColumn("least", F.min("component").over(shared))
        .withColumn("most", F.max("component").over(shared))
        .withColumn("members", F.bit_xor(F.xxhash64("name")).over(shared))
        .withColumn("held", F.expr("count(*)").over(shared))
        .where("least < most")
        .select("members", "held", "name", "n", "component").distinct()
    )
    # Each set's groups, the largest first, and with each of them the first few before it.
    ranked = (
        open_rows.groupBy("name", "n", "component")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("held")).alias("rank"), "members"))).alias("groups"))
        .withColumn("first", F.slice("groups.members", 1, GROUPS_KNOWN))
        .select("name", "n", "component", "first", F.posexplode("groups").alias("place", "group"))
        .select("name", "n", "component", "group.members", (-F.col("group.rank")).alias("held"), F.slice("first", F.lit(1), F.least("place", F.lit(GROUPS_KNOWN))).alias("larger"))
    )
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent))).cast("int")
    blocks = F.ceil(F.col("held") / TILE_ROWS).cast("int")
    block = F.pmod(F.xxhash64("name"), blocks).cast("int")
    # A tile holds the sets of one block and band (side 0, or 1 if also compared with themselves) and those that they
    # meet (side 2): another block of the same band, and one of the next.
    tiled = (
        ranked.withColumn("band", band).withColumn("block", block).withColumn("others", F.sequence(F.lit(0), blocks - 1))
        .withColumn("at", F.explode(F.expr("""concat(
            transform(others, o -> struct(band as band, block as one, o as other, if(o = block, 1, 0) as side)),
            transform(filter(others, o -> o < block), o -> struct(band as band, o as one, block as other, 2 as side)),
            transform(others, o -> struct(band - 1 as band, o as one, block as other, 2 as side)))""")))
        .select("members", "held", "at.*", "name", "component", "n", "larger")
    )
    gathered = lambda rows, **more: rows.groupBy(*TILE).agg(*(F.collect_list(c).alias(several) for c, several in (MEMBER | more).items())).where("size(names) > 1")
    kinds = "members long, held long, band int, one int, other int, name long, component long, n int, side int, larger array<long>"
    meeting = settled(in_few_tasks(gathered(tiled), held).mapInArrow(_meeting(percent), kinds), "meeting")
    met = gathered(meeting.join(sets.select("name", "bits"), "name"), bits="bitmaps")
    rest = in_few_tasks(met, held).mapInArrow(_tiles(percent), "a long, b long").distinct().join(stars, ["a", "b"], "left_anti")
    links = links.union(_links(docs, sets, rest, size, percent, held))
    parts = connected(links, held=held)

    member = parts.withColumnRenamed("id", "name")
    heads = sets.join(member, "name").groupBy("component").agg(F.min("id").alias("head"))
    heads = settled(in_few_tasks(member.join(heads, "component").select("name", "head"), held), "heads")
    alone = sets.join(heads, "name", "left").select("name", F.coalesce("head", "id").alias("component_id"))
    grouped = rows.where("name is not null").join(alone, "name").select("id", "n", "component_id")
    every = in_few_tasks(grouped, held).union(rows.where("name is null").select("id", "n", "id"))
    return every.toDF(id_column, "n_shingles", "component_id")
