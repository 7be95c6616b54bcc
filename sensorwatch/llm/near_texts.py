"""Near-duplicate texts by MinHash.

Many universal hash minima of each text's shingle set are cut into bands; texts
that share a band's key are candidates.  The minima then estimate each pair's
similarity, and what may reach the threshold is compared on the full sets.
Confirmed links are joined into classes by large-star and small-star steps.

Texts with equal sets count as one text throughout.  Within a band's bucket
no list of all pairs is made: each text is first tried with one pivot per
band, which joins large groups of copies; only then are texts that share a
bucket but not yet a class compared, in tiles of bounded size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch.llm.components import components
from sensorwatch.llm.shingles import mixed, shingle_sets
from sensorwatch.llm.storage import stored

#: A pair at similarity 0.8 shares none of 42 bands of 6 minima once in 350,000.
#: Lower thresholds take fewer minima a band, so that as few pairs are missed.
BANDS, ROWS = 42, 6
#: The largest part of the pairs at the threshold that may share no band.
MISSED = 1e-5
#: Minima kept to estimate similarities, those of the bands among them.
MINIMA = 2 * BANDS * ROWS
#: Pairs whose minima agree this much less than the threshold asks are not
#: compared in full: 5 standard deviations of the estimate.
MARGIN = 0.09
#: Texts of a bucket that one task compares with each other.
BLOCK_ROWS = 2048
#: Shingles of all those texts together, about; long texts come in smaller blocks.
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(8)
_FACTORS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ADDENDS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_key binary, bands array<long>, minima binary"


def band_rows(percent: int) -> int:
    """Minima in a band with which pairs of that similarity share one."""
    for rows in range(ROWS, 0, -1):
        if (1 - (percent / 100) ** rows) ** BANDS <= MISSED:
            return rows
    raise ValueError(f"texts that share only {percent}% cannot be found by {BANDS} bands")


def sketches(documents: DataFrame, width: int, band: int = ROWS) -> DataFrame:
    """Set size, set fingerprint, band keys and 8-bit minima of each text with words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for rows, values, starts in shingle_sets(batch.column(1), width):
                begins = starts[:-1]
                minima = np.empty((len(rows), MINIMA), np.uint64)
                for k in range(MINIMA):
                    minima[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _ADDENDS[k], begins)
                minima = mixed(minima)
                bands = minima[:, : BANDS * band].reshape(len(rows), BANDS, band) * _FACTORS[:band]
                bands = mixed(bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                sizes = np.diff(starts)
                keys = np.stack([np.add.reduceat(mixed(values ^ a), begins) for a in _ADDENDS[:2]], axis=1)
                short = (minima & np.uint64(255)).astype(np.uint8)
                columns = [
                    ids.take(pa.array(rows)),
                    pa.array(sizes, pa.int64()),
                    pa.array([k.tobytes() for k in keys], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                    pa.array([m.tobytes() for m in short], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "minima"])

    return documents.select("doc_id", "text").mapInArrow(sketch, SKETCH_SCHEMA)


def agreeing(left: np.ndarray, right: np.ndarray, wanted: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
    """Rows and columns of the ``wanted`` pairs whose minima agree by ``least``, and how much.

    A part of the minima, with a wider margin, rules most pairs out.
    """
    some = range(0, left.shape[1], 6)
    equal = np.zeros(wanted.shape, np.uint8)
    for k in some:
        equal += left[:, k, None] == right[None, :, k]
    x, y = np.nonzero(wanted & (equal >= (least - 2 * MARGIN) * len(some)))
    agree = np.concatenate([(left[i] == right[j]).mean(axis=1) for i, j in _runs(x, y)]) if len(x) else np.zeros(0)
    return x[agree >= least], y[agree >= least], agree[agree >= least]


def _runs(*columns: np.ndarray, length: int = 8192) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), length):
        yield [c[start : start + length] for c in columns]


def overlap(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets' intersection is at least ``percent`` of their union."""
    both = np.concatenate((left, right))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap by ``percent`` of their union.

    ``texts`` has ``doc_id`` and ``text`` of all texts named in ``pairs``.
    """

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for column in (2, 3):
                found: dict[int, np.ndarray] = {}
                for rows, values, starts in shingle_sets(batch.column(column), width):
                    found.update(zip(rows.tolist(), np.split(values, starts[1:-1])))
                sets.append(found)
            linked = [row for row in sets[0].keys() & sets[1].keys() if overlap(sets[0][row], sets[1][row], percent)]
            yield batch.select(["a", "b"]).take(pa.array(sorted(linked), pa.int64()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(confirm, "a long, b long")


def _pivot_pairs(shared: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """Each text with the pivot, of all its buckets', that it agrees with most."""
    minima = sketched.select("doc_id", "minima")
    pairs = shared.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"), "bucket")
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("buckets"))
    # sharing more buckets means agreeing in more minima
    best = pairs.groupBy("a").agg(F.max(F.struct("buckets", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    with_minima = best.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (_matrix(batch.column(i)) for i in (2, 3))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).mean(axis=1) >= least))

    return with_minima.select("a", "b", "minima_a", "minima_b").mapInArrow(check, "a long, b long")


def _matrix(minima: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(minima.to_pylist()), np.uint8).reshape(len(minima), MINIMA)


def _links_between_classes(shared: DataFrame, classes: DataFrame, sketched: DataFrame, texts: DataFrame, width: int, percent: int, least: float) -> DataFrame:
    """Links between texts that share a bucket, but not yet a class.

    The texts of a bucket meet in tiles, which confirm links on the full sets
    themselves.  A link joins two classes within its tile, so a tile returns
    fewer links than it has texts, however many pairs are similar.
    """
    placed = shared.join(classes, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("class"))
    size = F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)
    open_buckets = placed.groupBy("bucket").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.ceil(size).cast("int").alias("blocks"))
    rows = stored(placed.join(open_buckets.where("x <> y").select("bucket", "blocks"), "bucket"), "near-open-buckets")
    rows = rows.join(sketched.select("doc_id", "minima", "bands"), "doc_id").join(texts, "doc_id")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select(
        "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "class", "n_shingles", "minima", "bands", "text"
    )

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        block_of, ids, class_of, sizes = (tile.column(c).to_numpy() for c in ("block", "doc_id", "class", "n_shingles"))
        class_of = class_of.copy()
        minima = _matrix(tile.column("minima").combine_chunks())
        bands = tile.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        band = np.flatnonzero(bands[0] == key[0].as_py())[0]
        lefts, rights = (np.flatnonzero(block_of == k.as_py()) for k in key[1:])
        sets: dict[int, np.ndarray] = {}
        links = []
        for strip in np.array_split(lefts, len(lefts) // 256 + 1):
            apart = class_of[strip][:, None] != class_of[rights][None, :]
            if key[1] == key[2]:
                apart &= ids[strip][:, None] < ids[rights][None, :]
            # sets of very different size cannot overlap enough
            apart &= 100 * np.minimum.outer(sizes[strip], sizes[rights]) >= percent * np.maximum.outer(sizes[strip], sizes[rights])
            for earlier in range(band):  # pairs that met in an earlier band are left to that one
                apart &= bands[strip, earlier][:, None] != bands[rights, earlier][None, :]
            x, y, agree = agreeing(minima[strip], minima[rights], apart, least)
            x, y = strip[x], rights[y]
            new = np.setdiff1d(np.union1d(x, y), list(sets))
            for found, values, starts in shingle_sets(tile.column("text").take(pa.array(new)).combine_chunks(), width):
                sets.update(zip(new[found].tolist(), np.split(values, starts[1:-1])))
            order = np.argsort(-agree, kind="stable")
            for left, right in zip(x[order].tolist(), y[order].tolist()):
                if class_of[left] != class_of[right] and overlap(sets[left], sets[right], percent):
                    class_of[class_of == class_of[right]] = class_of[left]
                    links.append((ids[left], ids[right]))
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate class of every document.

    Two documents are linked if the intersection of their sets of ``width``
    words is at least ``percent`` of the union; a class is everything linked
    directly or through others.  Returns ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (smallest ``doc_id`` of the class) and ``kept``
    (the document is that one).

    Documents without words or text are classes of their own, with 0
    shingles.  Rows without a ``doc_id`` are left out.  Of rows with the same
    one, the last text in sort order counts for all.  Other columns are not
    read.  A ``percent`` too low for the bands is refused.
    """
    given = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    documents = one_row_per_id(given, lambda rows: rows.groupBy("doc_id").agg(F.max("text").alias("text")))
    least = percent / 100 - max(MARGIN, 5 * (percent / 100 * (1 - percent / 100) / MINIMA) ** 0.5)
    facts = stored(sketches(documents, width, band_rows(percent)), "near-sketches")
    smallest = F.min(F.struct("doc_id", "n_shingles", "bands", "minima")).alias("first")
    sketched = stored(facts.groupBy("set_key").agg(smallest).select("set_key", "first.*"), "near-sets")

    buckets = sketched.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    pivot = F.min(F.struct(F.xxhash64("doc_id", "bucket"), "doc_id"))["doc_id"].alias("pivot")
    pivots = buckets.groupBy("bucket").agg(F.count("*").alias("n"), pivot).where("n > 1").drop("n")
    shared = stored(buckets.join(pivots, "bucket"), "near-buckets")
    involved = shared.select("doc_id").distinct()
    texts = stored(documents.select("doc_id", "text").join(involved, "doc_id", "left_semi"), "near-texts")

    links = stored(similar(_pivot_pairs(shared, sketched, least), texts, width, percent), "near-links")
    classes = components(links, "near-classes")
    found = stored(_links_between_classes(shared, classes, sketched, texts, width, percent, least), "near-links")
    if not found.isEmpty():
        classes = components(classes.toDF("a", "b").union(found), "near-classes")

    of_set = sketched.join(classes, F.col("doc_id") == F.col("node"), "left").select("set_key", F.coalesce("component", "doc_id").alias("component_id"))
    found = facts.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left").drop("set_key")
    component = F.coalesce("component_id", "doc_id")
    return given.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def one_row_per_id(documents: DataFrame, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``documents`` with the rows that share a ``doc_id`` reduced; the others are not shuffled."""
    repeated = stored(documents.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return documents
    known = F.col("doc_id").eqNullSafe(F.col("_repeated"))
    repeated = repeated.toDF("_repeated")
    return documents.join(repeated, known, "left_anti").union(reduce(documents.join(repeated, known, "left_semi")).select(documents.columns))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with the first document of each near-duplicate class only.

    Of rows with the same ``doc_id`` one stays.  Rows without one all stay.
    """
    repeats = near_duplicates(documents, width, percent).where("NOT kept").select("doc_id").distinct()
    kept = documents.join(repeats, "doc_id", "left_anti")
    named = one_row_per_id(kept.where("doc_id IS NOT NULL"), lambda rows: rows.dropDuplicates(["doc_id"]))
    return named.union(kept.where("doc_id IS NULL"))
