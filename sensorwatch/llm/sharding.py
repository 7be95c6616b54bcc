"""Even shards that keep linked documents together, by label propagation.

Each linked document starts in the shard of its largest hub (a group of linked
documents): hubs are dealt out whole, large ones first, small ones in bundles.
Documents in several hubs may have more neighbours elsewhere.  So in every
turn each hub counts where its members are, each linked document asks to move
to the shard where most of its neighbours are, and the shards admit only what
their quota leaves room for, until nothing moves.  Documents without links
fill up the shards, and a last pass evens out the row counts exactly.

All steps are joins and groupings; only the sizes of shards, large hubs and
bundles, some hundred numbers per shard, reach the driver.
"""

import heapq
import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.storage import stored

SHARDS = 16
#: Turns after which documents that still move, if there are any, stay.
TURNS = 50
#: A hub with more than this part of a shard's rows is dealt out by itself.
LARGE = 0.01
#: Bundles of small hubs, per shard.
BUNDLES = 256
#: Linked rows a shard may hold beyond its even share of them while documents move.
SLACK = 0.05
#: Rows that share one numbering task at most, about.
NUMBERED_TOGETHER = 100_000


def propagate_labels(nodes: DataFrame, links: DataFrame, shards: int = SHARDS, turns: int = TURNS) -> DataFrame:
    """Each node's shard: ``id``, ``shard`` (0 to ``shards`` - 1), ``linked`` and ``near``.

    ``nodes`` has a unique ``id``; ``links`` has ``id`` and ``hub``: nodes of
    the same hub are neighbours.  Nodes without links keep their hashed shard.
    """
    start = nodes.select("id", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    shared = links.groupBy("hub").agg(F.count("*").alias("members")).where("members > 1")
    links = stored(links.join(shared, "hub"), "shard-links")
    share = nodes.count() // shards
    moving = stored(_deal_hubs(links, share, shards), "shard-state")
    for turn in range(turns):
        asked, moves = _turn(moving.select("id", "shard"), links, share, shards, turn)
        if not moves:
            break
        moving = stored(asked.join(moving.select("id", "near"), "id"), "shard-state")
    return start.join(moving.withColumnRenamed("shard", "moved"), "id", "left").select(
        "id", F.coalesce("moved", "shard").alias("shard"), F.col("moved").isNotNull().alias("linked"), F.coalesce("near", "id").alias("near")
    )


def _deal_hubs(links: DataFrame, share: int, shards: int) -> DataFrame:
    """Each linked document's first shard: that of its largest hub.

    ``near`` is equal for the members of a small hub.  Only a hub too large
    for the room in any shard is divided.
    """
    largest = links.groupBy("id").agg(F.max(F.struct("members", "hub")).alias("top")).select("id", "top.*")
    large = F.col("members") > LARGE * share
    key = F.when(large, F.col("hub")).otherwise(F.pmod(F.xxhash64("hub"), F.lit(shards * BUNDLES)))
    lot = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30))
    keyed = largest.select("id", key.alias("key"), large.alias("large"), lot.alias("lot"), F.when(large, F.col("id")).otherwise(F.col("hub")).alias("near"))
    keyed = stored(keyed, "shard-keys")
    sizes = [(r["n"], r["key"], r["large"]) for r in keyed.groupBy("key", "large").agg(F.count("*").alias("n")).collect()]
    filled = [(0, s) for s in range(shards)]
    homes = []
    for size, hub, divisible in sorted(sizes, reverse=True):
        done = 0
        while done < size:
            held, shard = heapq.heappop(filled)
            part = size - done
            if divisible and held < share:
                part = min(part, share - held)
            begin, end = ((n << 30) // size for n in (done, done + part))
            homes.append({"key": hub, "large": divisible, "begin": begin, "end": end, "shard": shard})
            heapq.heappush(filled, (held + part, shard))
            done += part
    listed = F.from_json(F.lit(json.dumps(homes)), "array<struct<key:long,large:boolean,begin:long,end:long,shard:int>>")
    homes = links.sparkSession.range(1).select(F.inline(listed))
    return keyed.join(F.broadcast(homes), ["key", "large"]).where("lot >= begin AND lot < end").select("id", "shard", "near")


def _sizes(rows: DataFrame, shards: int) -> list[int]:
    """Rows of each shard: as many numbers as there are shards."""
    found = {r["shard"]: r["n"] for r in rows.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def _turn(moving: DataFrame, links: DataFrame, share: int, shards: int, turn: int) -> tuple[DataFrame, int]:
    """One round of requests and admissions: the new shards, and how many documents move.

    Documents without links take no room, since they can go anywhere later.
    """
    sizes = _sizes(moving, shards)
    quota = max(share, (1 + SLACK) * sum(sizes) / shards)
    seated = stored(links.join(moving, "id"), "shard-seated")
    votes = seated.groupBy("hub", "members", "shard").agg(F.count("*").alias("votes")).withColumn("tie", F.xxhash64("hub", "shard"))
    # a full shard attracts no new documents, yet keeps those that are there
    is_open = _pick([n < quota for n in sizes], F.col("shard"))
    best = votes.groupBy("hub").agg(F.max(F.when(is_open, F.struct("votes", "tie", "shard"))).alias("best"))
    # with equal votes the hub's own order of shards decides, so that its members agree
    gain = F.col("best.votes") - F.col("votes")
    better = (gain > 0) | ((gain == 0) & (F.col("best.tie") > F.col("tie")))
    better = better & (F.col("members") <= quota)  # a larger hub cannot be together anyway
    wishes = votes.join(best, "hub").select(
        "hub", "shard", F.struct(F.coalesce(better, F.lit(False)).alias("asks"), gain.alias("gain"), F.col("best.shard").alias("target"), "members", "hub").alias("wish")
    )
    asked = seated.select("id", "hub", "shard").join(wishes, ["hub", "shard"]).groupBy("id", "shard").agg(F.max("wish").alias("wish"))
    asked = stored(asked.select("id", "shard", "wish.*"), "shard-asked")
    small = F.col("members") <= LARGE * quota
    coming = asked.where("asks").select(F.col("target").alias("shard"), small.alias("small"))
    few, many = _sizes(coming.where("small"), shards), _sizes(coming.where("NOT small"), shards)
    leaving = _sizes(asked.where("asks"), shards)
    if not sum(leaving):
        return moving, 0
    room = [max(0.0, quota - n + out) for n, out in zip(sizes, leaving)]
    # small hubs go first and move as a whole; the members of large ones share what is left
    first = [min(1.0, r / n) if n else 1.0 for r, n in zip(room, few)]
    rest = [min(1.0, max(0.0, r - n) / m) if m else 1.0 for r, n, m in zip(room, few, many)]
    target = F.coalesce("target", "shard")
    lot = F.pmod(F.xxhash64(F.when(small, F.col("hub")).otherwise(F.col("id")), F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
    moves = F.col("asks") & (lot < F.when(small, _pick(first, target)).otherwise(_pick(rest, target)))
    moved = stored(asked.select("id", F.when(moves, F.col("target")).otherwise(F.col("shard")).alias("shard"), moves.alias("moves")), "shard-moved")
    return moved.select("id", "shard"), moved.where("moves").count()


def even_out(placed: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shards whose row counts differ by one at most, and each row's slot.

    ``placed`` has ``id``, ``shard``, ``linked`` and ``near``, which is equal
    for rows to number one after the other.  Rows beyond a shard's even share,
    unlinked ones first, fill the shards below theirs.  Adds
    ``slot``, gapless from 0 within each shard.  Rows are numbered in small
    groups whose offsets come from their counts.
    """
    total = sum(sizes := _sizes(placed, shards))
    parts = max(64, total // (shards * NUMBERED_TOGETHER))
    part = F.pmod(F.xxhash64("near", F.lit(1)), F.lit(parts)) + F.when(F.col("linked"), 0).otherwise(parts)
    placed = placed.withColumn("part", part)
    order = Window.partitionBy("shard").orderBy("part")
    offsets = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", (F.sum("n").over(order) - F.col("n")).alias("offset"))
    )
    row = F.row_number().over(Window.partitionBy("shard", "part").orderBy("near", "id"))
    numbered = placed.withColumn("row", row).join(offsets, ["shard", "part"]).withColumn("slot", F.col("offset") + F.col("row") - 1)

    share = [total // shards + (s < total % shards) for s in range(shards)]
    before, spare = [0], []  # surplus rows ahead of each shard's; the free ranges of the others
    for s in range(shards):
        before.append(before[-1] + max(0, sizes[s] - share[s]))
    filled = 0
    for s in range(shards):
        if sizes[s] < share[s]:
            spare.append((filled, s, sizes[s]))
            filled += share[s] - sizes[s]
    surplus = _pick(before[:shards], F.col("shard")) + F.col("slot") - _pick(share, F.col("shard"))
    shard, slot = F.col("shard"), F.col("slot")
    over = slot >= _pick(share, F.col("shard"))
    new_shard, new_slot = F.lit(None).cast("int"), F.lit(None).cast("long")
    for first, s, held in spare:  # the last range that begins at or before the row's number
        new_shard = F.when(surplus >= first, F.lit(s)).otherwise(new_shard)
        new_slot = F.when(surplus >= first, surplus - first + held).otherwise(new_slot)
    return numbered.select(
        "id",
        F.when(over, new_shard).otherwise(shard).alias("shard"),
        F.when(over, new_slot).otherwise(slot).cast("long").alias("slot"),
    )


def shard_documents(documents: DataFrame, shards: int = SHARDS, turns: int = TURNS) -> DataFrame:
    """Every document's shard; documents with equal texts are linked.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` (``rows``: shard counts differ by one at most),
    ``shard``, ``slot`` and ``grown_shard`` (NULL under this law).  Equal texts
    that fit in one shard share one, unless hardly any text is single.  A NULL
    text counts as an empty one.  ``doc_id`` must be unique.  An empty table
    gives an empty result; other columns are not read.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    facts = stored(
        documents.select(
            F.col("doc_id").alias("id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("hub"),
        ),
        "shard-documents",
    )
    placed = stored(propagate_labels(facts.select("id"), facts.select("id", "hub"), shards, turns), "shard-placed")
    return facts.join(even_out(placed, shards), "id").select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
