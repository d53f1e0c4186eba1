"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each large source is cut into blocks of equal text volume. The mix is a row of periods
of about ``PERIOD_BLOCKS`` blocks, in each of which a source with weight ``w`` has ``w``
blocks. ``w`` is a fraction: block ``k`` belongs to the period in which ``(k + 1/2) / w``
lies, so a source has one block more in some periods than in others and keeps to its
weight over any length. Within a period of ``W`` slots, block ``k`` of a source with up to
``w`` blocks there is released at slot ``floor(k W / w)`` and due by slot
``ceil((k + 1) W / w)``, and every slot goes to the released block that is due first.
This keeps each source within a block or two of its share at any point of the mix.

When a source ends, the others go on by their weights, in periods worked out anew.

There can be any number of small sources, so their rows find their places one by one:
at the time at which a source that runs evenly at its own weight comes to a point in
the row. The point is drawn by hash, so that sources of one size don't move in step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
PERIOD_BLOCKS = 1000
PARTS = 1 << 20  # weights are whole numbers of such parts of a block
SLICE_BITS = 12
REST = ""

_PLAN = "array<struct<source:string, weight:bigint, stretches:array<struct<period:bigint, offsets:array<int>>>>>"


def period_slots(weights: Mapping[str, int]) -> dict[str, list[int]]:
    """The slots of each source's blocks in one period, by earliest deadline first."""
    total = sum(weights.values())
    coming = [(0, -(-total // w), name, 0) for name, w in weights.items() if w]
    heapq.heapify(coming)
    ready: list[tuple[int, str, int]] = []
    slots: dict[str, list[int]] = {name: [] for name in weights}
    for slot in range(total):
        while coming and coming[0][0] <= slot:
            _, due, name, k = heapq.heappop(coming)
            heapq.heappush(ready, (due, name, k))
        _, name, k = heapq.heappop(ready)
        slots[name].append(slot)
        if (k := k + 1) < (w := weights[name]):
            heapq.heappush(coming, (k * total // w, -(-(k + 1) * total // w), name, k))
    return slots


def stretches(blocks: Mapping[str, int], weights: Mapping[str, int]) -> tuple[int, dict[str, list[dict]]]:
    """The slots of a period, and for each source the stretches of the mix it takes part in.

    ``weights`` are in parts of a block for each period. A stretch says with which period
    it begins and at which slots of its periods the source's blocks lie.
    """
    most = {name: -(-w // PARTS) for name, w in weights.items()}
    length = max(PERIOD_BLOCKS, sum(most.values()))
    last = {name: (2 * blocks[name] - 1) * PARTS // (2 * w) for name, w in weights.items()}
    out: dict[str, list[dict]] = {name: [] for name in weights}
    start, left = 0, list(weights)
    while left:
        total = sum(most[name] for name in left)
        for name, slots in period_slots({name: most[name] for name in left}).items():
            out[name].append({"period": start, "offsets": [slot * length // total for slot in slots]})
        start = min(last[name] for name in left) + 1
        left = [name for name in left if last[name] >= start]
    return length, out


def _volume(text: str) -> Column:
    return F.coalesce(F.length(text), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, *, power: float = 0.5,
                block_chars: int = BLOCK_CHARS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", size: Column | None = None, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with its place in a mix of the sources.

    ``weights`` gives each source's target share of the text; sources it does not
    name, and rows without a source, form one more source under the name ``""``,
    which takes its own volume's share unless it is named too. Without ``weights``
    the shares are the volumes raised to ``power``, which lifts small sources. Within
    a source rows follow the hash of their id. A block holds ``block_chars`` characters,
    to within a row; a row longer than a block leaves the blocks it runs over empty.

    Adds ``mix_source``, ``mix_block`` (block within the source), ``mix_slot`` (place in
    the mix) and ``mix_offset`` (characters of the source before the row); order by slot
    and offset to read the mix. Slots with an even number hold one block each, those with
    an odd number rows of sources that have under a thousandth of the text; some stay
    empty. Every row is there once: null and empty texts take no room, rows that repeat
    an id all stay, and an empty table gives an empty result. Columns of these names are
    replaced.
    ``size`` overrides the row's volume, for frames that leave the text out.
    """
    spark = docs.sparkSession
    volume = size if size is not None else _volume(text_col)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(source_col).cast("string"), F.lit(REST)).alias("name"),
                       F.xxhash64(F.lit(seed), id_col).alias("key"), volume.alias("size"))
    rows = rows.withColumn("slice", F.shiftrightunsigned("key", 64 - SLICE_BITS))
    raised = F.when(F.col("size") > 0, F.pow("size", F.lit(float(power)))).otherwise(0.0)
    volumes = (rows.groupBy("name").agg(F.sum("size").alias("size")).withColumn("raised", raised)
               .rollup("name").agg(F.sum("size").alias("size"), F.sum("raised").alias("raised")))  # the null name has the total
    if weights is None:
        # At most 1000 sources can hold a thousandth of the text or more.
        top = {r["name"]: r for r in volumes.orderBy(F.desc("size"), F.isnotnull("name")).limit(1001).collect()}
        whole = top.pop(None, None)
        total, shares = (whole["size"] or 0, whole["raised"] or 1.0) if whole else (0, 1.0)
        held = {name: r["size"] for name, r in top.items() if r["size"] and r["size"] * 1000 >= total}
        targets = {name: top[name]["raised"] for name in held}
    else:
        names = F.col("name").isin([n for n in weights if n != REST]) | F.isnull("name")
        held = {r["name"]: r["size"] or 0 for r in volumes.where(names).collect()}
        total = held.pop(None, 0)
        held[REST] = total - sum(held.values())
        own = held[REST] / max(1, total - held[REST]) * sum(weights.values())
        targets = {REST: own or 1} | dict(weights)
        shares = sum(targets.values())
        rows = rows.withColumn("name", F.when(F.col("name").isin(list(targets)), F.col("name")).otherwise(REST))
    parts = {name: max(1, round(PERIOD_BLOCKS * PARTS * target / shares)) for name, target in targets.items()}
    length, plan = stretches({name: held.get(name, 0) // block_chars + 1 for name in parts}, parts)

    # Characters before each slice of a source, then before each row within its slice.
    slices = rows.groupBy("name", "slice").agg(F.sum("size").alias("held"))
    of_source = Window.partitionBy("name")
    earlier = of_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("name", "slice", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
                           F.sum("held").over(of_source).alias("volume"))
    within = Window.partitionBy("name", "slice").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(slices, ["name", "slice"])
              .withColumn("offset", F.col("before") + F.col("ahead"))
              .withColumn("block", F.floor(F.col("offset") / block_chars)))
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(
        [{"source": name, "weight": parts[name], "stretches": found} for name, found in plan.items()])), _PLAN)))

    # The block's period, and how many of the source's blocks lie in earlier ones.
    period = F.expr(f"(2 * block + 1) * {PARTS} div (2 * weight)")
    before = F.expr(f"(2 * period * weight + {PARTS - 1}) div {2 * PARTS}")
    now = F.element_at(F.filter("stretches", lambda s: s["period"] <= F.col("period")), -1)
    of_block = F.col("period") * length + F.get(now["offsets"], (F.col("block") - before).cast("int"))
    # A small source's row: how far its source has come at a point within the row, in periods.
    point = F.col("offset") + F.col("size") * (F.col("key").bitwiseAND(0xFFFFFFFF) / float(1 << 32))
    pace = F.pow("volume", F.lit(float(power))) / float(shares) * float(PERIOD_BLOCKS * block_chars)
    of_row = F.when(F.col("volume") > 0, F.floor(point / pace * length)).otherwise(0)
    slot = F.when(F.isnull("source"), 2 * of_row + 1).otherwise(2 * of_block)
    kept = [c for c in docs.columns if c not in ("mix_source", "mix_block", "mix_slot", "mix_offset")]
    return (placed.join(F.broadcast(table), F.col("name") == F.col("source"), "left")
            .withColumn("period", period)
            .select(*[F.col("doc")[c].alias(c) for c in kept], F.col("name").alias("mix_source"),
                    F.col("block").alias("mix_block"), slot.cast("long").alias("mix_slot"),
                    F.col("offset").alias("mix_offset")))
