"""Near-duplicate documents by DartMinHash signatures.

Every distinct word shingle of a text owns a region as wide as its weight.
Hashed darts land in these regions over time; a dart belongs to one of the
signature's coordinates, and the earliest dart of each coordinate is kept.
Two texts keep the same dart with a probability equal to their weighted
Jaccard similarity, and the work is proportional to the darts thrown, not to
shingles times coordinates.

Signatures are cut into bands.  Texts that share a band are compared with one
leader of that band, exactly, on their shingle sets.  Links found that way form
the groups.  Bands whose texts still lie in several groups are compared again
with new leaders while that links many texts.  In the bands then left, every
text outside the largest group meets all others, many at a time within a task,
so texts that share a band are never left uncompared and no pairs are stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.bitmaps import bitmap_of, may_hold
from marquee.llm.storage import in_batches, stored
from marquee.llm.words import as_lists, distinct_pairs, mix, shingles, slices, split_words

# Odd 64-bit constants that keep the hashes for arrival, weight and coordinate apart.
_ARRIVAL, _WIDTH, _SLOT = (np.uint64(x) for x in (0xD1B54A32D192ED03, 0x8CB92BA72F3D8DD7, 0xA0761D6478BD642F))

# Shingles on either side of a cell of texts that meet in one task; each text counts as so many more.
CELL, PER_TEXT = 1 << 20, 256


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n: int, coordinates: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets, one row each.

    ``owner`` is sorted and says to which set each element belongs.  The darts
    of an element arrive one after another with exponential gaps, per unit of
    weight, and depend on the element's hash alone.  Each set looks at darts up
    to a time by which all coordinates are probably hit; sets with a coordinate
    still open look twice as far.  Sets without elements get zeros.
    """
    out = np.zeros((n, coordinates), np.uint64)
    total = np.bincount(owner, weights, n)
    horizon = np.where(total > 0, coordinates * (np.log(coordinates) + 3) / np.maximum(total, 1e-300), 0)
    open_sets = total > 0
    cells = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), cells)
    cell = np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
    owners, widths = owner[at], np.minimum(1.0, weights[at] - cell)
    seeds = mix(elements[at] + cell.astype(np.uint64) * _WIDTH)
    while open_sets.any():
        live = np.flatnonzero(open_sets[owners])
        when, darts, k = np.zeros(len(live)), [], 0
        while len(live):
            k += 1
            dart = mix(seeds[live] + np.uint64(k * int(_ARRIVAL) % 2**64))
            when = when - np.log(_uniform(dart))
            near = when < horizon[owners[live]]
            live, when, dart = live[near], when[near], dart[near]
            inside = _uniform(mix(dart ^ _WIDTH)) < widths[live]
            darts.append((owners[live][inside], when[inside], dart[inside]))
        who, time, dart = (np.concatenate(x) for x in zip(*darts))
        slot = who * coordinates + (mix(dart + _SLOT) % np.uint64(coordinates)).astype(np.int64)
        order = np.argsort(-time, kind="stable")
        earliest = np.zeros(n * coordinates, np.uint64)
        earliest[slot[order]] = dart[order] | np.uint64(1)  # of equal places, the last assigned stays
        found = earliest.reshape(n, coordinates)
        done = open_sets & (found != 0).all(1)
        out[done] = found[done]
        open_sets &= ~done
        horizon = np.where(open_sets, horizon * 2, horizon)
    return out


def _fingerprint(size: int, weighting: str, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in slices(batches):
            hashes, owner = shingles(split_words(batch.column("text")), size)
            owner, hashes, counts = distinct_pairs(owner, hashes)
            n = batch.num_rows
            weights = counts.astype(float) if weighting == "count" else np.ones(len(counts))
            signature = dart_signatures(owner, hashes, weights, n, bands * rows)
            keys = mix((signature.reshape(n, bands, rows) * powers).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            per_text = np.bincount(owner, minlength=n)
            marks = mix(hashes + counts.astype(np.uint64) * _WIDTH) if weighting == "count" else hashes
            sums = np.zeros((2, n), np.uint64)
            for row, values in zip(sums, (marks, mix(marks ^ _ARRIVAL))):
                np.add.at(row, owner, values)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    as_lists(keys[per_text > 0].ravel().view(np.int64), np.where(per_text > 0, bands, 0), pa.int64()),
                    as_lists((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), per_text, pa.int32()),
                    as_lists(np.minimum(counts, 2**31 - 1).astype(np.int32) if weighting == "count" else np.zeros(0, np.int32),
                             per_text if weighting == "count" else np.zeros(n, np.int64), pa.int32()),
                ],
                names=["id", "set_a", "set_b", "bands", "shingles", "counts"],
            )

    return run


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels (id, group) after joining the groups that ``links`` (a, b) connect.

    Each pass gives every group the smallest label among its neighbours and
    follows it; chains halve, so the passes grow with the logarithm of the
    longest chain.
    """
    edges = (
        links.join(labels.select(F.col("id").alias("a"), F.col("group").alias("ga")), "a")
        .join(labels.select(F.col("id").alias("b"), F.col("group").alias("gb")), "b")
        .where("ga <> gb").select("ga", "gb").distinct()
    )
    edges = stored(edges, "group-links")
    if edges.isEmpty():
        return labels
    both = edges.union(edges.select("gb", "ga")).toDF("old", "other")
    roots = stored(both.groupBy("old").agg(F.least("old", F.min("other")).alias("new")), "group-roots")
    while True:
        target = roots.select(F.col("old").alias("new"), F.col("new").alias("next"))
        lower = (
            both.join(roots.select(F.col("old").alias("other"), F.col("new").alias("near")), "other")
            .groupBy("old").agg(F.min("near").alias("near"))
        )
        step = stored(
            roots.join(target, "new").join(lower, "old")
            .select("old", F.least("next", "near").alias("new"), (F.least("next", "near") < F.col("new")).alias("moved")),
            "group-roots",
        )
        roots = step.select("old", "new")
        if step.where("moved").isEmpty():
            break
    return stored(
        labels.join(roots, F.col("group") == F.col("old"), "left").select("id", F.coalesce("new", "group").alias("group")),
        "group-labels",
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    weighting: str = "presence",
    bands: int = 25,
    rows: int = 5,
) -> DataFrame:
    """One row per row of ``docs``: its id and ``group_id``, the smallest id among its near-duplicates.

    Texts are near-duplicates when the Jaccard similarity of their shingles is
    at least ``similarity``; ``weighting="count"`` weighs a shingle by how often
    it occurs.  Groups are closed under links.  Words are split at white space,
    A-Z in lower case; a text shorter than a shingle is one shingle.  Texts
    that are null, empty or blank have equal (empty) sets and form one group.
    A row with a null id gets a null group.  Rows that repeat an id are
    returned as often as they occur.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = stored(
        in_batches(
            source.where("id is not null"),
            _fingerprint(shingle_words, weighting, bands, rows),
            "id long, set_a long, set_b long, bands array<long>, shingles array<int>, counts array<int>",
        ),
        "dart-signatures",
    )
    same = ["set_a", "set_b"]
    # Stored, so that Spark can split the rows of a set that very many texts have.
    leaders = stored(prints.groupBy(*same).agg(F.min("id").alias("group")), "set-leaders")
    members = stored(prints.select("id", *same).join(leaders, same).select("id", "group"), "equal-sets")
    distinct = prints.join(members.where("id = group").select("id").distinct(), "id", "left_semi")
    slots = distinct.select("id", F.explode("bands").alias("band"))
    shared = slots.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    slots = stored(slots.join(shared.select("band"), "band"), "shared-bands")
    labels = stored(slots.select("id", F.col("id").alias("group")).distinct(), "group-labels")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(labels.select(F.xxhash64("id"))))
    candidates = in_batches(
        prints.select("id", "shingles", "counts", F.xxhash64("id").alias("hash")), _candidates(wanted), "id long, shingles array<int>, counts array<int>"
    )
    sets = stored(candidates.join(labels.select("id"), "id", "left_semi").dropDuplicates(["id"]), "candidate-sets")
    turn, left = 0, 1
    while left:
        heads = stored(_leaders(slots, labels, turn), "leaders")
        links = stored(_links(slots, labels, heads, sets, turn, similarity, weighting), "links")
        labels = _merged(labels, links)
        slots = stored(_open_bands(slots, labels), "shared-bands")
        turn, left = turn + 1, slots.count()
        if links.count() * 20 < left:
            labels = _merged(labels, stored(_remaining_links(slots, labels, sets, similarity, weighting), "links"))
            break
    groups = members.join(labels.select(F.col("id").alias("group"), F.col("group").alias("root")), "group", "left")
    result = groups.select(F.col("id").alias(id_col), F.coalesce("root", "group").alias("group_id"))
    unnamed = source.where("id is null").select(F.col("id").alias(id_col), F.lit(None).cast("long").alias("group_id"))
    return result.unionByName(unnamed)


def _open_bands(slots: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of bands whose texts lie in several groups."""
    several = slots.join(labels, "id").groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return slots.join(several.select("band"), "band")


def _candidates(wanted):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = may_hold(wanted.value, batch.column("hash").to_numpy().view(np.uint64))
            yield batch.select(["id", "shingles", "counts"]).filter(pa.array(some))

    return run


def _leaders(slots: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Each band's leaders ``a`` and their groups ``ga``: first its smallest id, later two texts in changing orders."""
    orders = [F.col("id")] if turn == 0 else [F.xxhash64(F.lit(2 * turn + k), "id", "band") for k in range(2)]
    heads = slots.join(labels, "id").groupBy("band").agg(F.array(*[F.min_by(F.struct("id", "group"), order) for order in orders]).alias("heads"))
    heads = heads.select("band", F.explode(F.array_distinct("heads")).alias("head"))
    return heads.select("band", F.col("head.id").alias("a"), F.col("head.group").alias("ga"))


def _links(
    slots: DataFrame, labels: DataFrame, heads: DataFrame, sets: DataFrame, turn: int, similarity: float, weighting: str
) -> DataFrame:
    """Verified links between each band's leaders and its texts of other groups.

    In the first turn a text meets only the smallest of its bands' leaders: one
    pair per text settles most bands.  Later turns have few bands left; there a
    text meets every leader.
    """
    pairs = slots.join(labels, "id").join(heads, "band").where("group <> ga").select("a", F.col("id").alias("b"))
    pairs = pairs.distinct() if turn else pairs.groupBy("b").agg(F.min("a").alias("a"))
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"), F.col("counts").alias("ca"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"), F.col("counts").alias("cb"))
    both = pairs.join(right, "b").join(left, "a")
    if weighting == "count":
        return in_batches(both, _weighted_links(similarity), "a long, b long")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(common >= similarity * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def _remaining_links(slots: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float, weighting: str) -> DataFrame:
    """Links that connect all similar texts that share a band and lie in different groups.

    In each band the texts outside its largest group lead, and meet every text.
    Leaders and texts are dealt into cells of bounded size, so a band that very
    many texts share is spread over many tasks.
    """
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n) if weighting == "count" else F.size("shingles")
    texts = stored(slots.join(labels, "id").join(sets.select("id", (size + PER_TEXT).alias("cost")), "id"), "open-bands")
    bands = (
        texts.groupBy("band", "group").agg(F.sum("cost").alias("cost"))
        .groupBy("band").agg(
            F.max_by("group", F.struct("cost", "group")).alias("largest"),
            F.ceil(F.sum("cost") / CELL).alias("parts"),
            F.ceil((F.sum("cost") - F.max("cost")) / CELL).alias("lead_parts"),
        )
    )
    texts = texts.join(bands, "band")
    one_of = lambda parts: F.pmod(F.xxhash64("id", "band"), F.col(parts))
    each_of = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    leading = texts.where("group <> largest").select(
        "id", "group", "band", F.lit(True).alias("leads"), one_of("lead_parts").alias("lead_part"), each_of("parts").alias("part")
    )
    meeting = texts.select(
        "id", "group", "band", F.lit(False).alias("leads"), each_of("lead_parts").alias("lead_part"), one_of("parts").alias("part")
    )
    cells = leading.union(meeting).join(sets, "id").groupBy("band", "lead_part", "part")
    return cells.applyInArrow(_cell_links(similarity, weighting), "a long, b long")


def _elements(cell: pa.Table, weighting: str) -> tuple[np.ndarray, np.ndarray]:
    """All texts' shingles and where each text's begin; a weighted shingle is there once per occurrence, numbered."""
    lists = cell.column("shingles").combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
    if weighting == "count":
        counts = cell.column("counts").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(counts)])
        values = (np.repeat(values, counts) << 32) + np.arange(ends[-1]) - np.repeat(ends[:-1], counts)
        starts = ends[starts]
    return values, starts


def _cell_links(similarity: float, weighting: str):
    def run(cell: pa.Table) -> pa.Table:
        leaders, texts = cell.filter(cell["leads"]), cell.filter(pc.invert(cell["leads"]))
        values, starts = _elements(leaders, weighting)
        order = np.argsort(values, kind="stable")
        owner, values = np.repeat(np.arange(leaders.num_rows), np.diff(starts))[order], values[order]
        sizes, ids, groups = np.diff(starts), leaders["id"].to_numpy(), leaders["group"].to_numpy()
        found, roots = [], groups.copy()
        wanted, starts = _elements(texts, weighting)
        low, high = np.searchsorted(values, wanted), np.searchsorted(values, wanted, "right")
        for k, (text, group) in enumerate(zip(texts["id"].to_pylist(), texts["group"].to_pylist())):
            first, last = low[starts[k] : starts[k + 1]], high[starts[k] : starts[k + 1]]
            runs = last - first
            at = np.arange(runs.sum()) + np.repeat(first - np.cumsum(runs) + runs, runs)
            common = np.bincount(owner[at], minlength=len(ids))
            near = np.flatnonzero((common >= similarity * (sizes + len(first) - common)) & (groups != group))
            # One link to each set of leaders not connected so far connects them all.
            connected, one = np.unique(roots[near], return_index=True)
            found += [(leader, text) for leader in ids[near[one]].tolist()]
            if len(connected) > 1:
                roots[np.isin(roots, connected)] = connected[0]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _weighted_links(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for row in batch.to_pylist():
                a, b = dict(zip(row["sa"], row["ca"])), dict(zip(row["sb"], row["cb"]))
                common = sum(min(n, b[x]) for x, n in a.items() if x in b)
                keep.append(common >= similarity * (sum(a.values()) + sum(b.values()) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Every document with the group of its near-duplicates."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
