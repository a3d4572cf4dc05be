"""Exact Jaccard join of shingle sets by universe partition and pigeonhole.

Two sets of sizes s <= l with Jaccard similarity 0.8 or more differ in at most
(s + l) / 9 shingles. Within a size band, shingles are hashed into segments, and
a set is indexed by the content of each of its segments. Of a set's k entries all
but that many are then found in every partner too. In small sets, whose few
segments could all differ, the one-deletion neighbourhoods (a segment's content
less any one shingle) are indexed as well, and count for one difference more.

Cost decides which entries search. A set with too many entries that no other set
has cannot have a partner and drops out, which settles most texts. The others keep
their rarest entries, as many as the pigeonhole needs, so passages that many
texts share make few candidates.

An entry may be held by a large part of all sets. Such common entries are found in a
sample of the sets, and their rows are dealt out to many tasks. That decides only where
rows go: all sets keep all their entries, whatever the sample holds.

Sets that share a kept entry, directly or through others, form a cluster. Each
cluster is verified exactly in blocks of bounded size; only a spanning forest of
its true links leaves the task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.llm.components import connected_components
from failwatch.llm.frames import HOT_SHARE, join_groups, map_slices, stored
from failwatch.llm.shingles import mix, shingle_set
from failwatch.session import broadcast_if_small, ship_package

# Sets of up to this size also index one-deletion neighbourhoods.
SMALL_SET = 63
# Shingles in one block of a cluster's verification.
BLOCK_SHINGLES = 1_000_000
# One set in so many is sampled to find common entries, and this many samples must hold one at least.
SAMPLED, LEAST_SAMPLES = 64, 4
# Parts that the rows of a common entry are dealt to.
PARTS = 256


def similar(common, a, b):
    """Whether sets of sizes a and b with so many shingles in common are linked."""
    return 100 * common >= 80 * (a + b - common)


def index_entries(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of one set, and for each the scheme it belongs to.

    A scheme is 16 times the number of entries that any partner shares at least,
    plus the size band. Where neighbourhoods are indexed that number is 0 and all
    entries search.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    largest = size * 5 // 4
    differences = (size + largest) // 9
    band = (size.bit_length() - 1) // 2
    entries, schemes = [], []
    for b in (band, band + 1) if largest >= 4 ** (band + 1) else (band,):
        top = 4 ** (b + 1) - 1
        code = mix(shingles + np.uint64(b + 1))
        segment = (code % np.uint64(max(1, top // 2))).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        segment, code = segment[order], mix(code[order])
        first = np.flatnonzero(np.r_[True, segment[1:] != segment[:-1]])
        # Sums do not depend on order, and taking one shingle away is a subtraction.
        content = np.add.reduceat(code, first) + mix(segment[first].astype(np.uint64) * np.uint64(64) + np.uint64(b))
        shared = len(first) - differences
        if top <= SMALL_SET:
            length = np.diff(np.r_[first, size])
            used = int(np.searchsorted(np.cumsum(np.minimum(length, 2)), differences + 1)) + 1
            of = np.repeat(np.arange(len(first)), length)
            chosen = (of < used) & (length[of] > 1)
            content, shared = np.unique(np.r_[content[:used], content[of[chosen]] - code[chosen]]), 0
        entries.append(content)
        schemes.append(np.full(len(content), 16 * max(0, shared) + b, np.int32))
    return np.concatenate(entries), np.concatenate(schemes)


def describe_sets(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Per row its id, set size and set fingerprint; and the common entries with their ``holders``.

    An entry is common if about ``HOT_SHARE`` of all sets or more hold it. A set has some
    hundred entries, so there are at most some hundred thousand of them in a corpus of any size.
    """
    def make():
        import xxhash

        sampled: dict[int, np.ndarray] = {}

        def work(ids, texts):
            sets = [shingle_set(t) for t in texts]
            prints = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            sampled.update((fp, np.unique(index_entries(s)[0])) for fp, s in zip(prints, sets) if fp % SAMPLED == 0 and fp not in sampled)
            return {"id": ids, "n_shingles": [len(s) for s in sets], "fp": [fp - (1 << 63) for fp in prints], "samples": [None] * len(sets)}

        def finish():
            entries, samples = np.unique(np.concatenate([np.zeros(0, np.uint64), *sampled.values()]), return_counts=True)
            common = samples >= max(2, len(sampled) * HOT_SHARE / 2)
            nothing = [None] * int(common.sum())
            return {"id": nothing, "n_shingles": nothing, "fp": entries[common].view(np.int64), "samples": samples[common]}

        work.finish = finish
        return work

    table = stored(map_slices(docs, [F.col(f"`{id_col}`").cast("long"), text_col], make, "id long, n_shingles long, fp long, samples long"))
    sets = table.where("samples is null").drop("samples")
    least = max(LEAST_SAMPLES, sets.count() * HOT_SHARE / SAMPLED)
    common = table.where("samples is not null").groupBy(F.col("fp").alias("entry")).agg((F.sum("samples") * SAMPLED).alias("holders"))
    return sets, common.where(F.col("holders") >= least * SAMPLED)


def candidate_clusters(docs: DataFrame, text_col: str, common: DataFrame) -> DataFrame:
    """Fingerprints of sets that share searching entries, with the smallest one of their cluster.

    ``common`` has the common entries and their ``holders``, as :func:`describe_sets` finds them.
    """
    def make():
        import xxhash

        seen: set[int] = set()

        def work(texts):
            entries, schemes, prints = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for text in texts:
                shingles = shingle_set(text)
                fp = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
                if fp not in seen:  # equal sets have equal entries
                    seen.add(fp)
                    found, scheme = index_entries(shingles)
                    entries.append(found)
                    schemes.append(scheme)
                    prints.append(np.full(len(found), fp, np.int64))
            return {"entry": np.concatenate(entries).view(np.int64), "fp": np.concatenate(prints), "scheme": np.concatenate(schemes)}
        return work

    index = (map_slices(docs, [text_col], make, "entry long, fp long, scheme int").join(F.broadcast(common), "entry", "left")
             .withColumn("part", F.when(F.col("holders").isNotNull(), F.pmod("fp", F.lit(PARTS)))))
    by_entry, by_set = Window.partitionBy("entry", "part"), Window.partitionBy("fp", "scheme")
    # Equal sets met in different tasks count once: what matters is whether another set has the entry.
    # Any order of the entries will do if it is the same for all sets, so an estimate serves for the common ones.
    found = (index.withColumns({"n": F.coalesce("holders", F.count(F.lit(1)).over(by_entry)), "low": F.min("fp").over(by_entry),
                                "high": F.max("fp").over(by_entry)})
             .where("low < high or part is not null").select("entry", "part", "fp", "scheme", "n").distinct())
    searching = (found.withColumns({"found": F.count(F.lit(1)).over(by_set), "place": F.row_number().over(by_set.orderBy("n", "entry"))})
                 .where("place <= found - shiftright(scheme, 4) + 1").select("entry", "part", "fp"))
    joined = stored(searching.withColumn("first", F.min("fp").over(by_entry)).where("fp != first or part is not null"))
    # The parts of a common entry meet in their first sets.
    firsts = joined.where("part is not null").select("entry", F.col("first").alias("fp")).distinct()
    across = firsts.withColumn("first", F.min("fp").over(Window.partitionBy("entry")))
    links = joined.select("fp", "first").unionByName(across.select("fp", "first")).where("fp != first").distinct()
    return connected_components(links, "fp", "first").select(F.col("node").alias("fp"), F.col("component").alias("cluster"))


def link_forest(names: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the similarity graph of the given sets."""
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    root = np.arange(len(sets))
    edges = []
    for i, own in enumerate(sets):
        low, high = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
        low, high = low[high - low > 1], high[high - low > 1]
        if not len(low):
            continue
        spans = high - low
        at = np.repeat(low - np.r_[0, np.cumsum(spans)[:-1]], spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero(similar(common, sizes[i], sizes) & (root != root[i]))
        for k in np.unique(root[linked]):
            j = linked[root[linked] == k][0]
            edges.append((int(names[i]), int(names[j])))
            root[root == k] = root[i]
    return edges


def verified_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links a - b between the sets of each cluster.

    ``members`` has node, cluster and n_shingles; ``texts`` has node and text. A
    cluster beyond ``BLOCK_SHINGLES`` is cut into blocks by hash, and every pair of
    blocks is verified in a group of its own.
    """
    sizes = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    cut = stored(members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    dealt = texts.join(broadcast_if_small(cut), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "text")

    def verify(table: pa.Table) -> pa.Table:
        names = table.column("node").to_numpy()
        edges = link_forest(names, [shingle_set(t.as_py()) for t in table.column("text")])
        return pa.table({"a": pa.array([e[0] for e in edges], pa.int64()), "b": pa.array([e[1] for e in edges], pa.int64())})

    return dealt.groupBy("cluster", "i", "j").applyInArrow(verify, "a long, b long")


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, n_shingles and component_id, the smallest id reachable by links.

    Rows link when the Jaccard similarity of their sets of five-word shingles is
    0.8 or more. A NULL text, or one without words, has no shingles and is its own
    component. Rows with equal sets link with each other; repeated ids count as one
    node. A row with a NULL id joins its class but never names it. An empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    sets, common = describe_sets(docs, id_col, text_col)
    filled = sets.where("n_shingles > 0")
    nodes = stored(filled.groupBy("fp").agg(F.min("id").alias("node"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("rows")))
    clusters = candidate_clusters(docs, text_col, common)
    members = nodes.where("node is not null").join(clusters, "fp").select("node", "cluster", "n_shingles")
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("node"), F.col(f"`{text_col}`").alias("text"))
    classes = connected_components(verified_links(members, source))
    named = nodes.join(classes, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"), "rows")
    total = sets.count()
    joined = join_groups(filled, named, "fp", "rows", total).select("id", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return joined.unionByName(alone).withColumnRenamed("id", id_col)


def keep_one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows with one id per class of :func:`similarity_classes`, the smallest; all columns as they were."""
    classes = similarity_classes(docs, id_col, text_col)
    dropped = stored(classes.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct())
    return docs.join(broadcast_if_small(dropped), id_col, "left_anti").select(*[f"`{c}`" for c in docs.columns])
