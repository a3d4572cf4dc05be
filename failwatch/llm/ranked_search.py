"""Ranked lexical search that scores identical documents once.

Search texts use few words of a language. Restricted to those, many documents
become the same bag of words. Documents with equal bags and equal length factor
form a class and have the same score for every search text, so classes are
scored once and only the winning ones are expanded to their documents.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from failwatch.llm.frames import map_slices, stored

TOP = 20
# Search texts taken in one pass over the documents; more are dealt into several passes.
ITEMS_AT_ONCE = 4000
ITEM_CHARS_AT_ONCE = 20_000_000
# Bytes of a text as they count in terms: letters and digits, A-Z in lower case, all beyond ASCII; the rest separates.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


@dataclass(frozen=True)
class ItemIndex:
    """Search texts by term: those that hold term t are ``item[start[t]:start[t + 1]]``, each ``times`` over."""

    items: int
    start: np.ndarray
    item: np.ndarray
    times: np.ndarray
    weight: np.ndarray  # of each term

    def scores(self, factor: np.ndarray, terms: list, counts: list) -> np.ndarray:
        """Score of every bag (row) for every search text (column)."""
        bag = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        term, count = np.concatenate(terms).astype(np.int64), np.concatenate(counts).astype(np.int64)
        value = self.weight[term] * (1_000_000_000 * count // (1000 * count + 12 * factor[bag]))
        holders = self.start[term + 1] - self.start[term]
        at = np.repeat(self.start[term] - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
        out = np.zeros(len(terms) * self.items, np.int64)
        np.add.at(out, np.repeat(bag, holders) * self.items + self.item[at], np.repeat(value, holders) * self.times[at])
        return out.reshape(len(terms), self.items)


def bags_of_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document: id, n (its terms, repeats included), and numbers and counts of its terms that are in the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def make():
        known = shared.value

        def work(ids, texts):
            out = {"id": ids, "n": [], "terms": [], "counts": []}
            for text in texts:
                found = terms_of(text)
                tally = Counter(found)
                bag = sorted((known[t], tally[t]) for t in tally.keys() & known.keys())
                out["n"].append(len(found))
                out["terms"].append([t for t, _ in bag])
                out["counts"].append([c for _, c in bag])
            return out
        return work

    return map_slices(docs, [F.col(f"`{id_col}`").cast("long"), text_col], make, "id long, n long, terms array<int>, counts array<int>")


def _best_classes(classes: DataFrame, index: ItemIndex, top: int) -> DataFrame:
    """Per search text, the ``top`` classes by score, then by their smallest document id."""
    shared = classes.sparkSession.sparkContext.broadcast(index)

    def make():
        index = shared.value
        # The best so far: item, score, bag hash, smallest id. A task holds ``top`` rows an item and one slice.
        best = np.zeros((4, 0), np.int64)
        least = np.ones(index.items, np.int64)

        def work(hashes, factors, terms, counts, first_ids):
            nonlocal best
            scores = index.scores(np.array(factors, np.int64), terms, counts)
            row, item = np.nonzero(scores >= least)
            new = np.stack([item, scores[row, item], np.array(hashes, np.int64)[row], np.array(first_ids, np.int64)[row]])
            best = np.concatenate([best, new], axis=1)
            best = best[:, np.lexsort((best[2], best[3], -best[1], best[0]))]
            begins = np.searchsorted(best[0], np.arange(index.items))
            place = np.arange(best.shape[1]) - begins[best[0]]
            best = best[:, place < top]
            full = place[place < top] == top - 1
            least[best[0][full]] = best[1][full]
            return dict.fromkeys(names, [])

        work.finish = lambda: dict(zip(names, best))
        return work

    names = ["item", "score", "bag_hash", "first_id"]
    found = map_slices(classes, ["bag_hash", "factor", "terms", "counts", "first_id"], make, "item long, score long, bag_hash long, first_id long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first_id", "bag_hash"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).drop("rank")


def _search(docs: DataFrame, items: list[tuple], top: int, id_col: str, text_col: str) -> DataFrame:
    """Item number, rank, id and score of the best documents for a bounded list of search texts."""
    spark = docs.sparkSession
    tallies = [Counter(terms_of(text)) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*tallies)))}
    bags = stored(bags_of_terms(docs, vocabulary, id_col, text_col))
    size = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for row in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[row["term"]] = row["count"]
    postings = sorted((vocabulary[t], i, n) for i, tally in enumerate(tallies) for t, n in tally.items())
    term, item, times = np.array(postings, np.int64).reshape(-1, 3).T
    weight = [math.floor(1000 * math.log((2 * size["docs"] + 2) / (2 * d + 1))) for d in held_by.tolist()]
    index = ItemIndex(len(items), np.searchsorted(term, np.arange(len(vocabulary) + 1)), item, times, np.array(weight, np.int64))

    relative = F.expr(f"cast(25 * n as decimal(19, 0)) * cast({size['docs']} as decimal(18, 0)) div {max(1, size['terms'])}")
    rated = bags.where((F.size("terms") > 0) & F.col("id").isNotNull()).withColumn("factor", 75 + relative).withColumn("bag_hash", F.xxhash64("terms", "counts", "factor"))
    # Rows with one hash are one class only if their bags are equal too.
    same = ["bag_hash", "factor", "terms", "counts"]
    classes = rated.groupBy(*same).agg(F.min("id").alias("first_id"))
    winners = stored(_best_classes(classes, index, top))

    # No search text needs more than ``top`` members of a class. The bound applies before members move, so a huge class is no burden.
    hashes = F.broadcast(winners.select("bag_hash").distinct())
    place = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    members = (rated.join(hashes, "bag_hash", "left_semi").withColumn("place", place).where(F.col("place") <= top)
               .groupBy(*same).agg(F.sort_array(F.collect_list("id")).alias("ids")).select("bag_hash", F.col("ids")[0].alias("first_id"), "ids"))
    expanded = members.join(F.broadcast(winners), ["bag_hash", "first_id"]).select("item", "score", F.explode("ids").alias("id"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return expanded.withColumn("rank", rank).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``top`` documents of every search text: item id, rank (from 1), document id and score.

    A term's weight falls with the number of documents that hold it; its count in a document has a
    diminishing effect, the more so the longer the document. Only scores above 0 are listed; equal
    scores go by ascending document id. NULL and empty texts have no terms, so they find nothing and are
    not found; documents without an id are left out of the ranking. Repeated rows of a document are ranked each, and rows of ``items`` that repeat both id and
    text count once. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(f"`{item_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{item_text_col}`"), F.lit("")).alias("text")).distinct()
    size = asked.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("chars")).first()
    passes = max(1, -(-size["n"] // items_at_once), -(-size["chars"] // ITEM_CHARS_AT_ONCE))
    found = []
    for number in range(passes):
        part = sorted(map(tuple, asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).collect()), key=lambda r: (r[0] is None, r))
        if not part:
            continue
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(part)], "item long, item_id long")
        ranked = _search(docs, part, top, id_col, text_col)
        found.append(ranked.join(F.broadcast(names), "item").select(F.col("item_id").alias(item_col), F.col("rank").cast("int").alias("rank"),
                                                                    F.col("id").alias(id_col), "score"))
    none = spark.createDataFrame([], f"`{item_col}` long, rank int, `{id_col}` long, score long")
    return reduce(DataFrame.unionByName, found) if found else none
