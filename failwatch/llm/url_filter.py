"""URL filter: written rules first, then the words of host and path.

Host names run words together ("cheappillsonline"). A unigram word model, counted
over the text of all pages, splits them by the Viterbi algorithm. Multinomial
naive Bayes then scores the words of host and path. Nobody labelled the URLs:
hosts whose words include one of ``UNWANTED`` teach the model what unwanted hosts
look like, all others what ordinary ones do.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.llm.frames import join_groups, map_slices, stored


class Rule(NamedTuple):
    """Verdict for a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

# Words that name unwanted sites: gambling, medicines, adult content, advertising, spam and fraud.
UNWANTED = ("casino", "bet", "bets", "betting", "poker", "slots", "jackpot", "lottery", "pills", "pharmacy", "viagra", "cialis",
            "porn", "xxx", "sex", "adult", "escort", "nude", "ads", "adserver", "popunder", "clickbait", "spam", "warez", "torrent",
            "crack", "keygen", "malware", "phishing", "payday")
LONGEST_LABEL = 63  # characters in one part of a host name; longer runs are no names and stay whole
LONGEST_WORD = 24
BUCKETS = 1 << 18   # features of the model; words are hashed to them
# Sightings added to every word, spread over unwanted and ordinary hosts as all words are. So a word never seen
# says nothing, and one seen on a single host says little, however rare unwanted hosts are.
SMOOTHING = 0.5
FLUSH_WORDS = 200_000  # distinct words that a task counts before it hands them on
MARKUP = re.compile(rb"<[^>]*>|&#?\w+;")
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is NULL or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, NULL where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.host + rule.path).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def word_pieces(text: Column) -> Column:
    """Runs of letters and digits that are not numbers, A-Z in lower case."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w.rlike("[^0-9]"))


def count_words(pages: DataFrame, html_col: str) -> DataFrame:
    """How often each word stands in the pages' text: ``word`` and ``n``, a row per task and word."""
    def make():
        tally = Counter()

        def finish():
            out = {"word": [w.decode("utf-8", "replace") for w in tally], "n": list(tally.values())}
            tally.clear()
            return out

        def work(sources):
            for source in sources:
                tally.update((w for w in MARKUP.sub(b" ", (source or "").encode("utf-8", "replace")).translate(LETTERS).split() if len(w) <= 4 * LONGEST_WORD))
            return finish() if len(tally) > FLUSH_WORDS else {"word": [], "n": []}

        work.finish = finish
        return work

    return map_slices(pages, [html_col], make, "word string, n long")


def split_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest split of a name into words (Viterbi), of which ``total`` were counted.

    Text outside known words is as likely as letters and digits drawn at random.
    """
    best = [(0.0, 0)]  # cost up to here, and where the last word begins
    for end in range(1, len(name) + 1):
        price = lambda begin: math.log(total / counts[w]) if (w := name[begin:end]) in counts else (end - begin) * math.log(36)
        best.append(min((best[begin][0] + price(begin), begin) for begin in range(end)))
    words, end = [], len(name)
    while end:
        begin = best[end][1]
        words.append(name[begin:end])
        end = begin
    return words[::-1]


def split_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """Split every distinct ``name`` into ``words`` by a table of word counts (``word``, ``n``).

    A name meets only the counts of its own substrings, so the table may be of any size.
    """
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    parts = F.expr(f"array_distinct(flatten(transform(sequence(1, length(name)), i -> transform(sequence(1, least({LONGEST_WORD}, length(name) - i + 1)), "
                   "n -> substring(name, i, n)))))")
    usable = names.where(F.length("name") <= LONGEST_LABEL)
    known = (usable.select("name", F.explode(parts).alias("word")).join(words, "word")
             .groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts")))

    def make():
        def work(names, known, counts):
            out = [split_words(s, dict(zip(k or (), c or ())), total) if len(s) <= LONGEST_LABEL else [s] for s, k, c in zip(names, known, counts)]
            return {"name": names, "words": out}
        return work

    return map_slices(names.join(known, "name", "left"), ["name", "known", "counts"], make, "name string, words array<string>")


def host_words(pages: DataFrame, hosts: DataFrame, html_col: str) -> DataFrame:
    """Every distinct ``host`` with the words of its name in order."""
    spaced = F.filter(F.split("host", r"\."), lambda label: label.contains("-"))
    # Owners who write hyphens separate the words themselves.
    own = hosts.select(F.explode(F.flatten(F.transform(spaced, word_pieces))).alias("word"), F.lit(1).cast("long").alias("n"))
    seeds = hosts.sparkSession.createDataFrame([(w, 1) for w in UNWANTED], "word string, n long")
    counts = stored(count_words(pages, html_col).unionByName(own).unionByName(seeds).groupBy("word").agg(F.sum("n").alias("n")))
    pieces = hosts.select("host", F.posexplode(word_pieces(F.col("host"))).alias("at", "name"))
    split = stored(split_names(pieces.select("name").distinct(), counts))
    found = pieces.join(split, "name").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("at", "words"))).alias("parts"))
    return hosts.join(found.select("host", F.flatten("parts.words").alias("words")), "host", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def word_weights(hosts: DataFrame, paths: DataFrame) -> tuple[np.ndarray, float]:
    """Naive Bayes weights: log ratio (unwanted to ordinary) per bucket, and the prior.

    ``hosts`` holds each host once with its ``words``; ``paths`` each pair of host and path ``word`` once.
    So a host teaches as much with one page as with millions.
    """
    bad = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED))).alias("bad")
    taught = hosts.select("host", bad, "words")
    words = (taught.select("bad", F.explode("words").alias("word"))
             .unionByName(paths.join(taught.select("host", "bad"), "host").select((F.col("bad") | F.col("word").isin(*UNWANTED)).alias("bad"), "word")))
    counts = np.zeros((2, BUCKETS))
    for row in words.groupBy("bad", bucket(F.col("word")).alias("bucket")).count().collect():  # at most two rows a bucket
        counts[int(row["bad"]), row["bucket"]] = row["count"]
    size = dict(taught.groupBy("bad").count().collect())
    totals = counts.sum(axis=1, keepdims=True)
    # The listed words count as seen once more, so the model knows them where no host has one.
    listed = hosts.sparkSession.createDataFrame([(w,) for w in UNWANTED], "word string").select(bucket(F.col("word"))).collect()
    np.add.at(counts[1], [r[0] for r in listed], 1)
    share = counts / np.maximum(totals, 1) + SMOOTHING / counts.sum()
    return np.log(share[1] / share[0]), math.log((size.get(True, 0) + 1) / (size.get(False, 0) + 1))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Verdict on the URL of every page: id, host, path, rule, verdict, score and host_words.

    ``rule`` is the longest rule that fits, and decides. Where none does, ``verdict`` is ``block`` if
    unwanted is likelier than ordinary by the words of host and path (``score``, a log ratio, above 0).
    A URL that is NULL, empty or without ``://`` has no host, path or words; it is allowed. Repeated
    rows get equal verdicts, pages without text still count as URLs, and an empty table gives an empty result.
    """
    host, path = url_parts(F.col(f"`{url_col}`"))
    urls = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    pages_of = stored(urls.groupBy("host").agg(F.count(F.lit(1)).alias("pages")))
    hosts = stored(host_words(pages, pages_of, html_col))
    paths = urls.select("host", F.explode(F.array_distinct(word_pieces(F.col("path")))).alias("word")).distinct()
    weights, prior = word_weights(hosts.where("host <> ''"), paths.where("host <> ''"))
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def make():
        def work(ids, hosts, paths, words, buckets):
            scores = [prior + float(shared.value[b].sum()) if h else prior for h, b in zip(hosts, buckets)]
            return {"id": ids, "host": hosts, "path": paths, "host_words": words, "score": scores}
        return work

    total = pages_of.agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    known = join_groups(urls, hosts, "host", "pages", total)
    buckets = F.transform(F.concat("words", word_pieces(F.col("path"))), bucket)
    scored = map_slices(known, ["id", "host", "path", "words", buckets], make,
                        "id long, host string, path string, host_words array<string>, score double")
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    judged = F.when((F.col("host") != "") & (F.col("score") > 0), "block").otherwise("allow")
    return scored.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(decided, judged).alias("verdict"), "score", "host_words")
