"""Text operators on small rows made up for the tests, odd ones included, against brute force and public libraries."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from failwatch.llm import (encoding, exact_dedup, html_text, jaccard_join, merges, packing, quality_rules, repeated_text, sharding,
                           token_counts, toxicity)

ODD = [None, "", " ", "\n\t ", "A b", "a B", "naïve  café\n\n x", "<|endoftext|> it's 12", "Σας İ ß", "x" * 5000, "ab " * 900]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    half = prose(2, 200) + " " + base[:900]
    texts = ODD + [base, base, base.upper(), near, half, prose(3, 60)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, base, "x", 1), (4, "A b", "x", 1)]
    # Columns whose names an operator might use itself.
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, n int").repartition(3).cache()


def rows_of(df, *names):
    return sorted([tuple(r[n] for n in names) for r in df.collect()], key=lambda r: tuple((x is None, x) for x in r))


def test_exact_copies_keep_the_largest_id(docs):
    fold = lambda t: (t or "").encode().lower()
    groups = {}
    for r in docs.collect():
        groups.setdefault(fold(r.text), []).append(r.doc_id)
    want = []
    for text, ids in groups.items():
        top = max(i for i in ids if i is not None)
        want += [(i, top, len(ids), i == top, hashlib.sha256(text).hexdigest()) for i in ids]
    got = rows_of(exact_dedup.mark_copies(docs), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert got == sorted(want, key=lambda r: tuple((x is None, x) for x in r))
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(i for i in ids if i is not None) for ids in groups.values())


def test_similarity_classes_match_brute_force(docs):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}

    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    name = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similarity_classes(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(s), name[i]) for i, s in sets.items()}


def test_entries_that_many_sets_hold_lose_no_link(spark):
    """Near copies and a shared passage spread over several slices, against brute force."""
    rng, base, passage = random.Random(8), prose(70, 60).split(), prose(71, 25)
    texts = []
    for i in range(700):
        words = list(base)
        for _ in range(i % 4):
            words[rng.randrange(60)] = f"w{rng.randrange(50)}"
        texts.append(" ".join(words) if i % 2 else f"{passage} {prose(1000 + i // 4, 30 if i % 8 else 3)}")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    name = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if name[a] != name[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = [low if n == high else n for n in name]
    assert 100 < len(set(name)) < 600  # linked and unlinked texts
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert jaccard_join.describe_sets(docs, "doc_id", "text")[1].count() > 0  # some entries are dealt to several parts
    assert {r.doc_id: r.component_id for r in jaccard_join.similarity_classes(docs).collect()} == dict(enumerate(name))


def test_unique_texts_stay_put_with_a_tiny_filter(spark):
    """The filter holds one block, a small part of what the rows would need."""
    texts = [f"text {i}" for i in range(40000)] + [f"text {i}" for i in range(0, 40000, 400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digests = docs.select(F.unhex(F.sha2("text", 256)).alias("digest"))
    may_repeat = exact_dedup._may_repeat(digests, *exact_dedup.repeated_digest_filter(digests, 4096))
    assert 200 <= may_repeat.where("may_repeat").count() < 1000
    left = exact_dedup.drop_copies(docs, max_filter_bytes=4096)
    assert sorted(r.doc_id for r in left.collect()) == [i for i in range(40000) if i % 400] + list(range(40000, 40100))


def test_index_entries_meet_for_every_linked_pair():
    """Of a pair at the edge of the similarity, each set shares the promised number of entries, or one neighbourhood."""
    rng = np.random.default_rng(5)
    for size in [1, 2, 5, 9, 20, 63, 64, 130, 255, 700, 1100]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            lost = rng.integers(0, len(a) // 9 + 1)
            b = np.unique(np.r_[rng.permutation(a)[lost:], rng.integers(0, 1 << 63, lost).astype(np.uint64)])
            if not jaccard_join.similar(len(np.intersect1d(a, b)), len(a), len(b)):
                continue
            (ea, sa), (eb, sb) = jaccard_join.index_entries(a), jaccard_join.index_entries(b)
            assert any(len(np.intersect1d(ea[sa == s], eb)) >= max(1, s >> 4) for s in np.unique(sa))


def test_repeated_passages_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 400] for _, t in rows for i in range(len(t) - 399))
    want = []
    for i, t in rows:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((i, len(t), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if t else 0, hashlib.sha256(kept).hexdigest()))
    got = rows_of(repeated_text.remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == sorted(want, key=lambda r: tuple((x is None, x) for x in r))
    assert repeated_text.cut_repeats(docs).columns == docs.columns


def test_repeated_passages_of_over_50_words_are_cut_at_any_byte_length(spark):
    rng = random.Random(11)
    shared = prose(20, 60).split()
    texts = [prose(30 + i, 90).split() for i in range(8)]
    for i, (first, end) in enumerate([(0, 51), (0, 51), (5, 56), (9, 60), (0, 50), (10, 60)]):
        at = rng.randint(0, 90)
        texts[i][at:at] = shared[first:end]
    texts += [[w[:1] for w in prose(50, 120).split()]] * 2 + [prose(51, 51).split()[:50]] * 2
    seen = Counter(tuple(t[i:i + 51]) for t in texts for i in range(len(t) - 50))
    want = {}
    for k, t in enumerate(texts):
        gone = {i + j for i in range(len(t) - 50) if seen[tuple(t[i:i + 51])] > 1 for j in range(51)}
        want[k] = [w for i, w in enumerate(t) if i not in gone]
    assert len(" ".join(shared[:51])) < 400 and len(want[0]) == 90 and len(want[4]) == 140
    rows = [(k, ("\n" if k % 2 else " ").join(t)) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    words = repeated_text.cut_repeats(docs, passages=(repeated_text.OVER_50_WORDS,))
    assert {r.doc_id: r.text.split() for r in words.collect()} == want
    both = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_shared_passages(spark, docs, "").collect()}
    assert all(both[k] == want[k] for k in (0, 1, 6, 7, 8, 9, 10, 11))


def test_text_loses_shorter_repeated_passages_and_digest_keeps_them(spark):
    shared, long = prose(20, 51), prose(21, 120)
    texts = [f"{prose(30, 60)} {shared} {prose(31, 60)}", f"{prose(32, 60)} {shared}\n{long}", f"{prose(33, 60)} {long}", prose(34, 60)]
    assert len(shared) < 400 < len(long)
    got = {r.doc_id: r for r in repeated_text.remove_all_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i].text.split() for i in range(4)] == [prose(30, 60).split() + prose(31, 60).split(), *[prose(i, 60).split() for i in (32, 33, 34)]]
    assert got[0].kept_text == texts[0] and got[0].n_removed == 0 and long not in got[1].kept_text and shared in got[1].kept_text
    assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in got.values())


def test_tokens_match_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    words, pieces = (Tokenizer.from_file(merges.tokenizer_path(n)) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    count = Counter((i, len(words.encode(t, add_special_tokens=False).ids)) for i, t in texts)
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs).collect()) == count
    ids = Counter((i, tuple(pieces.encode(t, add_special_tokens=False).ids)) for i, t in texts)
    encoded = encoding.encode_texts(docs)
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in encoded.collect()) == ids
    assert Counter((r.doc_id, r.text) for r in encoding.decode_texts(encoded).collect()) == Counter(texts)


def test_packing_places_every_token_once(docs):
    out = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    by_doc, by_sequence = {}, {}
    for r in out:
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts, total in [(p, k[1]) for k, p in by_doc.items()] + [(p, None) for p in by_sequence.values()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
        assert end == total if total else end <= 2048 and (end == 2048 or end & (end - 1) == 0)


def test_examples_stay_within_all_limits(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 700), rng.randint(0, 300)) for i in range(400)] + [(400, 5000, 1), (401, None, None)]
    limits = packing.Limits(1000, 5, 400)
    got = packing.pack_examples(spark.createDataFrame(rows, "id long, n_tokens long, n_loss_tokens long"), limits).collect()
    size, used = {r[0]: r for r in rows}, {}
    for r in got:
        if r.sequence_id is not None:
            used.setdefault(r.sequence_id, []).append(size[r.id])
    assert len(got) == 402 and [r.id for r in got if r.sequence_id is None] == [400]
    assert all(sum(x[1] or 0 for x in s) <= 1000 and len(s) <= 5 and sum(x[2] or 0 for x in s) <= 400 for s in used.values())


def test_shards_grow_only_into_the_new_one(docs):
    out = sharding.assign_shards(docs, 4).collect()
    assert all(r.grown_shard in (r.shard, 4) for r in out)
    for k in range(4):
        slots = sorted(r.slot for r in out if r.shard == k)
        assert slots == list(range(len(slots)))
    shards = sharding.jump_hash(np.arange(20000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), 10)
    assert np.bincount(shards).min() > 1800


def test_quality_statistics_and_bands(docs):
    for text in [t or "" for t in ODD] + [prose(4, 80) * 2]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        stats = quality_rules.text_statistics(text)
        assert (stats[0], stats[1], stats[4]) == (len(words), sum(map(len, words)), len(hit))
    verdict = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert verdict[11] and not verdict[0] and not verdict[9] and not verdict[10]
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {i for i, k in verdict.items() if k}


def test_noise_at_the_end_of_a_text_counts_as_a_chunk():
    """Nonsense prose with a repetitive end that is shorter than a chunk."""
    judged = []

    def compress(raw):
        judged.append(len(raw))
        return zstandard.ZstdCompressor(level=3).compress(raw)

    start = prose(60, 1000).encode()[:4096]
    for size in (3000, 1023):
        _, share, fits = quality_rules.compression_verdict(start + b"ab " * (size // 3), compress)
        assert share >= 0.5 and not fits
    quality_rules.compression_verdict(start + b"a few more", compress)
    quality_rules.compression_verdict(start, compress)
    assert judged == [7096, 4096, 3000, 5119, 4096, 1024, 4106, 4096, 1024, 4096, 4096]


def test_page_text_drops_asides_and_site_templates(spark):
    page = ("<html><head><title>t</title></head><body class='no-sidebar'><nav><ul><li>Menu</ul></nav><div>Our network of sites</div>"
            "<article><h1>Head &amp; {0}</h1><p>First <b>para</b>graph\n {0}<br>goes on<p>Second &nbsp;one<div class='share-bar'>Tweet</div>"
            "<div>Read our guide</div></article><div id=comments><p>Reader says</p></div><script>x('<p>')</script><footer>(c)")
    bare = "<body><div>Our network of sites</div><p>Text {0} that is long enough to be the page's own</p></body>"
    rows = [(i, f"http://a.example/{i}", (page if i % 2 else bare).format(i)) for i in range(40)] + [(40, None, None), (41, "no url", "plain < text")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head & 1\nFirst paragraph 1 goes on\nSecond one"
    assert got[2] == "Text 2 that is long enough to be the page's own"
    assert got[40] == "" and got[41] == "plain < text"


def test_main_text_in_several_articles_is_kept():
    page = ("<main><article><h1>One</h1><p>The first and longest part of the text<article><p>Nested</article></article><p>Between"
            "<article class='teaser'><p>Read more</article><article><p>The second part</article>"
            "<article class='user-comment'><p>Reader says</article></main>")
    assert html_text.main_text(page) == "One\nThe first and longest part of the text\nNested\nThe second part"
    latest = html_text.subtree_hash("article", ["The second part"])
    assert html_text.main_text(page, frozenset([latest])) == "One\nThe first and longest part of the text\nNested"
    assert html_text.main_text("<article class=card><p>Only one</article>") == "Only one"


@pytest.mark.parametrize("page,text", [
    ("<body><form id=page><nav>Menu</nav><article><p>Main text</article><input></form>", "Main text"),
    ("<form method=post><div><h1>Title</h1><p>Text of a page without an article</p></div></form><form><label>Find</label></form>",
     "Title\nText of a page without an article"),
    ("<div><nav><a>Menu</a></div><article><p>Main text</article>", "Main text"),
    ("<article><p class=notice>Note<p>Main<p>text</article>", "Main\ntext"),
    ("<article><ul><li class=ad>Buy<li>Item</ul><table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table></article>", "Item\nCell\nNext"),
    ("<article><div class=ad><div>Buy</div><p>now</div><p>Main</article>", "Main"),
])
def test_main_text_survives_forms_and_missing_end_tags(page, text):
    assert html_text.main_text(page) == text


def test_only_counting_finds_menus_with_neutral_names(spark):
    """Shop pages made up for the test: the same boxes on each, and table cells that recur by their nature."""
    page = ("<body><div class=a1><div>Start</div><div>All offers</div></div><div class=b2><h1>Shirt {0}</h1><p>A shirt of kind {0}, sewn by hand and made to last</p>"
            "<table><tr><td>Colour</td><td>Red</td></tr><tr><td>Weight</td><td>{0} g</td></tr></table></div><section class=c3><p>Delivery</p><p>Returns</p></section></body>")
    rows = [(i, f"http://shop.example/{i}", page.format(i)) for i in range(20)] + [(20, "http://other.example/", page.format(20))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = "Shirt {0}\nA shirt of kind {0}, sewn by hand and made to last\nColour\nRed\nWeight\n{0} g"
    assert all(got[i] == own.format(i) for i in range(20))
    assert got[20] == f"Start\nAll offers\n{own.format(20)}\nDelivery\nReturns"


def test_site_templates_are_found_on_large_hosts(spark):
    """A box on few of a host's many pages goes; on another host, where it stands once, it stays."""
    own = "<body><div><p>Text {0} that is long enough to be the page's own</p></div>{1}</body>"
    box = "<section>Part of a series</section>"
    rows = [(i, f"http://big.example/{i}", own.format(i, box if i < 10 else "")) for i in range(400)]
    rows.append((400, "http://small.example/", own.format(400, box)))
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Text {i} that is long enough to be the page's own" for i in range(400))
    assert got[400].endswith("\nPart of a series")


def test_toxicity_finds_spaced_and_altered_words():
    """Labelled sentences made up of nonsense words; 'grumbleface' stands for an insult."""
    texts = [prose(i, 40) + (" grumbleface" if i % 3 == 0 else "") for i in range(240)]
    model = toxicity.train(texts, [int(i % 3 == 0) for i in range(240)])

    def score(text):
        words = sorted(toxicity.words_of(text))
        return model.probability(np.array([toxicity.summary(model.word_scores(words))]))[0]

    assert min(score(prose(900, 40) + x) for x in (" grumbleface", " grumblefaces!", " grum-bleface", " g r u m b l e f a c e")) > 0.5
    assert max(score(prose(k, 40)) for k in range(900, 920)) < 0.3
    assert toxicity.train(["a", "b"], [0, 0]).probability(np.zeros((1, 3)))[0] < 0.5
    for odd in (["", ""], ["", "some words"], ["some words", ""]):  # texts without words on either side
        assert 0 <= toxicity.train(odd, [1, 0]).probability(np.zeros((1, 3)))[0] <= 1


def test_toxicity_trains_on_odd_labels(spark):
    """Repeated, NULL and unknown ids, NULL labels and clashing columns. The sentences are made up; 'grumbleface' stands for an insult."""
    texts = [(i, prose(i, 40) + (" grumbleface" if i % 3 == 0 else ""), 0) for i in range(240)]
    docs = spark.createDataFrame(texts + texts[:5] + [(None, "grumbleface", 0), (240, None, 0)], "doc_id long, text string, toxic int")
    marks = [(i, int(i % 3 == 0), "x") for i in range(241)]
    labels = spark.createDataFrame(marks + marks[:9] + [(None, 1, "x"), (3, None, "x"), (999, 1, "x")], "doc_id long, toxic int, text string")
    model = toxicity.fit_model(docs, labels)
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.dropDuplicates(["doc_id"]).where("doc_id < 240"), model).collect()}
    assert sum(scored[i] == int(i % 3 == 0) for i in range(240)) >= 230
    nothing = toxicity.fit_model(docs, labels.where(F.lit(False)))
    assert len(toxicity.score_toxicity(docs, nothing).where("score between 0 and 1").collect()) == docs.count()


def test_empty_table_gives_empty_results(docs):
    empty = docs.where(F.lit(False))
    for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies, jaccard_join.similarity_classes, repeated_text.remove_repeats,
                     token_counts.count_tokens, encoding.encoding_digests, packing.pack_documents, quality_rules.judge_quality,
                     lambda d: sharding.assign_shards(d, 8)):
        assert operator(empty).collect() == []


def test_quality_verdicts_do_not_depend_on_the_alphabet(spark):
    rng = random.Random(11)
    words = [prose(s, 1) for s in range(400)]
    texts = [" ".join(rng.choices(words, k=n)).capitalize() + "." for n in (60, 90, 150, 300, 700, 2000) for _ in range(5)]
    texts += ["the same words again " * 60, " ".join(words[:6] * 40), " ".join("".join(map(chr, rng.choices(range(0x4e00, 0x9fa5), k=9))) for _ in range(90))]
    kept = quality_rules.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    want = [r.kept for r in kept.orderBy("doc_id").collect()]
    assert 0 < sum(want) < len(want)
    for start in (0x3B1, 0x430, 0x5D0, 0x905):  # Greek, Cyrillic, Hebrew, Devanagari
        letters = {ord("a") + i: start + i for i in range(26)} | {ord("A") + i: start + i for i in range(26)}
        other = spark.createDataFrame([(i, t.translate(letters)) for i, t in enumerate(texts)], "doc_id long, text string")
        got = [r.kept for r in quality_rules.judge_quality(other).orderBy("doc_id").collect()]
        assert got[-3:] == [False] * 3  # repetition and noise
        assert sum(a == b for a, b in zip(got, want)) >= len(want) - 2  # a ratio at the edge of its band may fall either way


def test_texts_of_one_alphabet_are_compressed_one_byte_a_letter():
    assert quality_rules.even_bytes("naïve café") == "naïve café".encode()
    assert len(quality_rules.even_bytes("слово and λόγος")) == 15
    assert quality_rules.even_bytes("漢字 x") == "漢字 x".encode()
