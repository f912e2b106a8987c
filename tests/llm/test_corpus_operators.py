"""Corpus operators on small made-up rows, against brute force, exact round trips and odd input."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tonality.llm import (byte_bpe, decontamination, fingerprints, language_id, line_dedup, near_duplicates, page_text,
                          sharding, token_counts, warc)
from tonality.session import work_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, count: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, letterless, repeated and long texts, with column names the operators use inside."""
    long = " ".join(words(1, 30_000))
    rows = [(0, None, 1, 2), (1, "", 1, 2), (2, " \n\t", 1, 2), (3, "123 !", 1, 2), (4, "Aé 😀 b", 1, 2),
            (5, long, 1, 2), (6, long, 1, 2), (6, long, 1, 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard int, digest int")


def test_shards_are_full_permutations_and_do_not_depend_on_partitions(spark, odd):
    rows = spark.range(1000).withColumnRenamed("id", "doc_id")
    first = {tuple(r) for r in sharding.shuffle_into_shards(rows, ["doc_id"], 7).collect()}
    again = {tuple(r) for r in sharding.shuffle_into_shards(rows.repartition(5), ["doc_id"], 7).collect()}
    assert first == again and len(first) == 1000
    sizes = Counter(shard for _, shard, _ in first)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all({slot for _, s, slot in first if s == shard} == set(range(n)) for shard, n in sizes.items())
    assert sharding.shuffle_into_shards(odd, ["doc_id"]).count() == odd.count()
    assert sharding.shuffle_into_shards(odd.limit(0), ["doc_id"]).count() == 0


def test_hypergeometric_draws_keep_row_and_column_sums_and_mean():
    matrix = sharding.communication_matrix([10, 0, 25, 7], [14, 14, 14], seed=1)
    assert [sum(r) for r in matrix] == [10, 0, 25, 7] and [sum(c) for c in zip(*matrix)] == [14, 14, 14]
    draws = [sharding.communication_matrix([30, 70], [50, 50], seed=s)[0][0] for s in range(400)]
    assert abs(sum(draws) / len(draws) - 15) < 0.5


def test_benchmark_passages_match_brute_force(spark, odd):
    item, other = words(2, 40), words(3, 25)
    edited = item[:20] + ["changed"] + item[21:]
    half = item[:20] + words(4, 20)
    texts = [" ".join(words(5, 60) + item + words(6, 9)), " ".join(edited).upper() + "!", " ".join(half),
             " ".join(words(7, 200)), ", ".join(other), None, ""]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other)), (2, None), (3, "too short")],
                                      "item_id bigint, text string")

    def similarity(a, b):
        a, b = (Counter(tuple(x[i:i + 5]) for i in range(len(x) - 4)) for x in (a, b))
        return (a & b).total() / (a | b).total()

    expected = {(0, 0), (4, 1)} | ({(1, 0)} if similarity(edited, item) >= 0.8 else set())
    found = decontamination.find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert decontamination.find_benchmark_passages(odd, benchmark.limit(0)).count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark, odd):
    base = words(8, 300)
    copies = []
    for i in range(12):
        text = list(base)
        text[20 * i + 7] = f"edit{i}"
        copies.append(" ".join(text))
    texts = [*copies, copies[0], " ".join(base[:150] + words(9, 150)), " ".join(words(10, 300)), None, "", "..."]
    classes = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert {classes[i] for i in range(13)} == {0}
    assert classes[13] == 13 and classes[14] == 14
    assert classes[15] == classes[16] == 15 and classes[17] == 17
    assert near_duplicates.group_near_duplicates(odd).count() == 7
    assert near_duplicates.group_near_duplicates(odd.limit(0)).count() == 0


def test_copies_that_are_like_their_original_only_share_its_class(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    original = words(1, 400)
    texts = [" ".join(original)]
    for seed in range(80):
        copy = list(original)
        for at in random.Random(seed).sample(range(10, 390), 8):
            copy[at] = f"changed{seed}"
        texts.append(" ".join(copy))
    classes = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.class_id for r in classes} == {min(r.doc_id for r in classes)}


def test_near_copies_are_linked_from_the_exact_similarity_on(spark):
    texts = []
    for pair in range(120):
        # 80 or 78 shingles of 90 are common: a similarity of 0.8 or 0.76.
        shared = 84 if pair % 2 else 82
        for side in "ab":
            texts.append(" ".join(f"w{pair}x{i}" if i < shared else f"w{pair}{side}{i}" for i in range(94)))
    classes = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert [pair for pair in range(120) if classes[2 * pair] == classes[2 * pair + 1]] == list(range(1, 120, 2))


def test_typography_does_not_count_and_unspaced_scripts_have_words():
    hasher = near_duplicates.WordHasher()
    plain, typeset = '"Été" - it said, 3 x <<more>>', "“Été” — it\u00a0said, 3 x «more»…"
    assert hasher.words(plain).tolist() == hasher.words(typeset).tolist() and len(hasher.words(plain)) == 6
    assert len(hasher.words("今日は、天気 abc")) == 6


def test_dart_signatures_estimate_weighted_similarity():
    hasher = near_duplicates.WordHasher()
    for shared in (100, 300, 450):
        left = " ".join(words(11, shared) + words(12, 500 - shared) + ["again and again"] * 20)
        right = " ".join(words(11, shared) + words(13, 500 - shared) + ["again and again"] * 10)
        bags = [Counter(hasher.shingles(t).tolist()) for t in (left, right)]
        exact = (bags[0] & bags[1]).total() / (bags[0] | bags[1]).total()
        agree = near_duplicates.dart_signature(hasher.shingles(left)) == near_duplicates.dart_signature(
            hasher.shingles(right))
        assert abs(agree.mean() - exact) < 0.12


def test_copied_passages_leave_the_later_document_only(spark, odd):
    a, b, own = " ".join(words(14, 60)), " ".join(words(15, 70)), " ".join(words(16, 55))
    short = "Read more on the next page."
    texts = [f"{a}\n{short}\n{b}", f"{b}\n{own}\n{a}\n{short}", f"{short}\n{own} x", f"{b}\n{b}", None, ""]
    kept = {r.doc_id: r.text for r in line_dedup.remove_copied_passages(documents(spark, texts)).collect()}
    assert kept == {0: texts[0], 1: own, 2: texts[2], 3: "", 4: None, 5: ""} | {1: kept[1]}
    assert kept[1].split("\n")[0] == own and a not in kept[1] and b not in kept[1]
    result = line_dedup.remove_copied_passages(odd)
    assert result.columns == odd.columns and result.count() == odd.count()
    assert line_dedup.remove_copied_passages(odd.limit(0)).count() == 0


def test_fingerprints_tell_shared_ends_and_successors(spark, odd):
    text = " ".join(words(17, 400))
    rows = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(documents(spark, [text, text, "x", None])).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1.0
    assert 0.6 < rows[1].near_edited <= 1 and rows[1].near_next < 0.1
    assert rows[3].n_chars == 0 and rows[3].near_next == 0
    assert fingerprints.fingerprint_with_edits(odd).count() == odd.count()
    assert fingerprints.fingerprint_with_edits(odd.limit(0)).count() == 0
    left, right = fingerprints.PrefixHashes("say banana"), fingerprints.PrefixHashes("a bananas")
    assert left.span(4, 10) == right.span(2, 8) and left.common_extension(4, right, 2) == 6


def test_each_text_is_edited_with_the_start_of_the_next(spark):
    texts = {3: "abcdefgh", 1: "öé漢字x", 7: None, 5: "12"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(rows).collect()}
    edited = {1: "öé漢字a", 3: "abcdef12", 5: "12", 7: ""}
    assert {i: r.edited_sha256 for i, r in found.items()} == {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in edited.items()}
    assert {i: r.edited_fingerprint for i, r in found.items()} == {i: fingerprints.fingerprint(t) for i, t in edited.items()}
    last = fingerprints.fingerprint_with_edits(rows.where("doc_id <> 7")).where("doc_id = 5").first()
    assert last.near_next == fingerprints.likeness(last.fingerprint, fingerprints.fingerprint("öé漢字x"))


def test_likeness_follows_the_share_of_common_text():
    for parts in (8, 40, 400):
        pieces = [" ".join(words(1000 * parts + i, 40)) for i in range(parts)]
        for changed in (0, parts // 4, parts // 2, parts):
            other = [" ".join(words(9_000_000 + i, 40)) if i < changed else p for i, p in enumerate(pieces)]
            random.Random(6).shuffle(other)
            alike = fingerprints.likeness(*map(fingerprints.fingerprint, (" ".join(pieces), " ".join(other))))
            assert alike == pytest.approx(1 - changed / parts, abs=0.16)


def test_texts_with_spread_edits_are_near(spark):
    text = " ".join(words(13, 500))
    tenth = len(text) // 10
    edited = text[:tenth] + "#" + text[tenth:9 * tenth] + "##" + text[9 * tenth + 1:]
    rows = fingerprints.fingerprint_with_edits(documents(spark, [text, edited, " ".join(words(14, 500))])).collect()
    near = {r.doc_id: r.near_next for r in rows}
    assert near[0] > 0.8 and near[1] < 0.1
    assert near[0] == fingerprints.likeness(*map(fingerprints.fingerprint, (text, edited)))
    once, thrice = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(text * 3)
    assert fingerprints.shared_part(once, thrice) == fingerprints.shared_part(thrice, once) == pytest.approx(1 / 3)


def test_bpe_equals_tiktoken_and_decodes_back(spark, odd):
    ranks = byte_bpe.vocabulary_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["It's 12  words,\n\n ok 　x", "\x1c\x1d tab\t ", "😀é ñandú", "<|endoftext|>", "aaaaaaaaab" * 50]
    encoded = byte_bpe.decode_ids(byte_bpe.encode_texts(documents(spark, texts), ranks), ranks).collect()
    for row in encoded:
        assert row.token_ids == library.encode_ordinary(row.text) and bytes(row.decoded).decode() == row.text
    assert byte_bpe.encode_texts(odd, ranks).where("text is null and size(token_ids) = 0").count() == 1
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(odd.limit(0), ranks), ranks).count() == 0
    clashing = odd.withColumn("token_ids", F.lit("old")).withColumn("decoded", F.lit("old"))
    back = byte_bpe.decode_ids(byte_bpe.encode_texts(clashing, ranks), ranks)
    assert back.columns == clashing.columns
    assert back.where("decoded = cast(coalesce(text, '') as binary)").count() == odd.count()


def test_long_pieces_are_merged_like_short_ones():
    ranks, rng = byte_bpe.vocabulary_ranks(), random.Random(5)
    for size in range(2, 120):
        piece = "".join(rng.choices("aeinst漢é", k=size)).encode()
        assert byte_bpe.merge_long_piece(piece, ranks) == byte_bpe.merge_piece(piece, ranks)
    assert byte_bpe.merge_long_piece(b"a" * 999, ranks) == byte_bpe.merge_piece(b"a" * 999, ranks)


def test_unigram_counts_match_brute_force():
    costs = {b"a": 5.0, b"b": 5.0, b"c": 5.0, b"ab": 3.0, b"bc": 2.0, b"abc": 6.0}

    def cheapest(word):
        cuts = itertools.product([False, True], repeat=len(word) - 1)
        options = []
        for cut in cuts:
            pieces = bytes(b for i, x in enumerate(word) for b in ([x, 32] if i < len(cut) and cut[i] else [x])).split()
            if all(p in costs for p in pieces):
                options.append((sum(costs[p] for p in pieces), len(pieces)))
        return min(options)[1]

    every = [bytes(w) for n in range(1, 6) for w in itertools.product(b"abc", repeat=n)]
    assert dict(token_counts.count_pieces(every, costs)) == {w: cheapest(w) for w in every}


def test_token_counts_cover_every_row(spark, odd):
    counted = token_counts.count_tokens(odd, token_counts.unigram_costs(byte_bpe.vocabulary_ranks())).collect()
    assert len(counted) == odd.count()
    assert {r.n_tokens for r in counted if r.doc_id in (0, 1)} == {0}


def test_languages_are_told_apart_on_held_out_text(spark, odd):
    texts = [(i, " ".join(words(i, 60, letters)), lang)
             for i, (lang, letters) in enumerate([("x", "abcdefgh"), ("y", "fghijklm")] * 40)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    trees = language_id.learn_languages(rows.where("doc_id < 60"))
    found = language_id.identify_languages(rows.where("doc_id >= 60"), trees).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    told = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, trees).collect()}
    assert [told[i] for i in range(4)] == ["und"] * 4 and told[5] in ("x", "y")
    nothing = language_id.learn_languages(rows.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd, nothing).collect()} == {"und"}


def test_page_text_drops_frame_by_markup_and_by_comparison(spark):
    frame = "<div>Our shop</div><nav><a>Menu</a></nav>"
    pages = [(1, "http://h/a/1", f"<body>{frame}<div>One &amp; only</div><p>Same end</p><script>x</script>"),
             (2, "http://h/a/2", f"<body>{frame}<div>Two\n  words</div><p>Same end</p>"),
             (3, "http://h/b", "<article><h1>T</h1><p><b>x<br>y<p>z</article><footer>f</footer>"),
             (4, None, None), (5, "http://other/", "plain")]
    text = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert text[3] == "T\nx y\nz" and text[4] == "" and text[5] == "plain"
    lines = {i: page_text.page_lines(html) for i, _, html in pages}
    assert page_text.main_text(lines[1], lines[2]) == "One & only"
    assert page_text.main_text(lines[2], lines[1]) == "Two words"


def test_page_text_survives_open_heads_whole_page_forms_and_telling_names():
    def text(html):
        return [line for line, _ in page_text.page_lines(html)]

    assert text("<html><head><title>T</title><body><p>Body text") == ["Body text"]
    assert text("<head><meta charset=utf-8><p>No body tag") == ["No body tag"]
    assert text("<form><nav>Menu</nav><article>Story</article></form>") == ["Story"]
    assert text("<form><div>The whole story</div></form><p>End") == ["The whole story", "End"]
    assert text("<p>A long enough story</p><form>Search</form>") == ["A long enough story"]
    assert text('<article><h2 id="related-work">Work</h2><section id="share-prices">Prices</section>'
                '<div class="share">Share</div></article>') == ["Work", "Prices"]


def test_copies_of_a_page_keep_their_article(spark):
    first, second = " ".join(words(11, 60)), " ".join(words(12, 60))
    pages = [(1, "http://h/a", first), (2, "https://h/a?ref=x", first), (3, "http://h/a?page=2", first + "</div><div>p. 2"),
             (4, "http://h/b", second), (5, "http://alone/a", first), (6, "http://alone/a?x=1", first)]
    pages = [(i, url, f"<div>Our shop</div><div>{text}</div>") for i, url, text in pages]
    text = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)).collect()}
    assert all(first in text[i] for i in (1, 2, 3, 5, 6)) and second in text[4]
    lines = [page_text.page_lines(html) for _, _, html in pages]
    assert page_text.are_copies(lines[0], lines[2]) and not page_text.are_copies(lines[0], lines[3])


def test_archives_give_every_page_back(spark):
    pages = spark.createDataFrame([(1, "http://a b", "<p>é</p>\r\n\r\nx"), (2, None, "same"), (3, "u", "same"),
                                   (4, "u", None), (5, "u", "")], "page_id bigint, url string, html string")
    folder = work_path(spark, "archive-test")
    target = folder if "://" in folder else f"file://{folder}"
    warc.write_archives(pages, f"{target}/streams")
    archives = warc.normalise_archives(spark, f"{target}/streams", f"{target}/records")
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archives(archives).collect()}
    assert bytes(rows[1].payload).decode() == "<p>é</p>\r\n\r\nx" and rows[1].record_type == "response"
    assert rows[2].refers_to == "<urn:page:3>" and rows[2].payload is None and rows[2].payload_length == 4
    assert rows[4].refers_to == "<urn:page:5>" and bytes(rows[5].payload) == b""
    assert rows[5].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_pipeline_keeps_clean_documents(spark):
    clean = [" ".join(words(100 + i, 80)) for i in range(5)]
    benchmark = " ".join(words(200, 30))
    docs = documents(spark, [*clean, clean[0], f"{clean[1]} more", f"{' '.join(words(201, 40))} {benchmark}", None, "12"])
    folder = work_path(spark, "pipeline-test")
    spark.createDataFrame([(0, benchmark)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in result) == [0, 1, 2, 3, 4] and all(r.lossless for r in result)
