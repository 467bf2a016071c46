"""Each text operator against brute force or an exact law, on small rows made up for the test."""

import collections
import hashlib
import random
import re

import pytest

from starloom.llm import (
    credentials,
    decontamination,
    language_model,
    mixing,
    near_copies,
    pieces,
    pii,
    quality,
    sharding,
    urls,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string"


def sentence(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, NULLs, an empty and a very long text, repeated rows, a clashing column."""
    base = sentence(1, 80)
    near = base.replace(base.split()[40], "changed", 1)
    rows = [(1, base, "en", "a", "x"), (2, base, "en", "b", "x"), (3, near, "en", "a", None),
            (4, sentence(2, 60), "de", None, "x"), (5, None, None, "a", "x"), (6, "", "en", "b", "x"),
            (None, "short text", "en", "c", "x"), (8, sentence(3, 30_000), "en", "c", "x"),
            (9, "tie", "en", "b", "x"), (9, "tie", "en", "b", "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_personal_data_spans_equal_the_plain_patterns():
    r = random.Random(4)
    for _ in range(3000):
        text = "".join(r.choice("ab1.2@+-() 9_%é") for _ in range(r.randint(1, 40)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s for s in pii.base_spans(text) if s[0] == "email"] == expected


def test_personal_data_checksums_and_context():
    # The numbers are published examples or made up, not real accounts.
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")
    assert pii.mod_97("GB82 WEST 1234 5698 7654 32") and not pii.mod_97("GB83 WEST 1234 5698 7654 32")
    score = lambda t: [s for _, s in pii.scored_spans(t)]
    assert score("my ssn 123-45-6789")[0] >= pii.THRESHOLD > score("part 123-45-6789")[0]


def test_personal_data_rows(docs, empty):
    got = pii.find_personal_data(docs).collect()
    assert len(got) == 10 and pii.find_personal_data(empty).count() == 0
    assert all(r.base_sha256 == hashlib.sha256(b"").hexdigest() for r in got)


def test_secrets_are_found_by_pattern_and_by_format(spark, empty):
    r = random.Random(5)
    word = lambda n, chars: "".join(r.choice(chars) for _ in range(n))
    # Invented credentials in invented text.
    rows = [(i, f"{word(18, 'abcdefghijklmno')} token = {word(20, '0123456789abcdef')}", "en", "a", "") for i in range(120)]
    hidden = "see " + word(20, "0123456789abcdef") + " there"
    df = spark.createDataFrame([*rows, (500, hidden, "en", "a", ""), (501, None, "en", "a", "")], SCHEMA)
    got = {r.doc_id: r for r in credentials.find_secrets(df).collect()}
    assert got[500].spans == "format:4:24" and got[501].spans == "" and all(got[i].n_assign == 1 for i in range(120))
    assert credentials.find_secrets(empty).count() == 0


def test_credentials_among_ordinary_words_do_not_hide_their_kind():
    r = random.Random(8)
    # Invented tokens and words; one in twenty words labelled ordinary is a token.
    token = lambda: "".join(r.choice("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789") for _ in range(r.randint(20, 40)))
    word = lambda: "".join(r.choice(("the", "er", "on", "tion", "an", "he", "ly", "ble")) for _ in range(8))
    model = credentials.fit_formats({"secret": [token() for _ in range(600)],
                                     "ordinary": [token() if i % 20 in (3, 10) and i % 40 < 20 else word() for i in range(600)]})
    assert sum(model.score(token()) >= model.cutoff for _ in range(500)) > 450
    assert not any(model.score(word()) >= model.cutoff for _ in range(500))


def test_repeated_words_equal_brute_force():
    r = random.Random(6)
    for _ in range(500):
        words = [r.choice([b"a", b"b", b"c"]) for _ in range(r.randint(0, 14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_certified_cutoffs_respect_the_bound():
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, rel=1e-6)
    assert quality.certify({0: 1000}, 1000, 0.01, 0.01) == 1 / quality.GRID
    assert quality.certify({0: 50}, 50, 0.01, 0.01) is None
    assert quality.certify({0: 900, 20: 100}, 1000, 0.01, 0.01) == 21 / quality.GRID


def test_quality_rows(spark, docs, empty):
    labels = spark.createDataFrame([(1, 1), (None, 1), (77, 0)], "doc_id bigint, quality int")
    got = quality.judge(docs, labels).collect()
    assert len(got) == 10 and sorted(r.doc_id for r in got if r.kept) == [1, 2, 3, 4, 8]
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.judge(empty, labels.limit(0)).count() == 0


def test_quality_rules_hold_in_languages_with_few_labels(spark):
    # Invented texts; the bad ones are sprinkled with symbols.
    good = [(i, sentence(i, 60), "en" if i < 150 else "es" if i < 290 else "fr", "a", "") for i in range(300)]
    bad = [(1000 + i, sentence(i, 60).replace(" ", " # "), lang, "a", "") for i, lang in enumerate(("en", "es", "fr", "it"))]
    labels = spark.createDataFrame([(r[0], 1) for r in good], "doc_id bigint, quality int")
    got = quality.judge(spark.createDataFrame([*good, *bad], SCHEMA), labels).collect()
    assert sorted(r.doc_id for r in got if "symbol_share" in r.rejected_by) == [1000, 1001, 1002, 1003]
    assert sum(r.doc_id < 1000 and not r.kept for r in got) <= 0.04 * len(good)


def test_piece_counts_equal_greedy_matching(docs, tmp_path):
    r = random.Random(7)
    vocabulary = {bytes([i]) for i in range(256)} | {b" a", b"ab", b"abc", b"bcd", b"abcde", b" ab"}
    counter = pieces.PieceCounter(vocabulary)
    for _ in range(2000):
        word = bytes(r.choice(b" abcde") for _ in range(r.randint(0, 12)))
        at = n = 0
        while at < len(word):
            at += max(k for k in range(1, 6) if word[at:at + k] in vocabulary)
            n += 1
        assert counter.count(word) == n
    got = pieces.count_pieces(docs).collect()
    assert len(got) == 10 and {r.n_tokens for r in got if r.n_words == 0} == {0}


def test_near_copies_join_one_class(docs, empty):
    got = near_copies.join_near_copies(docs).collect()
    classes = {r.doc_id: (r.class_id, r.n_links) for r in got if r.doc_id}
    assert [classes[i] for i in (1, 2, 3)] == [(1, 2)] * 3 and classes[4] == (4, 0) and classes[9] == (9, 1)
    assert classes[5] == (5, 0) and classes[6] == (6, 0) and sum(r.is_kept for r in got) == 7
    assert near_copies.one_of_each(docs).count() == 7 and near_copies.join_near_copies(empty).count() == 0


def test_pairs_at_the_threshold_are_found_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SETS", 1)
    rows = []
    for i in range(400):
        # Invented pairs: 10 of 90 shingles differ, which is a similarity of exactly 0.8.
        words = sentence(i, 94).split()
        other = [*words[:30], "changed", *words[31:60], "changed", *words[61:]]
        rows += [(2 * i, " ".join(words), "en", "a", ""), (2 * i + 1, " ".join(other), "en", "a", "")]
    got = near_copies.join_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in got if r.n_links != 1 or r.class_id != r.doc_id // 2 * 2] == []


def test_leaks_are_found_word_for_word_and_reworded(spark, empty):
    items = [(i, sentence(100 + i, 30)) for i in range(12)]
    reworded = items[3][1].split()
    reworded[5:8] = ["other", "words"]
    rows = [(1, sentence(1, 90) + " " + items[2][1] + " " + sentence(2, 50), "en", "a", ""),
            (2, sentence(3, 40) + " " + " ".join(reworded), "en", "a", ""), (3, sentence(4, 200), "en", "a", ""),
            (4, None, "en", "a", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([*items, (50, None), (51, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(df, benchmark).collect()} == {(1, 2), (2, 3)}
    assert sorted(r.doc_id for r in decontamination.without_leaks(df, benchmark).collect()) == [3, 4]
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def test_short_items_are_found_at_every_offset_and_however_common(spark):
    items = [(8, sentence(400, 8)), (16, sentence(401, 16))]
    # Every invented text holds both items, so their words weigh far less than those around them.
    rows = [(k, " ".join([sentence(500 + k, 20 + k), items[0][1], sentence(600 + k, 30), items[1][1],
                          sentence(700 + k, 20)]), "en", "a", "") for k in range(16)]
    got = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA),
                                     spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k, i) for k in range(16) for i in (8, 16)]
    assert all(r.common_share == 1 for r in got)


def test_the_latent_space_finds_reordered_items_and_rejects_other_places(spark):
    # Invented items; the texts hold one with its parts in another order, and a copy of another.
    items = [(i, sentence(800 + i, 32)) for i in range(12)]
    words = items[4][1].split()
    moved = " ".join(words[24:] + words[16:24] + words[8:16] + words[:8])
    rows = [(1, " ".join([sentence(1, 37), moved, sentence(2, 50)]), "en", "a", ""), (2, sentence(3, 90), "en", "a", ""),
            (3, " ".join([sentence(4, 33), items[5][1], sentence(5, 20)]), "en", "a", "")]
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 4), (3, 5)}

    texts = docs.selectExpr("cast(text as binary) as _text")
    index = next(decontamination.build_indexes(texts, benchmark))
    gapped = " ".join(w if k % 4 else sentence(900 + k, 1) for k, w in enumerate(items[6][1].split())).encode()
    assert [i for i, *_ in decontamination.Searcher(index).leaks(gapped)] == [6]
    # A space that likens nothing to anything leaves only the copies.
    index.space[:], index.passages[:] = 0, 0
    blind = decontamination.Searcher(index)
    assert [[i for i, *_ in blind.leaks(t.encode())] for t in (moved, gapped.decode(), items[5][1])] == [[], [], [5]]


def test_model_is_normalised_and_beats_word_frequencies(spark, empty):
    import numpy as np
    model = language_model.LogBilinear.start(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    one, two, norm = model.tables()
    assert np.exp(one[3] + two[5] - norm[3, 5]).sum() == pytest.approx(1, abs=1e-4)
    rows = [(i, " ".join(["red blue green"] * 60 if i % 2 else ["one two three"] * 60), "en", "a", "") for i in range(300)]
    got = language_model.score_documents(spark.createDataFrame([*rows, (None, None, "", "", "")], SCHEMA))
    held = [r for r in got.collect() if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score_documents(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    got = mixing.plan_mix(docs).collect()
    by_source = collections.defaultdict(int)
    for r in got:
        by_source[r.source] += r.taken
        assert r.taken <= 3 * r.size and len(r.in_shards) == r.passes + (r.part > 0)
    assert all(abs(by_source[r.source] - r.target) <= 1 for r in got) and len(got) == 10
    mixed = mixing.mixed_documents(docs)
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(by_source.values())
    assert mixing.plan_mix(empty).count() == 0


def test_growing_moves_rows_only_into_the_new_shard(spark, docs):
    many = spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text")
    got = sharding.assign_shards(many).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 8
    assert sharding.assign_shards(docs).count() == 10


def test_curated_and_mined_url_rules(spark):
    rows = [(i, f"http://h{i}.example.org/es/{i}") for i in range(60)] + [(i, f"http://x.org/en/{i}") for i in range(60, 99)]
    rows += [(200, "https://Some.Net/es/5?x=1"), (201, "https://some.net/en/5"), (202, None), (203, "no scheme"),
             (204, "http://example.org/en/12"), (205, "http://a.com/fr/#x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    got = {r.page_id: r for r in urls.judge_urls(pages).collect()}
    assert len(got) == len(rows) and got[0].rule == "example.org/es/" and got[60].verdict == "allow"
    assert (got[200].host, got[200].path, got[200].verdict) == ("some.net", "/es/5", "block")
    assert got[201].verdict == got[202].verdict == got[203].verdict == "allow" and got[202].host == ""
    assert got[204].rule == "example.org/en/1" and got[205].rule == "com/fr/"
    assert urls.judge_urls(pages.limit(0)).count() == 0
