"""The text operators on small made-up rows, against brute force, round trips or held-out labels."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from agrigrid.llm import (
    decontamination, language_mix, merkle, mixing, preferences, quality, secret_scan, simhash, token_counts, toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string"
WORDS = "river stone garden winter carry simple market window letter bridge summer paper quiet sudden colour forest".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(words)).capitalize()


#: Null and empty texts, null keys, repeated rows, a very long text, symbols outside the basic plane.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (None, "No key here.", "en", "b"), (3, prose(3, 60), "en", "a"),
    (3, prose(3, 60), "en", "a"), (4, prose(3, 60), None, "b"), (5, prose(5, 40_000), "en", "a"), (6, "1234 !!", "en", None),
    (7, "\U0001f600 \U00010400x �\n\n# Title\n" + prose(7, 30), "en", "b"), (8, " \t\n", "de", "b"),
]


def table(spark, rows):
    """Documents with two further columns whose names operators use themselves."""
    return spark.createDataFrame([(*row, len(row[1] or ""), 0.5, "own") for row in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_every_operator_takes_odd_and_empty_tables(spark, odd, none):
    known = labels(spark, [(3, 1, 0), (5, 1, 0), (6, 0, 1), (None, 1, 1), (4, None, None), (3, 1, 0)])
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "Ab"), (4, prose(5, 40_000)[900:1100])], "item_id int, text string")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    per_row = [
        lambda docs: quality.score_quality(docs, known),
        lambda docs: toxicity.score_toxicity(docs, known),
        lambda docs: token_counts.count_tokens(docs, tokenizer, tempfile.mkdtemp(prefix="counts-"), drops_space=True),
        merkle.fingerprint_edits,
        mixing.mix_counts,
        simhash.group_near_duplicates,
        language_mix.identify_languages,
        secret_scan.redact_secrets,
    ]
    for operator in per_row:
        assert operator(odd).count() == len(ODD)
        assert operator(none).count() == 0
    for keep in (
        lambda docs: quality.keep_good(docs, known),
        simhash.keep_one_per_group,
        lambda docs: decontamination.without_benchmark(docs, bench),
        mixing.mix,
    ):
        assert keep(odd).columns == odd.columns
        assert keep(none).count() == 0
    found = decontamination.find_passages(odd, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(5, 4)}
    assert decontamination.find_passages(odd, bench.limit(0)).count() == 0
    assert secret_scan.scan_secrets(none).count() == 0


def test_simhash_equals_brute_force(spark):
    base = [prose(n, 80).split() for n in range(12)]
    texts = [" ".join(base[n % 12][: 80 - n // 12]) for n in range(120)] + [None, "", "One two"]
    rows = simhash.group_near_duplicates(table(spark, [(n, t, "en", "a") for n, t in enumerate(texts)])).collect()

    def plain(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(part, 42) for part in parts]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    prints = [plain(text) for text in texts]
    group = list(range(len(texts)))
    for _ in group:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert got == {n: (f"{p:016x}", g) for n, (p, g) in enumerate(zip(prints, group, strict=True))}


def test_trie_links_connect_what_brute_force_connects():
    random_state = np.random.default_rng(5)
    centres = random_state.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = np.uint64(1) << random_state.integers(0, 64, (6, 60, 2)).astype(np.uint64)
    prints = np.unique(centres[:, None] ^ flips[..., 0] ^ flips[..., 1])
    u, v = simhash.trie_links(prints, np.array([0, len(prints)]), 3)
    group = {int(p): {int(p)} for p in prints}

    def join(a, b):
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]

    for a, b in zip(u.tolist(), v.tolist(), strict=True):
        join(a, b)
    linked = {frozenset(g) for g in group.values()}
    for a in prints.tolist():
        for b in prints.tolist():
            if (a ^ b).bit_count() <= 3:
                join(a, b)
    assert linked == {frozenset(g) for g in group.values()}


def test_passages_survive_edits_and_clean_text_has_none(spark):
    items = [prose(100 + n, 40) for n in range(5)]
    pick = random.Random(1)

    def edited(text, edits):
        chars = list(text)
        for at in pick.sample(range(len(chars)), edits):
            chars[at] = pick.choice(["", "q", chars[at] + "z"])
        return "".join(chars)

    docs = [(n, f"{prose(n, 50)}\n{edited(item, 8)} {prose(50 + n, 50)}", "en", "a") for n, item in enumerate(items)]
    docs += [(10 + n, prose(200 + n, 300), "en", "a") for n in range(5)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_passages(table(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in range(5)}
    for r in found:
        assert abs(r.start - docs[r.doc_id][1].index("\n") - 1) <= 3 and 0 < r.edits <= 16


def test_partial_quotes_are_one_passage_each(spark):
    items = [prose(300, 14), prose(301, 400), prose(302, 400)]
    long = items[1]
    quotes = [
        (0, items[0][: len(items[0]) * 9 // 10], 0), (0, items[0][-(len(items[0]) * 9 // 10) :], 0),
        (1, long[1000:1095], 0), (1, long[500:900] + "qq" + long[900:1400], 2), (2, items[2][:700], 0),
    ]
    # Digits beside a quote match none of the items.
    docs = [
        (n, f"{prose(400 + n, 60)} {'7' * 20}\n{quote}\n{'7' * 20} {prose(500 + n, 60)}", "en", "a")
        for n, (_, quote, _) in enumerate(quotes)
    ]
    docs.append((9, prose(600, 3000), "en", "a"))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = decontamination.find_passages(table(spark, docs), bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(n, item) for n, (item, _, _) in enumerate(quotes)]
    for r, (_, quote, edits) in zip(found, quotes, strict=True):
        # A passage ends with its last whole window, or its item, which may reach beyond the quote by the edits it is allowed.
        begin = docs[r.doc_id][1].index("\n") + 1
        assert begin - 7 <= r.start <= begin + 36 and begin + len(quote) - 36 <= r.end <= begin + len(quote) + 7
        assert edits <= r.edits <= edits + 10
    assert [r.doc_id for r in decontamination.without_benchmark(table(spark, docs), bench).collect()] == [9]


def test_secrets_are_found_and_redacted(spark):
    key = hashlib.sha1(b"made up for this test").hexdigest()  # no real credential
    text = f'Before it. token = "{key}" and Donaudampfschifffahrt then 4111111111111111 end'
    docs = table(spark, [(1, text, "en", "a"), (2, "nothing to see", "en", "a"), (3, f"{key[:20]} alone", "en", "a")])
    found = {r.start: r for r in secret_scan.scan_secrets(docs).where("doc_id = 1").collect()}
    assert found[text.index(key)].is_secret and found[text.index(key)].length == 40
    assert not found[text.index("Donau")].is_secret and not found[text.index("4111")].is_secret
    kept = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert kept[1] == text.replace(key, "[REDACTED]") and kept[2] == "nothing to see"


def test_secrets_are_found_in_every_notation(spark):
    # Credentials made up for this test.
    key = hashlib.sha1(b"made up for this test").hexdigest()
    held = {
        1: (f"API_KEY={key}\nDEBUG=1", key),
        2: (f"export AWS_SECRET_ACCESS_KEY={key}", key),
        3: ('password = "made-Up!42x" # river', "made-Up!42x"),
        4: ('{"password": "made-Up!43x", "port": 5432}', "made-Up!43x"),
        5: ("GET /a?token=madeUp44x9&page=2", "madeUp44x9"),
        6: ("DATABASE_PASSWORD=made-Up!45x", "made-Up!45x"),
    }
    harmless = "The secret: never give up. password = getpass()"
    rows = [(n, text, "en", "a") for n, (text, _) in held.items()]
    for docs in (table(spark, rows), table(spark, [*rows, (7, harmless, "en", "a")])):
        kept = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
        assert kept.pop(7, harmless) == harmless
        assert kept == {n: text.replace(secret, "[REDACTED]") for n, (text, secret) in held.items()}


def test_dotted_tokens_are_redacted_whole(spark):
    # Signed tokens made up for this test.
    parts = [hashlib.sha256(f"made up {n}".encode()).hexdigest()[: 20 + 9 * n] for n in range(3)]
    whole, short = ".".join(parts), f"{parts[0]}.e30.{parts[2]}"
    texts = {
        1: "Authorization: Bearer {}", 2: 'token = "{}"', 3: "curl -H 'Authorization: Bearer {}' river", 4: "the token {} is new",
    }
    path = f"see lib.{parts[0]}.py and docs/{parts[1]}.html"
    rows = [(n + more, text.format(value), "en", "a") for n, text in texts.items() for more, value in ((0, whole), (10, short))]
    docs = table(spark, [*rows, (30, path, "en", "a")])
    kept = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert kept.pop(30) == path
    assert kept == {n + more: text.format("[REDACTED]") for n, text in texts.items() for more in (0, 10)}


def test_water_filling_and_mix(spark):
    assert mixing.fill([10, 100, 100], [3, 1, 2], 120, 2) == pytest.approx([20, 100 / 3, 200 / 3])
    assert mixing.fill([10, 10], [1, 1], 100, 2) == [20, 20]
    docs = table(spark, [(n, prose(n, 5 + n % 60), "en", f"s{n % 3}") for n in range(300)])
    rows = mixing.mix_counts(docs).collect()
    assert sorted(rows) == sorted(mixing.mix_counts(docs.repartition(5)).collect())
    for n in range(3):
        own = [r for r in rows if r.doc_id % 3 == n]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(r.taken <= 2 * r.size for r in own) and own[0].source_size == sum(r.size for r in own)
    mixed = mixing.mix(docs).select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert mixed == sum(r.taken for r in rows)


def test_target_just_below_a_whole_source_takes_all_of_it(spark):
    docs = table(spark, [(n, "river stone garden winter carry", "en", f"s{n % 2}") for n in range(4)])
    taken = {n: 0 for n in range(2)}
    for r in mixing.mix_counts(docs, weights=(9.7, 10.3), share=1.0).collect():
        taken[r.doc_id % 2] += r.taken
    assert taken == {0: 10, 1: 10}


def test_token_counts_equal_the_tokenizer_and_reuse_the_cache(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = open(path, encoding="utf-8").read()
    hard = ["It's<|endoftext|>x  y", "é ΑΣ ΑΣ.", "a b c\x1cd", "İstanbul 12345", "", "́ x", "<|endoftext|>"]
    assert token_counts.word_by_word_counts(definition, hard, {}) == token_counts.whole_text_counts(definition, hard)
    cache = tempfile.mkdtemp(prefix="counts-")
    first = sorted(token_counts.count_tokens(odd, path, cache, drops_space=True).collect(), key=str)
    stored = spark.read.parquet(cache).count()
    assert first == sorted(token_counts.count_tokens(odd, path, cache, drops_space=True).collect(), key=str)
    assert spark.read.parquet(cache).count() == stored == spark.read.parquet(cache).select("digest").distinct().count()


def test_merkle_fingerprints_and_edits(spark):
    rows = [(n, "\n".join(prose(n * 100 + k, 20) for k in range(6)), "en", "a") for n in range(1200)]
    got = {r.doc_id: r for r in merkle.fingerprint_edits(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for n, text, *_ in rows:
        following, half = rows[(n + 1) % len(rows)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[n].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[n].fingerprint == merkle.tree(text).digest.hex() != got[n].edited_fingerprint
        assert 0.2 < got[n].near_edited < 0.8 > got[n].near_next
        assert 0 <= got[n].first_edit <= len(text) - half


def test_preferences_share_the_longest_common_prefix(spark):
    # Made-up turns.
    turns = [
        (1, side, n, role, text)
        for side, answer in ((True, "Good."), (False, "Bad."))
        for n, (role, text) in enumerate([("system", "Be kind."), ("user", "Hello?"), ("assistant", answer), ("user", None)])
    ]
    turns += [(2, True, 0, "user", "Only one side"), (None, True, 0, "user", "x"), (3, True, 0, "user", "a"), (3, False, 0, "user", "a")]
    frame = spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")
    got = {r.pair_id: r for r in preferences.format_preferences(frame).collect()}
    assert set(got) == {1, 2, 3} and [got[n].common_turns for n in (1, 2, 3)] == [2, 0, 1]
    assert got[1].prompt == "<|system|>\nBe kind.<|end|>\n<|user|>\nHello?<|end|>\n"
    (span,) = got[1].rejected_mask
    assert got[1].rejected[span.start : span.end] == "Bad.<|end|>\n"
    assert got[2].rejected == got[3].chosen == "" and got[3].chosen_mask == []


def test_models_on_held_out_documents(spark):
    """Invented languages, junk and insults: labels that the models did not see come out right."""
    syllables = {"aa": "ka lo mi tu".split(), "bb": "schr ung ein ach".split()}
    pick = random.Random(2)
    rows, marks = [], []
    for n in range(400):
        lang = ("aa", "bb")[n % 2]
        words = ["".join(pick.choices(syllables[lang], k=3)) for _ in range(40)]
        toxic, good = int(n % 5 == 0), int(n % 7 != 0)
        if toxic:
            words[7] = words[23] = pick.choice(["grobian", "grobians"])
        rows.append((n, " ".join(words if good else [word.upper() + "##" for word in words]), lang, "a"))
        marks.append((n, good, toxic))
    docs, known = table(spark, rows), labels(spark, marks)
    held = [r for r in quality.score_quality(docs, known).collect() if r.held_out]
    assert np.mean([r.predicted == marks[r.doc_id][1] for r in held]) > 0.97
    found = [r for r in language_mix.identify_languages(docs).collect() if r.held_out]
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.97
    judged = toxicity.score_toxicity(docs, known.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert np.mean([r.toxic == bool(marks[r.doc_id][2]) for r in judged]) > 0.97


def test_toxicity_chain_learns_one_category_from_another(spark):
    """Made-up documents: threats are insults that also name a place, so knowing of an insult helps."""
    pick, rows, marks = random.Random(5), [], []
    for n in range(600):
        insult, place = n % 3 == 0, n % 2 == 0
        words = [pick.choice(WORDS) for _ in range(30)] + ["grobian"] * insult + ["doorstep"] * place
        rows.append((n, " ".join(words), "en", "a"))
        marks.append((n, int(insult), int(insult and place) if n % 5 else None, None))
    known = spark.createDataFrame(marks, "doc_id long, insult int, threat int, slur int")
    categories = ("insult", "threat", "slur")
    held = toxicity.score_toxicity(table(spark, rows), known.where("doc_id < 400"), categories).where("doc_id >= 400").collect()
    assert held and held[0].asDict().keys() == {"doc_id", *categories, *(f"{c}_score" for c in categories)}
    assert all((r.insult, r.threat, r.slur) == (r.doc_id % 3 == 0, r.doc_id % 6 == 0, False) for r in held)


def test_language_mixture_names_both_languages():
    chances = np.full((language_mix.CLASSES, 2), 1e-6)
    one, two = (language_mix.trigrams([t])[0] for t in ("kalomitu milotuka", "schrungein achungein"))
    chances[one, 0] += 1
    chances[two, 1] += 1
    model = language_mix.Languages(["aa", "bb"], chances / chances.sum(axis=0))
    shares, _ = model.mixture(np.concatenate([np.tile(one, 6), np.tile(two, 3)]))
    assert shares[0] > shares[1] > 0.2


def test_short_benchmark_items_are_found_as_whole_words(spark):
    bench = spark.createDataFrame([(1, "Paris"), (2, "42"), (3, "a 42"), (4, "?!")], "item_id int, text string")
    texts = ["Answer: Paris", "parisian comparison", "is a 42, or 421", "paris", "\U0001f600 Paris!", None]
    found = decontamination.find_passages(table(spark, [(n, text, "en", "a") for n, text in enumerate(texts)]), bench).collect()
    assert {(r.doc_id, r.item_id, texts[r.doc_id][r.start : r.end], r.edits) for r in found} == {
        (0, 1, "Paris", 0), (2, 2, "42", 0), (2, 3, "a 42", 0), (3, 1, "paris", 0), (4, 1, "Paris", 0),
    }


def test_languages_do_not_depend_on_neighbouring_documents():
    texts = ["river", "stone garden", "", "12", "x", "winter!", " and", "\U0001f600ab", "end"]
    alone = [language_mix.trigrams([text])[0].tolist() for text in texts]
    for order in (range(len(texts)), range(len(texts))[::-1]):
        values, bounds = language_mix.trigrams([texts[n] for n in order])
        assert [values[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [alone[n] for n in order]


def test_half_equal_texts_without_stops_are_half_alike():
    words, other = prose(1, 800).replace(".", ""), prose(2, 800).replace(".", "")
    for text, edit in ((words, other), (words.replace(" ", ""), other.replace(" ", ""))):
        half = len(text) // 2
        near = merkle.likeness(merkle.tree(text), merkle.tree(text[:half] + edit[half:]))
        assert 0.4 < near < 0.6


def test_the_forest_decides_on_every_finding(spark):
    """Keys made up for this test; some stand where the rule for labels would call them secrets, some where it is in doubt."""
    keys = [hashlib.sha1(f"made up {n}".encode()).hexdigest() for n in range(120)]
    secret = [(n, f'river stone token = "{key}" garden', "en", "a") for n, key in enumerate(keys[:60])]
    harmless = [(100 + n, f"see commit {key} and Donaudampfschifffahrten{n} then {4111111111111111 + n}", "en", "a") for n, key in enumerate(keys[60:])]
    docs = table(spark, [*secret, *harmless])
    seen = {r.label: r for r in secret_scan.measure_filter(docs).collect()}
    assert all(r.right >= 0.95 * r.findings and r.findings > 5 for r in seen.values()) and set(seen) == {0.0, 1.0}
    scores = secret_scan.scored_findings(docs)
    assert scores.where("label is not null and score = label").count() < scores.count()
    assert not {"assigned", "credential_word"} & set(secret_scan.FEATURES)
    flipped = secret_scan.fit_filter(scores.withColumn("label", 1 - F.col("label")).drop("score", "features", "rawPrediction", "probability", "prediction"))
    with pytest.MonkeyPatch.context() as patch:  # another forest gives other decisions
        patch.setattr(secret_scan, "fit_filter", lambda *_: flipped)
        assert secret_scan.scan_secrets(docs).where("is_secret and doc_id < 60").count() == 0
