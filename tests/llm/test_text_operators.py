"""Each operator against a brute-force version on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import datetime as dt
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from wellspring.llm import bpe, fingerprints, lines, mixing, ngram_join, pseudonyms, quotes, reputation, topk, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, source string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, long = prose(1, 60), prose(2, 20000)
    rows = [(1, base, "a"), (2, base, "a"), (3, base + " and more", None), (4, None, "a"), (5, "", "b"), (6, " \n ", "b"), (7, "Two Words", "b"), (8, "two  words", "b"), (9, long, "c"), (10, prose(3, 60), "c")]
    return spark.createDataFrame(rows, DOCS)


def test_tokens_equal_the_library(spark):
    texts = [None, "", "Hello, WORLD's  12 é́ ΣΑΣ", "<|endoftext|>a <|startoftext|>", "a" * 3000, "x\x1cy　z", prose(4, 500), "中文字 🙂🙂"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    library = Tokenizer.from_file(VOCABULARY)
    for row in bpe.decode(bpe.encode(df, VOCABULARY), VOCABULARY).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(df.limit(0), VOCABULARY).count() == 0


def test_every_character_is_encoded_as_in_the_library(spark):
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"q{c}Q{c}" for c in characters[i : i + 2000]) for i in range(0, len(characters), 2000)]
    library = Tokenizer.from_file(VOCABULARY)
    for row in bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string"), VOCABULARY).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text, add_special_tokens=False).ids


def test_search_equals_brute_force_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(0, 0.2, (300, 16)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [None] * 16), (302, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    level = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    found = topk.search(table, table.where("vec_id % 50 = 0"), 5, row_block=100, query_block=3).collect()
    expected = set()
    for q in range(0, 300, 50):
        scores = level @ level[q]
        best = sorted((-scores[i], i) for i in range(300) if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == 30


def test_equal_texts_share_fingerprints_and_edits_stay_near(spark, docs):
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    assert len(found) == 10 and found[1] == found[2] and found[4] == found[5] == found[6] and found[7] == found[8]
    pairs = spark.createDataFrame([(found[1], found[3]), (found[1], found[10])], "a string, b string")
    near, far = (r[0] for r in pairs.select(fingerprints.likeness(pairs.a, pairs.b)).collect())
    assert near > 0.7 and far < 0.1


def test_fingerprints_count_how_often_a_run_occurs(spark):
    often, once = prose(20, 12), prose(21, 200)
    texts = [f"{often} " * 100 + once, f"{often} " * 100 + prose(22, 200), f"{often} {once}"]

    def weights(text):
        words, found = text.split(), {}
        for i in range(len(words) - 4):
            run = tuple(words[i : i + 5])
            found[run] = found.get(run, 0) + len("".join(run)) + 1
        return found

    rows = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"], samples=256).collect()}
    for a, b in ((0, 1), (0, 2), (1, 2)):
        x, y = weights(texts[a]), weights(texts[b])
        exact = sum(min(x.get(r, 0), y.get(r, 0)) for r in x | y) / sum(max(x.get(r, 0), y.get(r, 0)) for r in x | y)
        same = sum(rows[a][i : i + 4] == rows[b][i : i + 4] for i in range(0, 1024, 4)) / 256
        assert abs(same - exact) < 0.12


def test_near_duplicates_form_components(spark, docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found[1] == (56, 1) and found[2] == (56, 1) and found[3] == (58, 1)
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[6] == (0, 6)
    assert found[7] == (1, 7) and found[8] == (1, 7) and found[9][1] == 9 and found[10][1] == 10
    assert {r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()} == {1, 4, 5, 6, 7, 9, 10}
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_values_get_valid_pseudonyms_in_their_format(spark):
    text = "card 4111 1111 1111 1111, born 1987-02-28, ip 10.0.0.7, mail jo.doe@mail.example.com, call +1 (212) 555-0199; code 1234567890123456"
    df = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "nothing here, 12 apples"), (5, "")], "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(df, "secret").collect()}
    new = rows[1].text
    assert new == rows[2].text and rows[1].pseudonyms == 5 and rows[3].text is None and rows[4].text == "nothing here, 12 apples"
    found = re.fullmatch(r"card (\d{4} \d{4} \d{4} \d{4}), born (\S+), ip (\S+), mail (\w\w\.\w{3})@mail\.example\.com, call \+1 \(\d{3}\) \d{3}-\d{4}; code 1234567890123456", new)
    digits = [int(d) for d in found[1].replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert dt.date.fromisoformat(found[2]) and all(int(x) < 256 for x in found[3].split("."))
    assert not any(x in new for x in ("4111", "1987-02-28", "10.0.0.7", "jo.doe", "555-0199"))


def test_one_value_has_one_pseudonym_in_every_spelling(spark):
    # made-up persons and numbers
    rows = ["+1 (212) 555-0199", "+1 212 555 0199", "+12125550199", "(212) 555-0199", "212-555-0199", "Jo.Doe@example.com", "jo.doe@example.com", "1987-02-28", "28.02.1987", "02/28/1987", "28/02/1987"]
    table = spark.createDataFrame([(i, t, 5) for i, t in enumerate(rows + ["99.99.2020", None, ""])], "id int, text string, pseudonyms int")
    new = {r.id: (r.text, r.pseudonyms) for r in pseudonyms.pseudonymise(table, "secret").collect()}
    assert [new[i] for i in (11, 12, 13)] == [("99.99.2020", 0), (None, 0), ("", 0)] and all(new[i][1] == 1 for i in range(11))
    texts = [new[i][0] for i in range(11)]
    assert [re.sub(r"\d", "9", t) for t in texts[:5]] == [re.sub(r"\d", "9", t) for t in rows[:5]]
    assert len({re.sub(r"\D", "", t)[-10:] for t in texts[:5]}) == 1
    assert texts[5].lower() == texts[6] and texts[5][0].isupper()
    assert len({dt.datetime.strptime(t, f) for t, f in zip(texts[7:], ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"])}) == 1
    social = spark.createDataFrame([(f"{a:03d}-{g:02d}-{s:04d}",) for a, g, s in [(1, 1, 1), (665, 99, 9999), (667, 5, 6), (899, 99, 9999)] + [(100 + i, 20, 3000 + i) for i in range(200)]], "text string")
    numbers = {r.text for r in pseudonyms.pseudonymise(social, "secret").where("pseudonyms = 1").collect()}
    assert len(numbers) == 204 and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in numbers)
    assert pseudonyms.pseudonymise(social.limit(0), "secret").count() == 0
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(social, "")


def test_hosts_are_blocked_on_enough_evidence_only(spark):
    pages = [("http://bad.example.com/1", True)] * 60 + [("http://once.example.com/1", True)] + [("http://good.example.com/1", False)] * 200
    outcomes = spark.createDataFrame(pages, "url string, bad boolean")
    urls = ["https://BAD.example.com/x?y#z", "http://once.example.com", "http://good.example.com/", None, "no url", "http://a.b.org/es/1", "http://bad.example.com/ok/2"]
    asked = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    rules = [("org/", "allow"), ("b.org/es/", "block"), ("example.com/ok/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge(asked, outcomes, rules).collect()}
    assert got == {
        0: ("bad.example.com", "/x", None, "block"), 1: ("once.example.com", "", None, "allow"), 2: ("good.example.com", "/", None, "allow"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("a.b.org", "/es/1", "b.org/es/", "block"), 6: ("bad.example.com", "/ok/2", "example.com/ok/", "allow"),
    }


def smallest_reachable(texts):
    """For each text, the first one that links of 5-word runs with 75% in common lead to; found by comparing all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if part[i] != part[j] and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part


def edited(rng, words, changes):
    """A made-up variant of a text."""
    words = list(words)
    for i in rng.integers(0, len(words), changes):
        words[i] = f"new{rng.integers(10**9)}"
    return " ".join(words)


def test_similar_documents_of_any_size_are_grouped_as_in_brute_force(spark):
    rng = np.random.default_rng(20)
    made = []
    for size in (6, 30, 190, 250, 340, 800, 1400, 4500):
        text = prose(size, size).split()
        made += [edited(rng, text, rng.integers(0, 2 + size // 25)) for _ in range(12)] + [" ".join(text[: int(size * share)]) for share in (0.78, 0.9)]
    got = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(smallest_reachable(made)))


def test_variants_of_a_document_are_not_all_compared(spark, monkeypatch):
    compared, write = [], ngram_join.write_scratch
    monkeypatch.setattr(ngram_join, "write_scratch", lambda df, name: (table := write(df, name), name == "set-pairs" and compared.append(table.count()))[0])
    rng = np.random.default_rng(21)
    made = [edited(rng, prose(21, 150).split(), 7) for _ in range(150)]
    got = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(smallest_reachable(made)))
    assert sum(compared) < 10 * len(made)


def test_later_lines_that_match_earlier_ones_go(spark):
    a, b = prose(6, 40), prose(7, 40)
    near = " ".join(a.split()[:-3] + ["x1", "x2", "x3"])
    rows = [(1, f"{a}\nshort line"), (2, f"short line\n{near}\n{b}"), (3, a), (4, None), (5, ""), (6, f"{b}\n{b}\nend")]
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (b, 2), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("end", 2)}


@pytest.mark.parametrize("similarity", [0.75, 0.65])
def test_lines_of_any_length_go_as_in_brute_force(spark, similarity):
    rng = np.random.default_rng(10)
    made = [" ".join(rng.permutation(list("abcdefghijklmnop"))[: rng.integers(0, 11)]) for _ in range(400)]
    rows = [(i, "\n".join(made[i * 4 : i * 4 + 4])) for i in range(100)]
    sets = [set(line.split()) for line in made]
    matches = [any(a and len(a & b) >= similarity * len(a | b) - 1e-9 for b in sets[:i]) for i, a in enumerate(sets)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), similarity).collect()}
    for i in range(100):
        kept = [made[j] for j in range(i * 4, i * 4 + 4) if not matches[j]]
        assert got[i] == ("\n".join(kept), 4 - len(kept))


def test_long_edited_lines_go_as_in_brute_force(spark):
    rng = np.random.default_rng(11)
    vocabulary = np.array([f"w{i}" for i in range(300)])
    originals = [rng.choice(vocabulary, rng.integers(6, 60)) for _ in range(25)]
    made = []
    for _ in range(600):  # from single words changed to half the line
        line = originals[rng.integers(25)]
        made.append(" ".join(np.where(rng.random(len(line)) < rng.choice([0.02, 0.1, 0.15, 0.3, 0.5]), rng.choice(vocabulary, len(line)), line)))
    sets = [set(line.split()) for line in made]
    stay = {i for i, a in enumerate(sets) if not any(len(a & b) >= 0.75 * len(a | b) - 1e-9 for b in sets[:i])}
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).where("removed_lines = 0")
    assert 100 < len(stay) < 500 and {r.doc_id for r in got.collect()} == stay


def test_variants_of_a_line_go_though_the_first_with_their_words_differs(spark):
    a = prose(8, 40).split()
    far = a[:20] + prose(9, 20).split()
    variants = [" ".join(a[:i] + ["changed"] + a[i + 1 :]) for i in range(20)]
    rows = [(i, t) for i, t in enumerate([" ".join(far), " ".join(a), *variants])]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("removed_lines = 0").collect()
    assert {r.doc_id for r in got} == {0, 1}


def test_variants_of_a_line_do_not_make_all_their_pairs(spark, monkeypatch):
    rows, write = {}, lines.write_scratch
    monkeypatch.setattr(lines, "write_scratch", lambda df, name: (table := write(df, name), rows.setdefault(name, table.count()))[0])
    a = prose(12, 60).split()
    variants = [" ".join(a[:i] + ["changed"] + a[i + 1 :]) for i in range(60)] + [" ".join(a[:i] + ["new"] + a[i + 1 :]) for i in range(60)]
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(variants)), "doc_id long, text string"))
    assert got.where("removed_lines = 0").count() == 1 and rows["lines-sharing-pairs"] < 10 * len(variants)


def test_long_lines_that_share_words_only_by_chance_are_not_compared(spark, monkeypatch):
    rows, write = {}, lines.write_scratch
    monkeypatch.setattr(lines, "write_scratch", lambda df, name: (table := write(df, name), rows.update({name: table.count()}))[0])
    rng = np.random.default_rng(13)
    made = [" ".join(f"w{i}" for i in rng.choice(400, 130, replace=False)) for _ in range(300)]
    made += [" ".join(made[i].split()[:-8]) for i in range(20)]
    got = lines.remove_repeated_lines(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    assert {r.doc_id for r in got.where("removed_lines = 1").collect()} == set(range(300, 320))
    assert rows["lines-sharing-pairs"] < 10 * len(made)


def test_texts_are_not_sorted_to_remove_lines(spark):
    table = spark.createDataFrame([(1, prose(6, 40)), (2, prose(6, 40))], "doc_id long, text string")
    plan = lines.remove_repeated_lines(table)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_mix_meets_targets_and_repeats_small_sources(spark):
    rows = [(i, prose(i, 20), "a") for i in range(300)] + [(1000 + i, prose(i, 20), None) for i in range(20)] + [(2000, None, "b")]
    table = spark.createDataFrame(rows, DOCS)
    drawn = mixing.draw(table).collect()
    taken = {s: sum(r.copies * r["size"] for r in drawn if low <= r.doc_id < high) for s, low, high in (("a", 0, 1000), ("none", 1000, 2000))}
    assert taken["none"] == 1200 and abs(taken["a"] - 5200) <= 20 and len(drawn) == 321
    assert sorted(map(tuple, drawn), key=str) == sorted(map(tuple, mixing.draw(table).collect()), key=str)
    assert mixing.mix(table).count() == 60 + taken["a"] // 20
    assert mixing.draw(table.limit(0)).count() == 0


def test_mix_takes_rows_without_a_key_and_repeated_rows_as_drawn(spark):
    rows = [(i, prose(i, 20), "a") for i in range(100)] + [(None, prose(1000 + i, 20), "b") for i in range(10)] + [(2000, prose(2000, 20), "c")] * 4
    table = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(table)
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    drawn = sum(r.copies for r in mixing.draw(table).collect())
    assert mixed.columns == table.columns and sum(taken.values()) == drawn and taken["b"] == 30 and taken["c"] == 12


def test_replies_are_linked_through_their_quotes(spark):
    rows = [(1, "First question"), (2, "An answer\n> First question"), (3, "Thanks\n> An answer\n>> First question"), (4, "Thanks"), (5, None), (6, "Lost\n> unknown text")]
    got = [tuple(r) for r in quotes.link_messages(spark.createDataFrame(rows, "message_id long, text string")).select("message_id", "reply_to", "conversation_id", "text").collect()]
    assert got == [(1, None, 1, "First question"), (2, 1, 1, "An answer"), (3, 2, 1, "Thanks"), (4, None, 4, "Thanks"), (5, None, 5, ""), (6, None, 6, "Lost")]


def test_partial_mixed_and_deep_quotes_link_replies(spark):
    texts = [
        "First point\nsecond point\n\nThird paragraph",
        "> second point\nWhy?\n> Third paragraph\nFine",
        "Another topic",
        "To both\n> Why?\n\n> Another topic",
        "Go on\n> an answer that was lost\n>> another\n>>> First  point second\n>>> point",
        "Hello\n\nalpha beta",
        "Hello\n\ngamma delta",
        "Yes\n> Hello\n>\n> an answer that was lost\n>> gamma delta",
    ]
    got = quotes.link_messages(spark.createDataFrame(list(enumerate(texts, 1)), "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in got} == {1: None, 2: 1, 3: None, 4: 3, 5: 1, 6: None, 7: None, 8: 7}
    assert {r.message_id: r.text for r in got}[2] == "Why?\nFine"


def test_long_chains_of_replies_are_one_conversation(spark):
    rows = [(i, f"message {i}" + (f"\n> message {i - 1}" if i % 40 else "")) for i in range(80)]
    got = quotes.link_messages(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.message_id, r.conversation_id) for r in got] == [(i, i // 40 * 40) for i in range(80)]


def test_chain_finds_held_out_toxic_texts(spark):
    rows = [(i, prose(i, 30) + (" blargh" + "xyz"[i % 3] if i % 5 == 0 else ""), "a") for i in range(600)]
    table = spark.createDataFrame(rows + [(900, None, "a"), (901, "", "a")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0), int(i % 5 == 0)) for i in range(400)], "doc_id long, rude int, toxic int")
    scored = toxicity.classify(table, toxicity.train(table, labels, ["rude", "toxic"])).collect()
    assert len(scored) == 602 and all((r.toxic_probability > 0.5) == (r.doc_id % 5 == 0 and r.doc_id < 600) for r in scored)
    untrained = toxicity.train(table, labels.limit(0), ["toxic"])
    assert all(r.toxic_probability < 1e-9 for r in toxicity.classify(table, untrained).collect())
    assert toxicity.classify(table.limit(0), untrained).count() == 0


def test_line_removal_takes_tables_without_lines_to_judge(spark):
    schema = "doc_id long, text string, removed_lines string, at int"
    rows = [(None, prose(6, 40), "x", 1), (None, prose(6, 40), "x", 1), (1, None, None, None), (2, "", "y", 2), (3, "too short\n\n", "y", 2)]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, schema))
    assert sorted((r.doc_id or 0, r.text or "", r.removed_lines) for r in got.collect()) == sorted((r[0] or 0, r[1] or "", 0) for r in rows)
    assert lines.remove_repeated_lines(spark.createDataFrame([], schema)).count() == 0
