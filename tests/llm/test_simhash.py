"""SimHash groups equal those found by comparing all fingerprints with each other."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from wellspring.llm import simhash


def plain_fingerprint(text: str | None, words: int = 4) -> int:
    found = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    label = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


# made-up texts: near copies, odd white space, capitals, beyond ASCII, few words and none
def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["sea", "Übung", "ox", "RUN", "köln", "a", "b", "c", "lamp", "two", "çok", "seven"]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two three", "one  two three four", "x " * 5000]
    for _ in range(12):
        words = [rng.choice(vocabulary) + str(rng.randrange(30)) for _ in range(rng.randrange(5, 300))]
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            texts.append("\n".join(words))
    return texts


@pytest.mark.parametrize("most_variants", [simhash.MOST_VARIANTS, 1000])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, most_variants):
    monkeypatch.setattr(simhash, "MOST_VARIANTS", most_variants)
    texts = dict(enumerate(made_up_texts()))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    docs = docs.union(docs.limit(3)).union(spark.createDataFrame([(None, "no key", "x")], docs.schema))
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = smallest_reachable(prints, 4)
    assert found == {i: (f"{prints[i]:016x}", expected[i]) for i in texts}
    assert len(set(expected.values())) < len(texts) - 20


def test_a_text_read_in_chunks_has_the_same_fingerprint(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK_BYTES", 40)
    for text in made_up_texts():
        assert simhash.simhash((text or "").encode(), 4) % (1 << 64) == plain_fingerprint(text)


def test_close_random_fingerprints_are_all_linked(spark):
    rng = random.Random(9)
    prints = [0]
    while len(prints) < 300:
        changed = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randrange(1, 8)):
            changed ^= 1 << bit
        prints.append(changed)
    prints = dict(enumerate(dict.fromkeys(prints)))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()]
    links = simhash.links(spark.createDataFrame(rows, "doc long, fingerprint long"), 4).collect()
    assert all((prints[r["a"]] ^ prints[r["b"]]).bit_count() <= 4 for r in links)
    label = {i: i for i in prints}
    for _ in prints:
        for r in links:
            label[r["a"]] = label[r["b"]] = min(label[r["a"]], label[r["b"]])
    assert label == smallest_reachable(prints, 4)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), distance=3)
