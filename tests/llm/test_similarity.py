"""Near-duplicates and benchmark search against brute force over word shingles."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from llm_rows import ODD_ROWS
from zonelens.llm.decontamination import drop_contaminated, find_items
from zonelens.llm.near_duplicates import drop_near_duplicates, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts(seed, groups=12, copies=12):
    """Copies of a few texts, each with a few words changed."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(groups):
        base = r.choices(words, k=r.randrange(6, 150))
        for _ in range(r.randrange(1, copies)):
            copy = list(base)
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    r.shuffle(texts)
    return texts


def smallest_reachable(sets, percent=85):
    label = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("groups, copies", [(12, 12), (2, 90)])
def test_components_match_all_pairs(documents, groups, copies):
    texts = dict(enumerate(made_up_texts(groups, groups, copies), 100))
    expected = smallest_reachable({i: shingles(t) for i, t in texts.items()})
    rows = near_duplicates(documents(texts.items())).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in rows)
    kept = drop_near_duplicates(documents(texts.items()))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert kept.columns == documents([]).columns


@pytest.mark.parametrize("groups, copies", [(12, 12), (2, 90)])
def test_similarity_can_be_chosen(documents, groups, copies):
    texts = dict(enumerate(made_up_texts(groups + 20, groups, copies), 100))
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = smallest_reachable(sets, 80)
    assert expected != smallest_reachable(sets)
    kept = drop_near_duplicates(documents(texts.items()), percent=80)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_pipeline_drops_from_four_fifths(spark, documents):
    words = [f"w{i}" for i in range(94)]
    # 90 shingles each, 81 of them common: 81 of 99 is between 80 and 85 %.
    docs = documents([(1, " ".join(words)), (2, " ".join([*words[:85], *(f"v{i}" for i in range(9))]))])
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_odd_rows_are_linked_with_nothing(documents):
    rows = near_duplicates(documents(ODD_ROWS)).collect()
    assert len(rows) == len(ODD_ROWS)
    assert all(r.component_id == r.doc_id and r.kept for r in rows)
    assert near_duplicates(documents([])).count() == 0


def test_items_match_exact_containment(spark, documents):
    r = random.Random(5)
    items = {i: " ".join(r.choices([f"w{k}" for k in range(300)], k=r.randrange(7, 70))) for i in range(40)}
    filler = [f"v{k}" for k in range(300)]
    docs = {}
    for i in range(120):
        words = r.choices(filler, k=r.randrange(0, 4_000))
        held = items[r.randrange(40)].split()
        for _ in range(r.randrange(4)):
            held[r.randrange(len(held))] = "changed"
        at = r.randrange(len(words) + 1)
        docs[i] = " ".join(words[:at] + held + words[at:])
    expected = {(d, i) for d, text in docs.items() for i, item in items.items()
                if len(shingles(text) & shingles(item)) >= 0.8 * len(shingles(item))}
    table = spark.createDataFrame([*items.items(), (77, None), (78, "")], "item_id long, text string")
    found = find_items(documents(docs.items()), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    left = drop_contaminated(documents([*docs.items(), *ODD_ROWS]), table)
    held = {d for d, _ in expected}
    clean = [(i, text) for i, text in docs.items() if i not in held]
    assert Counter((row.doc_id, row.text) for row in left.collect()) == Counter([*clean, *ODD_ROWS])
    assert find_items(documents(docs.items()), table.limit(0)).count() == 0


def test_rows_are_judged_by_their_own_text(spark, documents):
    one, two, three = (" ".join(f"{side}{i}" for i in range(40)) for side in "abc")
    rows = [(5, one), (7, one), (7, two), (None, three), (None, three), (None, one), (9, three + " end"), (8, two),
            (4, "short"), (4, "short"), (None, None), (None, None)]
    kept = drop_near_duplicates(documents(rows))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(5, one), (7, two), (9, three + " end"), (4, "short"), (None, None), (None, None)])
    nameless = drop_near_duplicates(documents([(None, one), (None, one), (None, one + " end"), (None, two)]))
    assert sorted(r.text[0] for r in nameless.collect()) == ["a", "b"]
    items = spark.createDataFrame([(1, one)], "item_id long, text string")
    clean = drop_contaminated(documents(rows), items)
    assert Counter((r.doc_id, r.text) for r in clean.collect()) == Counter(row for row in rows if row[1] != one)
