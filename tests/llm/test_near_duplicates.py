import re
from collections import defaultdict

import pytest
from corpus import documents, nothing

from carestar.llm.near_duplicates import drop_near_duplicates, fewest_matches, near_duplicates


def _set(text, words):
    found = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def _groups(rows, words, percent):
    sets = [_set(r.text, words) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    members = defaultdict(list)
    for row, group in zip(rows, label):
        members[group].append(row.doc_id)
    least = {g: min((i for i in ids if i is not None), default=None) for g, ids in members.items()}
    return sorted(((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, label)), key=str), len(members)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, words, percent):
    docs = documents(spark)
    expected, groups = _groups(docs.collect(), words, percent)
    found = near_duplicates(docs, words, percent)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == expected
    assert found.where("first").count() == groups


def test_one_document_of_each_group_stays_unchanged(spark):
    docs = documents(spark)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == _groups(docs.collect(), 5, 80)[1]
    assert kept.exceptAll(docs).isEmpty()


def test_no_documents(spark):
    assert drop_near_duplicates(nothing(spark)).isEmpty()


def test_pairs_are_given_up_only_below_the_chosen_chance():
    fewest = fewest_matches(0.8, 1e-6)
    assert fewest == sorted(fewest) and 0 < fewest[0] < 0.8 * 32
