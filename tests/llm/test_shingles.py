import numpy as np

from pumpsignal.llm.jaccard_join import likely_groups, may_link, shingle_sets


def test_texts_hashed_together_have_the_shingles_of_each_alone():
    long = "word" * 30
    texts = ["a b c d e a b c d e", None, "", " \t\n", "One two", "one\x0btwo", f"{long} {long}x {long[:-1]} a b c", "é ß a b c d é ß a b c", "a\x1cb c"]
    sets = [set(s.tolist()) for s in shingle_sets(texts, 4)]
    for text, found in zip(texts, sets):
        words = (text or "").encode().lower().split()
        assert len(found) == len({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} - {()})
        assert found == set(next(shingle_sets([text], 4)).tolist())
    assert sets[4] == sets[5]


def test_only_sets_of_one_cell_are_compared():
    counts = np.array([[4, 4], [4, 4], [4, 4], [8, 0], [0, 8], [8, 1]], np.uint8)
    able = may_link(counts.sum(axis=1).astype(int), counts, 80, 100, np.array([0, 1, 1, 2, 2, 2]))
    assert able.tolist() == [False, True, True, True, False, True]


def test_sets_without_a_possible_link_are_in_groups_of_their_own():
    counts = np.array([[4, 4, 0], [0, 0, 8], [4, 5, 0], [0, 1, 8], [5, 5, 0], [8, 0, 0], [4, 4, 0]], np.uint8)
    groups = likely_groups(counts.sum(axis=1).astype(int), counts, 80, 100, np.array([0, 0, 0, 0, 0, 0, 1]))
    assert groups.tolist() == [0, 1, 0, 1, 0, 5, 6]
