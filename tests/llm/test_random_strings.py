"""Bare keys are found by models fitted on the very texts that hold them."""

import random
import string

from pumpsignal.llm import secrets


def test_fit_on_texts_with_bare_keys(spark):
    # Words and keys made up for this test.
    rng = random.Random(4)
    parts = ["tion", "ment", "der", "hea", "ing", "ou", "ver", "ble", "an", "st", "re", "on"]
    words = ["".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(500)]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(4)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(80)]
    for i, key in enumerate(keys):
        texts[i] += f" {key} {texts[-1]}"
    texts += [texts[0]] * 5 + [f"{texts[0]} {word}" for word in words[:5]]  # a key in copies is still a key
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans]
             for r in secrets.find_secrets(docs, secrets.fit_random_strings(docs)).collect()}
    assert found == {i: [k for k in keys if k in t] for i, t in enumerate(texts)}
