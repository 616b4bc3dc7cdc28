"""Random keys behind paths and prefixes are found; long names in the same places are not."""

from __future__ import annotations

import random
import string

from ledgerloom.llm import secrets

PATHS = ("https://hooks.example.com/services/T00000000/B00000000/", "see documentation/guides/authentication/", "sk-live-", "release_notes-", "")
NAMES = ("internationalisation", "TransactionalMessageListenerContainer", "getAuthenticationManagerBuilder2", "counterrevolutionaries", "AbstractSingletonProxyFactoryBean")


def test_keys_behind_paths(spark):
    rnd = random.Random(1)
    # The keys are made up for the test.
    keys = ["".join(rnd.choices(string.ascii_letters + string.digits, k=24)) for _ in range(500)]
    rows = [(i, PATHS[i % len(PATHS)] + key) for i, key in enumerate(keys)]
    rows += [(1000 + i, path + name + "/index") for i, (path, name) in enumerate((p, n) for p in PATHS for n in NAMES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(docs, secrets.fit_limits(docs)).collect()}
    hits = [0] * len(PATHS)
    for i, text in rows[:500]:
        hits[i % len(PATHS)] += any(end == len(text) and start <= len(text) - 24 for start, end in found[i])
    assert min(hits) >= 90
    assert not any(found[i] for i, _ in rows[500:])
