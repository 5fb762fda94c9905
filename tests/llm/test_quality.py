import re
from collections import Counter

import numpy as np

from shoplens.llm.quality import keep_good, measure, repetition_report


def _brute_force(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        repeated += line in seen and bool(re.search("[^\x20\x09-\x0d]", line))
        seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(hit)


def test_counts_agree_with_brute_force():
    draw = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 10, 80, 300):
        for words in (2, 6, 40):
            text = "".join(f"é{w}{sep}" for w, sep in zip(draw.integers(0, words, n), draw.choice([" ", "\n", "| ", "  "], n)))
            found = measure(text.encode())
            assert tuple(found[k] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == _brute_force(text)


def test_repetitive_texts_go_and_others_stay_whole(documents):
    clean = " ".join(f"word{i}" for i in range(200))
    refrain = "the same short refrain again and again\n"
    docs = documents([(1, clean), (2, refrain * 30), (3, clean.replace(" ", " *** ")), (4, None), (5, "short"),
                      (6, refrain + clean + "\n" + refrain), (None, clean), (1, clean),
                      (7, clean + "\n" + clean[:900])])
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "6", "None"]
    report = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert report[2].base_failed and not report[3].base_failed and report[4].n_words == 0
    assert keep_good(documents([])).count() == 0
