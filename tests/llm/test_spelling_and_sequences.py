"""Spelling variants and whole-document packing against plain versions."""

import collections
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripwash.llm import best_fit, patterns, spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(texts, shortest, least, times):
    counts = collections.Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(
        {c: c + 32 for c in range(65, 91)})))
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: sorted((v for v in words if one_edit(w, v)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] for w, v in near.items() if v and words[v[0]] >= times * words[w]}
    rows = []
    for w in words:
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, words[w], len(near[w]), words.get(form.get(w))))
    return sorted(rows, key=lambda r: r[0])


@pytest.mark.parametrize("group", [2, 20_000])
def test_variants_equal_all_pairs(spark, group, monkeypatch):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "WORDS_PER_TASK", 100)
    rng = np.random.default_rng(6)
    texts = [" ".join("".join(rng.choice(list("abÉé"), rng.integers(2, 7))) for _ in range(60)) for _ in range(40)]
    texts += [None, "", "123 ...", "x" * 5000, "x" * 4999 + " " + "x" * 5000, *["commonword Commonword"] * 30, "comonword"]
    texts += ["comonword comonwor", "comonwor"] * 2
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = sorted(map(tuple, spelling.spelling_variants(df, shortest=3, least=2).collect()))
    want = plain_variants(texts, 3, 2, 5)
    assert got == want and sum(r[1] is not None for r in want) > 10 and ("comonword", "commonword") in {r[:2] for r in got}


def test_chains_of_forms_end_at_the_last(spark):
    forms = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(9)], "word string, form string")
    assert {r.root for r in spelling.follow_forms(forms).collect()} == {"w9"}


def test_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("histogram", [{}, {1: 7}, {64: 3}, {33: 10}, {31: 100, 33: 100}, {20: 30, 22: 30, 11: 60, 3: 5},
                                       {k: k % 7 for k in range(1, 65)}, {k: 10**9 + k for k in range(1, 65)}])
def test_plans_hold_every_length_and_waste_little(histogram):
    plan = patterns.plan_bins(histogram, 64)
    held = collections.Counter()
    for pattern, bins in plan:
        assert bins > 0 and sum(length * times for length, times in pattern) <= 64
        held.update({length: times * bins for length, times in pattern})
    assert held == {length: n for length, n in histogram.items() if n}
    lengths = np.array([k for k, n in histogram.items() if n], np.int64)
    least = patterns.fractional_patterns(np.sort(lengths), np.array([histogram[k] for k in sorted(lengths.tolist())]), 64)[1]
    assert least <= sum(bins for _, bins in plan) + 1e-6 <= 1.05 * least + 2


# made-up texts: other scripts, signs inside words, very long words and the vocabulary's special token as plain text
ODD_TEXTS = [None, "", " \n", "It's 12 o'clock, straße ÉTÉ × ÷", "Σίσυφος İstanbul á  x\u0085y\x1cz", "a" * 3000,
             "word <|endoftext|> word", "你好 мир 🙂!", "ªº µm", "many words " * 9000]


def test_documents_stay_whole_and_keep_their_ids(spark):
    texts = ODD_TEXTS + [" ".join(["word"] * n) for n in range(0, 4000, 37)] + ["same text"] * 20
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, number string")
    tokenizer = best_fit.read_tokenizer()
    plain = Tokenizer.from_str(tokenizer)
    rows = best_fit.pack_whole_documents(df, tokenizer).collect()
    expected = {}
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected[k, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert len(rows) == len(expected)
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= sum(r.length for r in rows) / 4096 + 2
    assert best_fit.pack_whole_documents(df.limit(0), tokenizer).count() == 0
