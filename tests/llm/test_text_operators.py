"""Operators on documents against brute-force versions on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tripwash.llm import language, mixing, packing, personal, quality, similarity, substrings
from tripwash.llm.texts import Texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(seed=1, n=60):
    """Invented documents: random words, copies, near copies, odd ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(n)]
    for k in range(0, 20, 2):  # near copies: one word changed, or some words added in front
        changed = texts[k].split()
        changed[rng.randrange(len(changed))] = "other"
        texts.append(" ".join(changed))
        texts.append("a few more words " + texts[k])
    texts += [texts[3], texts[3].upper(), texts[5] + "\n" + texts[6], None, "", " \t\n", "one", "one two", "One two",
              "a b c d e", "x" * 3000, "same line\nsame line\nsame line", "word " * 500, "!!! ... ###", "  "]
    return texts


def table(spark, texts, sources=("s1", "s2", None)):
    rows = [(k, t, "en" if k % 2 else None, sources[k % len(sources)], len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def same_component(links, n):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


@pytest.mark.parametrize("part", [2, 2000])
def test_similarity_join_equals_all_pairs(spark, texts, part, monkeypatch):
    monkeypatch.setattr(similarity, "FAMILY_PART", part)
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = same_component(links, len(sets))
    got = {r.doc_id: r for r in similarity.similar_documents(table(spark, texts)).collect()}
    assert [got[k].n_shingles for k in range(len(sets))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(sets))] == expected


def test_count_tree_finds_every_similar_pair():
    rng = np.random.default_rng(2)
    sizes = np.sort(rng.integers(10, 60, 90)).astype(np.int32)
    counts = np.stack([np.bincount(rng.integers(0, 8, n), minlength=8) for n in sizes]).astype(np.int32)
    found = set(zip(*map(np.ndarray.tolist, similarity.CountTree(counts, sizes).candidates())))
    for a in range(len(sizes)):
        for b in range(a + 1, len(sizes)):
            bound = np.minimum(counts[a], counts[b]).sum()
            assert (175 * bound >= 75 * (sizes[a] + sizes[b])) == ((a, b) in found)


def test_difference_cover_reaches_every_residue():
    for r in (1, 2, 3):
        modulus, residues = substrings.difference_cover(r)
        assert {(a - b) % modulus for a in residues.tolist() for b in residues.tolist()} == set(range(modulus))


def test_repeated_strings_equal_all_substrings(spark, texts):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    got = {r.doc_id: r for r in substrings.remove_repeats(table(spark, texts)).collect()}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        spans = len(re.findall(b"\x01+", gone.astype(np.uint8).tobytes()))
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(b), gone.sum(), spans)
        assert bytes(got[k].kept) == kept and got[k].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_quality_counts_equal_plain_python(spark, texts):
    got = {r.doc_id: r for r in quality.quality_cascade(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words, text = WORD.findall(text or ""), text or ""
        triples = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_rule_order_does_not_change_the_verdict(spark, texts, monkeypatch):
    noisy = table(spark, [*texts, "word# " * 3 + " ".join(f"w{k}#" for k in range(90)), " ".join(f"W{k}A!" for k in range(90))])
    verdicts = []
    for names in (list(quality.RULES), list(quality.RULES)[::-1]):
        monkeypatch.setattr(quality, "rule_order", lambda *_, order=names: order)
        verdicts.append({r.doc_id: (r.kept, r.rejected_by) for r in quality.quality_cascade(noisy).collect()})
    assert verdicts[0] == verdicts[1]
    assert [verdicts[0][len(texts) + k] for k in range(2)] == [(False, "many_symbols"), (False, "mostly_capitals")]


def test_rules_equal_plain_python(texts):
    rng = random.Random(5)
    made = ["\n".join(rng.choice(["- ", "* ", "\u2022 ", "", " "]) * (rng.random() < share)
                      + " ".join(rng.choice(["a", "12", "é", "longerwordthanmost", "word", "\u2026"]) for _ in range(rng.randint(0, 3)))
                      + rng.choice(["...", "\u2026 ", "", "."]) for _ in range(rng.randint(0, 9)))
            for share in (0.2, 0.99) for _ in range(300)]
    letter = re.compile("[A-Za-z\u00C0-\U0010FFFF]")
    found = {name: rule(Texts(pa.array([*texts, *made, None, "-", ".."], pa.string()))) for name, rule in quality.RULES.items()}
    for k, text in enumerate([*texts, *made, None, "-", ".."]):
        words = WORD.findall(text or "")
        lines = [line.strip(" \t\n\r\f\v") for line in (text or "").split("\n") if WORD.search(line)]
        characters, enough = sum(map(len, words)), len(lines) >= quality.LEAST_LINES
        assert found["odd_word_lengths"][k] == (not 3 * len(words) <= characters <= 10 * len(words))
        assert found["many_wordless"][k] == (5 * sum(not letter.search(w) for w in words) > len(words))
        assert found["bare_list"][k] == (enough and 10 * sum(x[0] in "-*\u2022" for x in lines) > 9 * len(lines))
        assert found["cut_off_lines"][k] == (enough and 10 * sum(x.endswith(("...", "\u2026")) for x in lines) > 3 * len(lines))
        assert found["repeated_lines"][k] == (enough and 2 * (len(lines) - len(set(lines))) > len(lines))


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01")).join(docs, "doc_id")
    rows = found.where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_language_mixture_and_odd_texts(spark):
    fr, de = "la maison est dans le jardin avec des fleurs ", "der hund ist nicht in dem haus und schläft "
    labelled = spark.createDataFrame([(fr * 20, "fr"), (de * 20, "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = language.fit_languages(labelled)
    asked = spark.createDataFrame([(1, fr * 3), (2, fr * 6 + de * 6), (3, None), (4, "12 ... !"), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify_languages(asked, model).collect()}
    assert got[1].lang_pred == "fr" and got[1].languages == ["fr"] and sorted(got[2].languages) == ["de", "fr"]
    assert [got[k].lang_pred for k in (3, 4, 5)] == ["und"] * 3 and got[3].score == 0
    untrained = language.identify_languages(asked, language.fit_languages(labelled.where("false")))
    assert {r.lang_pred for r in untrained.collect()} == {"und"}


def test_mix_meets_its_targets(spark, texts):
    docs = table(spark, texts, sources=("a", "b", "b", "b", "b", None))
    rows = mixing.mix_sources(docs, row="row").collect()
    assert all(0 <= r.taken <= 3 * r.size for r in rows) and len(rows) == len(texts)
    total = sum(len(WORD.findall(t or "")) for t in texts)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert targets["a"][0] == pytest.approx(min(3 * targets["a"][1], total * 5 / 8))
    for source, (target, _) in targets.items():
        taken = sum(r.taken for r in rows if r.source == source)
        assert abs(taken - target) <= len(texts) / 4
    again = mixing.mix_sources(docs, row="row")
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)
    repeated = mixing.repeat_texts(again)
    assert repeated.columns == docs.columns
    copies = collections.Counter(r.doc_id for r in repeated.collect())
    assert {tuple(r) for r in repeated.collect()} <= {tuple(r) for r in docs.collect()}  # no text is cut
    assert all(r.size and r.taken // r.size <= copies[r.doc_id] <= -(-r.taken // r.size) or not copies[r.doc_id] for r in rows)


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(20_000):
        text = "".join(rng.choice("a1@.. -+()29") for _ in range(rng.randint(0, 30)))
        spans = personal.pattern_spans(text)
        assert [s[1:] for s in spans if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        assert [s[1:] for s in spans if s[0] == "ip"] == [m.span() for m in ip.finditer(text)
                                                          if all(int(p) <= 255 for p in m[0].split("."))]


def test_field_searches_between_pattern_spans():
    # made-up numbers and addresses; the first number has more zeros than Python converts
    assert personal.pattern_spans("0" * 5000 + "1.2.3.4") == [("ip", 0, 5007)]
    text = " ".join(f"ann{k}@host.example 10.0.0.{k} (407) 555-77{k}" for k in range(10, 100))
    base, spans = personal.personal_spans(text, personal.trained_field())
    assert len(base) == 180 and set(base) <= set(spans)
    assert [text[s:e] for kind, s, e in spans if kind == "phone"] == [f"(407) 555-77{k}" for k in range(10, 100)]


def test_every_number_of_a_long_row_is_found():
    # made-up numbers; the cards are one test number over and over
    phones, cards = [f"555-123-{k}" for k in range(4567, 4607)], ["4111 1111 1111 1111"] * 40
    for kind, row in (("phone", phones), ("card", cards)):
        text = " ".join(row)
        base, spans = personal.personal_spans(text, personal.trained_field())
        assert not base and [(k, text[s:e]) for k, s, e in spans] == [(kind, number) for number in row]


def test_field_adds_few_wrong_spans_and_misses_few():
    # made-up numbers and addresses, drawn with another seed than the field is trained with
    field, rng = personal.trained_field(), random.Random(99)
    right = wrong = missed = 0
    for _ in range(1000):
        text, expected = personal.made_up_line(rng)
        expected, found = set(expected), set(personal.personal_spans(text, field)[1])
        right, wrong, missed = right + len(expected & found), wrong + len(found - expected), missed + len(expected - found)
    assert right / (right + wrong) > 0.95 and right / (right + missed) > 0.95


@pytest.mark.parametrize("text, kind, span", [  # made-up numbers in sentences that the field was not trained on
    ("London 020 7946 0958 daily", "phone", "020 7946 0958"), ("Ring Bob on 07700 900123 tonight", "phone", "07700 900123"),
    ("Tel.: 01 42 68 53 00", "phone", "01 42 68 53 00"), ("Office 415 555 0134", "phone", "415 555 0134"),
    ("ann [at] uni [dot] edu", "email", "ann [at] uni [dot] edu"),
    ("order 123 456 7890 shipped", None, None), ("my order is 555 123 4567", None, None),
    ("https://doi.org/10.1000/182.555.1234", None, None), ("population 12 345 678 in 2020", None, None),
    ("2029-12-05 14:30", None, None), ("coordinates 40.7128 -74.0060", None, None), ("born 05.12.1984", None, None)])
def test_numbers_are_judged_by_form_and_words_before(text, kind, span):
    found = personal.personal_spans(text, personal.trained_field())[1]
    assert [(k, text[s:e]) for k, s, e in found] == ([(kind, span)] if kind else [])


def test_personal_data_is_found_and_removed(spark):
    # made-up numbers and addresses
    text = "é mail ann@host.example.com or (407) 555-7710, card 4111 1111 1111 1111, from 10.0.0.255 on 2029-12-05"
    df = spark.createDataFrame([(1, text), (2, None), (3, "clean words 12 34")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal.find_personal_data(df, redact=True).collect()}
    assert got[1].text == "é mail <EMAIL> or <PHONE>, card <CARD>, from <IP> on 2029-12-05"
    assert "phone" not in got[1].pattern_spans and "phone:31:45" in got[1].spans
    assert (got[2].text, got[2].spans, got[3].text, got[3].spans) == (None, "", "clean words 12 34", "")


def test_packing_keeps_every_id_once(spark, texts):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(table(spark, texts * 3), packing.read_ranks()).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(texts * 3):
        ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for r in sorted(pieces[k], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024


def test_long_white_space_is_encoded_like_any_other():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.load_tokenizer(packing.read_ranks())
    for text in (" " * 2_000_000, "a" + " " * 10_000 + "b" + " " * 10_001 + "c", "x\n" + "\n" * 1_500_000 + "7",
                 " " * 20_000 + "\x1c" + "\t" * 20_000):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_texts_have_their_own_id():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.load_tokenizer(packing.read_ranks())
    for text in ("one<|endoftext|>two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>  b <|endoftext|", "<|endoftext|> é\n",
                 "a" + " " * 20_000 + "<|endoftext|>" + " " * 20_000 + "b"):
        ids = encode(text)
        assert 50256 in ids and ids == plain.encode(text, add_special_tokens=False).ids


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("false")
    for result in (similarity.similar_documents(docs), substrings.remove_repeats(docs), quality.quality_cascade(docs),
                   mixing.mix_sources(docs), personal.find_personal_data(docs),
                   packing.pack_documents(docs, packing.read_ranks())):
        assert result.count() == 0
