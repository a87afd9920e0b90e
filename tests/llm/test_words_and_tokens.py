"""Phrases and linked tokens against brute force, and languages on held-out texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from shopcost.llm import language, phrases, token_links
from shopcost.llm.packing import read_vocabulary

ODD_TEXTS = [None, "", " ", "...", "\n", "a", "A a\ta  a a,a a a", "é É 漢字 🙂\x00 x", "x " * 3000]


def strongest(texts, least, top):
    """Collocations of up to three words, counted one by one."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in texts:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            found = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(found)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    for lang, seen in counts.items():
        rows = []
        for p, a in seen.items():
            longer = [n for q, n in seen.items() if len(q) == 3 and n >= least and p in (q[:2], q[1:])]
            if len(p) > 1 and a >= least and not any(2 * n >= a for n in longer):
                score, cut = min((10**6 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p), seen[p[:cut]], seen[p[cut:]]))
        out += [(lang, k, p, -a, left, right, total[lang], -score)
                for k, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_match_counting_one_by_one(spark):
    rng = random.Random(4)
    some = ["red", "Red", "car", "of", "the", "day", "é", "straße"]
    texts = [("en", "".join(rng.choice(some) + rng.choice([" ", " ", " ", "\t", ", ", "\n"]) for _ in range(60)))
             for _ in range(80)] + [(lang, t) for t in ODD_TEXTS for lang in ("en", None)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, n int").repartition(3)
    for options in ({}, {"block": 700, "places": 1 << 15}):  # many small indexes share a crowded bitmap
        found = phrases.collocations(docs, least=5, top=40, **options)
        assert sorted(tuple(r)[:8] for r in found.collect()) == strongest(texts, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_words_are_hashed_and_sorted_all_at_once():
    words = ["red", "der", "", "é", "漢字", "red", "x" * 3_000_000, "x" * 2_999_999, "re", "d"]
    found = phrases._hashes(pa.array(words, pa.large_string()))
    assert [words.index(w) for w in words] == [found.tolist().index(h) for h in found.tolist()]
    assert phrases._hashes(pa.array(words)[3:6]).tolist() == found[3:6].tolist()
    assert len(phrases._hashes(pa.array([], pa.string()))) == 0
    for most in (1, 50, 1 << 40, 1 << 62):
        values = np.random.default_rng(1).integers(0, most, 5000)
        values[::3] = values[0]
        assert phrases._order(values).tolist() == np.argsort(values, kind="stable").tolist()


def linked(text, bytewise, pieces, names):
    """Groups of tokens that end together, found by walking through both lists."""
    ids = [bytewise.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)]
    raw = [[names[k] for k in ids[0]],
           [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
            else pieces.id_to_piece(k).replace("▁", " ").encode() for k in ids[1]]]
    if not text or any(b"".join(r) != (" " + text).encode() for r in raw):
        return None
    ends = [np.cumsum([len(t) for t in r]).tolist() for r in raw]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[k for k, e in zip(i, x, strict=True) if start < e <= end] for i, x in zip(ids, ends, strict=True)])
        start = end
    return groups


def test_linked_tokens_match_a_walk_through_both_lists(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    texts = [*ODD_TEXTS, "two  spaces ", " <s> <|endoftext|> don't", "𓀀𓀁 ĺ̈ x", "a▁b", "<0x41>", "=" * 999,
             "naïve\ncafé  ", "a" + " " * 5000 + "b", "two  spaces "]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(None, "x", "")],
                                 "doc_id long, text string, groups string").repartition(2)
    aligned = token_links.aligned_tokens(docs, *files).checkpoint()
    bytewise, pieces = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    bytewise.encode_special_tokens = True
    names = {k: t for t, k in read_vocabulary(files[0]).items()}
    expected = [linked(t or "", bytewise, pieces, names) for t in [*texts, "x"]]
    pairs = [Counter((a, b) for g in groups or [] for a in g[0] for b in g[1]) for groups in expected]
    held = Counter(p for row in pairs for p in row)
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for sent in (10**6, 0):  # counts sent to all tasks, and joined
        found = {r.doc_id: r for r in token_links.with_link_counts(aligned, sent).collect()}
        assert len(found) == len(texts) + 1
        for k, groups, row in zip([*range(len(texts)), None], expected, pairs, strict=True):
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups or [])
            assert (found[k].groups, found[k].n_links, found[k].n_groups) == (text, sum(row.values()), len(groups or []))
            assert (found[k].n_a, found[k].n_b) == tuple(sum(len(g[s]) for g in groups or []) for s in (0, 1))
            assert found[k].count_sum == sum(n * held[p] for p, n in row.items())
            assert found[k].n_best == sum(n for p, n in row.items() if held[p] == most[p[0]])


def test_ends_of_tokens_need_nothing_but_their_ids():
    """Asking a tokenizer for spans takes longer than encoding."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    both = token_links.Aligner(*files)
    plain = both.pieces

    class OnlyIds:
        def encode(self, text):
            return plain.encode(text)

    both.pieces = OnlyIds()
    for text in ("naïve café", "𓀀𓀁 漢字", "two  spaces "):
        _, ends_a, _, ends_b = both.tokens(text)
        assert ends_a[-1] == ends_b[-1] == len(text.encode()) + 1


def test_tokens_that_hardly_ever_end_together():
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    both = token_links.Aligner(*files)
    a, b = np.array([3, 4, 3, 5]), np.array([7, 7, 8])
    groups = np.array([0, 3, 4]), np.array([0, 2, 3])
    pairs, times = both.counted(a, b, *groups)
    listed, _ = token_links._links(a, b, *groups)
    assert Counter(listed.tolist()) == dict(zip(pairs.tolist(), times.tolist(), strict=True))


def test_languages_of_held_out_texts(spark):
    """Three invented languages with syllables of their own; some are shared."""
    rng = random.Random(6)
    own = {"aa": "ka lo mi sha tu".split(), "bb": "grü ost ein mer tu".split(), "cc": "привет да нет ка".split()}

    def text(lang, n=30):
        return " ".join("".join(rng.choice(own[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))

    rows = [(k, text(lang), lang) for k in range(300) for lang in own]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 %$ ²", "aa"), (903, text("aa"), None), (904, "ka" * 200_000, "aa"),
           (905, "zzq xwv " * 40, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumnRenamed("doc_id", "rejected")
    model = language.fit(docs.where("rejected % 3 < 2"))
    found = language.identify(docs, model).toPandas()
    held = found[(found["confidence"] > 0) & found["lang"].notna()]
    assert (held["language"] == held["lang"]).mean() > 0.99
    assert sorted(found.loc[found["language"] == "und", "text"].fillna("").tolist()) == ["", "", "12 %$ ²"]
    assert found["confidence"].between(0, 1).all() and len(found) == len(rows) + len(odd)
    assert found.loc[found["text"].fillna("").str.startswith("zzq"), "rejected"].all()
    assert found.loc[held.index, "rejected"].mean() < 0.02
    nothing = language.identify(docs, language.fit(docs.limit(0)))
    assert {r.language for r in nothing.select("language").distinct().collect()} == {"und"}


@pytest.mark.parametrize("texts", [["x"], ["x", "y z"]])
def test_a_language_of_few_texts_is_learnt(spark, texts):
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    assert {r.language for r in language.identify(docs, language.fit(docs)).collect()} == {"aa"}
