"""Row-wise text operators, mixing and packing against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import repetition as repetition_module
from quotelake.llm.mixing import mix_sources, mixed_documents
from quotelake.llm.packing import pack_documents
from quotelake.llm.pseudonyms import luhn_digit, permute, pseudonymize, pseudonymized
from quotelake.llm.repetition import measure, repetition
from quotelake.llm.tokens import token_count

ODD = [None, "", " \n\t ", "one", "la " * 5000, "É é 字 😀   x", "<|endoftext|> it's <s> </s>", "a\nb\na\n\n b\na"]


def odd_texts(seed, n=300):
    rng = random.Random(seed)
    pieces = ["the", "The", "and,", "a.b", "  ", "\n", "\t", "don't", "é", "É", "́", "İ", "字", "😀", "#", "<|endoftext|>", "123", "▁"]
    return ODD + ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(odd_texts(1))] + [(3, "one", None), (None, "two words", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def slow_repetition(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    return {
        "n_words": len(words),
        "word_chars": sum(len(w.decode()) for w in words),
        "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(inside),
        "base_failed": len(words) < 10 or 100 * len(inside) > 20 * len(words),
    }


def test_repetition_counts(odd_docs):
    rows = odd_docs.select("text", repetition("text").alias("r")).collect()
    for r in rows:
        got, want = r.r.asDict(), slow_repetition(r.text)
        assert {k: got[k] for k in want} == want
        assert not (got["kept"] and got["base_failed"])
    assert len(rows) == odd_docs.count()


def slow_verdict(text):
    """The published limits, applied n-gram by n-gram."""
    counts = slow_repetition(text)
    words, total = text.split(), counts["word_chars"]
    lines = [x for x in text.split("\n") if x.split()]
    over = [sum(len("".join(x.split())) for k, x in enumerate(lines) if x in lines[:k]) > 0.20 * total]
    for n, limit in {2: 0.20, 3: 0.18, 4: 0.16, 5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}.items():
        grams = [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]
        often = Counter(grams)
        if n < 5:
            most = max(often.values(), default=1)
            covered = max((len("".join(g)) * (most - 1) for g, c in often.items() if c == most), default=0)
        else:
            seen, inside = set(), set()
            for k, gram in enumerate(grams):
                inside |= set(range(k, k + n)) if gram in seen else set()
                seen.add(gram)
            covered = sum(len(words[k]) for k in inside)
        over.append(covered > limit * total)
    return not counts["base_failed"] and not any(over)


def test_repetition_verdict_matches_the_limits_whatever_words_hash_to(monkeypatch):
    rng = random.Random(8)
    texts = ["a b " + "longer words " + "x y z w v u t s r q p o n m l k " + "a b " + "longer words"]
    for _ in range(300):
        words = [rng.choice("abcdefghijklmnopqrst") * rng.choice([1, 1, 4, 9]) for _ in range(rng.randrange(10, 60))]
        at = rng.randrange(len(words))
        texts.append(" ".join(words + words[at : at + rng.randrange(12)]))
    want = [slow_verdict(text) for text in texts]
    assert 30 < sum(want) < 270
    for seed in range(4):
        monkeypatch.setattr(repetition_module, "hash", lambda word, seed=seed: hash((seed, word)), raising=False)
        assert [measure(text.encode())["kept"] for text in texts] == want


def test_no_two_dates_share_a_pseudonym():
    day, texts = dt.date(1900, 1, 1), set()
    while day.year < 2100:
        texts |= {day.strftime("%d/%m/%Y"), day.strftime("%m/%d/%Y")}
        day += dt.timedelta(1)
    found = {pseudonymize(text, b"k")[0] for text in texts}
    assert len(found) == len(texts) and found == texts


def test_repetition_verdict():
    varied = " ".join(f"word{i}" for i in range(200))
    assert measure(varied.encode())["kept"]
    assert not measure((varied + " " + "a b c d e f g h i j " * 6).encode())["kept"]
    line = " ".join(f"x{i}" for i in range(4))
    assert not measure("\n".join([varied[:200], *[line] * 9]).encode())["kept"]


def test_piece_tokens_match_the_library(odd_docs):
    file = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = odd_docs.select("text", token_count("text", file).alias("n")).collect()
    assert [r.n for r in rows] == [len(model.encode(r.text or "")) for r in rows]


def test_packing_keeps_every_token_once(odd_docs):
    file = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = Counter((r.doc_id, r.text) for r in odd_docs.collect())
    pieces = pack_documents(odd_docs, file, window=256).collect()
    want = Counter()
    for (doc, text), n in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 256):
            part = ids[at : at + 256]
            want[doc, at, len(part), zlib.crc32(array("I", part).tobytes()), len(ids)] += n
    assert Counter((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces) == want
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 256 + 1


def test_pseudonyms():
    # Made-up key, numbers and addresses.
    key = b"test"
    text = 'Call +1 (017) 555-7713, pay 4111 1111 1111 1111 or 4111111111111112, mail an.12@mail.example on 2024-02-29 from 10.0.0.1; token = "00ff00ff00ff00ff00ff"'
    new, counts = pseudonymize(text, key)
    assert counts == {"phone": 1, "card": 1, "email": 1, "date": 1, "ip": 1, "secret": 1}
    for old in ("555-7713", "4111 1111", "an.12@", "2024-02-29", "10.0.0.1", "00ff00ff"):
        assert old not in new
    assert "4111111111111112" in new and "@mail.example" in new
    card = new.split("pay ")[1][:19].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]
    assert pseudonymize("again 4111111111111111.", key)[0] == f"again {card}."
    assert pseudonymize("version 2.0, 300.1.1.1, 1.2.3.4.5, 1234 5678", key)[1] == {}
    for size in (1, 2, 10, 1000):
        assert sorted(permute(i, size, key, "t") for i in range(size)) == list(range(size))


def test_pseudonyms_whatever_follows():
    # Published example numbers and made-up surroundings.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    alone = {x: pseudonymize(x, b"test")[0] for x in (german, british, "8.8.8.8", "2024-02-29")}
    assert all(old != new for old, new in alone.items())
    for text in (
        f"{german} BIC COBADEFF", f"{german} 2024 {british} OK", f"AB12 CODE OF THE DAY {german}",
        "8.8.8.8, 8.8.8.8\n8.8.8.8 or 8.8.8.8", "at 2024-02-29T10:15:00Z, 2024-02-29T10:15+01:00",
    ):
        want = text
        for old, new in alone.items():
            want = want.replace(old, new)
        new, counts = pseudonymize(text, b"test")
        assert new == want and sum(counts.values()) == sum(text.count(x) for x in alone)
    assert pseudonymize("part 2024-02-29Test, 2024-02-29-1", b"test")[1] == {}


def test_pseudonyms_of_odd_texts(odd_docs):
    rows = odd_docs.select("text", pseudonymized("text", b"test").alias("r")).collect()
    assert all(r.r.text == r.text and r.r.n_replaced == 0 for r in rows)


def slow_targets(sizes, weights=(1, 2, 3), most=3):
    """Share out by weight, cap, and share the excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, rest, free = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while rest > 1e-9 and free:
        share, total, rest = rest, sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += share * weight[s] / total
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                free.discard(s)
    return target


def test_mixing(spark):
    rng = random.Random(7)
    sources = [None, "", "a", "B", "é", "big", "tiny", "no words"]
    rows = [(i, "w " * rng.randrange(40), rng.choice(sources[:5])) for i in range(3000)]
    rows += [(5000 + i, "w " * rng.randrange(40), "big") for i in range(3000)] + [(9000, "w w w", "tiny"), (9001, None, "no words"), (9001, None, "no words")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string").repartition(4)
    got = mix_sources(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, taken = slow_targets(sizes), Counter()
    assert len(got) == len(rows)
    for r in got:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
        assert r.taken == r.size * r.repeats <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 20 for s in sizes)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    repeats = Counter({(r.doc_id, r.source): r.repeats for r in got if r.source != "no words"})
    assert Counter((r.doc_id, r.source) for r in mixed.where("source is null or source != 'no words'").collect()) == +repeats
    assert mix_sources(docs.limit(0)).collect() == []


def test_no_rows(odd_docs):
    none = odd_docs.where(F.lit(False))
    assert none.select(repetition("text"), pseudonymized("text", b"k")).collect() == []
    assert pack_documents(none, vocabulary("word_bpe_49k.json")).collect() == []
