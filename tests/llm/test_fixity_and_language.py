"""Damage located by the audit against a record-by-record comparison, and
language identification on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotelake.llm import fixity
from quotelake.llm.fixity import audit_replicas, warc_records
from quotelake.llm.language import fit_text_model, identify_languages, visible_text

RECORDS = "record_id long, archive long, offset long, record binary"


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 50)
    monkeypatch.setattr(fixity, "FANOUT", 3)
    rng = random.Random(2)
    first = [(i, i % 3, 20 * (i // 3), rng.randbytes(20)) for i in range(300)]
    first.append((None, 0, 9000, None))
    second = [r for r in first if r[0] not in (5, 299)] + [(999, 1, 7000, b"new")]
    second[40] = (*second[40][:3], b"x" * 20)
    got = audit_replicas(spark.createDataFrame(first, RECORDS), spark.createDataFrame(second, RECORDS))
    want = {(5, "missing"), (299, "missing"), (999, "added"), (second[40][0], "changed")}
    assert {(r.record_id, r.damage) for r in got.collect()} == want
    same = spark.createDataFrame(first, RECORDS)
    assert audit_replicas(same, same).collect() == []
    none = spark.createDataFrame([], RECORDS)
    assert audit_replicas(none, none).collect() == []


@pytest.mark.parametrize("lost", [0, 17, 49])
def test_a_record_cut_out_is_one_missing_record(spark, monkeypatch, lost):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 100)
    rng = random.Random(4)
    records = [(i, rng.randbytes(rng.randrange(5, 60))) for i in range(50)]

    def archive(kept):
        lengths = [len(record) for _, record in kept]
        return spark.createDataFrame([(i, 1, sum(lengths[:k]), record) for k, (i, record) in enumerate(kept)], RECORDS)

    first, second = archive(records), archive([r for r in records if r[0] != lost])
    assert [(r.record_id, r.damage) for r in audit_replicas(first, second).collect()] == [(lost, "missing")]
    assert [(r.record_id, r.damage) for r in audit_replicas(second, first).collect()] == [(lost, "added")]
    moved = {r.record_id for r in audit_replicas(first, second, moved=True).where("damage = 'moved'").collect()}
    assert moved == set(range(lost + 1, 50))


def test_records_that_share_an_id_or_place(spark):
    rows = [(7, 1, 0, b"a"), (7, 1, 0, b"a"), (7, 1, 9, b"b"), (None, 1, 20, b"c"), (None, 1, 20, b"d")]
    got = audit_replicas(spark.createDataFrame(rows, RECORDS), spark.createDataFrame([*rows[1:4], (7, 1, 30, b"e")], RECORDS))
    assert {(r.record_id, r.damage) for r in got.collect()} == {(7, "changed"), (None, "missing")}


def test_archives_begin_after_so_many_bytes(spark, monkeypatch):
    monkeypatch.setattr(fixity, "ARCHIVE_BYTES", 2000)
    pages = spark.range(100).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("html"))
    archives: dict = {}
    for r in warc_records(pages.coalesce(2), "2024-01-01T00:00:00Z").collect():
        archives.setdefault(r.archive, []).append((r.offset, len(r.record)))
    assert len(archives) > 5
    for places in archives.values():
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert places[-1][0] < 2000 + 300
    assert warc_records(pages.limit(0), "2024-01-01T00:00:00Z").collect() == []


def test_records_follow_each_other(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (2, None, None), (None, "u", "")]
    rows = warc_records(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), "2024-01-01T00:00:00Z").collect()
    rows.sort(key=lambda r: r.offset)
    at = 0
    for r in rows:
        head, body = bytes(r.record)[:-4].split(b"\r\n\r\n", 1)
        assert r.offset == at and head.startswith(b"WARC/1.1\r\n") and b"Content-Length: %d" % len(body) in head
        at += len(r.record)
    assert len(rows) == 4


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars > 200")
    held_out = F.pmod("doc_id", F.lit(4)) == 0
    model = fit_text_model(docs.where(~held_out))
    pages = docs.where(held_out).select(
        F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.concat(F.lit("<p>"), "text").alias("html"), F.col("lang").alias("truth")
    )
    right = identify_languages(pages, model).join(pages.select("page_id", "truth"), "page_id").agg(F.avg((F.col("lang") == F.col("truth")).cast("int")))
    assert right.first()[0] > 0.97


def test_host_and_markup_decide_where_text_is_missing(spark):
    # Invented texts in two languages.
    texts = [(i, "the house and the garden with them", "en") for i in range(5)] + [(9 + i, "das haus und der garten mit ihnen", "de") for i in range(5)]
    model = fit_text_model(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    page = "<html lang='{}'><nav>the and with</nav><p>{}</p>"
    rows = [(i, f"http://www.haus.example/{i}", page.format("de", texts[7][1])) for i in range(20)]
    rows += [(50 + i, f"http://house.example/{i}", page.format("en", texts[0][1])) for i in range(20)]
    rows += [(100, "http://www.haus.example/x", None), (101, None, "<html lang=en>"), (102, "http://haus.example", ""), (None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    got = {r.page_id: r.lang for r in identify_languages(table, model).collect()}
    assert len(got) == 44 and (got[100], got[101], got[102]) == ("de", "en", "de")
    assert all(got[i] == "de" and got[50 + i] == "en" for i in range(20))
    assert identify_languages(table.limit(0), model).collect() == []


def _shares(weights):
    return [w / sum(weights) for w in weights]


def _plain_posteriors(labelled, pages):
    """(language, probability) of each (host, declared, text), by loops over all pages."""
    languages = sorted({language for _, language in labelled})
    n = range(len(languages))

    def groups(text):
        return [f" {text} "[i : i + 3] for i in range(len(text))] if text else []

    seen = {x: Counter(g for text, language in labelled if language == x for g in groups(text)) for x in languages}
    size = {x: seen[x].total() + 0.5 * 2**14 for x in languages}
    logs = [[0.2 * sum(math.log((seen[x][g] + 0.5) / size[x]) for g in groups(text)) for x in languages] for _, _, text in pages]
    own = [_shares([math.exp(x) for x in row]) for row in logs]
    places = [
        {"host": host, "domain": ".".join(host.split(".")[-2:]), "suffix": host.split(".")[-1], "declared": declared}
        for host, declared, _ in pages
    ]
    sums = defaultdict(lambda: [0.0] * len(languages))
    for place, shares in zip(places, own, strict=True):
        for key in [("all", ""), *place.items()]:
            sums[key] = [a + b for a, b in zip(sums[key], shares, strict=True)]
    corpus = sums["all", ""]
    out = []
    for place, shares, row in zip(places, own, logs, strict=True):
        others = {kind: [sums[kind, name][i] - shares[i] for i in n] for kind, name in place.items()}
        prior = _shares([x + 1 for x in corpus])
        for kind in ("domain", "host"):
            prior = _shares([others[kind][i] + 2 * prior[i] for i in n])
        weights = [math.exp(row[i]) * prior[i] for i in n]
        for kind in ("suffix", "declared"):
            if place[kind]:
                weights = [weights[i] * (others[kind][i] + 1) / (corpus[i] + len(languages)) for i in n]
        best = max(_shares(weights))
        out.append((languages[_shares(weights).index(best)], best))
    return out


def test_fused_evidence_equals_a_plain_version(spark):
    # Invented texts, short enough to leave doubt.
    words = {"en": "the house and garden with them", "de": "das haus und der garten mit", "nl": "het huis en de tuin met"}
    labelled = [(text, language) for language, text in words.items() for _ in range(3)]
    rng = random.Random(6)
    hosts = ["www.haus.example", "shop.haus.example", "huis.test", "a.house.test", "localhost", ""]
    pages = []
    for _ in range(80):
        language = rng.choice(list(words))
        text = " ".join(rng.choices(words[language].split(), k=rng.randrange(4)))
        pages.append((rng.choice(hosts), rng.choice(["", language, "en"]), text))
    model = fit_text_model(spark.createDataFrame([(i, *x) for i, x in enumerate(labelled)], "doc_id long, text string, lang string"))
    rows = [
        (i, f"https://{host}/{i}" if host else None, (f'<html lang="{declared}">' if declared else "<html>") + f"<p>{text}</p>")
        for i, (host, declared, text) in enumerate(pages)
    ]
    got = {r.page_id: r for r in identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()}
    assert len(got) == len(pages)
    for i, (language, probability) in enumerate(_plain_posteriors(labelled, pages)):
        assert (got[i].lang, got[i].probability) == (language, pytest.approx(probability, rel=1e-6))


def test_rare_languages_are_fitted(spark):
    # Invented texts; five languages have one each.
    texts = [(i, "the house and the garden", "en") for i in range(500)] + [(900 + i, "haus und garten", f"x{i}") for i in range(5)]
    labelled = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert fit_text_model(labelled, texts=20).languages == ("en", "x0", "x1", "x2", "x3", "x4")


def test_texts_without_ids_are_sampled_like_others(spark):
    # Invented words of ten letters, with ten trigrams each.
    rng = random.Random(8)
    texts = [(None, "".join(rng.choices("abcdefghijklmnop", k=10)), "en") for _ in range(500)]
    model = fit_text_model(spark.createDataFrame(texts, "doc_id long, text string, lang string"), texts=50)
    total = 0.5 / math.exp(model.weights.min()) - 0.5 * 2**14
    assert 20 < total / 10 < 100


def test_visible_text():
    assert visible_text("<script>x</script><p>a &amp; b<!-- c --><nav>d").split() == ["a", "&", "b"]
    assert visible_text("<script>" * 100_000).strip() == ""


def test_visible_text_after_open_elements():
    for page, want in {
        "<div><nav>menu</div><p>a</p><nav>menu</nav><p>b</p>": "a b",
        "<nav-bar>a</nav-bar><p>b</p><nav>menu</nav>c": "a b c",
        "a<NAV class=x>menu<nav>more</nav>menu</NAV >b<footer><aside>x</footer>c": "a b c",
        "<aside>x<p>a<script>x</script>b<style>x": "a b",
        "a</nav>b<noscript>x</noscript>c": "a b c",
    }.items():
        assert visible_text(page).split() == want.split()
    assert visible_text("<nav>" * 100_000 + "</aside>" * 100_000 + "a").split() == ["a"]
