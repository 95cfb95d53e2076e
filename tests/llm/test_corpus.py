"""The corpus operators on small rows with nulls, ties, repeats, empty tables and clashing column names."""
import base64
import hashlib
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import jobs, near_dedup
from sluice.llm.decontaminate import RADIUS, ItemIndex, benchmark_passages, candidates
from sluice.llm.exact_dedup import exact_duplicates
from sluice.llm.html_text import PageParser, main_text
from sluice.llm.licenses import TEMPLATES, license_notices
from sluice.llm.mixing import mix_sources
from sluice.llm.near_dedup import drop_near_duplicates, near_duplicates
from sluice.llm.quality import quality_scores, train_quality
from sluice.llm.sharding import communication_matrix, shuffle_into_shards
from sluice.llm.storage import saved
from sluice.llm.toxicity import toxicity_scores
from sluice.llm.warc import read_warc, write_warc

DOCS = "doc_id long, text string, lang string, source string, id string, shard int, tokens string, bucket int"


def documents(spark, texts):
    """Rows with columns whose names clash with those that operators use inside."""
    return spark.createDataFrame([(i, t, "en" if i is None or i % 3 else None, f"s{(i or 0) % 2}", "x", 5, "y", None) for i, t in texts], DOCS)


def invented_text(rng, words=60):
    """Made-up words for the tests."""
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(3)
    base = [invented_text(rng) for _ in range(12)]
    changed = base[0].split()
    changed[30] = "zzz"
    texts = [*base, base[1], base[1] + "  ", " ".join(changed), None, "", " \n", "one two", "One  two", "word " * 30_000, base[2].upper()]
    return documents(spark, [*enumerate(texts), (None, base[3]), (4, base[4])])


def test_exact_duplicates_match_brute_force(spark, odd_docs):
    rows = [(r.doc_id, r.text or "") for r in odd_docs.collect()]
    got = exact_duplicates(odd_docs, rows_per_group=3).collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len({re.sub(r"[\x20\x09-\x0d]", "", t) for _, t in rows})
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0d]", "", text)
        same = [(-len(t), i is None, i or 0, i) for i, t in rows if re.sub(r"[\x20\x09-\x0d]", "", t) == plain]
        row = next(r for r in got if r.doc_id == doc_id and r.text_sha256 == hashlib.sha256(plain.encode()).hexdigest())
        assert (row.keep_id, row.group_size) == (min(same)[3], len(same))


def test_a_text_with_many_copies_is_settled_across_salts(spark):
    texts = [(i, ("copy " * (1 + i % 3)).strip() if i % 2 else "same text" + " " * (i % 7)) for i in range(400)]
    got = exact_duplicates(documents(spark, texts), rows_per_group=10).collect()
    assert sorted(r.doc_id for r in got) == list(range(400)) and sum(r.kept for r in got) == 4
    best = {r.keep_id: r.group_size for r in got}
    assert best == {6: 200, **{next(i for i in range(1, 400, 2) if i % 3 == k): sum(i % 3 == k for i in range(1, 400, 2)) for k in range(3)}}


def test_near_duplicates_match_brute_force(spark, odd_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
        return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()

    rows = {r.doc_id: shingles(r.text) for r in odd_docs.collect() if r.doc_id is not None}
    component = {i: i for i in rows}
    for _ in rows:
        for i, a in rows.items():
            for j, b in rows.items():
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[j])
    got = near_duplicates(odd_docs, shingle=4).collect()
    assert len(got) == odd_docs.count()
    for row in got:
        if row.doc_id is not None:
            assert (row.component_id, row.n_shingles) == (component[row.doc_id], len(rows[row.doc_id]))
    kept = drop_near_duplicates(odd_docs, shingle=4)
    assert kept.columns == odd_docs.columns and {r.doc_id for r in kept.collect()} == {None, *component.values()}


def test_members_that_only_resemble_each_other_are_linked(spark):
    """y is too far from the smallest id, but close to another copy."""
    rng = random.Random(5)
    words = invented_text(rng, 400).split()
    steps = [words[:], words[:], words[:]]
    for i in range(0, 400, 44):
        steps[1][i] = steps[2][i] = "first"
    for i in range(20, 400, 44):
        steps[2][i] = "second"
    docs = documents(spark, list(enumerate(" ".join(s) for s in steps)))
    assert {r.component_id for r in near_duplicates(docs, shingle=4).collect()} == {0}


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    """The pages differ in 16 places that take one of 60 values each, so nearly all pairs are close but not linked."""
    rng, compared = random.Random(1), {}
    template = [f"w{rng.randrange(3000)}" for _ in range(400)]
    monkeypatch.setattr(near_dedup, "saved", lambda rows, name: compared.update({name: saved(rows, name)}) or compared[name])
    for pages in (150, 300):
        texts = [" ".join(f"v{i}x{rng.randrange(60)}" if i % 25 == 5 else w for i, w in enumerate(template)) for _ in range(pages)]
        got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, list(enumerate(texts))), shingle=4).collect()}
        sets = [{tuple(t.split()[i:i + 4]) for i in range(397)} for t in texts]
        component = list(range(pages))
        links = [(a, b) for b in range(pages) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        for _ in range(4):
            for a, b in links:
                component[a] = component[b] = min(component[a], component[b])
        assert [got[i] for i in range(pages)] == component
        assert compared["late"].count() <= pages


def test_benchmark_passages_are_found_despite_case_and_punctuation(spark, odd_docs):
    rng = random.Random(9)
    items = [invented_text(rng, n).replace("a", "é") for n in (15, 38, 60)]
    hidden = f"{invented_text(rng)} {items[1].upper().replace(' ', ', ')} {invented_text(rng, 300)}"
    docs = odd_docs.union(documents(spark, [(100, hidden), (101, items[0])]))
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[2]), (9, None), (10, "")], "item_id long, text string")
    for block in (2, 1000):
        assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark, items_per_block=block).collect()} == {(100, 1), (101, 0)}
    assert benchmark_passages(docs, benchmark.limit(0)).isEmpty()


def test_benchmark_index_finds_every_fingerprint_within_the_radius():
    """Compared with all pairs; each fingerprint sought is an item's own with up to 20 bits turned."""
    rng = random.Random(4)
    index = ItemIndex(list(range(300)), [invented_text(rng, 40) for _ in range(300)])
    (size,) = index.classes
    sought = np.array([int(size.prints[i % 300]) ^ sum(1 << b for b in rng.sample(range(64), i % 21)) for i in range(3000)], np.uint64)
    near = np.bitwise_count(sought[:, None] ^ size.prints) <= RADIUS
    assert set(zip(*(a.tolist() for a in candidates(size, sought)))) == set(zip(*(a.tolist() for a in np.nonzero(near)))) and near.sum() > 2000
    assert sum(part.nbytes for part in size.listed) < 6_000 * 300


def test_benchmark_similarity_does_not_depend_on_blocks(spark):
    rng = random.Random(8)
    common = invented_text(rng, 20)
    items = [f"{common} {invented_text(rng, 40)}" for _ in range(12)]
    docs = documents(spark, [(i, " ".join([invented_text(rng, 50), *t.split()[:-3], invented_text(rng, 50)])) for i, t in enumerate(items)])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole, parts = ({(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_passages(docs, benchmark, items_per_block=n).collect()} for n in (1000, 3))
    assert len(whole) == 12 and parts == whole


def test_shards_are_exact_and_keep_every_row(spark, odd_docs):
    rows = shuffle_into_shards(odd_docs.repartition(3), 5, rows_per_block=2)
    got = rows.collect()
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sorted(str(r.text) for r in got) == sorted(str(r.text) for r in odd_docs.collect())
    matrix = communication_matrix([7, 0, 2_000_000_000], [1_000_000_003, 1_000_000_004], 1)
    assert [sum(r) for r in matrix] == [7, 0, 2_000_000_000] and [sum(c) for c in zip(*matrix)] == [1_000_000_003, 1_000_000_004]


def test_shards_hold_whole_documents(spark, sf0001, monkeypatch):
    dealt = []
    monkeypatch.setattr(jobs, "shuffle_into_shards", lambda docs, shards: dealt.append(shuffle_into_shards(docs, shards)) or dealt[-1])
    result = jobs.shuffled_shards_job(spark, sf0001)
    got = {r.doc_id: (r["size"], r.text_crc32, r.shard, r.slot) for r in result.collect()}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert dealt[0].select(docs.columns).exceptAll(docs).isEmpty() and dealt[0].count() == docs.count() == len(got)
    for r in dealt[0].collect():
        data = (r.text or "").encode()
        assert got[r.doc_id] == (len(data) + 8, zlib.crc32(data), r.shard, r.slot)
    # size and CRC are taken after the exchange, so they vouch for the texts that arrived
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("crc32(") < plan.index("Window") and "crc32(" not in plan[plan.index("Window"):]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_survive_records_inside_payloads(spark, tmp_path, compression):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"  # made up to mislead the reader
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b/\r\nX: y", f"see {inner}{inner} end"), (4, "u", ""), (5, "u", "<p>é</p>"), (None, "u", "x")]
    path = str(tmp_path / "archives")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, compression=compression)
    got = {r.record_id.rpartition(":")[2]: r for r in read_warc(spark, path).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        row, data = got[str(page or "")], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {k: r.record_type for k, r in got.items()} == {"1": "revisit", "2": "revisit", "3": "response", "4": "response", "5": "response", "": "response"}


def test_main_text_drops_templates_but_keeps_repeated_prose(spark):
    def page(i):
        return (f"<html><head><title>t</title></head><body><div class='x'>Site {i % 2}</div><div>We use things</div><article><h1>Title {i}</h1><p>a &amp; b<br>c\n d<p>Same words"
                f"<div><span>Read more</span><ul><li>here</ul></div></article><section class='comments'><p>hm {i}</p></section><footer>f</footer><script>'</p>'</script></body>")

    pages = [(i, f"http://h/{i}", page(i)) for i in range(12)] + [(20, None, None), (21, "odd", "<p>x<p>y"), (22, "u", "plain"),
                                         (23, "u", "<header>Site</header><p>text"), (24, "u", "<article><header><h1>Title</h1></header>text")]
    got = {r.page_id: r for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3].text == "Title 3\na & b c d\nSame words" and got[3].n_chars == len(got[3].text)
    assert (got[20].text, got[21].text, got[22].text) == ("", "x\ny", "plain")
    assert (got[23].text, got[24].text) == ("text", "Title\ntext")


def test_main_text_keeps_what_few_pages_of_a_large_host_share(spark):
    def page(i):
        shared = i % 8 == 0
        if i % 2:
            return f"<div>Site menu</div><p>Text {i}</p>"
        if i % 16 == 8:
            return f"<div>Site menu</div><p>Text {i}</p><p>Prices include tax</p>"
        extra = "<ul><li>red<li>blue</ul><table><tr><td>Weight<td>2 kg</tr><tr><td>Number<td>%d</tr></table>" % i if shared else ""
        return f"<div>Site menu</div><article><p>Text {i}</p>{extra}</article>"

    pages = spark.createDataFrame([(i, f"http://large/{i}", page(i)) for i in range(200)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(pages).collect()}
    assert got[16] == "Text 16\nred\nblue\nWeight\n2 kg\nNumber\n16"
    assert got[8] == "Text 8\nPrices include tax" and got[1] == "Text 1"


ARTICLE = "<h1>Title</h1><p>First part of the text.</p><p>Second part of the text.</p>"
TEXT = "Title\nFirst part of the text.\nSecond part of the text."


@pytest.mark.parametrize("html, text", [
    (f"<article class='post has-sidebar'>{ARTICLE}</article>", TEXT),
    (f"<div class='page no-sidebar'><nav>Menu</nav><article>{ARTICLE}</article></div>", TEXT),
    (f"<div class='menu-open site'><article>{ARTICLE}</article></div>", TEXT),
    (f"<div class='widget'><article>{ARTICLE}</article></div><div>By us</div>", TEXT),
    (f"<body><form><input><nav>Menu</nav><article>{ARTICLE}</article><select><option>a</select></form></body>", TEXT),
    (f"<body><form><nav>Menu</nav><div>{ARTICLE}</div><button>Send</button></form></body>", TEXT),
    (f"<article>Read this too</article><div>{ARTICLE}</div>", f"Read this too\n{TEXT}"),
    (f"<article>{ARTICLE}</article><section class='comments'><article>{ARTICLE * 3}</article></section>", TEXT),
    (f"<article>{ARTICLE}</article><div class='cookie-banner'>We use things</div><form>Your address <input></form>", TEXT),
    (f"<div><ul>{'<li><a href=x>A page of this site</a>' * 9}</ul></div><article>{ARTICLE}</article>", TEXT),
    ("<article><pre>x = 1 <span class='hljs-comment'># one</span> <i class='token comment'># two</i></pre></article>", "x = 1 # one # two"),
    ("<article><table class='market-share'><tr><td>Us<td>9 %<tr><td>You<td>1 %</table></article>", "Us\n9 %\nYou\n1 %"),
    ("<article><p>Let <math><mi>x</mi></math> be <a class='search-link' href='x'>real</a>, super<wbr>cali</p></article>", "Let x be real, supercali"),
])
def test_main_text_keeps_the_article_whatever_is_around_it(html, text):
    parser = PageParser().finish(html)
    assert "\n".join(b.text for b, kept in zip(parser.blocks, parser.main_blocks()) if kept) == text


@pytest.mark.parametrize("part", ["<b>x</i>", "<i><div><b>x</i>", "<div>x</p>", "<li>x<p>", "<form><article>x", "</div><td>x"])
def test_long_pages_of_unclosed_tags_take_seconds(part):
    start = time.monotonic()
    parser = PageParser().finish(part * (1_000_000 // len(part)))
    assert any(parser.main_blocks()) and time.monotonic() - start < 30


def test_license_notices(spark, odd_docs):
    docs = odd_docs.union(documents(spark, [(50, "a b\nReleased under the MIT license.\nc"), (51, "Licensed under the Apache License, version 2.0!")]))
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == {(50, "MIT notice"), (51, "Apache-2.0 notice")}


def test_each_license_passage_is_found_under_its_own_name(spark):
    """The passages stand between invented words; no other licence is named with them."""
    rng = random.Random(6)
    docs = documents(spark, [(i, f"{invented_text(rng, 20)}\n{text}\n{invented_text(rng, 20)}") for i, text in enumerate(TEMPLATES.values())])
    assert sorted((r.doc_id, r.license) for r in license_notices(docs).collect()) == list(enumerate(TEMPLATES))


def test_license_notice_is_found_at_any_place_at_the_end_of_a_text(spark):
    rng = random.Random(5)
    docs = documents(spark, [(i, f"{invented_text(rng, 20 + i % 2)} Licensed under the Apache License, Version 2.0") for i in range(1000)])
    assert license_notices(docs).where("license = 'Apache-2.0 notice' and containment = 1").count() == 1000


def test_license_notice_names_one_version(spark):
    gpl = "This work is licensed under the GNU General Public License"
    terms = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = [f"{gpl}, version 3", f"{gpl}, version 2.", f"{gpl}.", f"{gpl}, version 2. x {gpl}, version 3.", terms.format("Affero "), terms.format("Lesser "), terms.format(""), terms.format("Library ").replace("program", "library")]
    got = sorted((r.doc_id, r.license) for r in license_notices(documents(spark, list(enumerate(texts)))).collect())
    assert got == [(0, "GPL-3.0 notice"), (1, "GPL-2.0 notice"), (2, "GPL notice"), (3, "GPL-2.0 notice"), (3, "GPL-3.0 notice"), (4, "AGPL"), (5, "LGPL"), (6, "GPL"), (7, "LGPL-2.0")]


def test_mixture_gives_shortages_to_siblings_first(spark):
    rows = [(i, "w " * 10, *leaf) for i, leaf in enumerate([("a", "x")] * 10 + [("a", "y")] * 200 + [("b", "z")] * 400 + [("b", None)] * 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mix_sources(docs, ["lang", "source"], 0.5, epochs=1).groupBy("lang", "source").agg(F.sum(F.col("tokens") * F.col("copies")).alias("n")).collect()
    tokens = {(r.lang, r.source): r.n for r in got}
    assert tokens["a", "x"] == 100 and tokens["b", None] == 10
    assert abs(tokens["a", "y"] - 1427) <= 10 and abs(tokens["b", "z"] - 1517) <= 10
    assert sum(r.copies for r in mix_sources(docs, ["lang", "source"], 3.0, epochs=2).collect()) == 2 * len(rows)


@pytest.mark.parametrize("score", ["quality", "toxic"])
def test_classifiers_separate_held_out_documents(spark, score):
    rng = random.Random(1)
    texts = []
    for i in range(400):
        text = "\n".join(invented_text(rng, 25) for _ in range(4))
        if i % 4 == 0:  # made-up junk, or a made-up insult
            text = text.upper().replace(" ", "!! ") if score == "quality" else text.replace(" ", " blorgh ", 3).replace(" ", " blorghy ", 1)
        texts.append((i, text))
    docs = documents(spark, [*texts, (1000, None), (1001, ""), (None, "x y")])
    labels = spark.createDataFrame([(i, int((i % 4 == 0) == (score == "toxic"))) for i in range(300)] + [(None, 1), (7, None)], f"doc_id long, {score} int")
    scores = quality_scores(docs, train_quality(docs, labels)) if score == "quality" else toxicity_scores(docs, labels)
    got = {r.doc_id: r.score for r in scores.collect()}
    assert len(got) == 403 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == ((i % 4 == 0) == (score == "toxic")) for i in range(300, 400)]
    assert sum(right) >= 98


def test_empty_tables(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (exact_duplicates(docs), near_duplicates(docs), shuffle_into_shards(docs, 3), mix_sources(docs, ["lang"], 1.0), license_notices(docs),
                   main_text(pages), quality_scores(docs, train_quality(docs, labels)), toxicity_scores(docs, labels)):
        assert result.isEmpty()
