"""The training-data operators on small made-up rows, odd ones included,
against brute force, exact round trips or held-out labels."""

import tracemalloc
import zlib
from collections import Counter, defaultdict
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorwatch.llm import jobs, packing
from sensorwatch.llm.components import components
from sensorwatch.llm.mixing import mix, mix_sources
from sensorwatch.llm.near_texts import MARGIN, MINIMA, drop_near_duplicates, near_duplicates
from sensorwatch.llm.near_vectors import near_duplicate_vectors
from sensorwatch.llm.nearest import nearest_vectors
from sensorwatch.llm.packing import default_tokenizer, pack
from sensorwatch.llm.page_text import PageReader, extract_main_text
from sensorwatch.llm.personal_data import find_personal_data, mask_personal_data, span_list
from sensorwatch.llm.quality import keep_good_documents
from sensorwatch.llm.sharding import propagate_labels, shard_documents
from sensorwatch.llm.tokens import WordTokenizer
from sensorwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, source string, bucket string, copies int"


def _documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 4 else None, "x", 1) for i, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 60)) for _ in range(30)]
    near = [" ".join(b.split()[:-k]) for k, b in zip((1, 2, 4, 8, 15), base * 2)]
    odd = [None, "", "  \n", "one", "one two", "ONE  Two", "a b c d", "A b c d e", "é ü ß 日本", "long " * 30000]
    return [*base, *near, *base[:5], *odd]


def _classes(texts, width):
    """Near-duplicate classes by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label))]


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_brute_force(spark, texts, width):
    found = near_duplicates(_documents(spark, texts), width).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == _classes(texts, width)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_pairs_at_a_lower_threshold_are_found(spark):
    halves = [" ".join(f"w{i}x{k}" for k in range(start, start + 30)) for i in range(30) for start in (0, 10)]
    found = near_duplicates(_documents(spark, halves), width=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(60)}
    with pytest.raises(ValueError):
        near_duplicates(_documents(spark, halves), percent=10)


def test_estimates_lose_fewer_pairs_than_bands():
    def below(n, least):
        return sum(comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(ceil(n * least)))

    assert below(MINIMA, 0.8 - MARGIN) + below(MINIMA // 6, 0.8 - 3 * MARGIN) < 1 / 350_000


def test_dropping_near_duplicates_keeps_first_documents_and_columns(spark, texts):
    kept = drop_near_duplicates(_documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "bucket", "copies"]
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, c in _classes(texts, 5) if i == c]


def test_missing_and_repeated_ids_have_one_result_each(spark, vectors):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(3, text), (3, text), (3, text), (1, text + " end"), (None, text), (None, text), (5, "other words")]
    docs = spark.createDataFrame([(i, t, "s", "x", 1) for i, t in rows], DOCUMENTS)
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(1, 1), (3, 1), (3, 1), (3, 1), (5, 5)]
    repeated = docs.where("doc_id = 3 OR doc_id = 5 OR doc_id IS NULL")
    assert sorted(str(r.doc_id) for r in drop_near_duplicates(repeated).collect()) == ["3", "5", "None", "None"]

    some = vectors.where("vec_id IN (0, 60)")  # equal vectors
    odd = some.union(some).union(some.withColumn("vec_id", F.lit(None).cast("long")))
    assert sorted(map(str, near_duplicate_vectors(odd).select("vec_id", "n_links", "component_id").toLocalIterator())) == sorted(
        ["Row(vec_id=0, n_links=3, component_id=0)"] * 2 + ["Row(vec_id=60, n_links=3, component_id=0)"] * 2 + ["Row(vec_id=None, n_links=0, component_id=None)"] * 2
    )
    assert {r.vec_id for r in nearest_vectors(some, odd).collect()} == {0, 60}


def test_columns_named_like_the_operators_own_survive(spark):
    # the address is made up
    docs = spark.createDataFrame([(1, "write to a@b.example", "s", 7, "kept")], "doc_id long, text string, source string, copy int, spans string")
    assert mask_personal_data(docs).collect() == [(1, "write to [EMAIL]", "s", 7, "kept")]
    assert {tuple(r)[:5] for r in mix_sources(docs.union(docs.withColumn("doc_id", F.lit(2)))).withColumn("doc_id", F.lit(1)).collect()} <= {(1, "write to a@b.example", "s", 7, "kept")}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(51, 80)] + [(90, 90), (91, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {i: 50 for i in range(51, 80)}


def test_components_are_stored_in_one_file_a_core_at_most(spark):
    name, cores = "spark.sql.adaptive.coalescePartitions.enabled", spark.sparkContext.defaultParallelism
    spark.conf.set(name, "false")
    try:
        found = components(spark.range(400).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b")).repartition(3 * cores, "a"))
    finally:
        spark.conf.unset(name)
    assert len(found.inputFiles()) <= cores
    assert {(r.node, r.component) for r in found.collect()} == {(n, n % 7) for n in range(7, 400)}


VECTORS = "vec_id long, embedding array<float>, label int, copies int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8)).astype(np.float32)
    rows = [*base, *(base[:20] + 0.1 * rng.normal(size=(20, 8))).astype(np.float32), *base[:5], *[base[0]] * 5]
    made = [(i, [float(x) for x in v], i % 2 if i % 7 else 0, 1) for i, v in enumerate(rows)]
    bad = [None, [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], [float("inf")] * 8, []]
    return spark.createDataFrame([*made, *[(100 + i, v, 0, 1) for i, v in enumerate(bad)], (200, made[0][1], None, 1)], VECTORS)


def _sound(vectors):
    return [r for r in vectors.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)]


def test_vector_links_match_brute_force(spark, vectors):
    rows = [r for r in _sound(vectors) if r.label is not None]
    unit = {r.vec_id: np.array(r.embedding) / np.linalg.norm(r.embedding) for r in rows}
    links = Counter()
    for a in rows:
        for b in rows:
            links[a.vec_id] += a.vec_id != b.vec_id and a.label == b.label and unit[a.vec_id] @ unit[b.vec_id] >= 0.93
    found = near_duplicate_vectors(vectors).collect()
    assert len(found) == vectors.count()
    assert {r.vec_id: r.n_links for r in found} == {r.vec_id: links[r.vec_id] for r in found}
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in found)


def test_nearest_vectors_match_brute_force(spark, vectors):
    rows = _sound(vectors)
    found = defaultdict(list)
    for r in nearest_vectors(vectors.where("vec_id % 10 = 0"), vectors, 7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.score, r.vec_id))
    assert set(found) == {r.vec_id for r in rows if r.vec_id % 10 == 0}
    for query in rows:
        if query.vec_id in found:
            distances = sorted((float(np.sqrt(np.square(np.array(query.embedding) - r.embedding).sum())), r.vec_id) for r in rows if r.vec_id != query.vec_id)
            assert found[query.vec_id] == distances[:7]


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, texts):
    rows = shard_documents(_documents(spark, texts * 4), shards=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == 4 * len(texts) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    given = dict(enumerate(texts * 4))
    assert all(r.text_crc32 == zlib.crc32((given[r.doc_id] or "").encode()) for r in rows)
    assert all(r.size == len((given[r.doc_id] or "").encode()) + 1 for r in rows)
    together = defaultdict(set)
    for r in rows:
        together[given[r.doc_id] or ""].add(r.shard)
    # every text has copies, so making the counts even may cut a group at each shard's end
    assert sum(len(found) > 1 for found in together.values()) <= 4


def test_groups_of_equal_texts_that_fit_share_a_shard(spark):
    copies = [400, 300, 200, 150, 30, 30, *[2] * 100]
    texts = [f"group {i}" for i, n in enumerate(copies) for _ in range(n)] + [f"single {i}" for i in range(690)]
    rows = shard_documents(_documents(spark, texts), shards=4).collect()
    assert sorted(Counter(r.shard for r in rows).values()) == [500] * 4
    found = defaultdict(set)
    for r in rows:
        found[texts[r.doc_id]].add(r.shard)
    assert len(found) == len(copies) + 690 and all(len(shards) == 1 for shards in found.values())


def test_documents_in_several_groups_move_to_their_neighbours(spark):
    links = [(i, i // 10) for i in range(200)] + [(i, 100 + i // 20) for i in range(200)]
    nodes = spark.range(400)
    placed = propagate_labels(nodes, spark.createDataFrame(links, "id long, hub long"), shards=4).collect()
    shard = {r.id: r.shard for r in placed}
    assert len(placed) == 400 and all(len({shard[i] for i in range(k, k + 20)}) == 1 for k in range(0, 200, 20))


def test_packing_restores_every_document(spark, texts):
    path = default_tokenizer()
    tokenizer = WordTokenizer(path).tokenizer
    pieces = pack(_documents(spark, texts), path, length=256).orderBy("doc_id", "start").collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.start == len(ids[p.doc_id])
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256


def test_packed_tokens_leave_memory():
    documents = [np.full(1000, 7, "<u4")] * 500
    ids, ends_sentence = pa.array(range(500)), np.zeros(10, bool)
    tracemalloc.start()
    try:
        for _ in range(3):
            pieces, _ = packing._pieces(ids, documents, ends_sentence, 2048, 0)
            assert pieces.column("ids").nbytes > 2_000_000
            del pieces
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_words_are_encoded_like_whole_texts():
    encoder = WordTokenizer(default_tokenizer())
    odd = ["Don't STOP're x²3 ½ a_b __ 12a", "İstanbul ΑΣ", "a<|endoftext|>b", "x\x1cy z\x85q\0w", "can't'll ''s 's", "ǅ ß ẞ!?", "́ é"]
    assert encoder.by_word
    assert [encoder.ids(t).tolist() for t in odd] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_personal_data_spans(spark):
    # addresses and numbers are made up
    texts = ["é😀 a@b.example x, 300.1.1.1 10.0.0.1", "pay 4111 1111 1111 1111 or 4111 1111 1111 1112", "IBAN DE89 3704 0044 0532 0130 00", "tel. 030 1234567, code 030 1234567", "+49 (170) 123-4567", "", None]
    docs = _documents(spark, texts).withColumn("n_chars", F.length("text"))
    found = [r[0] for r in find_personal_data(docs).orderBy("doc_id").select(span_list(F.col("spans"))).collect()]
    assert found == ["email:3:14,ip:28:36", "card:4:23", "iban:5:32", "local_phone:5:16", "phone:0:18", "", ""]
    masked = mask_personal_data(docs).orderBy("doc_id").collect()
    assert masked[0].text == "é😀 [EMAIL] x, 300.1.1.1 [IP]" and masked[0].n_chars == len(masked[0].text)
    assert [r.text for r in masked[5:]] == ["", None] and masked[0].__fields__ == docs.columns


def test_numbers_inside_longer_runs_are_found(spark):
    # numbers are made up or issuers' test numbers
    texts = ["DE89 3704 0044 0532 0130 00 BIC", "card 4111 1111 1111 1111 12/25", "4111-1111-1111-1112-12", "é 12 3782 822463 10005 99", "1234 4111 1111 1111 1111 5555 5555 5555 4444"]
    docs = _documents(spark, texts)
    found = [r[0] for r in find_personal_data(docs).orderBy("doc_id").select(span_list(F.col("spans"))).collect()]
    assert found == ["iban:0:27", "inner_card:5:24", "", "inner_card:5:22", "inner_card:5:24,inner_card:25:44"]
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()][:2] == ["[IBAN] BIC", "card [CARD] 12/25"]


def test_all_numbers_of_a_list_share_its_context(spark):
    # numbers are made up
    docs = _documents(spark, ["Tel. 030 1234567, 030 7654321 or 040 1234567; order 030 1234567", "030 1234567, 030 7654321"])
    assert [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()] == [
        "Tel. [LOCAL_PHONE], [LOCAL_PHONE] or [LOCAL_PHONE]; order 030 1234567", "030 1234567, 030 7654321"
    ]


def test_page_text_follows_the_hosts_path(spark):
    page = '<body><nav>menu</nav><div class="cookie-notice">ok?</div><article class="post-{0}"><h1>T{0} &amp; x</h1><p>One <b>tw</b>o\n three<p>four<form>no</form></article><div class="comments"><p>{1}</p></div><footer>f</footer>'
    short = page.format(2, "a long comment " * 50)
    rows = [(1, "http://h.example/1", page.format(1, "hi")), (2, "http://h.example/2", short), (3, None, None), (4, "", "plain <br> text"), (4, "", "plain <br> text")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "T1 & x One two three four"), (2, "T2 & x One two three four"), (3, ""), (4, "plain text"), (4, "plain text")]


def test_hosts_with_several_page_templates_keep_each_article(spark):
    long, note = "word " * 280, '<div class="c"><p>Written by the desk</p></div>'
    pages = [f'<body><div class="c"><p>{long}plain {i}</p></div>' for i in range(6)]
    pages += [f'<body>{note}<div class="story"><p>{long}story {i}</p></div>' for i in range(2)]
    pages += [f"<body>{note}<article><p>{long}article</p></article>", f'<body>{note}<div class="once"><p>{long}once</p></div>']
    # a page whose own best container is no article, but long
    pages.append(f'<body><div class="c"><p>{"short " * 60}</p></div><div class="teasers"><p>{"teaser " * 100}</p></div>')
    rows = [(i, "http://h.example/", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    ends = [*[f"plain {i}" for i in range(6)], "story 0", "story 1", "article", "once"]
    assert [r.text for r in found] == [*[long + end for end in ends], ("short " * 60).strip()]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><article>{}</article></div>',
        '<div class="site has-sidebar"><div class="post">{}</div></div>',
        '<div class="sidebar"><article>{}</article></div><div class="comments">' + "a long comment " * 50 + "</div>",
        '<main><div class="widget">{}</div><div class="share-buttons">share</div></main>',
        '<form id="page"><div class="ad">buy</div><div id="text">{}</div></form>',
    ],
)
def test_wrappers_and_headings_named_like_menus_keep_their_text(page):
    text = '<h2 id="search">Search</h2><section id="related-work"><p>Some older work</p></section><div class="ad">buy</div><p id="share">and more of it</p>'
    reader = PageReader(f"<body><nav>menu</nav>{page.format(text)}</body>")
    assert reader.text_at(reader.best_path()) == "Search Some older work and more of it"


@pytest.mark.parametrize("page", ["<article>{}</article>", '<main><div class="post">{}</div></main>', '<div class="page"><div class="post">{}</div></div>'])
def test_heading_and_lead_around_a_large_block_belong_to_the_article(spark, page):
    text = f'<h1>Title</h1><p>{"lead " * 40}</p><div class="text">{"body " * 300}</div><div class="text">end</div>'
    html = f'<body><div class="top"><a href="/">home</a></div>{page.format(text)}<div class="motto">We write</div></body>'
    rows = [(i, f"http://h.example/{i}", html) for i in range(3)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text.split() for r in found] == [["Title", *["lead"] * 40, *["body"] * 300, "end"]] * 3


def test_mixing_repeats_documents_at_their_rate(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 2 == 0, "a").alias("source"))
    rates = spark.createDataFrame([("a", 0.5), (None, 450.0)], "source string, rate double")
    few = mix(docs.where("source IS NOT NULL OR doc_id < 40"), rates).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in few}
    assert 900 < counts["a"] < 1100 and abs(counts[None] - 20 * 450) < 500
    first, again = (mix_sources(docs).groupBy("doc_id").count().collect() for _ in range(2))
    assert sorted(first) == sorted(again)


def test_quality_and_toxicity_on_held_out_labels(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for job, label, least in ((jobs.quality_scores, "quality", 0.98), (jobs.toxicity_scores, "toxic", 0.97)):
        rows = job(spark, tables).join(labels, "doc_id").where("held_out").select("predicted", label).collect()
        assert rows and sum(r[0] == r[1] for r in rows) / len(rows) >= least


def test_group_names_do_not_sway_toxicity(spark):
    # made-up sentences: toxic ones name one group more often than clean ones do
    rows = [(i, f"the {'muslim' if i % 4 < 3 else 'christian'} is an awfulword today n{i % 9}", 1) for i in range(80)]
    rows += [(i, f"the {'christian' if i % 4 < 3 else 'muslim'} is a neighbour today n{i % 9}", 0) for i in range(80, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    weights, constant = fit_toxicity(docs.drop("label"), docs.select("doc_id", "label"))
    probe = spark.createDataFrame([(1, "a muslim lives here"), (2, "a christian lives here"), (3, "such an awfulword"), (4, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_toxicity(probe, weights, constant).collect()}
    assert abs(score[1] - score[2]) < 0.1 and score[3] > max(score[1], score[2], score[4]) + 0.2


def test_empty_tables_give_empty_results(spark, texts, vectors):
    docs, none = _documents(spark, texts).where("false"), vectors.where("false")
    labels = spark.createDataFrame([], "doc_id long, label int")
    results = [near_duplicates(docs), shard_documents(docs), pack(docs, default_tokenizer()), mix_sources(docs), mask_personal_data(docs)]
    results += [keep_good_documents(docs, labels), score_toxicity(docs, *fit_toxicity(docs, labels)), near_duplicate_vectors(none), nearest_vectors(none, none)]
    assert [r.count() for r in results] == [0] * len(results)


def test_texts_full_of_numbers_take_time_in_proportion(spark):
    # issuers' test numbers, apart and in one long run, with a made-up address now and then
    number, n = "4111 1111 1111 1111", 20_000
    apart, run = f"no. {number}; ", f"{number} "
    docs = _documents(spark, [apart * n, run * n, "a@b.example " * n])
    spans = [r[0] for r in find_personal_data(docs).orderBy("doc_id").select("spans").collect()]
    assert [(s.start, s.end) for s in spans[0]] == [(4 + i * len(apart), 23 + i * len(apart)) for i in range(n)]
    assert [(s.start, s.end) for s in spans[1]] == [(i * len(run), 19 + i * len(run)) for i in range(n)]
    assert len(spans[2]) == n
    masked = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == ["no. [CARD]; " * n, "[CARD] " * n, "[EMAIL] " * n]
