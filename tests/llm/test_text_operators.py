"""The text operators on small made-up rows, against plain Python versions of what they compute."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gesso.llm import (languages, main_text, near_duplicates, packing, phrases, quality, token_counts,
                       token_store, tokens, toxicity, warc)
from gesso.llm.common import WordTable, prepare

# Made-up texts: odd characters, a tokenizer's special string, white space only, one endless word.
ODD = [None, "", "   \n\t", "a", "It's  here,\nIT'S gone", "é́ ß İ Σας ½ ٣ 漢字", "x" * 5000,
       "<|endoftext|> and <|startoftext|>x", "\u001cq\u0085w ​-", "one two " * 3000, "!!! ??? ***"]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def documents(spark, texts, first=0):
    """Rows with columns whose names the operators use themselves."""
    rows = [(first + i, x, "src", i) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, stats string, id bigint")


def ids_of(tokenizer, text, end=()):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, *end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_ids_equal_the_librarys(vocabulary, tokenizer):
    encoder = tokens.TokenEncoder(tokens.read_vocabulary(vocabulary), limit=3)
    rng = random.Random(3)
    parts = ["a", "B", "é", "İ", "Σ", "'s", " ", "\n", "\x1c", "½", "漢", "<|endoftext|>", "<", "|", "1"]
    for text in ODD + ["".join(rng.choices(parts, k=8)) for _ in range(2000)]:
        assert encoder.encode(text) == np.array(ids_of(tokenizer, text), "<u4").tobytes(), text


def test_token_counts_equal_the_librarys(spark, vocabulary, tokenizer):
    found = token_counts.count_tokens(documents(spark, ODD), vocabulary).orderBy("doc_id").collect()
    assert [x.n_tokens for x in found] == [len(ids_of(tokenizer, x)) for x in ODD]
    assert found[0].stats == "src"
    assert token_counts.count_tokens(documents(spark, []), vocabulary).count() == 0


def test_whole_tokens_are_single_tokens(vocabulary, tokenizer):
    whole = token_counts.whole_tokens(tokens.read_vocabulary(vocabulary))
    assert len(whole) > 20_000
    assert all(len(ids_of(tokenizer, x)) == 1 for x in random.Random(1).sample(sorted(whole), 500))


def test_chunk_levels_give_every_token_back():
    rng = np.random.default_rng(2)
    for ids in ([], [0], [255, 256, 65535, 65536, 2 ** 32 - 1], rng.integers(0, 50_000, 3000)):
        levels = token_store.to_levels(np.array(ids, np.uint32))
        assert token_store.from_levels(levels).tolist() == list(ids)
        assert [token_store.token_at(levels, i) for i in range(len(ids))] == list(ids)


def test_stored_documents_round_trip(spark, vocabulary, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(documents(spark, ODD).orderBy("text"), path, vocabulary, end_id=1)
    blocks = token_store.read_blocks(spark, path)
    found = token_store.read_documents(blocks).orderBy("doc_id").collect()
    expected = [ids_of(tokenizer, x, [1]) for x in ODD]
    starts = np.cumsum([0, *map(len, expected)])
    assert [tuple(x) for x in found] == [
        (i, starts[i], len(x), crc(x)) for i, x in enumerate(expected)]
    flat = [x for ids in expected for x in ids]
    places = spark.createDataFrame([(x,) for x in (0, 7, len(flat) - 1, len(flat))], "place bigint")
    assert {tuple(x) for x in token_store.tokens_at(blocks, places).collect()} == {
        (x, flat[x]) for x in (0, 7, len(flat) - 1)}


def test_packing_keeps_every_token_once(spark, vocabulary, tokenizer):
    texts = ODD + ["word " * n for n in range(1, 60)]
    rows = packing.pack_documents(documents(spark, texts), vocabulary, size=64).toPandas()
    for doc, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = ids_of(tokenizer, texts[doc], [1])
        assert pieces["start"].tolist() == list(range(0, len(ids), 64))
        assert [crc(ids[s:s + n]) for s, n in zip(pieces["start"], pieces["length"])] \
            == pieces["ids_crc32"].tolist()
    sequences = rows.sort_values("offset").groupby("sequence_id")["length"]
    assert sequences.sum().max() <= 64
    assert ((sequences.cumsum() - rows["length"]) == rows["offset"]).all()
    assert len(sequences) <= -(-rows["length"].sum() // 64) + 1


def test_underfull_sequences_of_all_groups_are_packed_again(spark):
    rows = [(i, 0, 0, 10, i) for i in range(400)]
    found = packing.pack(spark.createDataFrame(rows, packing.PIECES), 100, group_rows=40).collect()
    assert sorted(x.doc_id for x in found) == list(range(400))
    assert len({x.sequence_id for x in found}) == 40
    assert len({(x.sequence_id, x.offset) for x in found}) == 400


def test_two_pieces_of_one_length_are_exchanged():
    lengths = np.array([9, 4, 10, 4, 7, 4, 2])
    assert len(packing.improve(packing.best_fit(lengths, 20), lengths, 20)) == 2


def test_local_search_empties_bins():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])  # fits three bins of ten only by exchanges
    bins = packing.improve([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert sorted(i for b in bins for i in b) == list(range(7))
    assert len(bins) == 3 and max(lengths[b].sum() for b in bins) <= 10


def plain_hits(text, items, window=13):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda x: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in x or "")
    words, hit, found = word.findall(lower(text)), set(), set()
    for item, phrase in items:
        own = word.findall(lower(phrase))
        n = min(window, len(own))
        for a in range(len(own) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == own[a:a + n]:
                    hit |= set(range(i, i + n))
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_phrases_against_plain_search(spark):
    rng = random.Random(4)
    words = ["The", "of", "ü", "a1", "THAT", "rare", "b"]
    phrase = lambda n: " ".join(rng.choices(words, k=n))
    items = [("10", phrase(20)), ("9", phrase(14)), ("x", "of b"), ("y", None), ("z", "?!"), ("q", "zzz")]
    texts = [None, "", phrase(400), f"{phrase(30)}, {items[0][1]} {phrase(5)}", items[1][1].upper(),
             "of-B of b", "of", "b"]
    docs, table = documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")
    index = phrases.build_index(docs)
    for max_words in (500_000, 10):  # all items at once, and in several blocks
        found = phrases.contamination(index, phrases.phrase_matches(index, table, max_words=max_words))
        for row in found.collect():
            n, hit, names = plain_hits(texts[row.doc_id], items)
            digest = hashlib.sha256(",".join(names).encode()).hexdigest()
            assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) \
                == (n, hit, len(names), digest, hit > 0 and 20 * hit >= n), texts[row.doc_id]
    kept = phrases.drop_contaminated(docs, table)
    assert kept.columns == docs.columns and {0, 1} <= {x.doc_id for x in kept.collect()}
    assert phrases.find_contamination(docs, table.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_accepts_words_near_their_place(spark):
    index = phrases.build_index(documents(spark, ["red very blue car", "red one two three blue car"]))
    item = spark.createDataFrame([("i", "red blue car")], "item_id string, text string")
    assert phrases.phrase_matches(index, item).count() == 0
    assert [x.doc_id for x in phrases.phrase_matches(index, item, slop=1).collect()] == [0]


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(300)]
    texts = [" ".join(base), " ".join(base).upper(), None, "", "two words", "Two  words", "a b c", "c b a"]
    for edits in range(1, 40):
        copy = list(base)
        for at in rng.sample(range(300), edits):
            copy[at] = f"n{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    docs = documents(spark, texts)
    found = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [x.n_shingles for x in found] == [len(x) for x in sets]
    assert [x.component_id for x in found] == label
    kept = near_duplicates.drop_near_duplicates(docs, size=3)
    assert kept.columns == docs.columns and kept.count() == len(set(label))
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_without_their_original(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = []
    for i in range(700):
        copy = list(base)
        for at in rng.sample(range(300), 5):
            copy[at] = f"n{i}-{at}"
        texts.append(copy)
    sets = [{tuple(x[i:i + 3]) for i in range(298)} for x in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if label[i] != label[j] and 100 * common >= 85 * (2 * 298 - common):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    found = near_duplicates.near_duplicate_groups(documents(spark, [" ".join(x) for x in texts]))
    assert [x.component_id for x in found.orderBy("doc_id").collect()] == label


def test_near_duplicates_with_unlike_signatures(spark):
    rng = random.Random(9672)  # the two sets are 87 % similar but share only 40 of 60 minhashes
    one = [f"w{rng.randrange(900)}" for _ in range(60)]
    other = ["y", *one[1:20], "x", *one[21:]]
    found = near_duplicates.near_duplicate_groups(documents(spark, [" ".join(one), " ".join(other)]))
    assert {x.component_id for x in found.collect()} == {0}


def test_near_duplicates_compare_few_copies_just_below_the_limit(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(200)]
    texts = [list(base) for _ in range(300)]
    for copy in texts[1:]:  # about 81 % similar to the first, and each edit occurs in other copies too
        for at in rng.sample(range(2, 198, 4), 7):
            copy[at] = f"n{at}-{rng.randrange(5)}"
    texts[-1] = [*texts[-2][:100], "x", *texts[-2][101:]]  # similar to the one before it, not to the first
    sets = [{tuple(x[i:i + 3]) for i in range(198)} for x in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    found = near_duplicates.near_duplicate_groups(documents(spark, [" ".join(x) for x in texts]))
    assert [x.component_id for x in found.orderBy("doc_id").collect()] == label
    among_members = sum(compared[2:])  # the first two steps compare with a few hubs only
    assert among_members < len(texts) * (len(texts) - 1) / 2 / 4


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav>menu</nav>
<div class="cookie-notice">agree</div><article class="post-%d"><h1>Head &amp; more</h1><script>if (a<b) "</p>"</script>
<p>One  <b>bo</b>ld<br>line</p><form>field</form><p>Two &lt;x&gt;<!-- gone --><div class="comments"><p>me too</p></div></article>
<div class="sidebar">links</div><footer>end</footer>"""


def test_main_text_leaves_surroundings_out(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example/1", PAGE % 1), (2, "http://a.example/2", PAGE % 2), (3, None, None),
         (4, "no url", "just <b>text"), (5, "http://a.example/3", "<div><p>odd page</div>"),
         (6, "http://b.example", "")], "page_id bigint, url string, html string")
    found = {x.page_id: x.text for x in main_text.extract_main_text(pages).collect()}
    article = "Head & more One bold line Two <x>"
    assert found == {1: article, 2: article, 3: "", 4: "just text", 5: "odd page", 6: ""}


def test_main_text_keeps_headings_of_plain_containers():
    # Made-up page without article or main elements.
    body = "long story " * 50
    page = f"<body><div class='links'><a>one</a></div><div class='post'><h1>Head</h1><div class='body'>{body}</div><div>End</div></div>"
    assert main_text.main_text(page) == f"Head {body}End"


def test_hosts_vote_on_the_path(spark):
    # Made-up pages: on the last one an advert is longer than the story.
    page = lambda story, other: f"<body><div class='story'>{story}</div><div class='box'>{other}</div>"
    rows = [(i, "http://h.example/", page("the story itself", "x")) for i in range(3)]
    rows.append((9, "http://h.example/", page("short", "a much longer box of text")))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {x.page_id: x.text for x in main_text.extract_main_text(pages).collect()}
    assert found[9] == "short"


def test_archives_round_trip(spark, tmp_path):
    bodies = ["<p>é</p>", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nb", None, "", "<p>é</p>", "z" * 100_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h.example/{i} x", x)
                                   for i, x in enumerate(bodies)],
                                  "page_id bigint, url string, html string")
    path = str(tmp_path / "warc")
    warc.write_warc(pages, path, records_per_file=3)
    captures = warc.assemble_captures(warc.read_warc(spark, path)).collect()
    assert len(captures) == len(bodies)
    for x in captures:
        i = int(x.capture_id.split(":")[-1][:-1])
        body = (bodies[i] or "").encode()
        last = max(j for j, other in enumerate(bodies) if (other or "").encode() == body)
        assert x.response.payload_bytes == len(body)
        assert x.response.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert x.response.type == ("response" if i == last else "revisit")
        assert x.response.refers_to == (None if i == last else f"<urn:capture:response:{last}>")
        assert x.request.concurrent_to == x.metadata.concurrent_to == x.response.record_id


def test_pages_without_id_are_not_lost_in_silence(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://h.example/1", "a"), (None, "http://h.example/2", "b")],
                                  "page_id bigint, url string, html string")
    with pytest.raises(Exception, match="a page has no id: http://h.example/2"):
        warc.write_warc(pages, str(tmp_path / "warc"))


def test_text_statistics_against_plain_counts():
    rng = random.Random(6)
    texts = ODD + ["".join(rng.choices(["a ", "b ", "c\n", "*", "é ", "\n", " "], k=60))
                   for _ in range(200)]
    for table in (WordTable(lambda _: 0, 1, np.int8), WordTable(lambda _: 0, 1, np.int8, limit=2)):
        for text in texts:
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            windows = list(zip(words, words[1:], words[2:]))
            twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} \
                if len(words) < 1000 else None
            lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
            found = quality.text_stats(text, table)
            assert found[:4] == [len(words), sum(map(len, words)),
                                 len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines))]
            assert twice is None or found[4] == len(twice)


def test_trees_are_monotonic_and_learn():
    rng = np.random.default_rng(7)
    x = rng.random((4000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.2 * rng.standard_normal(4000) < 0.6).astype(float)
    trees = quality.fit_trees(x, y, [-1, 0])
    line = np.linspace(0, 1, 200)
    for other in (0.1, 0.5, 0.9):
        scores = trees.scores(np.column_stack([line, np.full(200, other)]))
        assert (np.diff(scores) <= 1e-12).all()
    assert ((trees.scores(x) > 0.5) == y).mean() > 0.85
    assert quality.fit_trees(x[:0], y[:0], [-1, 0]).scores(x[:3]).shape == (3,)


def fold_of(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_quality_verdicts(spark, sf_mid):
    labels = {x.doc_id: x.quality for x in spark.read.parquet(f"{sf_mid}/labels.parquet").collect()}
    found = [x for x in quality.judge_quality_job(spark, sf_mid).collect() if x.doc_id in labels]
    right = [x.kept == bool(labels[x.doc_id]) for x in found if not x.base_failed]
    assert np.mean(right) > 0.97
    assert not any(x.kept for x in found if x.base_failed)


def test_quality_keeps_columns_and_works_without_labels(spark):
    prepare(spark)
    docs = documents(spark, [*ODD, " ".join(f"word{i}" for i in range(80))])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    kept = quality.keep_good(docs, quality.fit_on_labels(docs, labels))
    assert kept.columns == docs.columns and [x.doc_id for x in kept.collect()] == [len(ODD)]


def test_languages_of_held_out_documents(spark, sf_mid):
    language = {x.doc_id: x.lang for x in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    found = languages.identify_languages_job(spark, sf_mid).collect()
    assert all(x.held_out == fold_of(x.doc_id) and 0 <= x.score <= 1 for x in found)
    assert np.mean([x.lang_pred == language[x.doc_id] for x in found if x.held_out]) > 0.98


def test_languages_of_few_texts_with_many_copies_are_learnt(spark):
    texts = [("der hund und die katze", "de"), ("ein haus am see", "de")] * 400 + [("the dog", "en")]
    labelled = spark.createDataFrame(texts, "text string, lang string")
    assert languages.fit_languages(labelled, rows_per_language=4).languages == ["de", "en"]


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"),
                                      (None, "de"), ("x", None)], "text string, lang string")
    model = languages.fit_languages(labelled)
    found, sure = model.scores([None, "", "12 + 7!", "the dog", "漢字" * 9000])
    assert found[:3] == ["und"] * 3 and found[3] == "en" and found[4] in ("de", "en")
    assert (sure[:3] == 0).all()
    docs = documents(spark, [None, "7", "the dog and the cat"])
    assert languages.keep_identified(docs, model).columns == docs.columns
    assert languages.fit_languages(labelled.limit(0)).scores(["the dog"])[0] == ["und"]


def test_network_gradients_are_exact():
    rng = np.random.default_rng(8)
    make = lambda *shape: rng.standard_normal(shape) * 0.3
    p = {"word": make(6, 8), "gram": make(9, 8), "wf": make(16, 24), "wb": make(16, 24), "bf": make(24),
         "bb": make(24), "uf": make(8, 24), "ub": make(8, 24), "v": make(16), "out": make(16), "bias": make(1)}
    index = rng.integers(0, 7, (5, toxicity.WINDOW))
    index[0, 20:] = index[1, 3:] = -1
    target, weight = np.array([1, 0, 1, 0, 0.0]), np.array([2, 1, 2, 1, 1.0])
    words, grams = rng.integers(0, 6, 7), rng.integers(0, 9, 7)

    def loss():
        mask, at = (index.T >= 0).astype(float), np.maximum(index.T, 0)
        x = np.concatenate([p["word"][words], p["gram"][grams]], axis=1)
        forth = toxicity.run_direction((x @ p["wf"] + p["bf"])[at], mask, p["uf"])
        back = toxicity.run_direction((x @ p["wb"] + p["bb"])[at][::-1], mask[::-1], p["ub"])[::-1]
        _, state = toxicity.pooled(np.concatenate([forth, back], axis=2), mask, p["v"])
        q = toxicity.sigmoid(state @ p["out"] + p["bias"][0])
        return -(weight * (target * np.log(q) + (1 - target) * np.log(1 - q))).sum() / weight.sum()

    found = toxicity._gradients(p, index, target, weight, words, grams)
    for name, values in p.items():
        at = tuple(rng.integers(0, s) for s in values.shape)
        kept = values[at]
        values[at] = kept + 1e-5
        more = loss()
        values[at] = kept - 1e-5
        assert (more - loss()) / 2e-5 == pytest.approx(found[name][at], abs=1e-5)
        values[at] = kept


def test_passages_are_whole_in_some_window():
    at, mask = toxicity.windows(200)
    held = [set(x[m > 0]) for x, m in zip(at, mask, strict=True)]
    assert all(any(set(range(i, i + 16)) <= x for x in held) for i in range(185))


def test_toxic_words_are_found_anywhere():
    # Made-up texts: "vorgblat" and its forms stand for an insult.
    rng = random.Random(9)
    text = lambda n: [f"{rng.choice('kmt')}{rng.choice(['ala', 'iri', 'ono'])}{rng.choice('lrs')}" for _ in range(n)]
    texts, labels = [], []
    for i in range(1500):
        words = text(rng.randrange(5, 120))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = "vorgblat" + rng.choice(["", "en", "ig", "s!"])
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    network = toxicity.train(texts, np.array(labels))
    clean = " ".join(text(3000))
    scores = network.probability([None, "", clean, f"{clean} vorgblaterei {clean}", "Vorgblat"])
    assert (scores[:3] < 0.5).all() and (scores[3:] > 0.5).all() and scores[0] == scores[1]
    assert (toxicity.train(texts[:0], np.array([], int)).probability(["a"]) <= 1).all()


def test_toxic_documents_are_found_among_those_held_out(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = toxicity.score_toxicity_job(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = found.join(labels, "doc_id").where("toxic is not null").toPandas()
    toxic = rows["toxic"] == 1
    assert rows["predicted"][toxic].mean() > 0.7 and rows["predicted"][~toxic].mean() < 0.05


@pytest.mark.parametrize("n", [1, 8, 24, 32, 33, 56, 57, 500])
def test_windows_cover_every_word_and_overlap(n):
    at, mask = toxicity.windows(n)
    assert set(at[mask]) == set(range(n))
    assert all(a[m].max() > b[k].min() for a, m, b, k in zip(at, mask, at[1:], mask[1:]))
