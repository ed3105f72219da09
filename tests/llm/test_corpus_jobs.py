"""Corpus jobs on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from transitlake.llm import (
    bpe, decontaminate, htmltext, neardup, quality, recurrent, toolcalls, toxicity, urlfilter, warc,
)
from transitlake.llm.tables import Workspace

#: Clashes on purpose with columns that the jobs use inside.
SCHEMA = "doc_id long, text string, id string, n int"


def prose(seed: int, words: int) -> str:
    """Made-up prose."""
    rng = random.Random(seed)
    parts = [a + b + c for a in "bdfgklmnprstvw" for b in "aeiou" for c in ("", "n", "r", "s")]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def documents(spark, texts):
    return spark.createDataFrame([(k, text, "x", k) for k, text in enumerate(texts)], SCHEMA)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 120).split()
    copies = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 120, 6)]
    texts = [None, "", "  ", "one two", "One two", " ".join(base), *copies, " ".join(base), " ".join(base[:60]) + " " + prose(2, 50), *[prose(k, 40) for k in range(3, 20)]]
    sets = [shingles(text) for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {row["doc_id"]: row for row in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == component
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    kept = neardup.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == ["doc_id", "text", "id", "n"]
    assert kept.count() == len(set(component))


@pytest.mark.parametrize("paired", [1, 128])
def test_a_shared_passage_hides_no_links(spark, monkeypatch, paired):
    shared, looked_up, whole_sets = prose(1, 80), [], neardup.whole_sets
    texts = [f"{shared} {prose(100 + k // 2, 40)} {prose(200 + k, 1)}" for k in range(24)]  # half alike, but two by two nearly equal

    def counted(docs, ids, *columns):
        looked_up.append(ids.count())
        return whole_sets(docs, ids, *columns)

    monkeypatch.setattr(neardup, "whole_sets", counted)
    monkeypatch.setattr(neardup, "PAIRED", paired, raising=False)
    found = {row["doc_id"]: row["component_id"] for row in neardup.near_duplicates(documents(spark, texts)).collect()}
    assert found == {k: k - k % 2 for k in range(24)}
    assert (looked_up[0] > 0) == (paired == 1)  # small groups need no index of shingles


def test_links_reach_a_common_smallest_id(spark, scratch):
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(100, 101), (101, 100)], "a long, b long")
    found = dict(neardup.components(chain, Workspace(spark, "test")).collect())
    assert found == {k: 1 for k in range(2, 41)} | {101: 100}


@pytest.mark.parametrize("words", [0, 4, 5, 12, 300, 9000])
def test_repeated_words_equal_brute_force(words):
    tokens = [str(k % 97 if k % 3 else k).encode() for k in range(words)]
    windows = Counter(tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4))
    expected = {j for k in range(len(tokens) - 4) if windows[tuple(tokens[k : k + 5])] > 1 for j in range(k, k + 5)}
    assert quality.repeated_words(tokens) == len(expected)


def test_quality_keeps_prose_and_rejects_noise(spark):
    texts = [prose(1, 400), "same words again " * 80, None, "", "short", "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGH0123456789+/ ", k=3000))]
    rows = quality.quality_measures(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row["kept"] for row in rows] == [True, False, False, False, False, False]
    assert [row["n_words"] for row in rows][2:5] == [0, 0, 1]
    assert [row["doc_id"] for row in quality.keep_good_documents(documents(spark, texts)).collect()] == [0]


@pytest.mark.parametrize("lang", ["de", "en", "es", "fr"])
def test_quality_keeps_long_prose(data_dir, lang):
    docs, labels = (pq.read_table(data_dir / "sf0.1" / f"{name}.parquet").to_pylist() for name in ("documents", "labels"))
    good = {row["doc_id"] for row in labels if row["quality"] == 1}
    words = [word for row in docs if row["lang"] == lang and row["doc_id"] in good for word in row["text"].split()]
    text = " ".join(random.Random(1).choices(words, k=700_000))
    judge = quality.CompressionBands().judge()
    assert all(judge(text[: 2**k].encode())[2] for k in range(16, 23))
    assert not judge((text[: 2**18] * 8).encode())[2]


def test_tokens_equal_the_library_and_decode_back():
    from tokenizers import Tokenizer

    codec, library = bpe.load_codec(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path())
    odd = ["", " ", "a  b \n c\t ", "don't WE'll", "é   x　", "x<|endoftext|> y", "a" * 3000, "ab" * 150 + " " * 900 + "z", prose(3, 200), "汉字 😀 \x1c\x85"]
    for text in odd:
        ids = codec.encode(text)
        assert [int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_words_are_remembered_once_and_for_one_task():
    codec = bpe.load_codec(bpe.vocabulary_path())
    before, own = (len(codec.words), len(codec.spaced)), codec.for_task()
    own.encode("unheard-of words, only remembered here")
    assert (len(codec.words), len(codec.spaced)) == before
    assert own.spaced and not own.words.keys() & {" " + part for part in own.spaced}


def test_passages_are_found_and_cut(spark):
    passage = prose(5, 14)
    texts = [prose(6, 30) + "! " + passage.upper() + ", " + prose(7, 5), prose(8, 40), None, "", "so short indeed", " ".join(passage.split()[:9])]
    items = spark.createDataFrame([("b", passage, 1), ("a", "Short, indeed", 2), ("e", None, 3)], "item_id string, text string, doc_id int")
    docs = documents(spark, texts)
    rows = {row["doc_id"]: row for row in decontaminate.contamination(docs, items).collect()}
    assert [(rows[k]["n_hit"], rows[k]["n_items"], rows[k]["contaminated"]) for k in range(6)] == [(14, 1, True), (0, 0, False), (0, 0, False), (0, 0, False), (2, 1, True), (0, 0, False)]
    assert rows[0]["items_sha256"] == hashlib.sha256(b"b").hexdigest()
    assert decontaminate.drop_contaminated(docs, items).count() == 4
    cut = {row["doc_id"]: row["text"] for row in decontaminate.cut_passages(docs, items).collect()}
    assert cut[0] == texts[0].replace("! " + passage.upper(), "")
    assert cut[1] == texts[1]
    assert decontaminate.contamination(docs, items.limit(0)).where("contaminated").count() == 0


def test_archives_come_back_in_chunks(spark):
    same = "ü" * 800
    pages = spark.createDataFrame([(1, "http://a/\r\nb", same), (2, None, same), (3, "u", None), (4, "u", "x\r\n\r\nWARC/1.1\r\n"), (5, "u", "short"), (6, "u", "short")], "page_id long, url string, html string")
    rows = {row["page_id"]: row for row in warc.archived_pages(pages).collect()}
    assert [rows[k]["record_type"] for k in range(1, 7)] == ["revisit"] + ["response"] * 5
    assert rows[1]["refers_to"] == 2 and rows[1]["payload_bytes"] == 1600
    assert rows[1]["payload_digest"] == rows[2]["payload_digest"] == hashlib.sha1(same.encode()).hexdigest()
    work = Workspace(spark, "test-archive")
    warc.write_archives(pages, folder := work.path("archives"), work, "page_id", "url", "html")
    chunks = warc.read_archives(spark, folder, chunk_bytes=100).where("record_id = '<urn:page:2>'").orderBy("chunk").collect()
    assert len(chunks) == 16 and b"".join(chunk["data"] for chunk in chunks).decode() == same
    assert chunks[3]["digest_so_far"] == hashlib.sha1(same.encode()[:400]).hexdigest()


def test_pages_follow_their_host(spark):
    page = lambda body, aside: (f"<html><body><div class='top'><a href=/>Home</a></div><div class='post-{len(body)}'><h1>T&amp;t</h1><p>{body}</div>"
                                f"<div class='extra'>{aside}</div><div class='comments'>Nice read</div><script>var x = '<p>no</p>'</script>")
    rows = [(k, f"http://h.org/{k}", page(prose(k, 60), "more")) for k in range(5)] + [(5, "http://h.org/5", page("tiny", prose(9, 80))), (6, None, None), (7, "http://i.org", "")]
    found = {row["page_id"]: row["text"] for row in htmltext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "T&t " + prose(0, 60)
    assert found[5] == "T&t tiny"
    assert found[6] == found[7] == ""


def test_headings_leads_and_captions_belong_to_the_text(spark):
    side = "<nav><a href=/>Home</a></nav>"
    bodies = [f"{side}<article><h1>Title</h1><div class=share>Share</div><div class=entry-content><p>{{}}</div><p>The end</p></article><footer>Imprint</footer>",
              f"{side}<div class=post><h1>Title</h1><p>A lead</p><div class=text><p>{{}}<figure><img src=x><figcaption>A view</figcaption></figure></div></div><div class=related>More</div>"]
    rows = [(10 * k + n, f"http://h{k}.org/{n}", f"<html><body>{body.format(prose(n, 900 if n else 20))}</body></html>") for k, body in enumerate(bodies) for n in range(4)]
    found = {row["page_id"]: row["text"] for row in htmltext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(4):
        text = prose(n, 900 if n else 20)
        assert found[n] == f"Title {text} The end"
        assert found[10 + n] == f"Title A lead {text} A view"


def test_insults_are_found_with_inserted_characters(spark):
    texts = [prose(k, 60) + (" you grobnik. " if k % 4 == 0 else ". ") + prose(k + 900, 20) for k in range(240)]
    docs, labels = documents(spark, texts), spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(240)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).where("held_out").collect()
    assert sum(row["predicted"] == (row["doc_id"] % 4 == 0) for row in rows) >= 0.95 * len(rows)
    score = model.scorer()
    assert min(score("oh gro*bnik here"), score("oh grobxnik here"), score("a G R O B N I K here")) > score("all is well")
    assert min(map(score, ("oh gro.bnik here", "oh gro!bnik here", "oh gro?bnik here", "oh grobnik.Afterwards we left"))) > score("all is well")
    assert score("") == score("all is well")
    assert toxicity.train_toxicity(docs, labels.limit(0)).scorer()("grobnik") < 0.5


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.net/en/x", "http://a.net/x", "http://example.com/de/1?x#y", "http://b.org/fr/", "http://b.org/en/", "http://a.net", "no address", None]
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    rows = {row["page_id"]: row for row in urlfilter.judge_urls(pages).collect()}
    assert [rows[k]["rule"] for k in range(8)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [rows[k]["verdict"] for k in range(4)] == ["allow", "block", "block", "allow"]
    assert (rows[0]["host"], rows[2]["path"], rows[6]["host"], rows[7]["path"]) == ("a.example.net", "/de/1", "", "")
    assert urlfilter.judge_urls(pages.where("page_id > 3")).where("verdict = 'allow'").count() == 4


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(
        [("c", "1", 1, "find", '{"b": [1, 2], "a": "x"}', None), ("c", "2", 2, "find", '{"a": 3}', "1"), ("c", "3", 3, "find", "[]", "2"),
         ("c", "4", 4, "other", "{}", "5"), ("c", "5", 5, "find", None, "4"), ("c", "1", 9, "find", "{}", None), ("c", None, 1, "find", "{}", None)],
        "conv_id string, call_id string, position int, tool string, arguments string, after string")
    results = spark.createDataFrame([("c", "1", 2, 'say "hi"'), ("c", "9", 1, "lost")], "conv_id string, call_id string, position int, content string")
    schemas = spark.createDataFrame([("find", "a", "string", True), ("find", "b", "array", False)], "tool string, field string, type string, required boolean")
    found = toolcalls.link_tool_calls(calls, results, schemas).orderBy("position").collect()
    assert [(row["call_id"], row["answered"]) for row in found] == [("1", True), ("2", False), ("3", False), ("4", False), ("5", False), ("1", False)]
    rows = {row["call_id"]: row for row in reversed(found)}
    assert [rows[k]["depth"] for k in "12345"] == [0, 1, 2, None, None]
    assert rows["1"]["message"] == '{"arguments":{"a":"x","b":[1,2]},"id":"1","name":"find","result":"say \\"hi\\""}'
    assert (rows["1"]["valid"], rows["1"]["copies"], rows["2"]["problems"]) == (True, 2, ["wrong type of a"])
    assert rows["4"]["problems"] == ["circular reference", "unknown tool"]


def test_identifiers_may_restart_in_each_conversation(spark):
    calls = [(c, f"call_{k}", 2 * k, "find", "{}", f"call_{k - 1}" if k > 1 and c != "b" else None) for c in "abc" for k in (1, 2)] + [("a", "call_1", 8, "find", "{}", "call_2")]
    results = [(c, f"call_{k}", 2 * k + 1, f"{c}{k}") for c in "abc" for k in (1, 2)] + [("a", "call_1", 9, "again")]
    rows = toolcalls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, call_id string, position int, tool string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id string, call_id string, position int, content string"),
        spark.createDataFrame([("find", "a", "string", False)], "tool string, field string, type string, required boolean")).collect()
    found = {(row["conv_id"], row["position"]): (row["depth"], row["copies"], row["message"].split('"result":')[1]) for row in rows}
    assert found == {("a", 2): (0, 2, '"a1"}'), ("a", 4): (1, 1, '"a2"}'), ("a", 8): (2, 2, '"again"}'), ("b", 2): (0, 1, '"b1"}'),
                     ("b", 4): (0, 1, '"b2"}'), ("c", 2): (0, 1, '"c1"}'), ("c", 4): (1, 1, '"c2"}')}


def test_likelihood_counts_and_learns(spark):
    texts = [prose(k % 7, 30) for k in range(60)] + [None, "", "Unseen-word"]
    rows = recurrent.document_likelihood(documents(spark, texts)).collect()
    tokens = lambda text: (text or "").lower().split() + [""]
    counts = Counter(t for k, text in enumerate(texts) if zlib.crc32(str(k).encode()) % 10 for t in tokens(text))
    total = sum(counts.values())
    for row in rows:
        own = tokens(texts[row["doc_id"]])
        expected = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert row["base_score"] == pytest.approx(expected)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
    assert len(rows) == len(texts) and sum(row["score"] for row in rows) > sum(row["base_score"] for row in rows)


def test_likelihood_learns_from_every_document(spark, monkeypatch):
    texts = [prose(k % 50, 6) for k in range(3400)]
    last = [row["id"] for row in spark.range(3400).orderBy(F.xxhash64("id").desc()).limit(300).collect()]
    turned = list(texts)
    for k in last:  # the same words in another order, so that all counts stay
        turned[k] = " ".join(reversed(texts[k].split()))
    score = lambda texts: {row["doc_id"]: row for row in recurrent.document_likelihood(documents(spark, texts)).where("held_out").collect()}
    one, other = score(texts), score(turned)
    assert sum(abs(one[k]["score"] - other[k]["score"]) for k in one if k not in last) > 0.1
    monkeypatch.setattr(recurrent, "SHARD_TOKENS", 5_000)  # several copies of the network
    assert sum(row["score"] for row in score(texts).values()) > sum(row["base_score"] for row in one.values())


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for frame in (quality.quality_measures(docs), neardup.near_duplicates(docs), recurrent.document_likelihood(docs), bpe.round_trip_digests(docs, bpe.vocabulary_path()),
                  toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)), urlfilter.judge_urls(docs, "doc_id", "text"),
                  htmltext.main_text(docs, "doc_id", "id", "text"), warc.archived_pages(docs, "doc_id", "id", "text")):
        assert frame.count() == 0


def test_vocabulary_comes_from_the_environment():
    assert bpe.vocabulary_path().startswith(os.environ["TOKENIZER_DIR"])


def test_network_gradients_equal_measured_slopes():
    rng = np.random.default_rng(3)
    network = recurrent.GatedNetwork(rng.integers(1, 50, recurrent.CLASSES * recurrent.CLASS_SIZE).astype(float))
    text = np.r_[rng.integers(1, 200, 40), 0]  # word numbers made up for the test
    found = np.zeros(len(network.flat), np.float32)
    network.gradients(np.zeros((recurrent.UNITS, 1), np.float32), text[:, None], recurrent.named(found))
    for k in [*np.argsort(-np.abs(found))[:20], *rng.choice(np.flatnonzero(np.abs(found) > 1e-3), 40)]:
        start, losses = network.flat[k], []
        for change in (0.02, -0.02):
            network.flat[k] = start + change
            losses.append(-network.score([text])[0] / len(text))
        network.flat[k] = start
        assert abs((losses[0] - losses[1]) / 0.04 - found[k]) < 2e-4 + 0.01 * abs(found[k])


def test_more_text_makes_larger_steps_not_more(monkeypatch):
    monkeypatch.setattr(recurrent, "STREAMS", 4)
    monkeypatch.setattr(recurrent, "STEPS", 100)
    rng, steps = np.random.default_rng(4), []
    network = recurrent.GatedNetwork(np.ones(recurrent.CLASSES * recurrent.CLASS_SIZE))
    gradients = network.gradients
    monkeypatch.setattr(network, "gradients", lambda h, words, g: steps.append(words.size) or gradients(h, words, g))
    for tokens in (20_000, 80_000):
        steps.clear()
        network.fit([rng.integers(0, 1000, tokens)], 0)  # word numbers made up for the test
        assert 100 <= len(steps) <= 110 and sum(steps) > 0.99 * tokens


def test_words_are_runs_without_ascii_white_space():
    texts = ["x", "  A b\tc\x0bd\x0ce\x1cf g ", None, "", " \n", "É x  Ab", "Z"]  # made up for the test
    words, ends = recurrent.words_of(pa.array(texts)[1:])
    found = [words[begin:end].to_pylist() for begin, end in zip(ends[:-1], ends[1:])]
    assert found == [(text or "").encode().lower().split() for text in texts[1:]]
