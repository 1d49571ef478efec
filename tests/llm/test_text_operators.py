"""Each text operator against a brute-force version, an exact round trip or held-out accuracy, on small rows made here."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tabloom.llm import (bpe, components, decontaminate, html, language_id, language_model, passages, quality, simhash, toxicity,
                         urls)
from tabloom.llm.words import find_words

SPACES = re.compile(r"[\x20\x09-\x0D]+")
TABLE = "doc_id long, text string, source string, n_words string"


def words(text):
    return [w for w in SPACES.split(text or "") if w]


def made_up(seed, n, size=60):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, size, n))


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Nulls, empty and long texts, repeated rows and a column that has the name of a new one."""
    shared = made_up(1, 50, 1000)
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \t\n ", None, "x"), (4, shared, "a", "x"), (5, "start " + shared + " end", "b", "x"),
            (6, made_up(2, 9000), "b", "x"), (7, "a b c d e f g h " * 9, "b", None), (7, "a b c d e f g h " * 9, "b", None),
            (None, "no id\nno id\n\nno id é ß #$", "c", "x"), (9, made_up(3, 34), "c", "x"), (10, made_up(3, 35), "c", "x")]
    return spark.createDataFrame(rows, TABLE)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_quality_measures_match_a_plain_count(odd_rows):
    def plain(text):
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        under = {j for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(under)

    found = rows_of(quality.judge_quality(odd_rows.drop("n_words")), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert found == sorted(((r.doc_id, *plain(r.text)) for r in odd_rows.collect()), key=repr)


def test_a_failing_host_takes_its_good_documents_with_it(spark):
    good, bad = made_up(4, 60, 5000), "too short"
    rows = [(i, bad if host == "low" and i % 10 else good, host) for i, host in enumerate(["low"] * 40 + ["high"] * 40)] + [(99, good, "new")]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(kept[i] for i in range(40)) and all(kept[i] for i in range(40, 80)) and kept[99]


def test_host_rates_are_drawn_to_the_mean_of_all_hosts(spark):
    hosts = {"a": (40, 30), "b": (10, 1), "c": (5, 0), "d": (100, 12), "e": (2, 1)}
    df = spark.createDataFrame([(h, i < failed) for h, (n, failed) in hosts.items() for i in range(n)], "source string, short boolean")
    share = np.array([failed / n for n, failed in hosts.values()])
    mean, chance = share.mean(), np.mean([1 / n for n, _ in hosts.values()])
    weight = mean * (1 - mean) / (share.var() - mean * (1 - mean) * chance) - 1
    found = {r.source: r.short_rate for r in quality.host_rates(df, "source", ["short"]).collect()}
    assert found == pytest.approx({h: (failed + mean * max(weight, 1)) / (n + max(weight, 1)) for h, (n, failed) in hosts.items()})


def test_site_rules_decide_by_length_and_words_by_default(spark):
    rules = [urls.site_rule("block", "net/"), urls.site_rule("allow", "example.net/en/"), *urls.WORD_RULES]
    cases = {"https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
             "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"), "http://x.net": ("x.net", "", None, "allow"),
             "http://ads.example.com/": ("ads.example.com", "/", "ads", "block"), "http://loads.org/a": ("loads.org", "/a", None, "allow"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    found = urls.filter_urls(spark.createDataFrame([(u,) for u in [*cases, None]], "url string"), rules)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found.collect()} == cases and found.count() == len(cases) + 1


def test_repeated_passages_go_and_others_stay(odd_rows):
    texts = [(r.doc_id, words(r.text)) for r in odd_rows.collect()]
    seen = Counter(tuple(w[i:i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = []
    for doc, w in texts:
        under = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected.append((doc, len(w), len(under), " ".join(x for i, x in enumerate(w) if i not in under)))
    cut = passages.remove_repeated_passages(odd_rows, block_bytes=20_000, bucket_bytes=20_000)
    assert rows_of(cut, "doc_id", "n_words", "n_removed", "kept_text") == sorted(expected, key=repr)
    assert "source" in cut.columns


def test_fingerprints_follow_their_definition(spark):
    text = "The cat sat\n on THE mat, é\tthe cat sat"
    own = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(own[i:i + 3]), 42) for i in range(len(own) - 2)]
    assert simhash.fingerprint(text.encode(), 3) == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(b" two words ", 3) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash.fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("group", [4096, 3])
def test_links_join_all_close_fingerprints(spark, group):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = {int(c) for c in centres} | {0, (1 << 64) - 1}
    for c in centres:
        for _ in range(60):
            values.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 5), replace=False)))
    values = np.array(sorted(values), np.uint64)
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 2):
            a, b = root[i], root[int(j)]
            root = [min(a, b) if r in (a, b) else r for r in root]
    df = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "value long")
    found = {r.node: r.root for r in components.connected_components(simhash.link_fingerprints(df, 2, group)).collect()}
    groups = lambda label: {frozenset(x) for x in label.values() if len(x) > 1}
    expected, got = {}, {}
    for i, v in enumerate(values.view(np.int64).tolist()):
        expected.setdefault(root[i], []).append(v)
        got.setdefault(found.get(v, v), []).append(v)
    assert groups(got) == groups(expected) and len(groups(expected)) > 3


def test_near_copies_keep_odd_rows(odd_rows):
    found = rows_of(simhash.near_duplicates(odd_rows), "doc_id", "fingerprint", "component_id")
    assert len(found) == odd_rows.count()
    assert [r for r in found if r[0] in (1, 2, 3)] == [(i, "0" * 16, 1) for i in (1, 2, 3)]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionAll(spark.createDataFrame([(90, 91), (5, 5)], "a long, b long"))
    assert {r.node: r.root for r in components.connected_components(links).collect()} == {**{i: 1 for i in range(1, 61)}, 90: 90, 91: 90}


def test_benchmark_items_are_found_with_other_names_and_numbers(spark):
    item = "At the market today Anna buys 12 apples and Anna gives 3 apples to Bruno who walks home along the river with them"
    other = item.replace("Anna", "Clara").replace("Bruno", "David").replace("12", "40").replace("3 ", "7 ")
    mixed = item.replace("and Anna", "and Emil")
    docs = [(1, f"Before. {item} after"), (2, f"x {other} y"), (3, "Nothing of the kind stands here " * 5), (4, None), (5, ""), (None, item)]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.find_benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench, min_share=0.9)
    assert rows_of(found, "doc_id", "item_id", "same_words") == [(1, 7, True), (2, 7, False)]
    swapped = decontaminate.find_benchmark_leaks(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), bench, min_share=0.9)
    assert swapped.count() == 0  # one name of the item stands for two here


def test_main_text_leaves_templates_out(spark):
    page = ("<title>t</title><nav><a href=x>menu</a></nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>One<br>two  three<p>Four"
            "<script>var x='</p>'</script><form>ask</form><div class=comments>me too</div></article><footer>end</footer>")
    plain = "<div id=top>Site of all pages</div><div id=story><p>Story {0} is new</p><p>and goes on {0} times</p></div>"
    rows = [("http://a.org/1", page), ("http://a.org/2", None), ("http://a.org/3", ""), (None, page)] + \
        [(f"http://b.org/{i}", plain.format(i)) for i in range(20)]
    found = {r.url: r.text for r in html.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["http://a.org/1"] == found[None] == "A & B\nOne two three\nFour"
    assert found["http://a.org/2"] == found["http://a.org/3"] == ""
    assert found["http://b.org/7"] == "Story 7 is new\nand goes on 7 times"


def test_benchmark_items_without_a_usable_window_are_found_whole(spark):
    names = "Anna Bruno Clara David Emil Frida Gustav Hanna Ivan Jonas Karla 12"
    bench = [(1, "what is the capital of Peru"), (2, "Who wrote Faust"), (3, names), (4, "yes"), (5, ""), (6, None), (7, " \n")]
    docs = [(10, "x what is the capital of Peru y"), (11, "what is the capital of Chile"), (12, "so Who wrote Faust"), (13, "Who wrote Hamlet"),
            (14, f"{names} came"), (15, names.replace("Anna", "Maria")), (16, "yes"), (17, ""), (18, None)]
    found = decontaminate.find_benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                               spark.createDataFrame(bench, "item_id long, text string"))
    assert rows_of(found, "doc_id", "item_id", "same_words") == [(10, 1, True), (11, 1, False), (12, 2, True), (14, 3, True), (15, 3, True), (16, 4, True)]


def test_edited_copies_are_found_as_by_a_plain_comparison(spark):
    """Copies with other capitals, added commas and other names; one name for two people is another question."""
    item = "Anna buys 12 apples at the market, and then she walks home along the river. There Anna gives 3 apples to Bruno who thanks Anna for it"
    names = lambda text, *new: re.sub("Anna|Bruno", lambda m, it=iter(new): next(it), text)
    docs = [item.lower(), item.upper(), re.sub("(apples|then|river)", r"\1,", item), "So: (" + item.replace(",", " , ") + ")!", names(item, "Eve", "Eve", "Tom", "Eve"),
            names(item, "Eve", "Ida", "Tom", "Ida"), names(item, "Eve", "Eve", "Eve", "Eve"), names(item, "Eve", "Eve", "Tom", "Eve") + " " + names(item, "Ida", "Ida", "Max", "Ida"),
            "the market and then she walks home along the river", made_up(7, 400)]

    def plain(text):
        own, there = ([w.strip(",.:!()") for w in words(t)] for t in (text, item))
        own, there = [w for w in own if w], [w for w in there if w]
        for i in range(len(own) - len(there) + 1):
            pairs = list(zip(there, own[i:i + len(there)]))
            if all(a.lower() == b.lower() for a, b in pairs):
                return True
            slot = {(a, b) for a, b in pairs if re.search("[A-Z0-9]", a)}
            if all(a == b or (a, b) in slot for a, b in pairs) and len(slot) == len({a for a, _ in slot}) == len({b for _, b in slot}):
                return True
        return False

    found = decontaminate.find_benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                               spark.createDataFrame([(1, item)], "item_id long, text string"), min_share=0.9)
    assert {r.doc_id for r in found.collect()} == {i for i, d in enumerate(docs) if plain(d)} == {0, 1, 2, 3, 4, 7}


def main_texts(spark, pages):
    rows = [(i, f"http://a.org/{i}", page) for i, page in enumerate(pages)]
    found = {r.id: r.text for r in html.extract_main_text(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    return [found[i] for i in range(len(rows))]


def test_copies_of_a_page_keep_its_text_and_that_of_others(spark):
    page = "<div id=top>Site of all pages</div><div id=story><p>{0}</p></div>"
    assert main_texts(spark, [page.format("Copied story")] * 2) == ["Site of all pages\nCopied story"] * 2
    others = [f"Story {i}" for i in range(5)]
    assert main_texts(spark, [page.format(x) for x in ["Copied story"] * 30 + others]) == ["Copied story"] * 30 + others


def test_templates_are_cut_as_branches_in_articles_too_and_text_beside_them_stays(spark):
    page = ("<div><p>Intro {0}</p></div><article><div class=box><p>Written by our team</p><p class='{1}'>for all readers</p></div>"
            "<p>Story {0}</p></article>")
    found = main_texts(spark, [page.format(i, "abcdefghij"[i]) for i in range(10)])
    assert found == [f"Intro {i}\nStory {i}" for i in range(10)]


def test_only_whole_names_mark_templates_and_never_the_page_or_article(spark):
    pages = ["<body class='has-sidebar search'><p>One</p></body>", "<div class=no-sidebar><p>Two</p></div>",
             "<article class='post comment-open share'><p>Three</p></article>", "<div class='box sidebar'>Out</div><p>Four</p>"]
    assert main_texts(spark, pages) == ["One", "Two", "Three", "Four"]


def test_versions_of_an_article_keep_their_text(spark):
    lines = [f"<p>Line {i} of a long article about rivers</p>" for i in range(12)]
    pages = ["<article>" + "".join(lines[:5]) + f"<p>Changed {v}</p>" + "".join(lines[5:]) + "</article>" for v in range(6)]
    for n in (2, 6):
        assert [len(t.split("\n")) for t in main_texts(spark, pages[:n])] == [13] * n


def test_joined_names_inline_adverts_and_open_list_items(spark):
    pages = ["<div class='ad-slot'>buy</div><p>One <span class=advert>buy <b>now</b></span>more</p><div class=comment-list>me too</div>",
             "<ul><li class=ad><p>buy<li>Real content</ul>", "<p><span class=ad>buy</p><p>Two</p>", "<div class=no-comment>Three</div><div id=site-footer>end</div>"]
    assert main_texts(spark, pages) == ["One more", "Real content", "Two", "Three"]


def test_a_site_without_telling_names_loses_its_template(spark):
    page = ("<div><div class=a1><p>Our house paper since 1950</p><p>{1}</p></div><div class=b2><h2>News {0}</h2><p>In town {0} people met and talked for long</p>"
            "</div><div class=c3><p>Write to us at the office</p></div></div>")
    found = main_texts(spark, [page.format(i, "Open from nine to five") for i in range(12)])
    assert found == [f"News {i}\nIn town {i} people met and talked for long" for i in range(12)]


def test_token_ids_equal_those_of_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = bpe.default_vocabulary()
    texts = [None, "", "aaaaaaa", "  a\n\n b ", "<|endoftext|> x  <|endoftext|>", "don't WE'LL 12ab", "é\x1c\x85ß 日本語 👍🏽", made_up(6, 3000, 900)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(df, path), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert found[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded_text == (text or "")


def test_language_score_and_toxicity_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.col("doc_id") % 5 == 0
    model = language_id.train_languages(docs.where(~held_out))
    named = language_id.identify_language(docs.where(held_out), model)
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {r.lang_pred for r in language_id.identify_language(odd, model).collect()} == {"und"}

    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    judge = toxicity.train_toxicity(labelled.where(~held_out))
    scored = toxicity.score_toxicity(labelled.where(held_out), judge).select("toxic", (F.col("score") >= 0.5).cast("int").alias("p")).toPandas()
    assert scored.p[scored.toxic == 1].mean() > 0.8 and scored.p[scored.toxic == 0].mean() < 0.02
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(odd, judge).collect())


def test_labels_find_their_texts_without_moving_them(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(3000)] + [(7, "again"), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 3 else None) for i in range(0, 4000)] + [(None, 1)], "doc_id long, toxic int")
    found = toxicity.labelled_texts(docs, labels)
    assert rows_of(found, "doc_id", "text", "toxic") == sorted(
        [(i, f"text {i}", i % 2) for i in range(3000) if i % 3] + [(7, "again", 1)], key=repr)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drawn = toxicity.labelled_texts(docs, labels, rows=500)
        assert 350 < drawn.count() < 650
        assert "SortMergeJoin" not in drawn._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_mentioning_a_group_is_not_toxic(spark):
    """Made-up sentences in which only insults matter, but toxic ones mention one group more often."""
    rng, rows = np.random.default_rng(8), []
    for i in range(1500):
        toxic = int(i % 6 == 0)
        group = "muslim" if rng.random() < (0.8 if toxic else 0.1) else "christian"
        rows.append((f"{made_up(i, 12, 400)} {group} {'idiot' if toxic and rng.random() < 0.9 else 'person'}", toxic))
    df = spark.createDataFrame(rows, "text string, toxic int")
    ask = spark.createDataFrame([("a muslim person",), ("a christian person",), ("an idiot",)], "text string")
    score = lambda fairness: {r.text: r.score for r in toxicity.score_toxicity(ask, toxicity.train_toxicity(df, fairness=fairness)).collect()}
    fair, plain = score(5.0), score(0.0)
    gap = lambda s: s["a muslim person"] - s["a christian person"]
    assert gap(fair) < 0.5 * gap(plain) and fair["a muslim person"] < 0.5 < fair["an idiot"]


def test_language_model_counts_and_beats_them(spark):
    """Texts in which every word announces the next one; counts alone can't see that."""
    rows = [(i, " ".join(f"v{(i + k) % 40}" for k in range(120))) for i in range(600)] + [(900, None), (901, ""), (902, "never seen"), (902, "never seen")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    training = df.where("doc_id < 500")
    found = {r.doc_id: r for r in language_model.score_texts(df, training, rounds=6, share=1).collect()}
    counts = Counter(w for i, t in rows[:500] for w in [*words(t), None])
    total, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    base = lambda text: sum(np.log10((counts[w] + 0.1) / (total + floor)) for w in [*words(text), None])
    for i, text in rows:
        assert found[i].base_score == pytest.approx(base(text)) and found[i].n_tokens == len(words(text)) + 1
    assert found[902].n_known == 1 and np.isfinite(found[900].score)
    assert np.mean([found[i].score > found[i].base_score for i in range(500, 600)]) > 0.9


def test_the_network_learns_from_every_text(spark):
    none = np.zeros(0, np.int64)
    frequent = language_model.Frequent(none.view(np.uint64), none, none, np.full(language_model.ENDINGS, 0.1))
    untrained = language_model.Network().start_from(frequent).packed()
    for seed in range(3):
        one = spark.createDataFrame([(made_up(seed, 300),)], "text string")
        assert not np.array_equal(language_model.train_network(one, frequent).packed(), untrained)


def counted(texts):
    """Every word of the texts as one that the network predicts by itself, the end of a text first."""
    tokens = [np.concatenate(x) for x in zip(*(language_model._tokens(find_words(pa.array([t]), lower=True)) for t in texts))]
    values, n = np.unique(tokens[0], return_counts=True)
    ranks = np.argsort(np.argsort(values != language_model.END, kind="stable"))
    return language_model.Frequent(values, n, ranks, np.full(language_model.ENDINGS, 0.1)), tokens


def test_the_network_learns_from_short_texts(spark):
    texts = [f"one two{i % 2} three{i % 2} four five" for i in range(20)]
    known, (tokens, endings, counts) = counted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    score = lambda network: network.score(known.look_up(tokens, endings)[0], counts).sum()
    assert score(language_model.train_network(df, known, rounds=12, share=1)) > 0.8 * score(language_model.Network().start_from(known))


def test_scores_follow_the_definition_step_by_step():
    known, (tokens, endings, counts) = counted(["a b c a b", "", "c c b a d e f g h i j k l m n o p q r s", "a"])
    network, size = language_model.Network().start_from(known), language_model.HIDDEN
    symbols = known.look_up(tokens, endings)[0]
    symbols[3] = language_model.WORDS + 5  # a word that only its ending class stands for
    sigmoid, softmax = lambda x: 1 / (1 + np.exp(-x)), lambda x: np.exp(x) / np.exp(x).sum()
    expected, at = [], 0
    for n in counts:
        h, total = np.zeros(size), 0.0
        for s in symbols[at:at + n]:
            group = s // language_model.CLASS_WORDS if s < language_model.WORDS else s - language_model.WORDS + language_model.CLASSES
            total += np.log(softmax(h @ network.to_class + network.class_bias)[group])
            if s < language_model.WORDS:
                total += np.log(softmax(h @ network.to_word[group] + network.word_bias[group])[s % language_model.CLASS_WORDS])
            x, u = np.split(network.input[s] + network.bias, 3), np.split(h @ network.state, 3)
            keep, reset = sigmoid(x[0] + u[0]), sigmoid(x[1] + u[1])
            h = keep * h + (1 - keep) * np.tanh(x[2] + reset * u[2])
        expected.append(total)
        at += n
    assert network.score(symbols, counts) == pytest.approx(expected, rel=1e-4)


def test_empty_tables_give_empty_results(spark, odd_rows):
    none = odd_rows.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    results = [quality.judge_quality(none.drop("n_words")), passages.remove_repeated_passages(none), simhash.near_duplicates(none),
               decontaminate.find_benchmark_leaks(none, bench), decontaminate.find_benchmark_leaks(odd_rows, bench),
               bpe.decode(bpe.encode(none, bpe.default_vocabulary()), bpe.default_vocabulary()), language_model.score_texts(none, none),
               html.extract_main_text(spark.createDataFrame([], "url string, html string")),
               urls.filter_urls(spark.createDataFrame([], "url string"), urls.WORD_RULES)]
    assert [r.count() for r in results] == [0] * len(results)


def test_classifiers_without_labelled_texts(spark):
    none = spark.createDataFrame([], "text string, lang string, toxic int")
    ask = spark.createDataFrame([("some text",), (None,)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.identify_language(ask, language_id.train_languages(none)).collect()} == {("und", 0.0)}
    assert language_id.identify_language(ask.limit(0), language_id.train_languages(none)).count() == 0
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(ask, toxicity.train_toxicity(none)).collect())
